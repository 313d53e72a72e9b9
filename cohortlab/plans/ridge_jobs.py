"""The regression study on ``draft_preprocessed``: cross-validated ridge with
pairwise interactions, trained on draft classes 2004-2006 and tested on 2007.

Steps, each available as its own job:

1. Current rows of the study's years; rows with a null or NaN in a used
   column are set aside (quarantine), the others are the regression rows.
2. Numeric columns and the target are centred and divided by their variance,
   train and test each by their own statistics; categorical columns become
   indicators over the training vocabulary; every pair of those base terms
   is multiplied; ``w0 = 1`` leads the design vector.
3. Training rows are shuffled by a seeded hash, numbered, and cut into nine
   equal contiguous folds plus a tenth slot for the remainder.
4. One Gram pass over all folds; every penalty of ``lambda_grid`` is fitted on each
   fold's complement and scored on the fold; the ten fold weights of each
   penalty are averaged and scored on the test rows.
5. The penalty of least validation error is chosen (and, for the record, the
   one of least test error), with the five strongest terms of each.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import nan_to_null, first_present, is_missing, shuffle_key
from cohortlab.operators import ridge
from cohortlab.operators.features import (DesignSpec, OneHot, Scaler,
                                          distinct_levels, pair_terms)
from cohortlab.operators.metrics import (batched_sse, evaluate_metric,
                                         squared_error_summary)
from cohortlab.operators.ridge_steps import fit_in_steps
from cohortlab.operators.splits import (fold_complement as complement_rows,
                                        fold_layout, hex_prefix_bucket, kfold_assign,
                                        plan_years, random_split as split_randomly,
                                        row_position as number_rows, seeded_shuffle)
from cohortlab.plans import draft, sql_text
from cohortlab.session import reliable_checkpoint, run_folder
from cohortlab.sources.files import read_tsv, write_parquet, write_tsv
from cohortlab.sources.tables import read_table

SEED = 7
FOLDS = 10
RCOND = 1e-15
FIXED_LAMBDA = 1.0
TOP_K = 5
STEP_TOLERANCE = 1e-6

ERROR_CURVE_SCHEMA = T.StructType([
    T.StructField("lam_idx", T.IntegerType()),
    T.StructField("lam", T.DoubleType()),
    T.StructField("validation_error", T.DoubleType()),
    T.StructField("test_error", T.DoubleType()),
])


# -- regression rows ----------------------------------------------------------

def _missing_list() -> Column:
    """Names of the used columns that are null or NaN, comma-separated."""
    return first_present(
        [(is_missing(c, c not in draft.REG_CATEGORICAL), c) for c in draft.REG_USED])


def study_rows(spark: SparkSession, base_dir: str,
               train_years: Sequence[int] = draft.REG_TRAIN_YEARS,
               test_years: Sequence[int] = draft.REG_TEST_YEARS,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Current rows of the study's years with ``_missing`` (empty when the
    row is complete) and ``split``."""
    cols = columns if columns is not None else ["draft_year", *draft.REG_USED]
    cur = draft.current_rows(spark, base_dir, draft.PREPROCESSED, cols)
    years = [*train_years, *test_years]
    return (cur.filter(draft.years_filter(years))
            .withColumn("_missing", _missing_list())
            .withColumn("split", F.when(draft.years_filter(train_years), F.lit("train"))
                        .otherwise(F.lit("test"))))


def regression_rows(spark: SparkSession, base_dir: str,
                    train_years: Sequence[int] = draft.REG_TRAIN_YEARS,
                    test_years: Sequence[int] = draft.REG_TEST_YEARS) -> DataFrame:
    """Complete current rows of the study: ``id, draft_year, split`` and the
    used columns."""
    return (study_rows(spark, base_dir, train_years, test_years)
            .filter(F.col("_missing") == "").drop("_missing"))


def stored_regression_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The study's regression rows, written once: for jobs that read them more than
    once, since finding the current rows shuffles the whole table."""
    return reliable_checkpoint(regression_rows(spark, base_dir))


@dataclass
class Prepared:
    """Regression rows with their fitted preparation (scaler, vocabulary)."""

    rows: DataFrame
    scaler: Scaler
    spec: DesignSpec

    @property
    def terms(self) -> list[str]:
        return self.spec.terms()

    def target(self) -> Column:
        return self.scaler.expr(draft.TARGET)

    def design(self, rows: DataFrame | None = None) -> DataFrame:
        """``(id, split, x, t)``."""
        df = rows if rows is not None else self.rows
        return self.spec.design(df, self.scaler, ["id", "split", self.target().alias("t")])

    def base(self, rows: DataFrame | None = None, keep: Sequence = ()) -> DataFrame:
        """``(id, split, *keep, _base, t)``: the base terms, before products."""
        df = rows if rows is not None else self.rows
        return df.select("id", "split", *keep,
                         self.spec.base_vector(self.scaler).alias("_base"),
                         self.target().alias("t"))


def prepare(spark: SparkSession, base_dir: str,
            train_years: Sequence[int] = draft.REG_TRAIN_YEARS,
            test_years: Sequence[int] = draft.REG_TEST_YEARS,
            interactions: bool = True, rows: DataFrame | None = None) -> Prepared:
    """Regression rows (materialised once in the shared checkpoint folder,
    since every later step reads them) and their fitted preparation.

    ``rows``: regression rows already stored as a table (read back from a
    written folder); they are used as they are."""
    if rows is None:
        rows = reliable_checkpoint(regression_rows(spark, base_dir, train_years, test_years))
    scaler = Scaler.fit(rows, [*draft.REG_NUMERIC, draft.TARGET], "variance", by="split")
    onehot = OneHot.fit(rows.filter(F.col("split") == "train"), draft.REG_CATEGORICAL)
    return Prepared(rows, scaler, DesignSpec(tuple(draft.REG_NUMERIC), onehot,
                                             interactions))


def study_years(spark: SparkSession, base_dir: str) -> tuple[list[int], list[int]]:
    years = plan_years(read_table(spark, base_dir, draft.COHORT_PLAN), "regression")
    return years.get("train", []), years.get("test", [])


def lambda_grid(spark: SparkSession, base_dir: str) -> list[tuple[int, float]]:
    rows = read_table(spark, base_dir, draft.LAMBDA_GRID).orderBy("lam_idx").collect()
    return [(int(r["lam_idx"]), float(r["lam"])) for r in rows]


# -- shuffle, positions and folds --------------------------------------------

def positioned_train(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """The train rows with their position in the shuffled order."""
    shuffled = seeded_shuffle(rows.filter(F.col("split") == "train"), "id", seed)
    return number_rows(shuffled, ["shuffle_key", "id"], hex_prefix_bucket("shuffle_key"), "pos")


def folded_train(prep: Prepared, k: int = FOLDS, seed: int = SEED):
    """(train rows with ``pos`` and ``fold``, row count, fold slots)."""
    placed = positioned_train(prep.rows, seed)
    n = prep.scaler.count("train")
    _, slots = fold_layout(n, k)
    return kfold_assign(placed, n, k), n, slots


# -- the fit --------------------------------------------------------------------

@dataclass
class RidgeStudy:
    """The cross-validated fit and everything derived from it."""

    prep: Prepared
    grid: list[tuple[int, float]]
    cv: ridge.CrossValidation
    test_errors: np.ndarray

    @property
    def terms(self) -> list[str]:
        return self.prep.terms

    def curve_rows(self) -> list[tuple]:
        val = self.cv.validation_error()
        return [(idx, lam, float(val[i]), float(self.test_errors[i]))
                for i, (idx, lam) in enumerate(self.grid)]

    def choice(self, criterion: str) -> int:
        """Position in the grid of the chosen penalty (first on ties)."""
        errs = self.cv.validation_error() if criterion == "validation" else self.test_errors
        return int(np.argmin(errs))

    def chosen_weights(self, criterion: str = "validation") -> np.ndarray:
        return self.cv.mean_weights()[self.choice(criterion)]

    def top_terms(self, criterion: str, k: int = TOP_K) -> list[tuple]:
        w = self.cv.mean_weights()[self.choice(criterion)]
        order = sorted(range(len(w)), key=lambda i: (w[i], i), reverse=True)[:k]
        return [(criterion, rank + 1, i, self.terms[i], float(w[i]))
                for rank, i in enumerate(order)]


def fit_study(spark: SparkSession, base_dir: str, use_plan: bool = False,
              k: int = FOLDS, seed: int = SEED, rcond: float = RCOND,
              rows: DataFrame | None = None) -> RidgeStudy:
    """Prepare, fold, take the per-fold Gram matrices and cross-validate.

    Train folds and the test rows (as one extra slot) share a single Gram
    pass over the regression rows. ``rows``: stored regression rows of the
    study (see ``prepare``).
    """
    if use_plan:
        train_years, test_years = study_years(spark, base_dir)
    else:
        train_years, test_years = draft.REG_TRAIN_YEARS, draft.REG_TEST_YEARS
    prep = prepare(spark, base_dir, train_years, test_years, rows=rows)
    grid = lambda_grid(spark, base_dir)
    folded, n_train, slots = folded_train(prep, k, seed)
    train_base = prep.base(folded.select(*prep.rows.columns, "fold"), ["fold"])
    test_base = prep.base(prep.rows.filter(F.col("split") == "test"),
                          [F.lit(slots).alias("fold")])
    grams = ridge.fold_grams(train_base.unionByName(test_base), len(prep.spec.base_terms()),
                             prep.spec.interactions, slots, fold_col="fold",
                             levels=len(prep.spec.onehot.terms()))
    cv = ridge.cross_validate(grams, [lam for _, lam in grid], rcond)
    return RidgeStudy(prep, grid, cv, grams.squared_errors(slots, cv.mean_weights()))


def _frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# -- queries --------------------------------------------------------------------

def quarantine_incomplete_rows(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Rows of the study lacking the target or a feature, with the missing
    columns named; the set-aside rows are written with all their columns."""
    flagged = study_rows(spark, base_dir, columns=_all_columns(spark, base_dir))
    held = flagged.filter(F.col("_missing") != "").withColumnRenamed("_missing", "missing")
    out_dir = out_dir or run_folder(spark, "quarantine_incomplete_rows")
    stored = write_parquet(held.drop("split"), os.path.join(out_dir, "quarantine"))
    return stored.select("id", "draft_year", "missing")


def _all_columns(spark: SparkSession, base_dir: str) -> list[str]:
    return read_table(spark, base_dir, draft.PREPROCESSED).columns


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row without identifier, outcome and unused columns."""
    from cohortlab.operators.splits import drop_columns as drop
    return drop(read_table(spark, base_dir, draft.PREPROCESSED), draft.REG_DROPPED)


def feature_target_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target of each current player, keyed by id (features are the
    same rows without it and the dropped columns)."""
    cur = draft.current_rows(spark, base_dir, draft.PREPROCESSED,
                             ["draft_year", draft.TARGET])
    return cur.select("id", "draft_year", draft.TARGET)


def feature_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature side of ``feature_target_split``: id and the features."""
    from cohortlab.operators.splits import drop_columns as drop
    cur = draft.current_rows(spark, base_dir, draft.PREPROCESSED)
    dropped = [c for c in draft.REG_DROPPED if c != "id"]
    return drop(cur, [*dropped, draft.TARGET])


def cohort_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train or test role of each current player of a planned year."""
    from cohortlab.operators.splits import cohort_split as split
    cur = draft.current_rows(spark, base_dir, draft.PREPROCESSED, ["draft_year"])
    plan = read_table(spark, base_dir, draft.COHORT_PLAN)
    return split(cur, plan, "regression").select("id", "draft_year", "role")


def distinct_levels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of each categorical feature among regression train rows."""
    rows = regression_rows(spark, base_dir).filter(F.col("split") == "train")
    return distinct_levels(rows, draft.REG_CATEGORICAL)


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator value of every regression row and vocabulary term."""
    prep = prepare(spark, base_dir)
    oh = prep.spec.onehot
    cells = F.array(*[F.struct(F.lit(n).alias("term"), e.alias("value"))
                      for n, e in zip(oh.terms(), oh.exprs())])
    return prep.rows.select("id", F.inline(cells))


def _long_scaled(prep_rows: DataFrame, scaler: Scaler, columns: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column"), scaler.expr(c).alias("value"))
                      for c in columns])
    return prep_rows.select("id", "split", F.inline(cells))


def variance_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """(x - mean) / variance of each numeric column and the target, per split."""
    rows = stored_regression_rows(spark, base_dir)
    cols = [*draft.REG_NUMERIC, draft.TARGET]
    return _long_scaled(rows, Scaler.fit(rows, cols, "variance", by="split"), cols)


def zscore_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """(x - mean) / standard deviation of each numeric feature, per split."""
    rows = stored_regression_rows(spark, base_dir)
    cols = draft.REG_NUMERIC
    return _long_scaled(rows, Scaler.fit(rows, cols, "zscore", by="split"), cols)


def zscore_scale_train_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of train and test rows with statistics of the train rows."""
    rows = stored_regression_rows(spark, base_dir)
    cols = draft.REG_NUMERIC
    scaler = Scaler.fit(rows.filter(F.col("split") == "train"), cols, "zscore")
    return _long_scaled(rows, scaler, cols)


def target_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """The target standardised on train rows, and mapped back to games."""
    rows = stored_regression_rows(spark, base_dir).filter(F.col("split") == "train")
    scaler = Scaler.fit(rows, [draft.TARGET], "zscore")
    return (rows.select("id", scaler.expr(draft.TARGET).alias("scaled"))
            .select("id", "scaled", scaler.inverse(draft.TARGET, F.col("scaled"))
                    .alias("restored")))


def pairwise_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product of every pair of base terms of each regression row.

    Each row meets a constant list of the pairs, which gives both places in the base
    array and the name, so a product is computed only as its output row is written."""
    prep = prepare(spark, base_dir)
    pairs = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j"), F.lit(n).alias("term"))
                      for i, j, n in pair_terms(prep.spec.base_terms())])
    return (prep.base().select("id", "_base", F.inline(pairs))
            .select("id", "term", (F.get("_base", F.col("_i")) * F.get("_base", F.col("_j")))
                    .alias("value")))


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed design vector and scaled target of each regression row."""
    return prepare(spark, base_dir).design()


def design_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of the design terms, in vector order."""
    prep = prepare(spark, base_dir)
    return _frame(spark, list(enumerate(prep.terms)), "term_idx int, term string")


def seeded_shuffle_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seed-7 shuffle key of each regression train row."""
    train = regression_rows(spark, base_dir).filter(F.col("split") == "train")
    return train.select("id", shuffle_key(SEED, "id").alias("shuffle_key"))


def row_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each train row in the shuffled order."""
    return positioned_train(stored_regression_rows(spark, base_dir)).select("id", "pos")


def kfold_assign_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold slot of each shuffled train row."""
    prep = prepare(spark, base_dir)
    folded, _, _ = folded_train(prep)
    return folded.select("id", "pos", "fold")


def fold_complement(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each fold slot, the train rows outside it."""
    prep = prepare(spark, base_dir)
    folded, _, slots = folded_train(prep)
    return complement_rows(folded, slots, "fold", ["id"])


def tail_holdout(spark: SparkSession, base_dir: str, fraction: float = 0.33) -> DataFrame:
    """Fit rows (first two thirds of the shuffled order) and validation rows."""
    from cohortlab.operators.splits import tail_holdout as holdout
    rows = stored_regression_rows(spark, base_dir)
    n = rows.filter(F.col("split") == "train").count()
    return holdout(positioned_train(rows), n, fraction).select("id", "pos", "role")


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random train and test sets of exactly the cohorts' sizes."""
    train_years, test_years = study_years(spark, base_dir)
    cur = reliable_checkpoint(
        draft.current_rows(spark, base_dir, draft.PREPROCESSED, ["draft_year"]))
    counts = {r["_role"]: r["count"] for r in cur.select(
        F.when(draft.years_filter(train_years), "train")
        .when(draft.years_filter(test_years), "test").alias("_role"))
        .groupBy("_role").count().collect()}
    return split_randomly(cur, counts.get("train", 0), counts.get("test", 0),
                          "id", SEED).select("id", "role")


def gram_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-product sums of the design columns and target over train rows."""
    return _train_gram(prepare(spark, base_dir)).cells()


def _train_gram(prep: Prepared) -> ridge.Grams:
    train = prep.base(prep.rows.filter(F.col("split") == "train"))
    return ridge.fold_grams(train, len(prep.spec.base_terms()), prep.spec.interactions,
                            levels=len(prep.spec.onehot.terms()))


def ridge_fit(spark: SparkSession, base_dir: str, lam: float = FIXED_LAMBDA) -> DataFrame:
    """Ridge weights at one penalty on all train rows."""
    prep = prepare(spark, base_dir)
    w = _fixed_weights(prep, lam)
    return _frame(spark, [(i, t, float(v)) for i, (t, v) in enumerate(zip(prep.terms, w))],
                  "term_idx int, term string, weight double")


def _fixed_weights(prep: Prepared, lam: float) -> np.ndarray:
    """Weights at one penalty: from the Gram matrix, or in steps over the stored rows
    where there are too many terms for a matrix."""
    if len(prep.terms) < ridge.MAX_TERMS:
        return ridge.cross_validate(_train_gram(prep), [lam], RCOND, complement=False).weights[0, 0]
    train = reliable_checkpoint(prep.base(prep.rows.filter(F.col("split") == "train")))
    fit = fit_in_steps(train, len(prep.spec.base_terms()), lam, prep.spec.interactions, STEP_TOLERANCE)
    if fit.residual > STEP_TOLERANCE:
        raise RuntimeError(f"no fit after {fit.steps} steps; {fit.residual:.1e} is left")
    return fit.weights


def ridge_fixed_lambda_test(spark: SparkSession, base_dir: str,
                            lam: float = FIXED_LAMBDA) -> DataFrame:
    """Squared error on the test year of ridge fitted on all train rows."""
    prep = prepare(spark, base_dir)
    w = _fixed_weights(prep, lam)
    test = prep.base(prep.rows.filter(F.col("split") == "test"))
    scored = (ridge.predict(test, w, len(prep.spec.base_terms()), ["t"], prep.spec.interactions)
              .select((F.col("t") - F.col("prediction")).alias("r")))
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.col("r") * F.col("r")).alias("sse")).select(
        "n", "sse", F.when(F.col("n") > 0, F.col("sse") / F.col("n")).alias("mse"))


def ridge_cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold squared error of every penalty and fold slot."""
    st = fit_study(spark, base_dir)
    rows = [(idx, lam, k, int(st.cv.n_rows[k]), float(st.cv.sse[li, k]))
            for li, (idx, lam) in enumerate(st.grid) for k in range(st.cv.slots)]
    return _frame(spark, rows, "lam_idx int, lam double, fold int, n_rows bigint, sse double")


def ridge_fold_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of every penalty on every fold beside the fold's least error, which
    shows whether one fold or all of them favour the chosen penalty."""
    st = fit_study(spark, base_dir)
    chosen = st.choice("validation")
    rows = []
    for li, (idx, lam) in enumerate(st.grid):
        for k in range(st.cv.slots):
            n, sse, least = int(st.cv.n_rows[k]), float(st.cv.sse[li, k]), st.cv.sse[:, k].min()
            rows.append((idx, lam, k, n, sse, sse / n if n else None,
                         float(sse / least) if n and least > 0 else None, li == chosen))
    return _frame(spark, rows, "lam_idx int, lam double, fold int, n_rows bigint, sse double, "
                               "mean_error double, ratio double, chosen boolean")


def cv_mean_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation error of each penalty: fold errors over the ten slots."""
    st = fit_study(spark, base_dir)
    val = st.cv.validation_error()
    return _frame(spark, [(idx, lam, float(val[i])) for i, (idx, lam) in enumerate(st.grid)],
                  "lam_idx int, lam double, validation_error double")


def cv_mean_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the fold weight vectors of each penalty, per term."""
    st = fit_study(spark, base_dir)
    mw = st.cv.mean_weights()
    rows = [(idx, ti, term, float(mw[li, ti]))
            for li, (idx, _) in enumerate(st.grid) for ti, term in enumerate(st.terms)]
    return _frame(spark, rows, "lam_idx int, term_idx int, term string, weight double")


def ridge_error_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation and test error of every penalty."""
    st = fit_study(spark, base_dir)
    return _frame(spark, st.curve_rows(), ERROR_CURVE_SCHEMA)


def _best_rows(st: RidgeStudy) -> list[tuple]:
    rows = []
    curve = st.curve_rows()
    for criterion in ("validation", "test"):
        idx, lam, val, test = curve[st.choice(criterion)]
        rows.append((criterion, idx, lam, val, test))
    return rows


BEST_SCHEMA = ("criterion string, lam_idx int, lam double, validation_error double, "
               "test_error double")
TOP_SCHEMA = "criterion string, rank int, term_idx int, term string, weight double"


def best_lambda(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalty of least validation error and of least test error."""
    return _frame(spark, _best_rows(fit_study(spark, base_dir)), BEST_SCHEMA)


def top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five strongest (largest signed) averaged weights at each chosen penalty."""
    st = fit_study(spark, base_dir)
    return _frame(spark, st.top_terms("validation") + st.top_terms("test"), TOP_SCHEMA)


def _predictions(st: RidgeStudy) -> DataFrame:
    test = st.prep.base(st.prep.rows.filter(F.col("split") == "test"))
    return (ridge.predict(test, st.chosen_weights("validation"), len(st.prep.spec.base_terms()),
                          ["id", "t"], st.prep.spec.interactions)
            .select("id", "prediction", "t"))


def linear_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled prediction of each test row with the chosen averaged weights."""
    return _predictions(fit_study(spark, base_dir))


def sum_squared_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of squared test residuals."""
    return squared_error_summary(_predictions(fit_study(spark, base_dir))).select("n", "sse")


def mean_squared_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared test residual."""
    return squared_error_summary(_predictions(fit_study(spark, base_dir))).select("n", "mse")


def root_mean_squared_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root mean squared test residual."""
    return squared_error_summary(_predictions(fit_study(spark, base_dir))).select("n", "rmse")


def batched_metric(spark: SparkSession, base_dir: str, batch_size: int = 32) -> DataFrame:
    """Test squared error per batch of 32 rows (id order), weighted by size."""
    return batched_sse(_predictions(fit_study(spark, base_dir)), "id", batch_size)


def custom_metric(spark: SparkSession, base_dir: str,
                  name: str = "mae",
                  metric: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """A caller's aggregate of truth and prediction; by default the mean
    absolute error of the test predictions."""
    metric = metric or (lambda t, p: F.avg(F.abs(t - p)))
    return evaluate_metric(_predictions(fit_study(spark, base_dir)), name, metric,
                           "t", "prediction")


def ridge_result_tables_write(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """The error curve written as tab-separated text with a header, read back."""
    st = fit_study(spark, base_dir, use_plan=True)
    out_dir = out_dir or run_folder(spark, "ridge_result_tables_write")
    path = os.path.join(out_dir, "error_curve")
    write_tsv(_frame(spark, st.curve_rows(), ERROR_CURVE_SCHEMA), path)
    return read_tsv(spark, path, ERROR_CURVE_SCHEMA)


def ridge_cv_draft_job(spark: SparkSession, base_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The whole study with its side outputs: quarantined rows and their
    count, the error curve (tab-separated), the chosen penalties and the
    strongest terms of each. Returns the error curve."""
    out_dir = out_dir or run_folder(spark, "ridge_cv_draft_job")
    train_years, test_years = study_years(spark, base_dir)
    # The study's current rows are written once: the quarantine and the fit
    # both read them, so the full-table dedupe shuffle runs a single time.
    flagged = write_parquet(study_rows(spark, base_dir, train_years, test_years,
                                       columns=_all_columns(spark, base_dir)),
                            os.path.join(out_dir, "study_rows"))
    held = write_parquet(
        flagged.filter(F.col("_missing") != "").withColumnRenamed("_missing", "missing")
        .drop("split"), os.path.join(out_dir, "quarantine"))
    write_parquet(held.agg(F.count(F.lit(1)).alias("quarantined")),
                  os.path.join(out_dir, "quarantine_count"))
    complete = flagged.filter(F.col("_missing") == "").select(
        *dict.fromkeys([draft.KEY, draft.LOADED_AT, "draft_year", *draft.REG_USED, "split"]))
    st = fit_study(spark, base_dir, use_plan=True, rows=complete)
    curve = _frame(spark, st.curve_rows(), ERROR_CURVE_SCHEMA)
    write_tsv(curve, os.path.join(out_dir, "error_curve"))
    write_tsv(_frame(spark, _best_rows(st), BEST_SCHEMA), os.path.join(out_dir, "best_lambda"))
    write_tsv(_frame(spark, st.top_terms("validation") + st.top_terms("test"), TOP_SCHEMA),
              os.path.join(out_dir, "top_terms"))
    return read_tsv(spark, os.path.join(out_dir, "error_curve"), ERROR_CURVE_SCHEMA)


def pool_level_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical levels of the prospect pool, and whether the regression
    training vocabulary knows them."""
    vocab = distinct_levels_query(spark, base_dir).select(
        "column", "level", F.lit(True).alias("known"))
    pool = read_table(spark, base_dir, draft.POOL, draft.REG_CATEGORICAL)
    levels = distinct_levels(pool, draft.REG_CATEGORICAL)
    return (levels.join(vocab, ["column", "level"], "left")
            .select("column", "level", "n",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def ridge_score_pool(spark: SparkSession, base_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Predicted seven-year games of every prospect with the chosen ridge
    model. Prospects are scaled with the training statistics and the scaled
    prediction is mapped back with the training target's mean and variance.
    A missing number counts as the training mean."""
    st = fit_study(spark, base_dir)
    train_stats = st.prep.scaler.stats["train"]
    scaler = Scaler(st.prep.scaler.columns, "variance", None, {None: train_stats})
    pool = read_table(spark, base_dir, draft.POOL).withColumn("split", F.lit("pool"))
    pool = pool.withColumns({c: F.coalesce(nan_to_null(c), F.lit(train_stats[c][0]))
                             for c in draft.REG_NUMERIC})
    spec = st.prep.spec
    base = pool.select("prospect_id", spec.base_vector(scaler).alias("_base"))
    pred = ridge.predict(base, st.chosen_weights("validation"), len(spec.base_terms()),
                         ["prospect_id"], spec.interactions, out_col="predicted_scaled")
    out = pred.select("prospect_id", "predicted_scaled",
                      scaler.inverse(draft.TARGET, F.col("predicted_scaled"))
                      .alias("predicted_gp"))
    out_dir = out_dir or run_folder(spark, "ridge_score_pool")
    return write_parquet(out, os.path.join(out_dir, "scored_pool"))


def feature_moments_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per draft year mean and variance of each raw numeric column."""
    from cohortlab.operators.stats import moments
    cols = [*draft.REG_NUMERIC, draft.TARGET]
    cur = draft.current_rows(spark, base_dir, draft.PREPROCESSED, ["draft_year", *cols])
    return moments(cur, cols, by=["draft_year"], with_nulls=True).select(
        "draft_year", "column", "n", "nulls", "mean", "variance")


# -- reference SQL ------------------------------------------------------------

_CUR = sql_text.current("draft_preprocessed")
_COMPLETE = " AND ".join(f"NOT {sql_text.missing(c, c not in draft.REG_CATEGORICAL)}"
                         for c in draft.REG_USED)
_REG = (f"SELECT *, CASE WHEN draft_year IN (2004, 2005, 2006) THEN 'train' ELSE 'test' END"
        f" AS split FROM cur WHERE draft_year IN (2004, 2005, 2006, 2007) AND {_COMPLETE}")
# CTEs ``cur`` (current rows) and ``reg`` (complete study rows with split).
REGRESSION_CTES = f"cur AS ({_CUR}),\nreg AS ({_REG})"
_NUM_INDEX = ", ".join(f"('{c}', {i})" for i, c in enumerate(draft.REG_NUMERIC))
_CAT_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(draft.REG_CATEGORICAL))
_VOCAB = f"""vocab AS (SELECT "column", level, row_number() OVER (ORDER BY o.k, level) - 1 AS k
  FROM (SELECT DISTINCT "column", level FROM ({sql_text.string_long(
      "(SELECT * FROM reg WHERE split = 'train')", draft.REG_CATEGORICAL, [], '"column"')})
        WHERE level IS NOT NULL) v
  JOIN (VALUES {_CAT_ORDER}) o(c, k) ON v."column" = o.c)"""

# Rows of the study lacking the target or a feature, with the missing names.
QUARANTINE_INCOMPLETE_ROWS_SQL = f"""WITH cur AS ({_CUR})
SELECT id, draft_year, missing FROM (
  SELECT id, draft_year, concat_ws(',', {", ".join(
      f"CASE WHEN {sql_text.missing(c, c not in draft.REG_CATEGORICAL)} THEN '{c}' END"
      for c in draft.REG_USED)}) AS missing
  FROM cur WHERE draft_year IN (2004, 2005, 2006, 2007)) WHERE missing <> ''"""
# Every stored row without the identifier, outcome and unused columns.
DROP_COLUMNS_SQL = ("SELECT * EXCLUDE (" + ", ".join(draft.REG_DROPPED)
                    + ") FROM draft_preprocessed")
# The target of each current player.
FEATURE_TARGET_SPLIT_SQL = f"WITH cur AS ({_CUR}) SELECT id, draft_year, sum_7yr_gp FROM cur"
# Planned role of each current player of a planned year.
COHORT_SPLIT_SQL = f"""WITH cur AS ({_CUR})
SELECT c.id, c.draft_year, p.role FROM cur c
JOIN (SELECT DISTINCT draft_year, role FROM cohort_plan WHERE study = 'regression') p
  ON c.draft_year = p.draft_year"""
# Levels of each categorical feature among regression train rows.
DISTINCT_LEVELS_SQL = f"""WITH {REGRESSION_CTES}
SELECT "column", level, count(*) AS n FROM ({sql_text.string_long(
    "(SELECT * FROM reg WHERE split = 'train')", draft.REG_CATEGORICAL, [], '"column"')})
WHERE level IS NOT NULL GROUP BY "column", level"""
# Indicator value of every regression row and vocabulary term.
ONE_HOT_SQL = f"""WITH {REGRESSION_CTES}, {_VOCAB},
cells AS ({sql_text.string_long('reg', draft.REG_CATEGORICAL, ['id'], '"column"')})
SELECT c.id, v."column" || '_' || v.level AS term,
       CASE WHEN c.level = v.level THEN 1.0 ELSE 0.0 END AS value
FROM cells c JOIN vocab v ON c."column" = v."column" """


def _scaled_sql(columns, spread: str, by_split: bool = True) -> str:
    """(id, split, column, value) of each regression row and column."""
    group = "split, " if by_split else ""
    stats_src = "long" if by_split else "(SELECT * FROM long WHERE split = 'train')"
    join = "USING (split, \"column\")" if by_split else "USING (\"column\")"
    return f"""WITH {REGRESSION_CTES},
long AS ({sql_text.numeric_long('reg', columns, ['id', 'split'], '"column"')}),
st AS (SELECT {group}"column", avg(x) AS m, {spread}(x) AS s FROM {stats_src}
       GROUP BY {group}"column")
SELECT id, split, "column", CASE WHEN s = 0 THEN 0.0 ELSE (x - m) / s END AS value
FROM long JOIN st {join}"""


# (x - mean) / population variance per split, numeric features and target.
VARIANCE_SCALE_SQL = _scaled_sql([*draft.REG_NUMERIC, draft.TARGET], "var_pop")
# (x - mean) / population standard deviation per split.
ZSCORE_SCALE_SQL = _scaled_sql(draft.REG_NUMERIC, "stddev_pop")
# Z-scores with the statistics of the train rows.
ZSCORE_SCALE_TRAIN_FIT_SQL = _scaled_sql(draft.REG_NUMERIC, "stddev_pop", by_split=False)
# The target standardised on train rows and mapped back.
TARGET_SCALE_SQL = f"""WITH {REGRESSION_CTES},
tr AS (SELECT * FROM reg WHERE split = 'train'),
st AS (SELECT avg(sum_7yr_gp) AS m, stddev_pop(sum_7yr_gp) AS s FROM tr),
sc AS (SELECT id, CASE WHEN s = 0 THEN 0.0 ELSE (sum_7yr_gp - m) / s END AS scaled, m, s
       FROM tr, st)
SELECT id, scaled, scaled * s + m AS restored FROM sc"""
# Product of every pair of base terms of each regression row.
PAIRWISE_INTERACTIONS_SQL = f"""WITH {REGRESSION_CTES}, {_VOCAB},
long AS ({sql_text.numeric_long('reg', draft.REG_NUMERIC, ['id', 'split'], '"column"')}),
st AS (SELECT split, "column", avg(x) AS m, var_pop(x) AS s FROM long GROUP BY split, "column"),
idx AS (SELECT * FROM (VALUES {_NUM_INDEX}) t(c, k)),
num AS (SELECT l.id, l."column" AS term, i.k AS k,
               CASE WHEN s = 0 THEN 0.0 ELSE (x - m) / s END AS value
        FROM long l JOIN st USING (split, "column") JOIN idx i ON l."column" = i.c),
cells AS ({sql_text.string_long('reg', draft.REG_CATEGORICAL, ['id'], '"column"')}),
ind AS (SELECT c.id, v."column" || '_' || v.level AS term, {len(draft.REG_NUMERIC)} + v.k AS k,
               CASE WHEN c.level = v.level THEN 1.0 ELSE 0.0 END AS value
        FROM cells c JOIN vocab v ON c."column" = v."column"),
base AS (SELECT * FROM num UNION ALL SELECT * FROM ind)
SELECT a.id, a.term || '_' || b.term AS term, a.value * b.value AS value
FROM base a JOIN base b ON a.id = b.id AND a.k < b.k"""
_SHUFFLED = f"""{REGRESSION_CTES},
sh AS (SELECT id, md5('7:' || CAST(id AS VARCHAR)) AS shuffle_key FROM reg WHERE split = 'train'),
pos AS (SELECT id, shuffle_key, row_number() OVER (ORDER BY shuffle_key, id) - 1 AS pos FROM sh),
nn AS (SELECT count(*) AS n FROM sh)"""
# The seed-7 shuffle key of each regression train row.
SEEDED_SHUFFLE_SQL = f"WITH {_SHUFFLED} SELECT id, shuffle_key FROM sh"
# Position of each train row in the shuffled order.
ROW_POSITION_SQL = f"WITH {_SHUFFLED} SELECT id, pos FROM pos"
# Fold slot of each shuffled train row (nine equal folds and the remainder).
KFOLD_ASSIGN_SQL = f"""WITH {_SHUFFLED}
SELECT id, pos, CAST(floor(pos / (n // 9)) AS INTEGER) AS fold FROM pos, nn"""
# For each fold slot, the train rows outside it.
FOLD_COMPLEMENT_SQL = f"""WITH {_SHUFFLED},
kf AS (SELECT id, CAST(floor(pos / (n // 9)) AS INTEGER) AS fold FROM pos, nn)
SELECT CAST(r.slot AS INTEGER) AS fold, kf.id FROM kf, range(10) r(slot) WHERE r.slot <> kf.fold"""
# Fitting rows (first two thirds of the shuffled order) and validation rows.
TAIL_HOLDOUT_SQL = f"""WITH {_SHUFFLED}
SELECT id, pos, CASE WHEN pos < floor(n * (1 - 0.33)) THEN 'fit' ELSE 'validate' END AS role
FROM pos, nn"""
# Random train and test sets of exactly the cohorts' sizes.
RANDOM_SPLIT_SQL = f"""WITH cur AS ({_CUR}),
plan AS (SELECT DISTINCT draft_year, role FROM cohort_plan WHERE study = 'regression'),
sizes AS (SELECT count(*) FILTER (WHERE p.role = 'train') AS n_train,
                 count(*) FILTER (WHERE p.role = 'test') AS n_test
          FROM cur c JOIN plan p ON c.draft_year = p.draft_year),
ordered AS (SELECT id, row_number() OVER (ORDER BY md5('7:' || CAST(id AS VARCHAR)), id) - 1
                   AS pos FROM cur)
SELECT id, CASE WHEN pos < n_train THEN 'train' ELSE 'test' END AS role
FROM ordered, sizes WHERE pos < n_train + n_test"""
# Prospect-pool levels and whether the training vocabulary has them.
POOL_LEVEL_COVERAGE_SQL = f"""WITH {REGRESSION_CTES},
vocab AS (SELECT DISTINCT "column", level FROM ({sql_text.string_long(
    "(SELECT * FROM reg WHERE split = 'train')", draft.REG_CATEGORICAL, [], '"column"')})
    WHERE level IS NOT NULL),
pool AS ({sql_text.string_long('prospect_pool', draft.REG_CATEGORICAL, [], '"column"')})
SELECT p."column", p.level, count(*) AS n, bool_or(v.level IS NOT NULL) AS known
FROM pool p LEFT JOIN vocab v ON p."column" = v."column" AND p.level = v.level
WHERE p.level IS NOT NULL GROUP BY p."column", p.level"""
# Per draft year mean and variance of each raw numeric column.
FEATURE_MOMENTS_BY_YEAR_SQL = f"""WITH cur AS ({_CUR}),
long AS ({sql_text.numeric_long('cur', [*draft.REG_NUMERIC, draft.TARGET], ['draft_year'],
                                '"column"')})
SELECT draft_year, "column", count(x) AS n, count(*) - count(x) AS nulls, avg(x) AS mean,
       var_pop(x) AS variance
FROM long GROUP BY draft_year, "column" """
