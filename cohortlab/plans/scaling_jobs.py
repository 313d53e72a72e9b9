"""The ridge study repeated under each choice of scaling, and year after year.

Features and target are divided by their variance or their standard deviation,
and test rows are scaled by their own statistics or by those of the train rows.
A column scaled by its deviation is the one scaled by its variance times a
constant, so the Gram matrices of one choice follow from those of the other, and
all four studies share one pass over the rows.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import ridge
from cohortlab.operators.features import DesignSpec, Scaler, pair_terms
from cohortlab.operators.splits import (fold_layout, hex_prefix_bucket, kfold_assign, rows_ahead,
                                        seeded_shuffle)
from cohortlab.plans import draft, ridge_jobs
from cohortlab.session import reliable_checkpoint
from cohortlab.sources.tables import read_table


def deviation_factors(spec: DesignSpec, stats: dict) -> np.ndarray:
    """What turns each design column, and last the target, from scaled by variance
    into scaled by standard deviation. ``stats``: column -> (mean, variance)."""
    deviation = {c: variance ** 0.5 for c, (_, variance) in stats.items()}
    base = [deviation[c] for c in spec.numeric] + [1.0] * len(spec.onehot.terms())
    products = [base[i] * base[j] for i, j, _ in pair_terms(spec.base_terms())]
    return np.array([1.0, *base, *products, deviation[draft.TARGET]])


def ridge_scaling_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation and test error in games of every penalty under each scaling,
    with the penalty of least validation error marked. An error is null where
    there are no rows to measure it on."""
    prep = ridge_jobs.prepare(spark, base_dir)
    grid = ridge_jobs.lambda_grid(spark, base_dir)
    folded, n_train, slots = ridge_jobs.folded_train(prep)
    train_stats = prep.scaler.stats["train"]
    stats = {"each": prep.scaler.stats.get("test", train_stats), "train": train_stats}
    test = prep.rows.filter(F.col("split") == "test")
    by_train = replace(prep, scaler=Scaler(prep.scaler.columns, "variance", None,
                                           {None: train_stats}))
    rows = (prep.base(folded.select(*prep.rows.columns, "fold"), ["fold"])
            .unionByName(prep.base(test, [F.lit(slots).alias("fold")]))
            .unionByName(by_train.base(test, [F.lit(slots + 1).alias("fold")])))
    grams = ridge.fold_grams(rows, len(prep.spec.base_terms()), folds=slots, fold_col="fold",
                             levels=len(prep.spec.onehot.terms()))
    n_test = prep.scaler.count("test")

    out = []
    for scale in ("variance", "std"):
        def factors(of: dict) -> np.ndarray | None:
            return deviation_factors(prep.spec, of) if scale == "std" else None

        def games(squares: float, n: int, of: dict) -> float | None:
            variance = of[draft.TARGET][1]
            divisor = variance if scale == "variance" else variance ** 0.5
            return float((squares / n) ** 0.5 * divisor) if n else None

        cv = ridge.cross_validate(grams, [lam for _, lam in grid], ridge_jobs.RCOND,
                                  factors(train_stats))
        held_out = cv.sse.sum(axis=1)
        for slot, fitted_on in ((slots, "each"), (slots + 1, "train")):
            of = stats[fitted_on]
            errors = grams.squared_errors(slot, cv.mean_weights(), factors(of))
            for i, (idx, lam) in enumerate(grid):
                out.append((scale, fitted_on, idx, lam, games(held_out[i], n_train, train_stats),
                            games(errors[i], n_test, of), i == int(np.argmin(held_out))))
    return spark.createDataFrame(out, "scale string, fitted_on string, lam_idx int, lam double, "
                                      "validation_rmse double, test_rmse double, chosen boolean")


def ridge_rolling_backtest(spark: SparkSession, base_dir: str, classes: int = 3) -> DataFrame:
    """The ridge study moved along the draft years: for each year that follows
    ``classes`` others, the penalty chosen on those, its errors in games, and the
    error of always predicting their mean. Everything is scaled by standard
    deviations of the train rows, so no year's outcome reaches its own model.

    The players' current rows are found, shuffled and numbered once for all years: a
    row's place among some classes is the sum of its places in each."""
    years = [r[0] for r in read_table(spark, base_dir, draft.PREPROCESSED, ["draft_year"])
             .distinct().collect()]
    rows = reliable_checkpoint(ridge_jobs.regression_rows(spark, base_dir, years, [])
                               .drop(draft.LOADED_AT, "split"))
    seen = {r[0] for r in rows.select("draft_year").distinct().collect()}
    ahead = {y: f"_ahead_{y}" for y in sorted(seen)}
    rows = reliable_checkpoint(rows_ahead(
        rows, ["shuffle_key", "id"], hex_prefix_bucket("shuffle_key"), "draft_year", ahead,
        lambda some: seeded_shuffle(some, "id", ridge_jobs.SEED)))
    grid = ridge_jobs.lambda_grid(spark, base_dir)
    out = []
    for year in sorted(y for y in seen if seen.issuperset(range(y - classes, y))):
        prep = ridge_jobs.prepare(spark, base_dir, rows=rows.filter(
            F.col("draft_year").between(year - classes, year)).withColumn(
            "split", F.when(F.col("draft_year") == year, "test").otherwise("train")).withColumn(
            "pos", sum(F.col(ahead[y]) for y in range(year - classes, year))))
        stats, of_test = prep.scaler.stats["train"], prep.scaler.stats["test"][draft.TARGET]
        n_train, n_test = prep.scaler.count("train"), prep.scaler.count("test")
        prep = replace(prep, scaler=replace(prep.scaler, by=None, stats={None: stats}))
        _, slots = fold_layout(n_train, ridge_jobs.FOLDS)
        fold = F.when(F.col("split") == "test", slots).otherwise(F.col("fold")).alias("fold")
        grams = ridge.fold_grams(
            prep.base(kfold_assign(prep.rows, n_train, ridge_jobs.FOLDS), [fold]),
            len(prep.spec.base_terms()), folds=slots, fold_col="fold",
            levels=len(prep.spec.onehot.terms()))
        factors = deviation_factors(prep.spec, stats)
        cv = ridge.cross_validate(grams, [lam for _, lam in grid], ridge_jobs.RCOND, factors)
        held_out = cv.sse.sum(axis=1)
        best = int(np.argmin(held_out))
        error = grams.squared_errors(slots, cv.mean_weights()[[best]], factors)[0]
        mean, variance = stats[draft.TARGET]
        out.append((year, n_train, n_test, *grid[best],
                    float((held_out[best] / n_train * variance) ** 0.5),
                    float((error / n_test * variance) ** 0.5),
                    float((of_test[1] + (of_test[0] - mean) ** 2) ** 0.5)))
    return spark.createDataFrame(out, "draft_year int, n_train bigint, n_test bigint, lam_idx int, "
                                      "lam double, validation_rmse double, test_rmse double, "
                                      "baseline_rmse double")
