"""Gaussian estimates and the Naive Bayes study on ``draft_normalized``.

The study: fit on the current rows of draft classes 1998-2000, score the
2001 class, report accuracy and keep the model as a table. Every job below is
one step of it, or the whole of it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import gaussian_log_density, nan_to_null
from cohortlab.operators import level_join, naive_bayes as nb
from cohortlab.operators.metrics import ranking_auc
from cohortlab.operators.splits import class_filter, plan_years
from cohortlab.operators.stats import moments, moments_with_total
from cohortlab.plans import draft, sql_text
from cohortlab.session import run_folder
from cohortlab.sources.files import write_parquet
from cohortlab.sources.tables import read_table

_CUR = sql_text.current("draft_normalized")
_NB_TRAIN = "SELECT * FROM cur WHERE draft_year IN (1998, 1999, 2000)"
_NB_TEST = "SELECT * FROM cur WHERE draft_year = 2001"
_PLAN_TRAIN = ("SELECT * FROM cur WHERE draft_year IN (SELECT draft_year FROM cohort_plan "
               "WHERE study = 'naive_bayes' AND role = 'train')")
_PLAN_TEST = ("SELECT * FROM cur WHERE draft_year IN (SELECT draft_year FROM cohort_plan "
              "WHERE study = 'naive_bayes' AND role = 'test')")


def _nb_sql(select: str, train: str = _NB_TRAIN, test: str | None = _NB_TEST) -> str:
    parts = [f"cur AS ({_CUR})",
             sql_text.naive_bayes_ctes(train, draft.LABEL, draft.NB_NUMERIC,
                                       draft.NB_CATEGORICAL)]
    if test is not None:
        parts.append(sql_text.naive_bayes_scoring_ctes(test, "id", draft.NB_NUMERIC,
                                                       draft.NB_CATEGORICAL))
    return "WITH " + ",\n".join(parts) + "\n" + select


# Per class count, mean and population variance of each numeric feature.
CLASS_GAUSSIAN_STATS_SQL = _nb_sql("SELECT feature, label, n, mean, variance FROM gauss",
                                   test=None)
# Per class frequency of each categorical level.
CLASS_CATEGORY_FREQ_SQL = _nb_sql("SELECT feature, label, level, n, prob FROM freq",
                                  test=None)
# Share of each class among labelled training players.
CLASS_PRIORS_SQL = _nb_sql("SELECT label, n, prior FROM priors", test=None)
# The two classes' level frequencies side by side.
ALIGN_CLASS_TABLES_SQL = _nb_sql(
    "SELECT feature, level, coalesce(max(CASE WHEN label = 'yes' THEN prob END), 0) AS prob_yes,"
    " coalesce(max(CASE WHEN label = 'no' THEN prob END), 0) AS prob_no"
    " FROM freq GROUP BY feature, level", test=None)
# The long model table.
NAIVE_BAYES_FIT_SQL = _nb_sql("SELECT * FROM nb_model", test=None)
# Per test player and usable feature, the log-likelihood under each class.
LIKELIHOOD_LOOKUP_SQL = _nb_sql("SELECT id, feature, log_yes, log_no FROM lookup")
# Log-odds of 'yes' for each test player.
LOG_ODDS_SQL = _nb_sql("SELECT id, log_odds FROM scored")
# Predicted label of each test player.
THRESHOLD_LABEL_SQL = _nb_sql("SELECT id, prediction FROM scored")
# Log-odds and prediction of each test player.
NAIVE_BAYES_PREDICT_SQL = _nb_sql("SELECT id, log_odds, prediction FROM scored")
# Test rows, correct predictions and their share.
ACCURACY_SQL = _nb_sql(
    "SELECT count(*) AS test_rows,"
    " count(*) FILTER (WHERE s.prediction = c.gp_greater_than_0) AS correct,"
    " CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE s.prediction = c.gp_greater_than_0)"
    " AS DOUBLE) / count(*) END AS accuracy FROM scored s JOIN cur c ON s.id = c.id")
# Each prediction with the stored label of its id.
ATTACH_TARGET_SQL = _nb_sql(
    "SELECT s.id, s.prediction, c.gp_greater_than_0 AS label"
    " FROM scored s LEFT JOIN cur c ON s.id = c.id")
# The whole study, cohorts from cohort_plan.
NAIVE_BAYES_DRAFT_JOB_SQL = _nb_sql(
    "SELECT s.id, s.log_odds, s.prediction, c.gp_greater_than_0 AS label,"
    " coalesce(s.prediction = c.gp_greater_than_0, false) AS correct"
    " FROM scored s JOIN cur c ON s.id = c.id", _PLAN_TRAIN, _PLAN_TEST)
# Test players of the planned cohort by stored and predicted label; the four
# yes/no cells always, cells of unlabelled players only where they occur.
NAIVE_BAYES_CONFUSION_MATRIX_SQL = _nb_sql(
    "SELECT c.label, c.prediction, count(s.id) AS n"
    " FROM (SELECT * FROM (VALUES ('yes'), ('no')) l(label),"
    " (VALUES ('yes'), ('no')) p(prediction)"
    " UNION SELECT DISTINCT t.gp_greater_than_0, s.prediction FROM scored s"
    " JOIN cur t ON s.id = t.id) c"
    " LEFT JOIN (SELECT s.id, t.gp_greater_than_0 AS label, s.prediction FROM scored s"
    " JOIN cur t ON s.id = t.id) s"
    " ON c.label IS NOT DISTINCT FROM s.label AND c.prediction = s.prediction"
    " GROUP BY c.label, c.prediction", _PLAN_TRAIN, _PLAN_TEST)
# Scoring with a stored and reloaded model gives the study's rows.
NAIVE_BAYES_MODEL_ROUNDTRIP_SQL = _nb_sql(
    "SELECT id, log_odds, prediction FROM scored", _PLAN_TRAIN, _PLAN_TEST)
# The 2001 players scored by the whole model and without each feature.
NAIVE_BAYES_FEATURE_ABLATION_SQL = _nb_sql(f"""SELECT left_out, count(*) AS test_rows,
  count(*) FILTER (WHERE prediction = label) AS correct,
  CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) AS accuracy,
  count(*) FILTER (WHERE prediction <> whole) AS changed
FROM (SELECT t.id, f.left_out, any_value(t.{draft.LABEL}) AS label, any_value(s.prediction) AS whole,
        CASE WHEN (SELECT z FROM prior_term) + coalesce(sum(l.log_yes - l.log_no)
               FILTER (WHERE l.feature <> f.left_out), 0) >= 0 THEN 'yes' ELSE 'no' END AS prediction
      FROM test t CROSS JOIN (SELECT unnest({['none', *draft.NB_NUMERIC, *draft.NB_CATEGORICAL]})
                              AS left_out) f
      JOIN scored s ON s.id = t.id LEFT JOIN lookup l ON l.id = t.id GROUP BY t.id, f.left_out)
GROUP BY left_out""")
# How well three rankings put the 2001 players who reached the league first.
DRAFT_ORDER_BENCHMARK_SQL = _nb_sql(f"""SELECT ranking, CAST(sum(y + n) AS BIGINT) AS players,
  CAST(sum(y) AS BIGINT) AS reached,
  CASE WHEN sum(y) * sum(n) > 0 THEN sum(n * (above + y / 2.0)) / (sum(y) * sum(n)) END AS auc
FROM (SELECT *, sum(y) OVER (PARTITION BY ranking ORDER BY place) - y AS above
      FROM (SELECT ranking, place, count(*) FILTER (WHERE label = 'yes') AS y,
                   count(*) FILTER (WHERE label = 'no') AS n
            FROM (SELECT 'model' AS ranking, -s.log_odds AS place, t.{draft.LABEL} AS label
                  FROM test t JOIN scored s ON s.id = t.id
                  UNION ALL SELECT 'overall', overall, {draft.LABEL} FROM test
                  UNION ALL SELECT 'css_rank', coalesce({sql_text.clean('css_rank_norm')},
                                                        CAST('inf' AS DOUBLE)), {draft.LABEL} FROM test)
            WHERE label IN ('yes', 'no') GROUP BY ranking, place))
GROUP BY ranking""")
# Class densities of weight_norm for each 2001 player with a value.
GAUSSIAN_DENSITY_SQL = _nb_sql("""SELECT t.id,
  exp(-ln(2 * pi() * gy.v) / 2 - (t.x - gy.mean) * (t.x - gy.mean) / (2 * gy.v)) AS density_yes,
  exp(-ln(2 * pi() * gn.v) / 2 - (t.x - gn.mean) * (t.x - gn.mean) / (2 * gn.v)) AS density_no,
  -ln(2 * pi() * gy.v) / 2 - (t.x - gy.mean) * (t.x - gy.mean) / (2 * gy.v) AS log_yes,
  -ln(2 * pi() * gn.v) / 2 - (t.x - gn.mean) * (t.x - gn.mean) / (2 * gn.v) AS log_no
FROM (SELECT id, """ + sql_text.clean("weight_norm") + """ AS x FROM cur WHERE draft_year = 2001) t,
  (SELECT mean, greatest(variance, 1e-9) AS v FROM gauss
   WHERE feature = 'weight_norm' AND label = 'yes') gy,
  (SELECT mean, greatest(variance, 1e-9) AS v FROM gauss
   WHERE feature = 'weight_norm' AND label = 'no') gn
WHERE t.x IS NOT NULL""", test=None)
# Mean of weight_norm over all current players.
MLE_MEAN_SQL = f"""WITH cur AS ({_CUR})
SELECT count(x) AS n, avg(x) AS mean
FROM (SELECT {sql_text.clean('weight_norm')} AS x FROM cur)"""
# Population variance of weight_norm over all current players.
MLE_VARIANCE_SQL = f"""WITH cur AS ({_CUR})
SELECT count(x) AS n, var_pop(x) AS variance
FROM (SELECT {sql_text.clean('weight_norm')} AS x FROM cur)"""
# weight_norm of the current players labelled 'yes'.
CLASS_FILTER_SQL = f"""WITH cur AS ({_CUR})
SELECT id, weight_norm FROM cur WHERE gp_greater_than_0 = 'yes'"""
_ALL_NUMERIC = ["draft_age_norm", "height_norm", "weight_norm", "overall", "css_rank_norm",
                "rs_gp_norm", "rs_g_norm", "rs_a_norm", "rs_p_norm", "rs_pim_norm",
                "rs_plus_minus_norm", "po_gp_norm", "po_g_norm", "po_a_norm", "po_p_norm",
                "po_pim_norm", "po_plus_minus_norm", "sum_7yr_gp", "sum_7yr_toi"]
# Mean and variance of every numeric column, overall and per class.
GAUSSIAN_REPORT_ALL_FEATURES_SQL = f"""WITH cur AS ({_CUR}),
v AS ({sql_text.numeric_long('cur', _ALL_NUMERIC, ['gp_greater_than_0 AS label'], 'column')})
SELECT "column", 'all' AS grp, count(x) AS n, avg(x) AS mean, var_pop(x) AS variance
FROM v GROUP BY "column"
UNION ALL
SELECT "column", label, count(x), avg(x), var_pop(x) FROM v
WHERE label IS NOT NULL GROUP BY "column", label"""

# Estimates of weight_norm over all current players and within each class.
GAUSSIAN_REPORT_SQL = f"""WITH cur AS ({_CUR}),
v AS (SELECT gp_greater_than_0 AS label, {sql_text.clean('weight_norm')} AS x FROM cur)
SELECT 'all' AS grp, count(x) AS n, avg(x) AS mean, var_pop(x) AS variance FROM v
UNION ALL
SELECT label, count(x), avg(x), var_pop(x) FROM v
WHERE label IS NOT NULL GROUP BY label"""

def _current(spark: SparkSession, base_dir: str,
             columns: Sequence[str] | None = None) -> DataFrame:
    return draft.current_rows(spark, base_dir, draft.NORMALIZED, columns)


def weight_norm_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return _current(spark, base_dir, ["weight_norm", draft.LABEL])


def gaussian_report(spark: SparkSession, base_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Mean and population variance of weight_norm, over all current players
    and within each label class, written as a table of three rows."""
    cur = weight_norm_values(spark, base_dir)
    report = moments_with_total(cur, ["weight_norm"], draft.LABEL).select(
        "grp", "n", "mean", "variance")
    out_dir = out_dir or run_folder(spark, "gaussian_report")
    return write_parquet(report, os.path.join(out_dir, "report"))


def mle_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood mean of weight_norm over all current players."""
    return moments(weight_norm_values(spark, base_dir), ["weight_norm"]).select(
        "n", "mean")


def mle_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population variance of weight_norm over all current players."""
    return moments(weight_norm_values(spark, base_dir), ["weight_norm"]).select(
        "n", "variance")


def gaussian_report_all_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and variance of every numeric column (but the key and cohort),
    overall and per label class, in one scan."""
    cur = _current(spark, base_dir)
    cols = draft.normalized_numeric_columns(cur)
    return moments_with_total(cur, cols, draft.LABEL).select(
        "column", "grp", "n", "mean", "variance")


def class_filter_yes(spark: SparkSession, base_dir: str) -> DataFrame:
    """weight_norm of the current players labelled 'yes', values as stored."""
    cur = _current(spark, base_dir, ["weight_norm", draft.LABEL])
    return class_filter(cur, draft.LABEL, draft.POSITIVE, ["id", "weight_norm"])


# -- the Naive Bayes study ------------------------------------------------------

def _study_current(spark: SparkSession, base_dir: str):
    """(current rows with label and features, numeric, categorical)."""
    numeric, categorical = draft.nb_features(read_table(spark, base_dir, draft.NORMALIZED))
    return (_current(spark, base_dir, ["draft_year", draft.LABEL, *numeric, *categorical]),
            numeric, categorical)


def study_cohorts(spark: SparkSession, base_dir: str,
                  train_years: Sequence[int] = draft.NB_TRAIN_YEARS,
                  test_years: Sequence[int] = draft.NB_TEST_YEARS, path: str | None = None):
    """(train rows, test rows, numeric, categorical) read from one written
    table of the study's current rows.

    The current row of a player is decided over all of its loads, so the
    year filter can only follow the dedupe shuffle. Writing the current rows
    of the study's years once (to ``path`` in the shared folder) lets the fit
    and the scoring read them without a second full-table shuffle, and their
    year filters reach the Parquet scan.
    """
    cur, numeric, categorical = _study_current(spark, base_dir)
    path = path or os.path.join(run_folder(spark, "naive_bayes_study"), "study_rows")
    study = write_parquet(cur.filter(draft.years_filter([*train_years, *test_years])), path)
    return (study.filter(draft.years_filter(train_years)),
            study.filter(draft.years_filter(test_years)), numeric, categorical)


def _labelled_train(spark, base_dir):
    cur, numeric, categorical = _study_current(spark, base_dir)
    return cur.filter(draft.years_filter(draft.NB_TRAIN_YEARS)), numeric, categorical


def class_gaussian_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class count, mean and population variance of each numeric feature."""
    train, numeric, _ = _labelled_train(spark, base_dir)
    return nb.class_gaussian_stats(train, draft.LABEL, numeric)


def class_category_freq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class frequency of each level of each categorical feature."""
    train, _, categorical = _labelled_train(spark, base_dir)
    return nb.class_category_freq(train, draft.LABEL, categorical)


def class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each label class among labelled training players."""
    train, _, _ = _labelled_train(spark, base_dir)
    return nb.class_priors(train, draft.LABEL)


def align_class_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yes and no frequencies of each categorical level side by side."""
    train, _, categorical = _labelled_train(spark, base_dir)
    freq = nb.class_category_freq(train, draft.LABEL, categorical)
    return nb.align_class_tables(freq, draft.POSITIVE, draft.NEGATIVE)


def naive_bayes_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted model as one long table, priors included."""
    train, _, numeric, categorical = study_cohorts(spark, base_dir, test_years=[])
    return nb.fit(train, draft.LABEL, numeric, categorical)


def fitted_model(spark: SparkSession, base_dir: str):
    """(model, test rows), both from one stored table of the study's rows."""
    train, test, numeric, categorical = study_cohorts(spark, base_dir)
    table = nb.fit(train, draft.LABEL, numeric, categorical)
    model = nb.NaiveBayesModel.from_table(table, draft.POSITIVE, draft.NEGATIVE,
                                          numeric, categorical)
    return model, test


def likelihood_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test player and usable feature, the log-likelihood under each class."""
    model, test = fitted_model(spark, base_dir)
    return model.likelihood_lookup(test, "id")


def gaussian_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-conditional density of weight_norm for each 2001 player, plain
    and as a directly computed log."""
    train, test, _, _ = study_cohorts(spark, base_dir)
    stats = {r["label"]: (r["mean"], r["variance"]) for r in
             nb.class_gaussian_stats(train, draft.LABEL, ["weight_norm"]).collect()}
    x = nan_to_null("weight_norm")
    cols = []
    for lab in (draft.POSITIVE, draft.NEGATIVE):
        m, v = stats.get(lab, (None, None))
        if m is None or v is None:
            log = F.lit(None).cast("double")
        else:
            log = gaussian_log_density(x, m, max(v, 1e-9))
        cols.append((lab, log))
    (ly_name, ly), (ln_name, ln) = cols
    return (test.filter(x.isNotNull())
            .select("id", ly.alias("log_yes"), ln.alias("log_no"))
            .select("id", F.exp("log_yes").alias("density_yes"),
                    F.exp("log_no").alias("density_no"), "log_yes", "log_no"))


def log_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes log-odds of 'yes' for each 2001 player."""
    model, test = fitted_model(spark, base_dir)
    return test.select("id", model.log_odds().alias("log_odds"))


def threshold_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """'yes' when the log-odds are >= 0, else 'no'."""
    return naive_bayes_predict(spark, base_dir).select("id", "prediction")


def naive_bayes_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-odds and predicted label of each 2001 player."""
    model, test = fitted_model(spark, base_dir)
    return model.transform(test, ["id"])


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of 2001 players whose prediction equals the stored label."""
    model, test = fitted_model(spark, base_dir)
    scored = model.transform(test, ["id", F.col(draft.LABEL).alias("label")])
    return nb.accuracy(scored)


def naive_bayes_feature_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each feature adds: accuracy on the 2001 players without it, and
    how many predictions change, beside the whole model."""
    model, test = fitted_model(spark, base_dir)
    return model.ablation(test, draft.LABEL)


def draft_order_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the model's score, the teams' draft order and the scouts'
    ranking each put the 2001 players who reached the league before the
    others. Players without a scouts' rank share the last place."""
    model, test = fitted_model(spark, base_dir)
    unranked = F.lit(float("inf"))
    places = write_parquet(
        test.filter(F.col(draft.LABEL).isin(draft.LABEL_VALUES)).select(
            (F.col(draft.LABEL) == draft.POSITIVE).alias("reached"),
            (-model.log_odds()).alias("model"), F.col("overall").cast("double").alias("overall"),
            F.coalesce(nan_to_null("css_rank_norm"), unranked).alias("css_rank")),
        os.path.join(run_folder(spark, "draft_order_benchmark"), "places"))
    rankings = [ranking_auc(places, name, "reached").select(F.lit(name).alias("ranking"), "*")
                for name in ("model", "overall", "css_rank")]
    return rankings[0].union(rankings[1]).union(rankings[2])


def attach_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 2001 prediction with the stored label of the same id's current
    row, by a left join on id (no prediction dropped or doubled)."""
    model, test = fitted_model(spark, base_dir)
    predictions = model.transform(test, ["id"])
    labels = test.select("id", F.col(draft.LABEL).alias("label"))
    return predictions.join(labels, "id", "left").select("id", "prediction", "label")


def naive_bayes_draft_job(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The whole study: cohorts from cohort_plan, fit, write the model table,
    score and write the test class, write the accuracy report.

    Returns the scored test rows as written:
    ``(id, log_odds, prediction, label, correct)``.
    """
    years = plan_years(read_table(spark, base_dir, draft.COHORT_PLAN), "naive_bayes")
    out_dir = out_dir or run_folder(spark, "naive_bayes_draft_job")
    train, test, numeric, categorical = study_cohorts(
        spark, base_dir, years.get("train", []), years.get("test", []),
        os.path.join(out_dir, "study_rows"))
    table = write_parquet(nb.fit(train, draft.LABEL, numeric, categorical),
                          os.path.join(out_dir, "model"))
    model = nb.NaiveBayesModel.from_table(table, draft.POSITIVE, draft.NEGATIVE,
                                          numeric, categorical)
    scored = (model.transform(test, ["id", F.col(draft.LABEL).alias("label")])
              .select("id", "log_odds", "prediction", "label",
                      F.coalesce(F.col("prediction") == F.col("label"),
                                 F.lit(False)).alias("correct")))
    stored = write_parquet(scored, os.path.join(out_dir, "scored"))
    write_parquet(nb.accuracy(stored), os.path.join(out_dir, "accuracy"))
    return stored


def naive_bayes_confusion_matrix(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """``(label, prediction, n)``: test players of the planned cohort counted
    by stored label and predicted label, to show which class the accuracy
    hides its errors in.

    The four cells of the yes/no matrix are always present (0 where empty);
    test players without a stored label form their own cells with a null
    label, so the counts add up to the test rows. The study's current rows
    are written once and read by the fit and the scoring (one dedupe
    shuffle); the count is a partially aggregated ``groupBy`` of at most six
    groups.
    """
    years = plan_years(read_table(spark, base_dir, draft.COHORT_PLAN), "naive_bayes")
    out_dir = out_dir or run_folder(spark, "naive_bayes_confusion_matrix")
    train, test, numeric, categorical = study_cohorts(
        spark, base_dir, years.get("train", []), years.get("test", []),
        os.path.join(out_dir, "study_rows"))
    model = nb.NaiveBayesModel.from_table(nb.fit(train, draft.LABEL, numeric, categorical),
                                          draft.POSITIVE, draft.NEGATIVE, numeric,
                                          categorical)
    scored = model.transform(test, [F.col(draft.LABEL).alias("label")])
    return nb.confusion_matrix(scored, draft.POSITIVE, draft.NEGATIVE)


def naive_bayes_model_roundtrip(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Fit as the study does, write the model table, read it back and score
    the test rows with the reloaded model only."""
    years = plan_years(read_table(spark, base_dir, draft.COHORT_PLAN), "naive_bayes")
    out_dir = out_dir or run_folder(spark, "naive_bayes_model_roundtrip")
    train, test, numeric, categorical = study_cohorts(
        spark, base_dir, years.get("train", []), years.get("test", []),
        os.path.join(out_dir, "study_rows"))
    stored = write_parquet(nb.fit(train, draft.LABEL, numeric, categorical),
                           os.path.join(out_dir, "model"))
    return level_join.score(test, stored, numeric, categorical, ["id"], draft.POSITIVE,
                            draft.NEGATIVE)


def naive_bayes_leave_one_year_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every draft year, accuracy of a model fitted on all other years.

    One aggregation over the current rows gathers the per-year sufficient
    statistics (count, mean and population variance per class and feature,
    level counts, class counts, and the rows of every year, labelled or not).
    The model of each held-out year merges the other years' statistics on the
    driver, a table of years x model cells whose size is checked. Every row is
    then scored by its own year's model in one projection (literal maps keyed
    by year), so the rows are read twice and shuffled once per read.
    """
    cur = _current(spark, base_dir)
    numeric, categorical = draft.nb_features(cur)
    x = F.col("x")
    stats = (nb.model_cells(cur, draft.LABEL, numeric, categorical,
                            keep=["draft_year"], count_unlabelled=True)
             .groupBy("draft_year", "kind", "feature", "label", "level")
             .agg(F.count(F.lit(1)).alias("rows"), F.count(x).alias("n"),
                  F.avg(x).alias("mean"), F.var_pop(x).alias("variance")))
    limit = nb.MAX_MODEL_ROWS
    collected = stats.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"per-year statistics exceed {limit} rows")
    model = nb.NaiveBayesModel.from_rows(_held_out_model_rows(collected), draft.POSITIVE,
                                         draft.NEGATIVE, numeric, categorical,
                                         group_col="draft_year")
    scored = model.transform(cur, ["id", "draft_year",
                                   F.col(draft.LABEL).alias("label")])
    hit = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    return (scored.groupBy("draft_year")
            .agg(F.count(F.lit(1)).alias("test_rows"),
                 F.sum(F.when(hit, 1).otherwise(0)).cast("long").alias("correct"))
            .select("draft_year", "test_rows", "correct",
                    (F.col("correct") / F.col("test_rows")).alias("accuracy")))


def _held_out_model_rows(stats) -> list[dict]:
    """Model rows of each held-out year from per-year statistics rows
    ``(draft_year, kind, feature, label, level, rows, n, mean, variance)``:
    the other years' counts, means and squared deviations merged exactly."""
    years: set[int] = set()
    g_by: dict = {}
    lv_by: dict = {}
    pr_by: dict = {}
    for r in stats:
        y = int(r["draft_year"])
        years.add(y)
        kind = r["kind"]
        if kind == "gaussian":
            g_by.setdefault((r["feature"], r["label"]), []).append(
                (y, r["n"], r["mean"], r["variance"]))
        elif kind == "category":
            lv_by.setdefault((r["feature"], r["label"]), {}).setdefault(
                r["level"], []).append((y, r["rows"]))
        elif kind == "prior":
            pr_by.setdefault(r["label"], []).append((y, r["rows"]))
    rows: list[dict] = []
    for y in sorted(years):
        total = sum(c for parts in pr_by.values() for yy, c in parts if yy != y)
        for lab, parts in pr_by.items():
            n = sum(c for yy, c in parts if yy != y)
            rows.append(dict(draft_year=y, kind="prior", feature=None, label=lab,
                             level=None, n=n, mean=None, variance=None,
                             prob=n / total if total else None))
        for (feat, lab), parts in g_by.items():
            kept = [(n, m, v) for yy, n, m, v in parts if yy != y and n]
            n = sum(p[0] for p in kept)
            if n == 0:
                mean = var = None
            else:
                mean = sum(p[0] * p[1] for p in kept) / n
                m2 = sum(p[0] * p[2] + p[0] * (p[1] - mean) ** 2 for p in kept)
                var = m2 / n
            rows.append(dict(draft_year=y, kind="gaussian", feature=feat, label=lab,
                             level=None, n=n, mean=mean, variance=var, prob=None))
        for (feat, lab), by_level in lv_by.items():
            counts = {lvl: sum(c for yy, c in parts if yy != y)
                      for lvl, parts in by_level.items()}
            denom = sum(counts.values())
            for lvl, c in counts.items():
                if c:
                    rows.append(dict(draft_year=y, kind="category", feature=feat,
                                     label=lab, level=lvl, n=c, mean=None,
                                     variance=None, prob=c / denom))
    return rows
