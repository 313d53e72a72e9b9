"""Keeping the draft tables usable: versions, validation, the prospect pool
model and the nightly refresh that ties them together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import naive_bayes as nb
from cohortlab.operators import quality
from cohortlab.operators.history import SPAN, version_history
from cohortlab.operators.versions import version_audit as audit
from cohortlab.plans import draft, sql_text
from cohortlab.session import fingerprint, run_folder
from cohortlab.sources.files import input_fingerprint, run_stage, source_key, write_parquet
from cohortlab.sources.tables import read_table, table_path
from cohortlab.streaming.upsert import merge_loads, stream_latest_versions

MERGED_COLUMNS = ["id", "player_name", "draft_year", "sum_7yr_gp", "sum_7yr_toi",
                  "gp_greater_than_0", "loaded_at", "versions"]


def current_player_versions(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Merge the loads of draft_preprocessed into the current table (all
    source columns, written) and return the summary columns.

    A current table already kept in ``out_dir`` is the upsert target: later
    loads replace its rows, older ones change nothing, and players without a
    new load stay. The load times seen are kept beside it, so ``versions``
    counts each once however often a load is merged.
    """
    out_dir = out_dir or run_folder(spark, "current_player_versions")
    loads = read_table(spark, base_dir, draft.PREPROCESSED)
    times = merge_loads(loads.select(draft.KEY, draft.LOADED_AT),
                        os.path.join(out_dir, "load_times"),
                        [draft.KEY, draft.LOADED_AT], draft.LOADED_AT)
    current = merge_loads(loads, os.path.join(out_dir, "current"), draft.KEY, draft.LOADED_AT)
    versions = times.groupBy(draft.KEY).agg(F.count(F.lit(1)).alias("versions"))
    return current.join(versions, draft.KEY).select(*MERGED_COLUMNS)


def player_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every player of draft_preprocessed with its time span, so that
    past training runs can be repeated. The written table keeps all source columns:
    ``operators.history.as_of`` gives the players as they stood at a moment, and
    ``with_loads`` adds later loads."""
    out_dir = out_dir or run_folder(spark, "player_history")
    history = write_parquet(version_history(read_table(spark, base_dir, draft.PREPROCESSED),
                                            draft.KEY, draft.LOADED_AT),
                            os.path.join(out_dir, "history"))
    return history.select(draft.KEY, *SPAN, draft.TARGET, draft.LABEL)


def version_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players stored more than once in either draft table."""
    parts = []
    for table in (draft.NORMALIZED, draft.PREPROCESSED):
        df = read_table(spark, base_dir, table, [draft.KEY, draft.LOADED_AT, draft.LABEL])
        parts.append(audit(df, draft.KEY, draft.LOADED_AT, draft.LABEL)
                     .select(F.lit(table).alias("source_table"), "*"))
    return parts[0].unionByName(parts[1])


def _failures(df: DataFrame, table: str) -> DataFrame:
    rules = [
        ("label", quality.exact_value_rule(draft.LABEL, draft.LABEL_VALUES)),
        ("country_group", quality.exact_value_rule("country_group", draft.COUNTRY_GROUPS)),
        ("position", quality.exact_value_rule("position", draft.POSITIONS)),
        ("missing_number", quality.any_missing_rule(quality.double_columns(df))),
    ]
    return quality.failures(df, rules, [F.lit(table).alias("source_table"),
                                        draft.KEY, draft.LOADED_AT])


def validation_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(source_table, id, loaded_at, reason)`` over every stored row."""
    parts = [_failures(read_table(spark, base_dir, t), t)
             for t in (draft.NORMALIZED, draft.PREPROCESSED)]
    return parts[0].unionByName(parts[1])


def validate_draft_rows(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Check every stored row of both draft tables; write the failures to a
    quarantine table and their count per table and reason to a report."""
    out_dir = out_dir or run_folder(spark, "validate_draft_rows")
    stored = write_parquet(validation_failures(spark, base_dir),
                           os.path.join(out_dir, "failures"))
    write_parquet(stored.groupBy("source_table", "reason").count(),
                  os.path.join(out_dir, "failure_counts"))
    return stored


def pool_model_from(current: DataFrame) -> tuple[nb.NaiveBayesModel, DataFrame]:
    """Naive Bayes on all labelled current draft_preprocessed rows, with the
    prospect features."""
    table = nb.fit(current, draft.LABEL, draft.POOL_NB_NUMERIC, draft.POOL_NB_CATEGORICAL)
    model = nb.NaiveBayesModel.from_table(table, draft.POSITIVE, draft.NEGATIVE,
                                          draft.POOL_NB_NUMERIC, draft.POOL_NB_CATEGORICAL)
    return model, table


def score_pool(model: nb.NaiveBayesModel, pool: DataFrame) -> DataFrame:
    return model.transform(pool, ["prospect_id"])


def score_prospect_pool(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Score every prospect with a Naive Bayes model fitted on all labelled
    current players of draft_preprocessed; write the scored pool."""
    out_dir = out_dir or run_folder(spark, "score_prospect_pool")
    cur = write_parquet(
        draft.current_rows(spark, base_dir, draft.PREPROCESSED,
                           [draft.LABEL, *draft.POOL_NB_NUMERIC, *draft.POOL_NB_CATEGORICAL]),
        os.path.join(out_dir, "current"))
    model, _ = pool_model_from(cur)
    pool = read_table(spark, base_dir, draft.POOL)
    return write_parquet(score_pool(model, pool), os.path.join(out_dir, "scored_pool"))


def nightly_draft_refresh(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The nightly run: merge new loads into the current table, write the
    validation failures, refit Naive Bayes on the merged rows, write the
    model and the rescored prospect pool.

    The current table lives on from run to run, and each run reads only the
    loads that arrived since. The other steps are stages of a folder keyed by
    the input files: a run stopped half way and started again skips the
    stages it finished, and a second run on the same input returns the stored
    result.
    """
    source = table_path(base_dir, draft.PREPROCESSED)
    root = out_dir or run_folder(spark, "nightly_draft_refresh",
                                 fingerprint(source_key(spark, source)))
    merged = stream_latest_versions(spark, source, os.path.join(root, "current"),
                                    draft.KEY, draft.LOADED_AT)
    inputs = [table_path(base_dir, t) for t in (draft.PREPROCESSED, draft.POOL,
                                                draft.NORMALIZED)]
    out_dir = os.path.join(root, "runs", fingerprint(input_fingerprint(spark, inputs)))
    run_stage(spark, os.path.join(out_dir, "validation_failures"),
              lambda: validation_failures(spark, base_dir))
    model_table = run_stage(
        spark, os.path.join(out_dir, "model"),
        lambda: nb.fit(merged, draft.LABEL, draft.POOL_NB_NUMERIC,
                       draft.POOL_NB_CATEGORICAL))
    model = nb.NaiveBayesModel.from_table(model_table, draft.POSITIVE, draft.NEGATIVE,
                                          draft.POOL_NB_NUMERIC, draft.POOL_NB_CATEGORICAL)
    pool = read_table(spark, base_dir, draft.POOL)
    return run_stage(spark, os.path.join(out_dir, "scored_pool"),
                     lambda: score_pool(model, pool))


# -- reference SQL ------------------------------------------------------------

# Every version of every player and the time span in which it was current.
PLAYER_HISTORY_SQL = """WITH v AS (
  SELECT id, loaded_at, any_value(sum_7yr_gp) AS sum_7yr_gp,
         any_value(gp_greater_than_0) AS gp_greater_than_0
  FROM draft_preprocessed GROUP BY id, loaded_at)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current,
       sum_7yr_gp, gp_greater_than_0
FROM v WINDOW w AS (PARTITION BY id ORDER BY loaded_at)"""
# One current row per player of draft_preprocessed, with its version count.
CURRENT_PLAYER_VERSIONS_SQL = f"""WITH cur AS ({sql_text.current('draft_preprocessed')}),
v AS (SELECT id, count(DISTINCT loaded_at) AS versions FROM draft_preprocessed GROUP BY id)
SELECT c.id, c.player_name, c.draft_year, c.sum_7yr_gp, c.sum_7yr_toi, c.gp_greater_than_0,
       c.loaded_at, v.versions
FROM cur c JOIN v ON c.id = v.id"""


def _audit_sql(table: str) -> str:
    return f"""SELECT '{table}' AS source_table, id, count(*) AS rows,
       count(DISTINCT loaded_at) AS versions, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded,
       coalesce(min(gp_greater_than_0) <> max(gp_greater_than_0), false) AS label_changed
FROM {table} GROUP BY id HAVING count(*) > 1"""


# Players stored more than once in either draft table.
VERSION_AUDIT_SQL = _audit_sql("draft_normalized") + "\nUNION ALL\n" + _audit_sql(
    "draft_preprocessed")


def _failures_sql(table: str, doubles) -> str:
    keep = f"SELECT '{table}' AS source_table, id, loaded_at"
    gaps = " OR ".join(sql_text.missing(c, True) for c in doubles)
    return "\nUNION ALL\n".join([
        f"{keep}, 'label' AS reason FROM {table} WHERE gp_greater_than_0 IS NULL "
        "OR gp_greater_than_0 NOT IN ('yes', 'no')",
        f"{keep}, 'country_group' FROM {table} WHERE country_group IS NULL "
        "OR country_group NOT IN ('EURO', 'CAN', 'USA')",
        f"{keep}, 'position' FROM {table} WHERE position IS NULL "
        "OR position NOT IN ('C', 'L', 'R', 'D')",
        f"{keep}, 'missing_number' FROM {table} WHERE {gaps}"])


# Every failed rule of every stored row of both draft tables.
VALIDATE_DRAFT_ROWS_SQL = (_failures_sql("draft_normalized", draft.NORMALIZED_DOUBLES)
                           + "\nUNION ALL\n"
                           + _failures_sql("draft_preprocessed", draft.PREPROCESSED_DOUBLES))
# Naive Bayes fitted on all labelled current players, scoring the pool.
SCORE_PROSPECT_POOL_SQL = ("WITH cur AS (" + sql_text.current("draft_preprocessed") + "),\n"
                           + sql_text.naive_bayes_ctes("SELECT * FROM cur", draft.LABEL,
                                                       draft.POOL_NB_NUMERIC,
                                                       draft.POOL_NB_CATEGORICAL)
                           + ",\n" + sql_text.naive_bayes_scoring_ctes(
                               "SELECT * FROM prospect_pool", "prospect_id",
                               draft.POOL_NB_NUMERIC, draft.POOL_NB_CATEGORICAL)
                           + "\nSELECT prospect_id, log_odds, prediction FROM scored")
# The nightly run returns the rescored pool.
NIGHTLY_DRAFT_REFRESH_SQL = SCORE_PROSPECT_POOL_SQL
