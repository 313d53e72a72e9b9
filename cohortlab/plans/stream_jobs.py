"""Streaming jobs over the loads of ``draft_normalized``.

Each reads the table's Parquet files as a stream (every file is a load) and
runs until the files present now are processed. Their state lives in a run
folder keyed by the source, so calling a job again after more loads arrived
resumes from its checkpoint and reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans import draft, sql_text
from cohortlab.session import fingerprint, run_folder
from cohortlab.sources.files import source_key
from cohortlab.sources.tables import read_table, table_path
from cohortlab.streaming.naive_bayes_stream import stream_class_statistics
from cohortlab.streaming.upsert import stream_latest_versions

UPSERT_COLUMNS = ["id", "draft_year", "sum_7yr_gp", "gp_greater_than_0", "loaded_at"]


def _run_root(spark: SparkSession, job: str, source: str, out_dir: str | None) -> str:
    if out_dir:
        return out_dir
    return run_folder(spark, job, fingerprint(source_key(spark, source)))


def stream_upsert_draft_rows(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest version of every player, kept from draft_normalized read as a
    stream of loads and merged batch by batch into a target table."""
    source = table_path(base_dir, draft.NORMALIZED)
    root = _run_root(spark, "stream_upsert_draft_rows", source, out_dir)
    table = stream_latest_versions(spark, source, root, draft.KEY, draft.LOADED_AT,
                                   max_files_per_trigger)
    return table.select(*UPSERT_COLUMNS)


def streaming_naive_bayes_update(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Naive Bayes class statistics of the 1998-2000 labelled rows, kept up to
    date as rows arrive (every arriving row counts, repeats included)."""
    source = table_path(base_dir, draft.NORMALIZED)
    numeric, categorical = draft.nb_features(read_table(spark, base_dir, draft.NORMALIZED))
    root = _run_root(spark, "streaming_naive_bayes_update", source, out_dir)
    keep = draft.years_filter(draft.NB_TRAIN_YEARS) & F.col(draft.LABEL).isNotNull()
    return stream_class_statistics(spark, source, root, draft.LABEL, numeric, categorical,
                                   keep, max_files_per_trigger)


# The latest stored version of every player of draft_normalized.
STREAM_UPSERT_DRAFT_ROWS_SQL = (
    f"WITH cur AS ({sql_text.current('draft_normalized')}) "
    "SELECT id, draft_year, sum_7yr_gp, gp_greater_than_0, loaded_at FROM cur")
# The Naive Bayes model table of every stored 1998-2000 labelled row.
STREAMING_NAIVE_BAYES_UPDATE_SQL = (
    "WITH " + sql_text.naive_bayes_ctes(
        "SELECT * FROM draft_normalized WHERE draft_year IN (1998, 1999, 2000)",
        draft.LABEL, draft.NB_NUMERIC, draft.NB_CATEGORICAL)
    + "\nSELECT * FROM nb_model")
