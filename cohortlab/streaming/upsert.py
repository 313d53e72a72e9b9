"""Keep a table of the latest version of each key from a stream of loads.

Each micro-batch is merged by key into the table: a row replaces the stored
row of its key only when its load time is later. The table is written as a
new snapshot per batch (``snap=<batch id>``) and a batch is committed by
appending its id to a small commit log once the snapshot is complete. A
replayed batch (after a stop between the write and the stream's own commit)
rebuilds the same snapshot from the same previous one, so rows are neither
lost nor doubled; the stream's checkpoint makes a restart resume after the
last finished batch.

Every batch rewrites the table. That is the price of a plain Parquet target;
with a table format that supports ``MERGE INTO``, each batch would rewrite
only the files holding its keys.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.versions import latest_rows, upsert
from cohortlab.sources.files import stream_location


def last_commit(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The last committed batch (earlier than ``before``), None without one."""
    try:
        log = spark.read.parquet(os.path.join(root, "_commits"))
    except AnalysisException:
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    return log.agg(F.max("batch_id")).first()[0]


def snapshot_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"snap={batch_id}")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as of the last committed batch (None before the first)."""
    last = last_commit(spark, root)
    return None if last is None else spark.read.parquet(snapshot_path(root, last))


def merge_batch(root: str, key: str | list[str], order: str):
    """The ``foreachBatch`` function that merges one batch into the table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = last_commit(spark, root, batch_id)
        target = None if earlier is None else spark.read.parquet(snapshot_path(root, earlier))
        updates = latest_rows(batch, key, order)
        merged = upsert(target, updates, key, order)
        merged.write.mode("overwrite").parquet(snapshot_path(root, batch_id))
        (spark.createDataFrame([(batch_id,)], "batch_id long")
         .write.mode("append").parquet(os.path.join(root, "_commits")))

    return merge


def merge_loads(loads: DataFrame, root: str, key: str | list[str], order: str) -> DataFrame:
    """Merge ``loads`` into the table under ``root`` as one more batch and
    return the table."""
    spark = loads.sparkSession
    last = last_commit(spark, root)
    merge_batch(root, key, order)(loads, 0 if last is None else last + 1)
    return latest_snapshot(spark, root)


def stream_latest_versions(spark: SparkSession, source: str, root: str,
                           key: str = "id", order: str = "loaded_at",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files under ``source`` as a stream, merge every batch
    into the table under ``root`` and return the table once all files
    present now are processed. ``root`` also holds the stream checkpoint,
    so calling again resumes where the last call stopped."""
    schema = spark.read.parquet(source).schema
    folder, name = stream_location(spark, source)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(folder).writeStream
             .foreachBatch(merge_batch(os.path.join(root, "table"), key, order))
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    table = latest_snapshot(spark, os.path.join(root, "table"))
    if table is None:
        return spark.createDataFrame([], schema)
    return table
