"""Naive Bayes class statistics kept up to date from a stream of rows.

Every arriving row that feeds the model adds to running sums per class:
a row count (priors), the count, sum and sum of squares of each numeric
feature, and the count of each categorical level. These are a streaming
aggregation, so Spark keeps them in its state store and a restart from the
checkpoint continues from the saved state. The result does not depend on
how the rows are split into batches or in which order they come.

The model table derived from the sums has the same rows as a batch fit on
the same rows (see ``operators.naive_bayes.fit``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import nan_to_null
from cohortlab.operators.naive_bayes import MODEL_COLUMNS
from cohortlab.sources.files import stream_location

STATS_SCHEMA = ("kind string, feature string, label string, level string, "
                "rows long, n long, s double, ss double")


def stat_cells(df: DataFrame, label: str, numeric: Sequence[str],
               categorical: Sequence[str]) -> DataFrame:
    """One row per row and model cell: the prior, each numeric value, each
    categorical level."""
    cells = [F.struct(F.lit("prior").alias("kind"), F.lit(None).cast("string").alias("feature"),
                      F.lit(None).cast("string").alias("level"),
                      F.lit(None).cast("double").alias("x"))]
    cells += [F.struct(F.lit("gaussian").alias("kind"), F.lit(f).alias("feature"),
                       F.lit(None).cast("string").alias("level"), nan_to_null(f).alias("x"))
              for f in numeric]
    cells += [F.struct(F.lit("category").alias("kind"), F.lit(f).alias("feature"),
                       F.col(f).cast("string").alias("level"),
                       F.lit(None).cast("double").alias("x"))
              for f in categorical]
    return (df.filter(F.col(label).isNotNull())
            .select(F.col(label).cast("string").alias("label"), F.inline(F.array(*cells)))
            .filter((F.col("kind") != "category") | F.col("level").isNotNull()))


def running_sums(cells: DataFrame) -> DataFrame:
    x = F.col("x")
    return (cells.groupBy("kind", "feature", "label", "level")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(x).alias("n"),
                 F.sum(x).alias("s"), F.sum(x * x).alias("ss")))


def model_from_sums(sums: DataFrame) -> DataFrame:
    """The long model table from the running sums."""
    per_label = Window.partitionBy("kind", "feature", "label")
    all_labels = Window.partitionBy("kind")
    mean = F.col("s") / F.col("n")
    gauss_var = F.greatest(F.col("ss") / F.col("n") - mean * mean, F.lit(0.0))
    has = F.col("n") > 0
    return sums.select(
        "feature", "kind", "label", "level",
        F.when(F.col("kind") == "gaussian", F.col("n")).otherwise(F.col("rows"))
        .cast("long").alias("n"),
        F.when((F.col("kind") == "gaussian") & has, mean).alias("mean"),
        F.when((F.col("kind") == "gaussian") & has, gauss_var).alias("variance"),
        F.when(F.col("kind") == "prior",
               F.col("rows") / F.sum("rows").over(all_labels))
        .when(F.col("kind") == "category",
              F.col("rows") / F.sum("rows").over(per_label)).alias("prob"),
    ).select(*MODEL_COLUMNS)


def stream_class_statistics(spark: SparkSession, source: str, root: str, label: str,
                            numeric: Sequence[str], categorical: Sequence[str],
                            keep: Column | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming aggregation over the Parquet files under ``source``
    until all present files are read; return the model table.

    The complete aggregate is written after each batch (``root/sums``); the
    stream checkpoint under ``root`` holds the state, so a later call resumes
    from it and only reads new files.
    """
    schema = spark.read.parquet(source).schema
    folder, name = stream_location(spark, source)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(folder)
    if keep is not None:
        rows = rows.filter(keep)
    sums_path = os.path.join(root, "sums")

    def write_sums(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sums_path)

    query = (running_sums(stat_cells(rows, label, numeric, categorical))
             .writeStream.outputMode("complete")
             .foreachBatch(write_sums)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    try:
        sums = spark.read.parquet(sums_path)
    except AnalysisException:
        sums = spark.createDataFrame([], STATS_SCHEMA)
    return model_from_sums(sums)
