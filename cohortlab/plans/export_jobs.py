"""From the raw CSV exports to the tables that the studies read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import nan_to_null
from cohortlab.plans import draft
from cohortlab.session import run_folder
from cohortlab.sources.csv_text import read_csv_text
from cohortlab.sources.files import write_parquet
from cohortlab.sources.tables import read_table

EXPORTS = "csv_exports"
# Columns of draft_normalized in table order; those ending in _norm are scaled.
NORMALIZED_COLUMNS = [
    "id", "player_name", "draft_year", "draft_age_norm", "country_group", "height_norm",
    "weight_norm", "position", "overall", "css_rank_norm",
    *[f"{c}_norm" for c in draft.GAME_STATS],
    "sum_7yr_gp", "sum_7yr_toi", "gp_greater_than_0", "loaded_at"]


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records of the CSV exports as one table with inferred types."""
    return read_csv_text(read_table(spark, base_dir, EXPORTS, ["content"]))


def normalized_table_from_exports(spark: SparkSession, base_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """The classification study's table, built from the exports and written:
    each player's record of the latest export, numbers scaled to 0..1 by the
    least and greatest value of all current records (0 where they are equal)."""
    out_dir = out_dir or run_folder(spark, "normalized_table_from_exports")
    rows = read_csv_text(read_table(spark, base_dir, EXPORTS),
                         keep=["file_id", "exported_at"])
    newest = Window.partitionBy("id").orderBy(F.desc("exported_at"), F.desc("file_id"))
    current = write_parquet(
        rows.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
        .withColumnRenamed("exported_at", "loaded_at").drop("_rank", "file_id"),
        os.path.join(out_dir, "current"))
    scaled = [c.removesuffix("_norm") for c in NORMALIZED_COLUMNS if c.endswith("_norm")]
    ends = current.agg(*[f(nan_to_null(c)).alias(f"{c}_{name}") for c in scaled
                         for name, f in (("min", F.min), ("max", F.max))]).first()

    def scale(c: str) -> F.Column:
        low, high = ends[f"{c}_min"], ends[f"{c}_max"]
        x = F.col(c).cast("double")
        if low is None:
            return x
        if low == high:
            return F.when(F.isnan(x), x).when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(low)) / F.lit(high - low)

    return write_parquet(
        current.select(*[scale(c.removesuffix("_norm")).alias(c) if c.endswith("_norm")
                         else F.col(c) for c in NORMALIZED_COLUMNS]),
        os.path.join(out_dir, "draft_normalized"))
