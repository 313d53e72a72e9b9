"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import run_folder


def _hooked(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest one among them and the
    node itself: only its larger neighbours, or only its smaller ones."""
    both = edges.union(edges.select("b", "a")) if larger_only else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    hung = both.join(least, "a")
    if larger_only:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) of comparable node ids to rows (node, root): every node
    that has an edge, with the smallest node it is connected to.

    Alternates between hanging larger and smaller neighbours on the smallest one
    until every component is a star. The number of passes grows with the
    logarithm of the graph; each pass is written to the shared folder, so no
    lineage builds up and nothing is gathered on the driver.
    """
    spark = edges.sparkSession
    work_dir = run_folder(spark, "components")

    def stored(rows: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        path = os.path.join(work_dir, name)
        rows.write.parquet(path)
        table = spark.read.parquet(path)
        return table, tuple(table.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    turned = edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct()
    current, before = stored(turned, "pass=0")
    step = 0
    while True:
        step += 1
        current, after = stored(_hooked(_hooked(current, True), False), f"pass={step}")
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
