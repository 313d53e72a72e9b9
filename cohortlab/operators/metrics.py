"""Evaluation metrics over (truth, prediction) columns.

All are aggregates of built-in expressions, one pass, partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.splits import range_bucket, row_position


def squared_error_summary(pred: DataFrame, truth: str = "t",
                          prediction: str = "prediction") -> DataFrame:
    """``(n, sse, mse, rmse)``: sum, mean and root mean of squared
    residuals; mean and root are null without rows. No 1/2 factor."""
    r = F.col(truth) - F.col(prediction)
    agg = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(r * r).alias("_sse"))
    mse = F.when(F.col("n") > 0, F.col("sse") / F.col("n"))
    return (agg.select("n", F.when(F.col("n") > 0, F.col("_sse"))
                       .otherwise(F.lit(0.0)).alias("sse"))
            .select("n", "sse", mse.alias("mse"), F.sqrt(mse).alias("rmse")))


def batched_sse(pred: DataFrame, order: str, batch_size: int = 32,
                truth: str = "t", prediction: str = "prediction") -> DataFrame:
    """``(batches, batched_sse)``: rows in ``order`` cut into consecutive
    batches; the mean of per-batch SSE weighted by batch size (what a
    mini-batch evaluation reports). With one batch it is the plain SSE."""
    r = F.col(truth) - F.col(prediction)
    placed = row_position(pred, [order], range_bucket(pred, order), "_pos")
    per_batch = (placed.groupBy(F.floor(F.col("_pos") / batch_size).alias("_batch"))
                 .agg(F.sum(r * r).alias("_sse"), F.count(F.lit(1)).alias("_n")))
    return per_batch.agg(
        F.count(F.lit(1)).alias("batches"),
        (F.sum(F.col("_n") * F.col("_sse")) / F.sum("_n")).alias("batched_sse"))


def ranking_auc(df: DataFrame, order: str, reached: str) -> DataFrame:
    """``(players, reached, auc)`` of a ranking, least ``order`` first.

    ``auc``: of all pairs of one row with ``reached`` and one without, the share
    in which the first ranks before the second, a tie counting half; null if
    there is no pair. ``order`` is a double without nulls.

    Equal values are counted together, so a value that many rows share is one
    row. Pairs are then counted within value ranges, and between ranges from
    the ranges' totals.
    """
    hit = F.col(reached).cast("long")
    values = df.groupBy(F.col(order).alias("_value")).agg(
        F.sum(hit).alias("_yes"), F.sum(1 - hit).alias("_no"))
    earlier = Window.partitionBy("_range").orderBy("_value").rowsBetween(
        Window.unboundedPreceding, -1)
    half = F.col("_yes") / 2
    ranges = (values.withColumn("_range", range_bucket(values, "_value"))
              .withColumn("_before", F.coalesce(F.sum("_yes").over(earlier), F.lit(0)))
              .groupBy("_range").agg(F.sum("_yes").alias("_yes"), F.sum("_no").alias("_no"),
                                     F.sum(F.col("_no") * (F.col("_before") + half)).alias("_won")))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_yes").over(earlier), F.lit(0)).cast("double")
    total = ranges.withColumn("_won", F.col("_won") + F.col("_no") * before).agg(
        F.coalesce(F.sum("_yes"), F.lit(0)).alias("reached"),
        F.coalesce(F.sum("_no"), F.lit(0)).alias("_no"), F.sum("_won").alias("_won"))
    pairs = F.col("reached").cast("double") * F.col("_no")
    return total.select((F.col("reached") + F.col("_no")).alias("players"), "reached",
                        F.when(pairs > 0, F.col("_won") / pairs).alias("auc"))


def evaluate_metric(pred: DataFrame, name: str,
                    metric: Callable[[Column, Column], Column],
                    truth: str = "t", prediction: str = "prediction") -> DataFrame:
    """``(name, value)`` of a caller's aggregate ``metric(truth, prediction)``.

    The callable returns a Spark aggregate expression, so it runs inside the
    engine like any built-in metric (for example
    ``lambda t, p: F.avg(F.abs(t - p))``).
    """
    value = metric(F.col(truth), F.col(prediction)).cast("double")
    return pred.agg(value.alias("value")).select(F.lit(name).alias("name"), "value")
