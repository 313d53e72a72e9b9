"""Naive Bayes scoring by joins, for models too large to inline.

A string column with a million levels gives a model table that no driver should
hold. Its Gaussian and prior rows are still few and go into the projection; the
level frequencies stay a table, joined once for every string column. A level that
many scored rows share is dealt over ``SPREAD`` join keys, its model row repeated
under each, so no task gets all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import threshold_label
from cohortlab.operators.features import distinct_levels
from cohortlab.operators.naive_bayes import (MAX_MODEL_ROWS, NaiveBayesModel, align_class_tables)

SPREAD = 64
#: A level is hot from this share of the scored rows on, so a column has 200 at most.
HOT_SHARE = 0.005


def hot_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """The levels of each column that hold ``HOT_SHARE`` of the rows or more."""
    least = max(1.0, df.count() * HOT_SHARE)
    hot: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct_levels(df, columns).filter(F.col("n") >= least).collect():
        hot[r["column"]].append(r["level"])
    return hot


def score_by_join(df: DataFrame, table: DataFrame, numeric: Sequence[str],
                  categorical: Sequence[str], keep: Sequence[str | Column] = ("id",),
                  positive: str = "yes", negative: str = "no", var_floor: float = 1e-9,
                  prob_floor: float = 1e-9) -> DataFrame:
    """``(*keep, log_odds, prediction)`` as ``NaiveBayesModel.transform`` gives them,
    with no limit on the levels in the model ``table``.

    ``df`` is read twice, once to find its hot levels. A null level or one that the
    model lacks adds nothing.
    """
    small = NaiveBayesModel.from_table(table.filter(F.col("kind") != "category"), positive,
                                       negative, numeric, ())
    freq = align_class_tables(table.filter(F.col("kind") == "category"), positive, negative)
    ratio = (F.log(F.greatest(f"prob_{positive}", F.lit(prob_floor)))
             - F.log(F.greatest(f"prob_{negative}", F.lit(prob_floor))))
    hot = hot_levels(df, categorical) if categorical else {}
    # The key comes from the row's values, so a task that runs again deals alike.
    rows = df.select(F.struct(*keep).alias("row"), small.log_odds(var_floor, prob_floor).alias("total"),
                     F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD)).cast("int").alias("deal"),
                     *[F.col(c).cast("string").alias(f"level{i}") for i, c in enumerate(categorical)])
    for i, column in enumerate(categorical):
        def is_hot(level: Column) -> Column:
            return level.isin(hot[column]) if hot[column] else F.lit(False)

        level = F.col(f"level{i}")
        every = F.sequence(F.lit(0), F.when(is_hot(F.col("level")), SPREAD - 1).otherwise(0))
        model = freq.filter(F.col("feature") == column).select(
            F.col("level").alias(f"level{i}"), F.explode(every).alias("spread"), ratio.alias("ratio"))
        rows = (rows.withColumn("spread", F.when(level.isNull() | is_hot(level), F.col("deal")).otherwise(0))
                .join(model, [f"level{i}", "spread"], "left")
                .withColumn("total", F.col("total") + F.coalesce("ratio", F.lit(0.0)))
                .drop("ratio", "spread", f"level{i}"))
    return (rows.select("row.*", F.col("total").alias("log_odds"))
            .withColumn("prediction", threshold_label("log_odds", positive, negative)))


def score(df: DataFrame, table: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
          keep: Sequence[str | Column] = ("id",), positive: str = "yes", negative: str = "no",
          max_rows: int = MAX_MODEL_ROWS) -> DataFrame:
    """Score ``df`` with a stored model ``table`` of any size: inlined up to
    ``max_rows`` rows, which needs no shuffle, and joined beyond."""
    if table.limit(max_rows + 1).count() > max_rows:
        return score_by_join(df, table, numeric, categorical, keep, positive, negative)
    model = NaiveBayesModel.from_table(table, positive, negative, numeric, categorical)
    return model.transform(df, keep)
