"""Row versions kept with the time span in which each was current.

A key's versions are its distinct load times; rows equal in both are copies and
count once. Copies are thinned out on the map side, so only distinct versions of a
key meet in one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = ["version", "valid_from", "valid_to", "is_current"]


def version_history(loads: DataFrame, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """One row per key and load time: all columns of ``loads`` plus the version's
    number from 1, and from when until when it was current (null: it still is)."""
    versions = Window.partitionBy(key).orderBy(order)
    return (loads.dropDuplicates([key, order])
            .withColumn("version", F.row_number().over(versions))
            .withColumn("valid_from", F.col(order))
            .withColumn("valid_to", F.lead(order).over(versions))
            .withColumn("is_current", F.col("valid_to").isNull()))


def as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The source rows that were current at ``moment``, at most one per key."""
    at = F.lit(moment).cast(history.schema["valid_from"].dataType)
    return history.filter((F.col("valid_from") <= at)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop(*SPAN)


def with_loads(history: DataFrame, loads: DataFrame, key: str = "id",
               order: str = "loaded_at") -> DataFrame:
    """``history`` with further loads, in any order: a later one closes the version it
    replaces, a late one goes between older ones, a repeated one changes nothing.
    Keys without a new load keep their rows as they are."""
    keys = loads.select(key).distinct()
    touched = history.join(keys, key, "left_semi").drop(*SPAN)
    renewed = version_history(touched.unionByName(loads.select(*touched.columns)), key, order)
    return history.join(keys, key, "left_anti").unionByName(renewed)
