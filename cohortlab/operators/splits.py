"""Projections, filters and splits: cohorts, shuffles, positions and folds.

Row positions are the one place where a total order over all rows matters
(folds, hold-outs, batches). ``row_position`` numbers rows without a window
over the whole table: an order-preserving bucket cuts the order into ranges,
each range is numbered by a window, and a tiny table of bucket sizes gives
the offsets.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import shuffle_key

def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove ``columns``, failing on a name the table lacks.

    Spark's own ``drop`` ignores unknown names, so a typo would silently keep
    an identifier or outcome column among the features.
    """
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns {unknown}")
    return df.drop(*columns)


def class_filter(df: DataFrame, column: str, value: object,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly, optionally projected."""
    out = df.filter(F.col(column) == F.lit(value))
    return out.select(*keep) if keep else out


def cohort_split(df: DataFrame, plan: DataFrame, study: str,
                 cohort_col: str = "draft_year",
                 role_col: str = "role") -> DataFrame:
    """Attach the planned role (train or test) to each row of a planned
    cohort; rows of other cohorts are dropped.

    ``plan`` holds ``study``, the cohort column and the role. It is a small
    table, so Spark broadcasts it on its own size estimate; the plan is
    checked for a cohort with two roles, which would put a row in both sets.
    """
    roles = (plan.filter(F.col("study") == study)
             .select(F.col("draft_year").alias(cohort_col), role_col)
             .distinct())
    clash = roles.groupBy(cohort_col).count().filter(F.col("count") > 1)
    if clash.limit(1).count():
        raise ValueError(f"study {study} gives a cohort two roles")
    return df.join(roles, cohort_col, "inner")


def plan_years(plan: DataFrame, study: str) -> dict[str, list[int]]:
    """The cohort values of each role of ``study`` (a few rows)."""
    rows = (plan.filter(F.col("study") == study)
            .select("role", "draft_year").distinct().collect())
    out: dict[str, list[int]] = {}
    for r in rows:
        out.setdefault(r["role"], []).append(int(r["draft_year"]))
    return {k: sorted(v) for k, v in out.items()}


def seeded_shuffle(df: DataFrame, key: str = "id", seed: int = 7,
                   key_col: str = "shuffle_key") -> DataFrame:
    """Attach the seeded shuffle key: MD5 of ``'<seed>:<key>'``.

    The order (by the key, then by ``key``) depends only on the key values,
    never on partitioning or input order.
    """
    return df.withColumn(key_col, shuffle_key(seed, key))


def hex_prefix_bucket(key: str | Column, chars: int = 4) -> Column:
    """Order-preserving bucket of a hex string: its first ``chars`` digits as
    a number (16^chars buckets). For an MD5 key the buckets are even."""
    k = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(k, 1, chars), 16, 10).cast("long")


def range_bucket(df: DataFrame, column: str, buckets: int = 256) -> Column:
    """Order-preserving bucket of a numeric column without nulls, cut at its
    approximate quantiles (one small aggregate), so that the buckets stay even
    however the values are spread."""
    shares = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.agg(F.percentile_approx(column, shares, 100 * buckets)).first()[0] or []))

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(column) <= F.lit(cuts[middle]), search(low, middle)).otherwise(
            search(middle + 1, high))

    return search(0, len(cuts)).cast("long")


def row_position(df: DataFrame, order: Sequence[str | Column], bucket: Column,
                 pos_col: str = "pos") -> DataFrame:
    """Number the rows 0..n-1 in ``order`` (a total order).

    ``bucket`` must be non-decreasing along ``order`` and take few values
    (``hex_prefix_bucket``, ``range_bucket``). Rows are numbered within their
    bucket by a window partitioned by bucket (one shuffle; no window over the
    whole table), and the bucket sizes, a table with one row per bucket, are
    broadcast to add each bucket's offset. Everything is deterministic, so a
    retried task or a re-read branch gives the same positions.

    Buckets are dealt by range, so each task ends up with consecutive positions.
    The session's number of shuffle partitions is kept (rows may be few but costly
    in what follows, so they aren't gathered in fewer tasks).
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("_bucket", bucket).repartitionByRange(tasks, "_bucket")
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = tagged.withColumn("_local", F.row_number().over(within) - 1)
    sizes = (df.select(bucket.alias("_bucket"))
             .groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def rows_ahead(df: DataFrame, order: Sequence[str | Column], bucket: Column, group: str,
               names: dict[object, str],
               keyed: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """For each value of ``group`` in ``names``, a column of that name: how many rows of
    that value come before this row in ``order`` (a total order).

    Added up over some values, they are the row's position among the rows of those. So
    one shuffle numbers the rows of every choice of groups. ``bucket`` as in
    ``row_position``, whose way of dealing and counting this follows. ``df`` is read
    three times.

    ``keyed`` adds columns for ``order`` and ``bucket`` that follow from the row itself
    (``seeded_shuffle``). They are made on both sides of the shuffle, so they don't travel,
    and aren't part of the result.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rows_of(value: object) -> Column:
        return F.count(F.when(F.col(group) == F.lit(value), 1))

    within = (Window.partitionBy("_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    dealt = (keyed(df).select(*df.columns, bucket.alias("_bucket"))
             .repartitionByRange(tasks, "_bucket"))
    numbered = keyed(dealt).select(
        "*", *[rows_of(v).over(within).alias(f"_in_{c}") for v, c in names.items()])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed(df).groupBy(bucket.alias("_bucket"))
               .agg(*[rows_of(v).alias(c) for v, c in names.items()])
               .select("_bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_to_{c}")
                                    for c in names.values()]))
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        *df.columns, *[(F.col(f"_to_{c}") + F.col(f"_in_{c}")).alias(c) for c in names.values()])


def fold_layout(n: int, k: int = 10, scheme: str = "remainder") -> tuple[int, int]:
    """(rows per fold, number of fold slots) for ``n`` rows.

    ``remainder``: k - 1 equal contiguous folds of ``n // (k - 1)`` rows and a
    last slot holding the remainder, possibly empty (for k <= 2, ``n // k``
    rows per fold and k + 1 slots). It fails when the remainder would not fit
    in its slot. ``balanced``: k folds differing by at most one row.
    """
    if scheme == "balanced":
        if n < k:
            raise ValueError(f"{n} rows cannot fill {k} folds")
        return 0, k
    if scheme != "remainder":
        raise ValueError(f"unknown fold scheme {scheme}")
    full, slots = (k - 1, k) if k > 2 else (k, k + 1)
    div = n // full
    if div == 0:
        raise ValueError(f"{n} rows are too few for {k} folds")
    if n % full > div:
        raise ValueError(
            f"{n} rows leave {n % full} rows for the last fold, more than the "
            f"{div} of the others")
    return div, slots


def kfold_assign(df: DataFrame, n: int, k: int = 10, scheme: str = "remainder",
                 pos_col: str = "pos", fold_col: str = "fold") -> DataFrame:
    """Contiguous folds over positions 0..n-1 (see ``fold_layout``)."""
    div, _ = fold_layout(n, k, scheme)
    if scheme == "balanced":
        fold = F.floor(F.col(pos_col) * k / F.lit(n))
    else:
        fold = F.floor(F.col(pos_col) / F.lit(div))
    return df.withColumn(fold_col, fold.cast("int"))


def fold_complement(df: DataFrame, slots: int, fold_col: str = "fold",
                    keep: Sequence[str] = ("id",)) -> DataFrame:
    """For each fold slot, the rows outside it (matched by row, not value).

    Each row is emitted once per other slot: a narrow ``explode``, no join.
    """
    others = F.filter(F.sequence(F.lit(0), F.lit(slots - 1)),
                      lambda s: s != F.col(fold_col))
    return df.select(F.explode(others).alias(fold_col), *keep)


def holdout_cut(n: int, fraction: float) -> int:
    """First position of the hold-out: floor(n * (1 - fraction)) in doubles."""
    return int(math.floor(n * (1.0 - fraction)))


def tail_holdout(df: DataFrame, n: int, fraction: float = 0.33,
                 pos_col: str = "pos", role_col: str = "role",
                 fit: str = "fit", validate: str = "validate") -> DataFrame:
    """The first ``floor(n * (1 - fraction))`` positions fit, the rest
    validate."""
    cut = holdout_cut(n, fraction)
    return df.withColumn(role_col, F.when(F.col(pos_col) < cut, F.lit(fit))
                         .otherwise(F.lit(validate)))


def random_split(df: DataFrame, n_train: int, n_test: int, key: str = "id",
                 seed: int = 7, role_col: str = "role") -> DataFrame:
    """Disjoint random train and test sets of exactly ``n_train`` and
    ``n_test`` rows: the first rows of the seeded shuffle are train, the next
    ones test, the rest are dropped.

    Nothing is sorted as a whole. A histogram of the shuffle keys' first digits (at
    most 65,536 rows, on the driver) tells which bucket holds the last train row and
    which the last test row. Only those two are ranked; the role of every other row
    follows from its bucket. ``df`` is read three times and should be stored.
    """
    keyed = seeded_shuffle(df, key, seed, "_shuffle_key")
    keyed = keyed.withColumn("_bucket", F.coalesce(hex_prefix_bucket("_shuffle_key"), F.lit(0)))
    sizes = sorted(tuple(r) for r in keyed.groupBy("_bucket").count().collect())
    ends = list(accumulate(n for _, n in sizes))
    buckets = [b for b, _ in sizes] + [1 << 16]

    # The first bucket that isn't all train, and the first that isn't all kept.
    train_cut, test_cut = (bisect_right(ends, n) for n in (n_train, n_train + n_test))
    bucket, cuts = F.col("_bucket"), {buckets[c]: ends[c - 1] if c else 0
                                      for c in (train_cut, test_cut)}
    whole = keyed.filter((bucket < buckets[test_cut]) & (bucket != buckets[train_cut])).withColumn(
        role_col, F.when(bucket < buckets[train_cut], "train").otherwise("test"))
    within = Window.partitionBy("_bucket").orderBy("_shuffle_key", key)
    before = F.when(bucket == buckets[train_cut], cuts[buckets[train_cut]]).otherwise(
        cuts[buckets[test_cut]])
    ranked = (keyed.filter(bucket.isin(list(cuts)))
              .withColumn("_pos", F.row_number().over(within) - 1 + before)
              .filter(F.col("_pos") < n_train + n_test)
              .withColumn(role_col, F.when(F.col("_pos") < n_train, "train").otherwise("test"))
              .drop("_pos"))
    return whole.unionByName(ranked).drop("_shuffle_key", "_bucket")
