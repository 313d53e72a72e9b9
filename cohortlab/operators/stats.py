"""Gaussian maximum-likelihood estimates: count, mean and population variance.

Every estimate is one hash aggregation with partial (map-side) aggregation:
the buffers are a count, a mean and a sum of squared deviations per column
and group, merged with the parallel update rule, so the result is stable and
the shuffle carries one small row per group and task. NaN counts as missing.
The wide result is reshaped to a long table without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import nan_to_null


def _wide_aggs(columns: Sequence[str], with_nulls: bool) -> list[Column]:
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        x = nan_to_null(c)
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"),
                 F.var_pop(x).alias(f"_v{i}")]
        if with_nulls:
            aggs.append(F.sum(F.when(x.isNull(), 1).otherwise(0)).alias(f"_z{i}"))
    return aggs


def _to_long(wide: DataFrame, keys: Sequence[str | Column], columns: Sequence[str],
             name_col: str, with_nulls: bool) -> DataFrame:
    entries = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias(name_col), F.col(f"_n{i}").cast("long").alias("n")]
        if with_nulls:
            fields.append(F.col(f"_z{i}").cast("long").alias("nulls"))
        fields += [F.col(f"_m{i}").alias("mean"), F.col(f"_v{i}").alias("variance")]
        entries.append(F.struct(*fields))
    return wide.select(*keys, F.inline(F.array(*entries)))


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
            name_col: str = "column", with_nulls: bool = False) -> DataFrame:
    """Long table ``(*by, name_col, n, [nulls,] mean, variance)``.

    ``n`` counts values neither null nor NaN; ``variance`` divides by ``n``
    (population variance); a group with ``n = 0`` has null mean and variance.
    """
    aggs = _wide_aggs(columns, with_nulls)
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return _to_long(wide, list(by), columns, name_col, with_nulls)


def moments_of_many(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                    name_col: str = "column") -> DataFrame:
    """``moments`` for dozens of columns; a group without rows has no row here.

    Each value becomes a row of its own and is folded before the shuffle. One aggregate
    over all columns adds up to generated code that takes several times as long."""
    x, names = F.col("_x"), F.array(*[F.lit(c) for c in columns])
    cells = F.array(*[nan_to_null(c).cast("double") for c in columns])
    return (df.select(*by, F.posexplode(cells).alias("_i", "_x")).groupBy(*by, "_i")
            .agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("variance"))
            .select(*by, F.element_at(names, F.col("_i") + 1).alias(name_col),
                    "n", "mean", "variance"))


def moments_with_total(df: DataFrame, columns: Sequence[str], group: str,
                       total: str = "all", group_col: str = "grp",
                       name_col: str = "column") -> DataFrame:
    """Moments over all rows and within each non-null value of ``group``, in
    one scan (``rollup``). Rows whose group is null count only in the total.
    """
    wide = (df.rollup(group)
            .agg(*_wide_aggs(columns, False), F.grouping(group).alias("_total"))
            .filter((F.col("_total") == 1) | F.col(group).isNotNull()))
    label = (F.when(F.col("_total") == 1, F.lit(total))
             .otherwise(F.col(group).cast("string")).alias(group_col))
    return _to_long(wide, [label], columns, name_col, False)
