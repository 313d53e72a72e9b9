"""Row validation: which stored rows break the rules the jobs rely on.

Each rule is a boolean expression with a reason text; a row gives one output
row per broken rule. The check is a narrow projection and ``inline`` (no
shuffle), so it runs at the speed of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import is_missing


def exact_value_rule(column: str, allowed: Sequence[str]) -> Column:
    """Broken when the value is null or not exactly one of ``allowed``."""
    c = F.col(column)
    return c.isNull() | ~c.isin(list(allowed))


def any_missing_rule(columns: Sequence[str]) -> Column:
    """Broken when any of the (numeric) columns is null or NaN."""
    if not columns:
        return F.lit(False)
    cond = is_missing(columns[0], True)
    for c in columns[1:]:
        cond = cond | is_missing(c, True)
    return cond


def failures(df: DataFrame, rules: Sequence[tuple[str, Column]],
             keep: Sequence[str | Column]) -> DataFrame:
    """``(*keep, reason)``: one row per row and broken rule."""
    reasons = F.filter(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in rules]),
                       lambda r: r.isNotNull())
    return df.select(*keep, F.explode(reasons).alias("reason"))


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
