"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_2PI = math.log(2.0 * math.pi)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value as a double, with NaN turned into null.

    Statistics treat NaN exactly like a missing value.
    """
    x = col_of(c).cast("double")
    return F.when(~F.isnan(x), x)


def is_missing(c: str | Column, numeric: bool) -> Column:
    """True when the value is null, or NaN for a numeric column."""
    x = col_of(c)
    if numeric:
        return x.isNull() | F.isnan(x.cast("double"))
    return x.isNull()


def gaussian_log_density(x: Column, mean: Column | float,
                         variance: Column | float) -> Column:
    """ln N(x; mean, variance), computed directly so it stays finite where the
    density itself underflows to 0."""
    m = mean if isinstance(mean, Column) else F.lit(float(mean))
    v = variance if isinstance(variance, Column) else F.lit(float(variance))
    return -(F.log(v) + F.lit(LOG_2PI)) / 2.0 - (x - m) * (x - m) / (v * 2.0)


def threshold_label(score: str | Column, positive: str = "yes",
                    negative: str = "no") -> Column:
    """``positive`` when the score is >= 0, else ``negative``.

    Spark orders NaN above every number, so NaN is tested first: a NaN score
    gives ``negative``, never null.
    """
    z = col_of(score)
    return (F.when(z.isNotNull() & ~F.isnan(z) & (z >= 0), F.lit(positive))
            .otherwise(F.lit(negative)))


def shuffle_key(seed: int, key: str | Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``.

    A seeded, partition-independent random order: sort by it, then by the key.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))


def first_present(values: Iterable[tuple[Column, str]]) -> Column:
    """Comma-separated names whose condition holds, in the given order."""
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for cond, name in values])
