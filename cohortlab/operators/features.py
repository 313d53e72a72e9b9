"""Feature preparation: scaling, one-hot indicators, pairwise products and
the packed design vector.

Fitting a preparation step is one aggregation whose result is small (a mean
and a variance per column and split, or the levels of a categorical column);
applying it is a single projection of built-in expressions, so train and test
rows get the same columns without a join or a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import nan_to_null
from cohortlab.operators.stats import moments_of_many

MAX_LEVELS = 10_000


@dataclass(frozen=True)
class Scaler:
    """Centre and divide numeric columns by a spread fitted on data.

    ``kind='variance'`` divides by the population variance, ``'zscore'`` by
    the population standard deviation; a column with no spread becomes 0.
    With ``by``, statistics are kept per value of that column (for example
    the train and test splits, each scaled by its own statistics) and each
    row uses those of its own value.
    """

    columns: tuple[str, ...]
    kind: str
    by: str | None
    # group -> column -> (mean, variance)
    stats: dict = field(default_factory=dict)
    # group -> largest count of non-missing values over the columns
    counts: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], kind: str = "variance",
            by: str | None = None) -> "Scaler":
        if kind not in ("variance", "zscore"):
            raise ValueError(f"unknown scaling {kind}")
        long = moments_of_many(df, columns, by=[by] if by else [], name_col="column")
        stats: dict = {}
        counts: dict = {}
        for r in long.collect():
            g = r[by] if by else None
            stats.setdefault(g, {})[r["column"]] = (r["mean"], r["variance"])
            counts[g] = max(counts.get(g, 0), r["n"])
        return cls(tuple(columns), kind, by, stats, counts)

    def count(self, group: object = None) -> int:
        """Rows of ``group`` seen by the fit (complete rows: all of them)."""
        return int(self.counts.get(group, 0))

    def _spread(self, variance: float | None) -> float | None:
        if variance is None:
            return None
        return variance if self.kind == "variance" else variance ** 0.5

    def _param(self, values: dict) -> Column:
        if self.by is None:
            v = values.get(None)
            return F.lit(None).cast("double") if v is None else F.lit(float(v))
        pairs = [x for g, v in values.items() if v is not None
                 for x in (F.lit(g), F.lit(float(v)))]
        if not pairs:
            return F.lit(None).cast("double")
        return F.try_element_at(F.create_map(*pairs), F.col(self.by))

    def expr(self, column: str, source: Column | None = None) -> Column:
        """The scaled value of ``column`` (NaN read as null)."""
        means = {g: s.get(column, (None, None))[0] for g, s in self.stats.items()}
        spreads = {g: self._spread(s.get(column, (None, None))[1])
                   for g, s in self.stats.items()}
        x = nan_to_null(source if source is not None else column)
        m, s = self._param(means), self._param(spreads)
        return F.when(s == 0, F.lit(0.0)).otherwise((x - m) / s)

    def vector(self, columns: Sequence[str]) -> Column:
        """The scaled values of ``columns`` as one array, each as ``expr`` gives it.

        One expression for all columns: one for each adds up to generated code that is
        too long for the JVM to compile, which makes every row many times slower."""
        def params(group: object) -> Column:
            found = [self.stats.get(group, {}).get(c, (None, None)) for c in columns]
            return F.array(*[F.struct(F.lit(m).cast("double").alias("mean"),
                                      F.lit(self._spread(v)).cast("double").alias("spread"))
                             for m, v in found])

        chosen = params(None)
        if self.by is not None:
            for g in self.stats:
                chosen = F.when(F.col(self.by) == F.lit(g), params(g)).otherwise(chosen)
        return F.zip_with(
            F.array(*[F.col(c).cast("double") for c in columns]), chosen,
            lambda x, p: F.when(p["spread"] == 0, F.lit(0.0)).otherwise(
                (nan_to_null(x) - p["mean"]) / p["spread"]))

    def inverse(self, column: str, scaled: Column) -> Column:
        """Map a scaled value back to the column's units."""
        means = {g: s.get(column, (None, None))[0] for g, s in self.stats.items()}
        spreads = {g: self._spread(s.get(column, (None, None))[1])
                   for g, s in self.stats.items()}
        return scaled * self._param(spreads) + self._param(means)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace (or, with ``suffix``, add) the scaled columns."""
        scaled = {c + suffix: self.expr(c).alias(c + suffix) for c in self.columns}
        keep = [F.col(c) for c in df.columns if c not in scaled]
        return df.select(*keep, *scaled.values())


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, level, n)``: each non-null value of each categorical column
    as stored, with its row count (partial aggregation, no ``distinct`` of
    whole rows)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.col(c).cast("string").alias("level"))
                      for c in columns])
    return (df.select(F.inline(cells)).filter(F.col("level").isNotNull())
            .groupBy("column", "level").agg(F.count(F.lit(1)).alias("n")))


@dataclass(frozen=True)
class OneHot:
    """Indicator columns ``<column>_<level>`` for a fixed vocabulary.

    The vocabulary comes from training rows, sorted by code point within each
    column, no level dropped. A value outside it (or null) gives 0 in every
    indicator of its column, so train and test rows get identical columns.
    """

    columns: tuple[str, ...]
    vocabulary: dict  # column -> tuple of levels

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str],
            max_levels: int = MAX_LEVELS) -> "OneHot":
        rows = distinct_levels(df, columns).limit(max_levels + 1).collect()
        if len(rows) > max_levels:
            raise ValueError(f"more than {max_levels} categorical levels")
        return cls.from_levels(columns, [(r["column"], r["level"]) for r in rows])

    @classmethod
    def from_levels(cls, columns: Sequence[str], pairs) -> "OneHot":
        vocab: dict = {c: [] for c in columns}
        for c, lvl in pairs:
            vocab[c].append(lvl)
        oh = cls(tuple(columns), {c: tuple(sorted(v)) for c, v in vocab.items()})
        names = oh.terms()
        if len(set(names)) != len(names):
            dup = sorted({n for n in names if names.count(n) > 1})
            raise ValueError(f"indicator names collide: {dup}")
        return oh

    def terms(self) -> list[str]:
        return [f"{c}_{lvl}" for c in self.columns for lvl in self.vocabulary[c]]

    def exprs(self) -> list[Column]:
        return [F.col(c).cast("string").eqNullSafe(F.lit(lvl)).cast("double")
                for c in self.columns for lvl in self.vocabulary[c]]

    def vector(self) -> Column:
        """All indicators as one array, in the order of ``terms``."""
        return F.concat(F.array().cast("array<double>"), *[
            F.transform(F.array(*[F.lit(lvl) for lvl in levels]),
                        lambda lvl: F.col(c).cast("string").eqNullSafe(lvl).cast("double"))
            for c, levels in self.vocabulary.items() if levels])

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column by its indicators."""
        keep = [F.col(c) for c in df.columns if c not in self.columns]
        return df.select(*keep, *[e.alias(n) for e, n in zip(self.exprs(), self.terms())])


def pair_terms(names: Sequence[str]) -> list[tuple[int, int, str]]:
    """(i, j, 'a_b') for every pair i < j of base terms, in order."""
    return [(i, j, f"{names[i]}_{names[j]}")
            for i, j in combinations(range(len(names)), 2)]


def with_pairs(base: Column, d: int) -> Column:
    """``base`` (an array of d values) followed by the product of every pair
    i < j, in ``pair_terms`` order. Each value meets those after it, so the
    expression is the same whatever d and no place is looked up for a product."""
    products = F.transform(base, lambda x, i: F.transform(
        F.slice(base, i + 2, F.lit(d)), lambda y: x * y))
    return F.concat(base, F.flatten(products))


@dataclass(frozen=True)
class DesignSpec:
    """The packed regression design: ``w0 = 1``, the scaled numeric columns,
    the indicators and (optionally) every pair product of those base terms.
    """

    numeric: tuple[str, ...]
    onehot: OneHot
    interactions: bool = True

    def base_terms(self) -> list[str]:
        return [*self.numeric, *self.onehot.terms()]

    def terms(self) -> list[str]:
        base = self.base_terms()
        pairs = [n for _, _, n in pair_terms(base)] if self.interactions else []
        return ["w0", *base, *pairs]

    def base_vector(self, scaler: Scaler) -> Column:
        """The base terms of a row (scaled numerics, then indicators)."""
        return F.concat(scaler.vector(self.numeric), self.onehot.vector())

    def design(self, df: DataFrame, scaler: Scaler, keep: Sequence[str | Column],
               x_col: str = "x") -> DataFrame:
        """``(*keep, x)``. The base array is built in one projection and the
        products in the next, so each base value is computed once per row."""
        staged = df.select(*keep, self.base_vector(scaler).alias("_base"))
        names = [c for c in staged.columns if c != "_base"]
        base = F.col("_base")
        full = with_pairs(base, len(self.base_terms())) if self.interactions else base
        return staged.select(*names, F.concat(F.array(F.lit(1.0)), full).alias(x_col))
