"""Ridge regression with a penalised intercept, fitted from Gram matrices.

The row work is one pass: each task sums ``Z'Z`` (``Z = [x, t]``) of its rows,
separately per fold, with NumPy over Arrow batches. Rows dealt by their position
in the shuffled order lie in one or two folds a task, so a task sends on one or
two matrices, however many folds there are. The matrices are added up in blocks
of cells, which also gives each fold the sum of all others.

From those, every penalty and fold is solved without touching the rows again:
the model of fold k is fitted on the rows outside it (their sum is ``G - G_k``)
and its squared error on fold k is ``u' G_k u`` with ``u = [w, -1]``. So the number
of scans does not grow with the penalty grid or the fold count. Each fold is solved
in a task of its own; only weights and errors reach the driver.

The solve is ``w = pinv(lam I + X'X) X't``: the penalty applies to the
intercept too and is not divided by the row count; singular values below
``rcond`` times the largest are dropped, which gives the minimum-norm
least-squares weights at ``lam = 0``. ``ridge_steps`` fits designs with too many
terms for a matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.block_sums import BLOCK, Vectors, block_sums, lists_of
from cohortlab.session import reliable_checkpoint

MAX_TERMS = 4_000
# Numbers in the matrices that a task keeps by indicators before it adds them up.
MAX_CELLS = 16_000_000
# Rows whose design is made at once: few enough to stay in a core's cache.
CHUNK = 1024


def list_matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of ``width`` numbers as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width).astype(np.float64, copy=False)


def _design(base: np.ndarray, interactions: bool, more: int = 0) -> np.ndarray:
    """The design of a few rows, one term a line: 1, the base terms, the products of
    their pairs in ``pair_terms`` order, and ``more`` lines to be filled."""
    d = base.shape[1]
    out = np.empty((1 + d + (d * (d - 1) // 2 if interactions else 0) + more, len(base)))
    out[0] = 1.0
    out[1:d + 1] = base.T
    at = d + 1
    for i in range(d - 1 if interactions else 0):
        np.multiply(out[i + 1], out[i + 2:d + 1], out=out[at:at + d - 1 - i])
        at += d - 1 - i
    return out


def _numeric_parts(d: int, levels: int, interactions: bool) -> np.ndarray:
    """For each design term of ``d`` base terms, and last the target: where the design
    of the base terms before the last ``levels`` has the same term without those."""
    numeric = d - levels
    single = [i + 1 if i < numeric else 0 for i in range(d)]
    pairs = {pair: numeric + 1 + n for n, pair in enumerate(combinations(range(numeric), 2))
             } if interactions else {}
    products = [pairs.get((i, j), single[i]) for i, j in combinations(range(d), 2)
                ] if interactions else []
    return np.array([0, *single, *products, numeric + 1 + len(pairs)])


def _alike(fold: np.ndarray, levels: np.ndarray) -> list[np.ndarray]:
    """The rows of each fold that have equal ``levels``."""
    keys = np.column_stack([fold, levels]).astype(np.float64)
    keys = keys.view(np.dtype((np.void, keys.shape[1] * keys.itemsize))).ravel()
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return np.split(np.argsort(group, kind="stable"), np.cumsum(sizes)[:-1])


def predict(df: DataFrame, weights: np.ndarray, d: int, keep: Sequence[str],
            interactions: bool = True, base_col: str = "_base",
            out_col: str = "prediction") -> DataFrame:
    """``(*keep, out_col)``: the weighted sum of each row's design terms, made from its
    ``d`` base terms inside the task. Null where a base term is missing."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            base = list_matrix(batch.column(len(keep)), d)
            found = np.concatenate([np.empty(0), *(
                weights @ _design(base[at:at + CHUNK], interactions)
                for at in range(0, len(base), CHUNK))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(found, pa.float64(), mask=np.isnan(found))],
                names=[*keep, out_col])

    schema = df.select(*keep).schema.add(out_col, T.DoubleType())
    return df.select(*keep, base_col).mapInArrow(batches, schema)


@dataclass(frozen=True)
class Grams:
    """Gram matrices by fold, each the upper triangle of a matrix of ``size`` rows.

    ``blocks`` has fold k under slot k. Of the first ``folds`` folds, slot -1 - k
    has the sum over the others.
    """

    blocks: DataFrame
    size: int
    folds: int

    def cells(self, fold: int = 0) -> DataFrame:
        """``(i, j, value)`` with i <= j."""
        size = self.size

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            i, j = np.triu_indices(size)
            for batch in batches:
                for block, values in zip(batch["block"].to_pylist(), lists_of(batch["values"])):
                    part = slice(block * BLOCK, block * BLOCK + len(values))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(i[part].astype(np.int32)), pa.array(j[part].astype(np.int32)),
                         pa.array(values)], names=["i", "j", "value"])

        return self.blocks.filter(F.col("slot") == fold).mapInArrow(
            spread, "i int, j int, value double")

    def squared_errors(self, fold: int, weights: np.ndarray,
                       factors: np.ndarray | None = None) -> np.ndarray:
        """Sum of (t - x.w)^2 over the rows of ``fold`` for each row of ``weights``,
        clamped at 0 (rounding can make a near-perfect fit slightly negative).
        ``factors``: those of the fit, see ``cross_validate``."""
        u = np.hstack([weights, np.full((len(weights), 1), -1.0)])
        u = u if factors is None else u * factors
        size = self.size

        def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            i, j = np.triu_indices(size)
            for batch in batches:
                for block, values in zip(batch["block"].to_pylist(), lists_of(batch["values"])):
                    part = slice(block * BLOCK, block * BLOCK + len(values))
                    twice = np.where(i[part] == j[part], values, 2 * values)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(len(u))), pa.array((u[:, i[part]] * u[:, j[part]]) @ twice)],
                        names=["model", "error"])

        found = (self.blocks.filter(F.col("slot") == fold)
                 .mapInArrow(errors, "model long, error double")
                 .groupBy("model").agg(F.sum("error").alias("error")).collect())
        out = np.zeros(len(u))
        for r in found:
            out[r["model"]] = max(r["error"], 0.0)
        return out


def fold_grams(df: DataFrame, d: int, interactions: bool = True, folds: int = 1,
               base_col: str = "_base", t_col: str = "t", fold_col: str | None = None,
               levels: int = 0) -> Grams:
    """Summed ``Z'Z`` of every fold, stored once since each fit reads it.

    ``base_col`` holds the d base terms of each row; the constant and the pair
    products are added inside the task (``pair_terms`` order), so Spark ships
    d values per row rather than the whole design. ``t_col`` is the target.
    Without ``fold_col`` every row counts in fold 0. Folds from ``folds`` on (test
    rows, say) are summed too, but belong to no other fold's complement.

    The last ``levels`` base terms are indicators. Among rows that agree in them, every
    term is a term of the other base terms times a constant, so the much smaller matrix
    of those is summed and gives all cells.
    """
    p = 1 + d + (d * (d - 1) // 2 if interactions else 0)
    if p + 1 > MAX_TERMS:
        raise ValueError(f"{p} design terms exceed {MAX_TERMS}; the Gram matrix "
                         "grows with the square of the term count")

    numeric, parts = d - levels, _numeric_parts(d, levels, interactions)

    def sums(batches: Iterator[pa.RecordBatch]) -> Vectors:
        grams: Vectors = {}
        alike: dict[tuple[float, ...], np.ndarray] = {}

        def spread() -> None:
            for (f, *constants), part in alike.items():
                factors = _design(np.array([[1.0] * numeric + constants]), interactions, more=1)[:, 0]
                factors[-1] = 1.0
                used = np.flatnonzero(factors)
                at, factors = parts[used], factors[used]
                g = grams.setdefault(int(f), np.zeros((p + 1, p + 1)))
                g[np.ix_(used, used)] += part[np.ix_(at, at)] * np.outer(factors, factors)
            alike.clear()

        for batch in batches:
            if batch.num_rows == 0:
                continue
            base = list_matrix(batch.column(0), d)
            t = batch.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
            fold = (batch.column(2).to_numpy(zero_copy_only=False)
                    if fold_col else np.zeros(batch.num_rows, dtype=np.int64))
            for rows in _alike(fold, base[:, numeric:]):
                key = (float(fold[rows[0]]), *base[rows[0], numeric:].tolist())
                for at in range(0, len(rows), CHUNK):
                    chunk = rows[at:at + CHUNK]
                    z = _design(base[chunk, :numeric], interactions, more=1)
                    z[-1] = t[chunk]
                    if key in alike:
                        alike[key] += z @ z.T
                    else:
                        alike[key] = z @ z.T
            if sum(part.size for part in alike.values()) > MAX_CELLS:
                spread()
        spread()
        return {f: g[np.triu_indices(p + 1)] for f, g in grams.items()}

    def with_complements(block: Vectors) -> Vectors:
        empty = np.zeros_like(next(iter(block.values())))
        own = {k: block.get(k, empty) for k in range(folds)}
        total = sum(own.values())
        return {**block, **own, **{-1 - k: total - g for k, g in own.items()}}

    cols = [base_col, t_col] + ([fold_col] if fold_col else [])
    return Grams(reliable_checkpoint(block_sums(df.select(*cols), sums, with_complements)),
                 p + 1, folds)


class _SymmetricSolver:
    """pinv(lam I + A) b for many lam, from one eigen-decomposition of A.

    For a symmetric matrix the singular values are the absolute eigenvalues,
    so dropping those below ``rcond`` times the largest gives the same
    pseudo-inverse as an SVD, at the cost of one ``eigh`` per matrix.
    """

    def __init__(self, a: np.ndarray, rcond: float):
        self.vals, self.vecs = np.linalg.eigh(a)
        self.rcond = rcond

    def solve(self, lam: float, b: np.ndarray) -> np.ndarray:
        s = self.vals + lam
        keep = np.abs(s) > self.rcond * np.abs(s).max()
        inv = np.where(keep, 1.0 / np.where(keep, s, 1.0), 0.0)
        return self.vecs @ (inv * (self.vecs.T @ b))


def ridge_solve(gram: np.ndarray, lam: float, rcond: float = 1e-15) -> np.ndarray:
    """Weights from a ``Z'Z`` matrix whose last row and column are the target."""
    a, b = gram[:-1, :-1], gram[:-1, -1]
    return _SymmetricSolver(a, rcond).solve(lam, b)


def sse_from_gram(gram: np.ndarray, w: np.ndarray) -> float:
    """Sum of (t - x.w)^2 over the rows of a ``Z'Z`` matrix, clamped at 0
    (rounding can make a near-perfect fit slightly negative)."""
    u = np.append(w, -1.0)
    return float(max(u @ gram @ u, 0.0))


@dataclass(frozen=True)
class CrossValidation:
    """Fold fits of every penalty: ``weights[l, k]`` and ``sse[l, k]``."""

    lams: np.ndarray
    weights: np.ndarray  # (lams, slots, p)
    sse: np.ndarray      # (lams, slots)
    n_rows: np.ndarray   # (slots,)

    @property
    def slots(self) -> int:
        return self.weights.shape[1]

    def validation_error(self) -> np.ndarray:
        """Fold errors averaged over all slots, unweighted by fold size."""
        return self.sse.sum(axis=1) / self.slots

    def mean_weights(self) -> np.ndarray:
        return self.weights.mean(axis=1)


def cross_validate(grams: Grams, lams: Sequence[float], rcond: float = 1e-15,
                   factors: np.ndarray | None = None, complement: bool = True) -> CrossValidation:
    """Fit each penalty on every fold's complement and score it on the fold, one task
    a fold. Without ``complement``, fit on the fold's own rows.

    ``factors`` multiply the columns of ``Z`` before the fit (another scaling of the
    same features); weights and errors are then those of the multiplied columns.
    """
    size = grams.size

    def fit(parts: pa.Table) -> pa.Table:
        upper = np.triu_indices(size)
        matrices = {}
        parts = parts.sort_by("block").combine_chunks()
        for outside in (False, True):
            side = parts.filter(pc.equal(pc.less(parts["slot"], 0), outside))
            gram = np.zeros((size, size))
            if side.num_rows:
                gram[upper] = np.concatenate([values for batch in side.to_batches()
                                              for values in lists_of(batch["values"])])
                gram.T[upper] = gram[upper]
            matrices[outside] = gram if factors is None else gram * factors[:, None] * factors
        own, train = matrices[False], matrices[complement]
        solver = _SymmetricSolver(train[:-1, :-1], rcond)
        weights = [solver.solve(float(lam), train[:-1, -1]) for lam in lams]
        slot = max(parts["slot"][0].as_py(), -1 - parts["slot"][0].as_py())
        return pa.table({
            "fold": pa.array([slot] * len(weights), pa.int32()),
            "penalty": pa.array(range(len(weights)), pa.int32()),
            "n": pa.array([round(own[0, 0])] * len(weights), pa.int64()),
            "sse": pa.array([sse_from_gram(own, w) for w in weights], pa.float64()),
            "weights": pa.array(weights, pa.list_(pa.float64()))})

    fold = F.greatest("slot", -1 - F.col("slot"))
    fits = (grams.blocks.filter(fold < grams.folds).groupBy(fold.alias("fold")).applyInArrow(
        fit, "fold int, penalty int, n long, sse double, weights array<double>").toArrow())
    weights = np.zeros((len(lams), grams.folds, size - 1))
    sse, n_rows = np.zeros((len(lams), grams.folds)), np.zeros(grams.folds, np.int64)
    for r in fits.to_pylist():
        weights[r["penalty"], r["fold"]] = r["weights"]
        sse[r["penalty"], r["fold"]], n_rows[r["fold"]] = r["sse"], r["n"]
    return CrossValidation(np.asarray(lams, dtype=np.float64), weights, sse, n_rows)
