"""Ridge regression for designs with too many terms for a Gram matrix.

The weights solve ``(lam I + X'X) w = X't``. Conjugate gradients find them from
products ``X'(X v)`` alone, each one pass over the rows, so nothing grows with the
square of the number of terms. Only vectors with one number per term travel.

With pair products as terms, the rows are never expanded either: for the base terms
``b`` of a row and the weights ``V`` of the pairs, the pairs add ``b'Vb`` to the
prediction, and their part of ``X'r`` is the upper triangle of ``B' diag(r) B``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.operators.block_sums import Vectors, block_sums, collect_vectors
from cohortlab.operators.ridge import list_matrix


@dataclass(frozen=True)
class Design:
    """The terms ``w0``, d base terms and, with ``interactions``, every pair product."""

    d: int
    interactions: bool = True

    @property
    def size(self) -> int:
        return 1 + self.d + (self.d * (self.d - 1) // 2 if self.interactions else 0)

    def times(self, base: np.ndarray, v: np.ndarray) -> np.ndarray:
        """``X v`` for the rows whose base terms are ``base``."""
        out = v[0] + base @ v[1:self.d + 1]
        if self.interactions:
            pairs = np.zeros((self.d, self.d))
            pairs[np.triu_indices(self.d, 1)] = v[self.d + 1:]
            out += ((base @ pairs) * base).sum(axis=1)
        return out

    def transposed_times(self, base: np.ndarray, r: np.ndarray) -> np.ndarray:
        """``X'r``."""
        parts = [[r.sum()], base.T @ r]
        if self.interactions:
            parts.append((base.T @ (base * r[:, None]))[np.triu_indices(self.d, 1)])
        return np.concatenate(parts)


@dataclass(frozen=True)
class StepwiseFit:
    weights: np.ndarray
    steps: int
    #: Length of what is left of the equation, as a share of its right side.
    residual: float


def fit_in_steps(rows: DataFrame, d: int, lam: float, interactions: bool = True,
                 tolerance: float = 1e-8, max_steps: int = 1_000,
                 base_col: str = "_base", t_col: str = "t") -> StepwiseFit:
    """Ridge weights by conjugate gradients, each step one Spark job over ``rows``.

    ``rows`` should be stored; ``base_col`` holds the d base terms, ``t_col`` the
    target. Terms are weighed by the length of their column, which spares most
    steps where columns differ in scale. ``lam`` must be above 0. The fit ends when
    the residual is below ``tolerance``; a fit that has not got there after
    ``max_steps`` says so by its ``residual``.
    """
    if lam <= 0:
        raise ValueError("conjugate gradients need a penalty above 0")
    design, rows = Design(d, interactions), rows.select(base_col, t_col)

    def summed(vectors: Callable[[np.ndarray, np.ndarray], Vectors]) -> Vectors:
        def sums(batches: Iterator[pa.RecordBatch]) -> Vectors:
            total: Vectors = {}
            for batch in batches:
                base = list_matrix(batch.column(0), d)
                t = batch.column(1).to_numpy(zero_copy_only=False).astype(np.float64)
                for slot, vector in vectors(base, t).items():
                    total[slot] = total.get(slot, 0.0) + vector
            return total
        return collect_vectors(block_sums(rows, sums))

    first = summed(lambda base, t: {0: design.transposed_times(base, t),
                                    1: design.transposed_times(base ** 2, np.ones(len(base)))})
    weights = np.zeros(design.size)
    if not first:
        return StepwiseFit(weights, 0, 0.0)
    target, lengths = first[0], first[1] + lam
    left = target.copy()
    scaled = left / lengths
    direction, power, steps = scaled, left @ scaled, 0
    goal = tolerance * np.linalg.norm(target)
    while np.linalg.norm(left) > goal and steps < max_steps:
        v = direction
        product = lam * v + summed(lambda base, t: {
            0: design.transposed_times(base, design.times(base, v))})[0]
        step = power / (v @ product)
        weights, left = weights + step * v, left - step * product
        scaled = left / lengths
        power, before = left @ scaled, power
        direction, steps = scaled + power / before * v, steps + 1
    size = np.linalg.norm(target)
    return StepwiseFit(weights, steps, float(np.linalg.norm(left) / size) if size else 0.0)
