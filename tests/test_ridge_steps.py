"""Conjugate gradients against the direct solve, and on a design that is too wide for it."""

import numpy as np
import pytest

from cohortlab.operators import ridge
from cohortlab.operators.ridge_steps import Design, fit_in_steps


def rows_of(spark, base, t):
    return spark.createDataFrame([(b.tolist(), float(y)) for b, y in zip(base, t)],
                                 "_base array<double>, t double").repartition(3)


@pytest.mark.parametrize("interactions", [True, False])
def test_equals_the_direct_solve(spark, interactions):
    """Columns of very different scale, two of them equal."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(200, 5)) * [1, 0.01, 30, 1, 1]
    base[:, 4] = base[:, 3]
    rows = rows_of(spark, base, base @ [1, 2, 0.1, 0, 1] + rng.normal(size=200))
    fit = fit_in_steps(rows, 5, 0.5, interactions, tolerance=1e-12)
    direct = ridge.cross_validate(ridge.fold_grams(rows, 5, interactions), [0.5], complement=False)
    np.testing.assert_allclose(fit.weights, direct.weights[0, 0], rtol=1e-6, atol=1e-9)
    assert fit.residual <= 1e-12 and fit.steps <= 60


def test_ten_thousand_terms(spark):
    """With fewer rows than terms, the weights follow from a matrix of the rows."""
    rng = np.random.default_rng(6)
    d, lam = 141, 3.0
    base, t = rng.normal(size=(40, d)), rng.normal(size=40)
    fit = fit_in_steps(rows_of(spark, base, t), d, lam, tolerance=1e-12)
    i, j = np.triu_indices(d, 1)
    x = np.hstack([np.ones((40, 1)), base, base[:, i] * base[:, j]])
    assert x.shape[1] == Design(d).size == 10_012 and fit.residual < 1e-8
    np.testing.assert_allclose(fit.weights, x.T @ np.linalg.solve(x @ x.T + lam * np.eye(40), t),
                               atol=1e-8)


def test_odd_input(spark):
    rows = rows_of(spark, np.ones((3, 1)), [0.0, 0.0, 0.0])
    assert fit_in_steps(rows, 1, 1.0).weights.tolist() == [0.0, 0.0]
    assert fit_in_steps(rows.limit(0), 1, 1.0).weights.tolist() == [0.0, 0.0]
    with pytest.raises(ValueError):
        fit_in_steps(rows, 1, 0.0)
