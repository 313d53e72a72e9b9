"""Long vectors added up over tasks, Gram matrices by fold, and the random split,
each against NumPy or a whole sort."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import ridge
from cohortlab.operators.block_sums import BLOCK, block_sums
from cohortlab.operators.splits import random_split


@pytest.mark.parametrize("length", [1, BLOCK, 2 * BLOCK + 3])
def test_vectors_meet_by_slot_and_block(spark, length):
    rows = spark.range(100).repartition(5)

    def sums(batches):
        out = {}
        for batch in batches:
            for i in batch.column(0).to_pylist():
                out[i % 3] = out.get(i % 3, 0) + np.arange(length) * float(i)
        return out

    found = {(r.slot, r.block): r["values"] for r in block_sums(rows, sums).collect()}
    for slot in range(3):
        whole = np.concatenate([found[slot, b] for b in range(-(-length // BLOCK))])
        np.testing.assert_allclose(whole, np.arange(length) * float(sum(range(slot, 100, 3))))


def test_fold_models_and_errors(spark):
    """Folds 0 to 2 train; fold 1 has no rows; fold 3 is only measured."""
    rng = np.random.default_rng(3)
    base, t, fold = rng.normal(size=(60, 3)), rng.normal(size=60), rng.choice([0, 2, 3], 60)
    rows = spark.createDataFrame([(b.tolist(), float(y), int(f)) for b, y, f in zip(base, t, fold)],
                                 "_base array<double>, t double, fold int").repartition(4)
    grams = ridge.fold_grams(rows, 3, folds=3, fold_col="fold")
    x = np.hstack([np.ones((60, 1)), base, base[:, [0]] * base[:, [1]], base[:, [0]] * base[:, [2]],
                   base[:, [1]] * base[:, [2]]])
    z = np.hstack([x, t[:, None]])
    cells = {(r.i, r.j): r.value for r in grams.cells(2).collect()}
    assert cells == pytest.approx({(i, j): z[fold == 2, i] @ z[fold == 2, j]
                                   for i in range(8) for j in range(i, 8)})
    factors = np.arange(1.0, 9.0)
    for scale in (None, factors):
        c, y = (x, t) if scale is None else (x * factors[:-1], t * factors[-1])
        cv = ridge.cross_validate(grams, [0.5, 2.0], factors=scale)
        for li, lam in enumerate([0.5, 2.0]):
            for k in range(3):
                out = (fold != k) & (fold < 3)
                w = np.linalg.solve(lam * np.eye(7) + c[out].T @ c[out], c[out].T @ y[out])
                np.testing.assert_allclose(cv.weights[li, k], w, rtol=1e-8)
                assert cv.sse[li, k] == pytest.approx(((y - c @ w)[fold == k] ** 2).sum())
        assert cv.n_rows.tolist() == [(fold == k).sum() for k in range(3)]
        want = [((y - c @ w)[fold == 3] ** 2).sum() for w in cv.mean_weights()]
        assert grams.squared_errors(3, cv.mean_weights(), scale).tolist() == pytest.approx(want)


@pytest.mark.parametrize("n_train, n_test", [(0, 0), (0, 7), (1, 1), (150, 40), (299, 1), (300, 0), (290, 99)])
def test_random_split_is_the_head_of_the_shuffle(spark, n_train, n_test):
    order = sorted(range(300), key=lambda i: (hashlib.md5(f"7:{i}".encode()).hexdigest(), i))
    found = random_split(spark.range(300), n_train, n_test).collect()
    assert {r.id for r in found if r.role == "train"} == set(order[:n_train])
    assert {r.id for r in found if r.role == "test"} == set(order[n_train:n_train + n_test])
    assert len(found) == min(300, n_train + n_test)


def test_random_split_of_copies(spark):
    """Rows that share an id are told apart by nothing, but the sizes still hold."""
    rows = spark.range(50).select(F.lit(1).alias("id"))
    roles = [r.role for r in random_split(rows, 20, 10).collect()]
    assert (roles.count("train"), roles.count("test")) == (20, 10)


@pytest.mark.parametrize("kept", [0, ridge.MAX_CELLS])
def test_indicators_give_the_same_matrix_as_whole_designs(spark, monkeypatch, kept):
    # Made-up rows: two numbers, then two indicators that are never 1 together.
    monkeypatch.setattr(ridge, "MAX_CELLS", kept)
    rng = np.random.default_rng(5)
    base = np.hstack([rng.normal(size=(60, 2)), np.eye(3)[rng.integers(0, 3, 60)][:, :2]])
    rows = spark.createDataFrame([(b.tolist(), float(i), i % 2) for i, b in enumerate(base)],
                                 "_base array<double>, t double, fold int")
    for interactions in (True, False):
        grams = ridge.fold_grams(rows, 4, interactions, 2, fold_col="fold", levels=2)
        for fold in (0, 1):
            chosen = np.arange(fold, 60, 2)
            pairs = [base[:, i] * base[:, j] for i in range(4) for j in range(i + 1, 4)]
            z = np.column_stack([np.ones(60), base, *(pairs if interactions else []),
                                 np.arange(60.0)])[chosen]
            got = np.zeros((z.shape[1],) * 2)
            for r in grams.cells(fold).collect():
                got[r["i"], r["j"]] = r["value"]
            np.testing.assert_allclose(got, np.triu(z.T @ z), rtol=1e-9, atol=1e-9)
