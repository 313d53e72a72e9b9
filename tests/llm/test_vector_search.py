"""Nearest vectors against all distances in NumPy."""

import math

import numpy as np
import pytest

from cohortlab.llm import vector_search


def brute_force(queries, rows, k=10):
    out = []
    for i, v in queries:
        near = sorted((math.sqrt(float(((np.array(w) - np.array(v)) ** 2).sum())), j)
                      for j, w in rows if j != i and len(w) == len(v))[:k]
        out += [(i, rank, j, d) for rank, (d, j) in enumerate(near, 1)]
    return sorted(out)


def usable(rows):
    return [(i, [float(x) for x in v]) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and any(v)]


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("block", [70, 20_000])
def test_whole_table(spark, request, monkeypatch, name, block):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", block)
    folder = request.getfixturevalue(name)
    rows = usable([(r.vec_id, r.embedding) for r in
                   spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.vec_id is not None])
    want = brute_force([r for r in rows if r[0] % 100 == 0], rows)
    found = sorted(map(tuple, vector_search.nearest_vectors(spark, folder).collect()))
    assert [r[:3] for r in found] == [r[:3] for r in want]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in want], rel=1e-14)


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, row string"
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0]), (4, None), (5, []),
            (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1e-20, 1e20]),
            (10, [1.0, 2.0, 3.0]), (None, [1.0, 2.0]), (11, [2.0, 2.0])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], schema)
    found = vector_search.nearest(table.where("vec_id = 0"), table, k=3).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [
        (1, 1, 0.0), (2, 2, 0.0), (3, 11, 1.0)]
    assert vector_search.nearest(table.where("vec_id = 10"), table).count() == 0
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_long_and_nearly_equal_vectors(spark, seed):
    """Neighbours differ in digits that the squares of the lengths don't have."""
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=16) * 1e6
    rows = [(i, (centre + rng.normal(size=16) * 10.0 ** -rng.integers(0, 6)).tolist()) for i in range(80)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, vector_search.nearest(table.where("vec_id % 10 = 0"), table, 5).collect()))
    assert [r[:3] for r in found] == [r[:3] for r in brute_force([r for r in rows if r[0] % 10 == 0], rows, 5)]
