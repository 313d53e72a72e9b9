"""Vector codes against plain loops over whole numbers."""

import math
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cohortlab.llm import vector_codes


def nearest(part, entries):
    return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(entries))


def brute_force(rows, parts=16, size=64, rounds=2):
    """Sorted (id, code, error, label error) and the codebooks' digest."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    length = len(kept[0][1]) // parts
    cut = [[v[p * length:][:length] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:size]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[i])] if i in members else e
                        for i, e in enumerate(book)]
    codes, errors = [], defaultdict(int)
    for (vec_id, _, label), v in zip(kept, cut):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        error = sum(d for d, _ in found)
        errors[label] += error
        codes.append((vec_id, "".join(f"{i:02x}" for _, i in found), error, label))
    digest = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, code, error, errors[label], digest) for i, code, error, label in codes]


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_whole_table(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = [(r.vec_id, r.embedding, r.label)
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, vector_codes.compressed_vectors(spark, folder).collect())) == brute_force(rows)


@pytest.mark.parametrize("length", [1, 3, 4, 7])
def test_nearest_entries_with_ties(length):
    """Small whole numbers, so that many entries are equally near."""
    rng = np.random.default_rng(length)
    parts, entries = rng.integers(-2, 3, (500, length)), rng.integers(-2, 3, (9, length))
    books = vector_codes.Codebooks(entries[None])
    index, distance = books.assign(parts[:, None])
    assert list(zip(distance[:, 0], index[:, 0])) == [nearest(p, entries) for p in parts]


def test_waves_are_in_order():
    waves = vector_codes.waves(16)
    assert [(np.diff(w) != 0).sum() for w in waves] == list(range(16))
    assert (waves @ waves.T == 16 * np.eye(16)).all()


def test_odd_rows(spark):
    """Unusable vectors, short ones, huge numbers, no id, copies and clashing names."""
    rows = [(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, []), (3, [1.0]), (4, None), (5, [1.0, None]),
            (6, [float("nan")]), (7, [float("-inf")]), (None, [0.0, 1e300, -1e300])]
    table = spark.createDataFrame([(i, v, None, "clash") for i, v in rows],
                                  "vec_id long, embedding array<double>, label int, code string")
    codes, _ = vector_codes.compress(table, parts=2, entries=3)
    found = {(r.vec_id, r.code): r.error for r in codes.collect()}
    assert {i for i, _ in found} == {1, 2, 3, None} and codes.count() == 5
    assert all(e >= 0 for e in found.values())
    empty, books = vector_codes.compress(table.limit(0))
    assert empty.count() == 0 and books is None
