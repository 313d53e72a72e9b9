"""Repeated passages against a table of all strings in Python."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cohortlab.llm import substring_dedup

N = substring_dedup.MIN_BYTES


def expected(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(hash(t[a:a + N]) for _, t in texts for a in range(len(t) - N + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for a in range(len(t) - N + 1):
            if seen[hash(t[a:a + N])] > 1:
                gone[a:a + N] = True
        kept = np.frombuffer(t, np.uint8)[~gone[:-1]].tobytes()
        out.append((i, len(t), len(t) - len(kept), int((gone[1:] < gone[:-1]).sum()),
                    hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def found(rows):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                   for r in rows.collect()), key=repr)


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_whole_table(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "text").collect()]
    got = substring_dedup.repeated_passage_removal(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


@pytest.mark.parametrize("large", [0, 4000])
def test_odd_rows(documents, monkeypatch, large):
    monkeypatch.setattr(substring_dedup, "LARGE_GROUP", large)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = text(900)
    rows = [(i, text(rng.randint(0, 300)) + shared[i * 7:] + text(200)) for i in range(12)]
    rows += [(20, None), (21, ""), (22, "a" * 399), (23, "a" * 400), (24, "b" * 401), (25, "xyz" * 400),
             (26, text(3000)), (None, shared[:500]), (27, "same " * 100), (27, "same " * 100),
             (28, shared[:200] + "!" + shared[201:])]
    assert found(substring_dedup.remove_repeated_passages(documents(rows))) == expected(rows)


def test_more_text_makes_more_parts(documents, monkeypatch):
    sizes, compared_runs = [], substring_dedup.compared_runs

    def measured(unsettled, min_bytes, parts):
        sizes.append(unsettled.selectExpr("sum(length(data))").first()[0] / parts)
        return compared_runs(unsettled, min_bytes, parts)

    monkeypatch.setattr(substring_dedup, "compared_runs", measured)
    monkeypatch.setattr(substring_dedup, "PART_BYTES", 1000, raising=False)
    rng = random.Random(6)
    shared = "".join(rng.choices("abcdefgh", k=900))
    rows = [(i, shared[i * 7:800 + i * 5] + str(i) * 9) for i in range(20)]
    assert found(substring_dedup.remove_repeated_passages(documents(rows))) == expected(rows)
    assert 0 < sizes[0] <= 1000


def test_empty_table(documents):
    assert substring_dedup.remove_repeated_passages(documents([])).count() == 0


@pytest.mark.parametrize("length", [1, 2, 5, 12])
def test_interval_expansion(length):
    rng = np.random.default_rng(length)
    for n in (1, 2, 50, 400):
        data = rng.integers(0, 3, n).astype(np.uint8)
        parts = [data[i:i + length].tobytes() for i in range(n - length + 1)]
        want = [i for i, p in enumerate(parts) if parts.count(p) > 1]
        assert substring_dedup.repeated_starts(data, length).tolist() == want
