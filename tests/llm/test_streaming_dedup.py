"""Exact duplicates against a plain grouping in Python."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import streaming_dedup as dedup

ROWS = [(1, "a b"), (2, "ab"), (3, "a  b"), (9, "a\t\nb"), (4, None), (5, ""), (6, " \n"), (7, "é x"),
        (8, "éx"), (10, "other"), (11, "other"), (11, "other"), (None, "other"), (12, "a\xa0b"),
        (13, "long " * 5000)]


def grouped(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    return {key: (min(g)[2], len(g)) for key, g in groups.items()}


def check(found, rows, hashed=True):
    want = grouped(rows)
    assert len(found) == len(rows)
    kept = defaultdict(int)
    texts = defaultdict(set)
    for i, text in rows:
        texts[i].add(re.sub(r"[\x20\x09-\x0D]", "", text or ""))
    for r in found:
        (key,) = texts[r.doc_id]
        assert (r.keep_id, r.group_size) == want[key]
        kept[key] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
        if hashed:
            assert r.digest == hashlib.sha256(key.encode()).hexdigest()
    assert all(kept[key] == 1 for key in want)


def test_odd_rows(documents):
    check(dedup.find_exact_duplicates(documents(ROWS)).collect(), ROWS)


def test_several_batches_share_one_state(documents):
    check(dedup.find_exact_duplicates(documents(ROWS, 5), files_per_batch=1).collect(), ROWS)


def test_weak_digests_are_settled_by_bytes(documents):
    found = dedup.find_exact_duplicates(
        documents(ROWS), digest=lambda text: F.pmod(F.length(text), F.lit(3)).cast("string"))
    check(found.collect(), ROWS, hashed=False)


def test_dropping_keeps_whole_rows(documents):
    docs = documents(ROWS).withColumn("digest", F.lit("clash")).withColumn("id", F.lit("clash"))
    left = dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert len(rows) == len(grouped(ROWS))
    assert all(r.digest == "clash" for r in rows)


def test_empty_table(documents):
    assert dedup.find_exact_duplicates(documents([])).count() == 0
    assert dedup.drop_exact_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_whole_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = dedup.exact_duplicates(spark, folder).collect()
    want = grouped(rows)
    assert len(found) == len(rows)
    sizes = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in want.items()}
    assert all((r.keep_id, r.group_size) == sizes[r.text_sha256] for r in found)
    assert sum(r.kept for r in found) == len(want)
