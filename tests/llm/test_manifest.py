"""Manifest and proofs against a tree built level by level in plain Python."""

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}"
                       for c in COLUMNS))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def climb(levels, index, node):
    """(siblings on the way, root reached from ``node``)."""
    siblings = []
    for level in levels[:-1]:
        run = level[index // 2 * 2:index // 2 * 2 + 2]
        siblings += [d for i, d in enumerate(run) if i != index % 2]
        run[index % 2] = node
        node, index = sha("".join(run)), index // 2
    return siblings, node


def brute_force(rows):
    """Sorted rows of the documents' manifest."""
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for lang in langs:
        groups[lang].sort(key=lambda r: (r["doc_id"], leaf_of(r)))
        trees[lang] = levels_of([leaf_of(r) for r in groups[lang]])
    top = levels_of([trees[lang][-1][0] for lang in langs])
    out = []
    for at, lang in enumerate(langs):
        for i, row in enumerate(groups[lang]):
            altered = dict(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None:
                altered["n_chars"] += 1
            siblings, subroot = climb(trees[lang], i, leaf_of(altered))
            more, found = climb(top, at, subroot)
            root = top[-1][0]
            out.append((row["doc_id"], leaf_of(row), trees[lang][-1][0], root,
                        sha("".join(siblings + more)), found, found == root))
    return sorted(out)


@pytest.mark.parametrize("name, height", [("small_dir", 1), ("small_dir", 3), ("odd_dir", 12)])
def test_whole_table(spark, request, name, height):
    """Low subtrees need many layers of builders, high ones a single one."""
    folder = request.getfixturevalue(name)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").select(COLUMNS).collect()]
    found = sorted(map(tuple, manifest.document_manifest(spark, folder, height).collect()))
    assert found == brute_force(rows)
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("leaves", range(1, 20))
def test_places_in_the_log(leaves):
    """The place worked out for every node holds what building level by level gives."""
    nodes = [sha(str(i)) for i in range(leaves)]
    levels = levels_of(nodes)
    log = manifest.append_log(nodes, len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for level, digests in enumerate(levels):
        assert [log[manifest.postorder_place(level, i, leaves)] for i in range(len(digests))] == digests


def test_odd_rows(spark):
    """No ids, no groups, copies of a row, clashing names, and an empty table."""
    rows = spark.createDataFrame(
        [(None, None, "x"), (None, None, "x"), (2 ** 62 + 1, "", "x"), (3, "b", None), (3, "b", "")],
        "doc_id long, lang string, tree string").withColumn("leaf", F.lit("clash"))
    proofs = manifest.merkle_proofs(rows, manifest.row_digest("doc_id", "tree")).collect()
    assert sorted(str(r.doc_id) for r in proofs) == ["3", "3", str(2 ** 62 + 1), "None", "None"]
    assert len({r.root for r in proofs}) == 1 and all(r.found == r.root for r in proofs)
    assert manifest.merkle_proofs(rows.limit(0), manifest.row_digest("tree")).count() == 0
