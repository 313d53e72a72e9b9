"""Fingerprints and components against all pairs in Python."""

import itertools
import random
import re

import numpy as np
import xxhash

from cohortlab.llm import simhash_dedup
from cohortlab.llm.components import connected_components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, radius=3):
    root = {p: p for p in set(prints.values())}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a, b in itertools.combinations(root, 2):
        if (a ^ b).bit_count() <= radius:
            root[find(a)] = find(b)
    first = {}
    for i, p in sorted(prints.items()):
        first.setdefault(find(p), i)
    return {i: first[find(p)] for i, p in prints.items()}


def test_whole_table(spark, small_dir, sample):
    prints = {i: fingerprint(t) for i, t in sample}
    want = components(prints)
    found = simhash_dedup.near_duplicates(spark, small_dir).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert len(set(want.values())) < len(want)


def test_odd_rows(documents):
    rows = [(5, None), (3, ""), (4, " \n"), (6, "one"), (7, "ONE"), (8, "one two"), (2, "É"), (1, "é"),
            (None, "one"), (9, "a b c " * 30000), (9, "a b c " * 30000)]
    found = simhash_dedup.near_duplicate_groups(documents(rows)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert {by_id[i].component_id for i in (3, 4, 5)} == {3}
    assert {by_id[i].component_id for i in (6, 7, None)} == {6}
    assert by_id[1].component_id != by_id[2].component_id
    assert by_id[9].fingerprint == fingerprint("a b c " * 30000) - (
        (fingerprint("a b c " * 30000) >> 63) << 64)
    assert simhash_dedup.near_duplicate_groups(documents([])).count() == 0


def test_masks_cover_every_difference():
    for radius, places in ((3, range(64)), (2, range(9, 41)), (1, range(5))):
        masks = simhash_dedup.covering_masks(radius, list(places))
        for bits in itertools.combinations(places, radius):
            changed = sum(1 << b for b in bits)
            assert any(not mask & changed for mask in masks)


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "LARGE_BUCKET", 4)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(300):
        p = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            p ^= 1 << bit
        prints.append(p)
    want = components(dict(enumerate(prints)))
    rows = [(int(np.uint64(p).view(np.int64)),) for p in set(prints)]
    links = simhash_dedup.near_links(spark.createDataFrame(rows, "fingerprint long"), 3)
    roots = {r.node % 2**64: r.root for r in connected_components(links).collect()}
    groups = {}
    for i, p in enumerate(prints):
        groups.setdefault(want[i], set()).add(roots.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").union(
        spark.createDataFrame([(500, 501), (501, 500), (700, 700)], "a long, b long"))
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}
