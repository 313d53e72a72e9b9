"""Near-duplicate texts by SimHash, found with covering locality-sensitive hashing.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
For radius r the bits are given vectors of r + 1 bits, and each of the
2^(r+1) - 1 tables compares the bits whose vector has odd parity with the
table's own. Up to r differing bits can't span the whole space, so some table
leaves all of them out: every pair within the radius meets there.

Odd input: a null text counts as empty. Texts without words have fingerprint 0
and are linked like any other. A null identifier never names a component. An
empty table gives an empty result. Columns other than the two named are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.session import run_folder
from cohortlab.sources.tables import read_table

BITS = 64
SEED = 42
#: Buckets above this many fingerprints are split by a second set of masks.
LARGE_BUCKET = 2048
HASHES_AT_ONCE = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of one text, as a signed 64-bit integer."""
    import xxhash
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        part = words[start:min(start + HASHES_AT_ONCE, n) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, fingerprint) of every row."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t or "", shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), hashed(text_col).alias("fingerprint"))


def covering_masks(radius: int, positions: list[int]) -> list[int]:
    """Bit masks over ``positions`` such that any ``radius`` of them are all left
    out by at least one mask. Signed 64-bit integers."""
    size = 1 << (radius + 1)
    masks = []
    for table in range(1, size):
        bits = sum(1 << p for i, p in enumerate(positions)
                   if (table & (i % (size - 1) + 1)).bit_count() % 2)
        masks.append(bits - (1 << BITS) if bits >> (BITS - 1) else bits)
    return masks


def _keys(masks: list[int], fingerprint: Column) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("table"), fingerprint.bitwiseAND(F.lit(m))
                              .alias("bits")) for i, m in enumerate(masks)])


def _spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect all members which such links connect."""
    links, unseen = [], members
    while len(unseen) > 1:
        reached, unseen = [unseen[0]], unseen[1:]
        while reached and len(unseen):
            at = reached.pop()
            near = np.bitwise_count((unseen ^ at).view(np.uint64)) <= radius
            if near.any():
                found = unseen[near]
                links += [(int(at), int(x)) for x in found]
                reached += list(found)
                unseen = unseen[~near]
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links of at most ``radius`` bits that connect the same distinct
    fingerprints as all such links do.

    A bucket yields fewer links than it has members, never all its pairs. Large
    buckets are split by masks over the bits that their members don't share;
    what the two masks leave open bounds the distinct members of a part.
    """
    spark = prints.sparkSession
    masks = covering_masks(radius, list(range(BITS)))
    keyed = prints.select("fingerprint", F.inline(_keys(masks, F.col("fingerprint"))))
    large_dir = os.path.join(run_folder(spark, "simhash"), "large")
    (keyed.groupBy("table", "bits").count().where(F.col("count") > LARGE_BUCKET)
     .select("table", "bits").write.parquet(large_dir))
    large = spark.read.parquet(large_dir)

    split = F.lit(None)
    for i, mask in enumerate(masks):
        free = [p for p in range(BITS) if not mask >> p & 1]
        split = F.when(F.col("table") == i, _keys(covering_masks(radius, free),
                                                  F.col("fingerprint"))).otherwise(split)
    whole = keyed.join(large, ["table", "bits"], "left_anti").select(
        "table", "bits", F.lit(-1).alias("part"), F.lit(0).cast("long").alias("part_bits"),
        "fingerprint")
    parts = keyed.join(large, ["table", "bits"], "left_semi").select(
        "table", "bits", "fingerprint", F.inline(split).alias("part", "part_bits")).select(
        whole.columns)

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _spanning_links(np.asarray(m), radius)]
                          for m in buckets])

    return (whole.union(parts).groupBy("table", "bits", "part", "part_bits")
            .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
            .select(F.inline(linked("members"))).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (signed 64-bit) and
    component_id, the smallest id reachable over links of at most ``radius`` bits."""
    spark = docs.sparkSession
    table = os.path.join(run_folder(spark, "simhash"), "fingerprints")
    fingerprints(docs, shingle_words, id_col, text_col).write.parquet(table)
    prints = spark.read.parquet(table)
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_links(distinct, radius)).select(
        F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")
