"""Long passages that occur more than once, removed byte by byte.

A byte goes when a string of ``min_bytes`` covers it that also starts anywhere
else, in the same text or another. Every such string (a window) is named by the
smallest hash of the 256-byte grams in it, so equal windows meet under one gram
wherever they stand. Neighbouring windows under one gram form a run. Runs that are
equal as a whole are settled by counting. What is left, mostly the surroundings of
edits and of passage ends, is compared in parts by interval expansion on a
Burrows-Wheeler transform: breadth-first backward extension gives the common
prefixes of neighbouring suffixes by increasing length and stops at ``min_bytes``.

Odd input: a null text counts as empty. Texts below ``min_bytes`` stay as they
are. Rows repeated whole repeat each other's text. A removed run may end within a
character, so kept texts are bytes. Columns other than the two named are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import run_folder
from cohortlab.sources.tables import read_table

MIN_BYTES = 400
GRAM = 256
#: Runs under one gram up to which they are compared in one part; the windows of
#: larger groups are counted one by one.
LARGE_GROUP = 4000
#: Text compared in one part, on average at most. The comparison holds several 8-byte
#: numbers for each byte of it.
PART_BYTES = 1 << 20
#: A byte that no UTF-8 text holds.
BREAK = b"\xff"
RANDOM = np.random.default_rng(400).integers(0, 2**64, 256 + 16, dtype=np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, by doubling their length."""
    hashes, length = RANDOM[data], 1
    while length < GRAM:
        factor = RANDOM[256 + length.bit_length()] | np.uint64(1)
        hashes = hashes[:-length] * factor + hashes[length:]
        length *= 2
    return hashes


def windows(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Gram hashes, and the gram that names the window from each position on."""
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    least, width, length = hashes, min_bytes - GRAM + 1, 1
    while length < width:
        step = min(length, width - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    return hashes, least


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by doubling the compared length
    of those that are still tied."""
    n, dense = len(data), np.unique(data, return_inverse=True)[1].astype(np.int64) + 1
    bits = int(dense.max()).bit_length()
    length = 62 // bits
    padded, key = np.r_[dense, np.zeros(length, np.int64)], np.zeros(n, np.int64)
    for i in range(length):
        key = key << bits | padded[i:n + i]
    order = np.argsort(key)
    key, slots, rank = key[order], np.arange(n), np.zeros(n + 1, np.int64)
    while True:
        # A group of tied suffixes is named by its first slot, counted from one.
        first = np.r_[True, key[1:] != key[:-1]]
        rank[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0)) + 1
        tied = ~(first & np.r_[first[1:], True])
        slots = slots[tied]
        if not len(slots):
            return order
        suffix = order[slots]
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + length, n)]
        place = np.argsort(key)
        order[slots], key = suffix[place], key[place]
        length *= 2


def repeated_starts(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Positions whose next ``min_bytes`` bytes also start somewhere else.

    Two neighbours in suffix order that begin with one symbol came about by putting
    it before two others, ``above`` and ``below``; their common prefix is one longer
    than the shortest between those. So the neighbours that split at length n tell
    which ones split at n + 1, until ``min_bytes``.
    """
    rows = np.r_[len(data), suffix_order(data)]
    place = np.empty(len(rows), np.int64)
    place[rows] = np.arange(len(rows))
    split = np.ones(len(rows), bool)
    same = np.flatnonzero(data[rows[2:]] == data[rows[1:-1]]) + 2
    split[same] = False
    above, below = place[rows[same - 1] + 1], place[rows[same] + 1]
    extends = np.zeros(len(rows), np.int64)
    close = below == above + 1
    extends[below[close]] = same[close]
    above, below, same = above[~close], below[~close], same[~close]
    frontier = np.flatnonzero(split)
    for _ in range(1, min_bytes):
        new = extends[frontier]
        new = new[new > 0]
        if len(same):
            next_split = np.r_[frontier, len(rows)][np.searchsorted(frontier, above, side="right")]
            hit = next_split <= below
            new = np.r_[new, same[hit]]
            above, below, same = above[~hit], below[~hit], same[~hit]
        if not len(new):
            break
        split[new] = True
        frontier = np.sort(new)
    alike = np.flatnonzero(~split)
    return np.unique(np.r_[rows[alike], rows[alike - 1]])


def find_runs(docs: DataFrame, min_bytes: int) -> DataFrame:
    """(id, version, gram, run, first, last, periodic): runs of windows under one
    gram. A run that holds its gram more than once may repeat itself."""
    import xxhash

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, version, text in zip(batch["id"].astype(object), batch["version"], batch["text"]):
                text = text.encode()
                if len(text) < min_bytes:
                    continue
                hashes, grams = windows(text, min_bytes)
                first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
                last = np.r_[first[1:], len(grams)] - 1
                run = np.array([xxhash.xxh3_64_intdigest(text[a:b + min_bytes])
                                for a, b in zip(first.tolist(), last.tolist())], np.uint64)
                more = min_bytes - GRAM + 1
                periodic = [np.count_nonzero(hashes[a:b + more] == g) > 1
                            for a, b, g in zip(first.tolist(), last.tolist(), grams[first])]
                parts.append(pd.DataFrame({
                    "id": pd.Series([doc] * len(first), dtype=object), "version": version,
                    "gram": grams[first].view(np.int64), "run": run.view(np.int64),
                    "first": first, "last": last, "periodic": periodic}))
            if parts:
                yield pd.concat(parts)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(runs, f"id {id_type}, version long, gram long, run long, "
                                  "first int, last int, periodic boolean")


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs whose gram occurs more than once, stored: few of all runs."""
    spark, folder = runs.sparkSession, run_folder(runs.sparkSession, "passages")
    runs.write.parquet(os.path.join(folder, "runs"))
    runs = spark.read.parquet(os.path.join(folder, "runs"))
    often = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.bool_or("periodic").alias("p"))
    (runs.join(often.where("n > 1 OR p").select("gram"), "gram")
     .write.parquet(os.path.join(folder, "shared")))
    return spark.read.parquet(os.path.join(folder, "shared"))


def compared_runs(unsettled: DataFrame, min_bytes: int, parts: int) -> DataFrame:
    """(id, version, first, last): windows of the unsettled runs (id, version, gram,
    large, first, data) that occur more than once among them."""
    id_type = unsettled.schema["id"].dataType.simpleString()
    spans = f"id {id_type}, version long, first int, last int"

    def compare(runs: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(BREAK.join(runs["data"]) + BREAK, np.uint8)
        starts = np.cumsum([0] + [len(d) + 1 for d in runs["data"]])
        found = repeated_starts(data, min_bytes)
        row = np.searchsorted(starts, found, side="right") - 1
        found = found[found + min_bytes < starts[row + 1]]
        row = np.searchsorted(starts, found, side="right") - 1
        new = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(row) != 0)][:len(found)])
        end = np.r_[new[1:], len(found)][:len(new)] - 1
        of, shift = row[new], runs["first"].to_numpy()[row[new]] - starts[row[new]]
        return pd.DataFrame({"id": runs["id"].to_numpy(object)[of],
                             "version": runs["version"].to_numpy()[of],
                             "first": found[new] + shift, "last": found[end] + shift})

    def name_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                hashes = gram_hashes(np.frombuffer(r.data, np.uint8)).view(np.int64)
                n = len(r.data) - min_bytes + 1
                yield pd.DataFrame({"id": pd.Series([r.id] * n, dtype=object), "version": r.version,
                                    "first": r.first + np.arange(n), "head": hashes[:n],
                                    "tail": hashes[min_bytes - GRAM:]})

    small = (unsettled.where("NOT large")
             .withColumn("part", F.pmod(F.xxhash64("gram"), F.lit(parts))).drop("gram", "large")
             .groupBy("part").applyInPandas(compare, spans))
    named = unsettled.where("large").select("id", "version", "first", "data").mapInPandas(
        name_windows, f"id {id_type}, version long, first int, head long, tail long")
    often = named.groupBy("head", "tail").count().where("count > 1")
    return small.union(named.join(often, ["head", "tail"]).select(
        "id", "version", "first", F.col("first").alias("last")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, kept (the bytes that stay), n_bytes before,
    n_removed, and n_spans, the number of removed runs."""
    if min_bytes < GRAM:
        raise ValueError(f"min_bytes must be {GRAM} or more")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    # Both joins below need the texts by document: dealt out once, used twice.
    texts = rows.repartition("id", "version")
    runs = shared_runs(find_runs(rows, min_bytes))
    counted = runs.groupBy("gram", "run").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("periodic").alias("periodic"),
        F.min(F.struct("id", "version", "first", "last")).alias("at"))
    groups = counted.groupBy("gram").agg(
        F.count(F.lit(1)).alias("runs"), F.min("n").alias("least"),
        F.bool_or("periodic").alias("repeats_itself"))
    settled = runs.join(counted.where("n > 1").select("gram", "run"), ["gram", "run"]).select(
        "id", "version", "first", "last")

    @F.pandas_udf("binary")
    def cut(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([t.encode()[a:b + min_bytes] for t, a, b in zip(text, first, last)], dtype=object)

    # A run that occurs once may still share windows with others of its gram.
    open_runs = counted.join(groups.where(
        "least = 1 AND (runs > 1 OR repeats_itself)"), "gram").select(
        "gram", (F.col("runs") > LARGE_GROUP).alias("large"), "at.*")
    same_text = (F.col("t.id").eqNullSafe(F.col("o.id"))) & (F.col("t.version") == F.col("o.version"))
    unsettled = texts.alias("t").join(
        open_runs.alias("o"), same_text).select(
        "o.id", "o.version", "gram", "large", "first", cut("text", "first", "last").alias("data"))
    n_bytes = open_runs.where("NOT large").agg(
        F.sum(F.col("last") - F.col("first") + min_bytes + 1)).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-n_bytes // PART_BYTES))
    spans = (settled.union(compared_runs(unsettled, min_bytes, parts)).groupBy("id", "version")
             .agg(F.collect_set(F.struct("first", "last")).alias("spans")))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts_, found in batches:
            out = []
            for text, spans_ in zip(texts_, found):
                text = text.encode()
                edge = np.zeros(len(text) + 1, np.int64)
                for span in spans_ if spans_ is not None else ():
                    edge[span["first"]] += 1
                    edge[span["last"] + min_bytes] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                out.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()),
                            int((np.diff(np.r_[0, gone.view(np.int8)]) == 1).sum())))
            yield pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    joined = texts.alias("t").join(spans.alias("o"), same_text, "left")
    return joined.select(F.col("t.id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"),
                         remove("text", "spans").alias("r")).select(id_col, "n_bytes", "r.*")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many were removed as repeated, in how many runs,
    and the digest of the bytes that are left."""
    left = remove_repeated_passages(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
