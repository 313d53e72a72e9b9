"""Exact nearest neighbours of a set of query vectors, by a block matrix join.

Queries and candidates are cut into blocks; each pair of blocks is one task's
tile. A tile multiplies vectors rounded to 8-bit integers, which gives every
distance up to a known error. Only pairs that may still be among the nearest are
computed again from the original numbers, and heaps merge the tiles' results.

Odd input: vectors that are null, empty, zero, or hold null, NaN or infinity take
no part. Vectors of different lengths are not compared. A repeated candidate row
counts each time; a repeated query row gets its list again. Columns other than
the two named are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.tables import read_table

QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 20_000
#: Queries multiplied with a candidate block at a time.
STRIP = 64
#: Pairs computed again from the original numbers at a time.
PAIRS_AT_ONCE = 20_000
FOUND = "query_row long, query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each row, and the length of what rounding lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    lost = np.sqrt(((vectors - whole * scale[:, None]) ** 2).sum(axis=1))
    return whole, scale, lost


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All dot products of two int8 matrices, exact: in strips so narrow that
    every sum stays below 2^24 and single-precision hardware keeps it whole."""
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1000):
        total += a[:, at:at + 1000].astype("f4") @ b[:, at:at + 1000].astype("f4").T
    return total


def search_tile(queries: pd.DataFrame, found_among: pd.DataFrame, k: int) -> Iterator[tuple]:
    """(query_row, query_id, vec_id, score) of the k nearest within the tile."""
    q = np.array(queries["vector"].tolist(), "f8")
    c = np.array(found_among["vector"].tolist(), "f8")
    ids = found_among["vec_id"].to_numpy()
    (qi, qs, ql), (ci, cs, cl) = rounded(q), rounded(c)
    c_norm = (ci.astype("f8") ** 2).sum(axis=1) * cs ** 2
    q_norm = (qi.astype("f8") ** 2).sum(axis=1) * qs ** 2
    # Subtracting squares of long, nearly equal vectors loses up to half the digits.
    rounding = 4 * np.sqrt(np.finfo("f8").eps * q.shape[1])
    for n in range(len(q)):
        if n % STRIP == 0:
            products = integer_products(qi[n:n + STRIP], ci)
        near = q_norm[n] + c_norm - 2 * qs[n] * cs * products[n % STRIP]
        near = np.sqrt(np.maximum(near, 0))
        error = ql[n] + cl + rounding * (np.sqrt(q_norm[n]) + np.sqrt(c_norm))
        other = ids != queries["vec_id"].iat[n]
        upper = np.where(other, near + error, np.inf)
        limit = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
        left = np.flatnonzero(other & (near - error <= limit))
        heap: list[tuple[float, int]] = []
        for at in range(0, len(left), PAIRS_AT_ONCE):
            part = left[at:at + PAIRS_AT_ONCE]
            score = np.sqrt(((c[part] - q[n]) ** 2).sum(axis=1))
            heap = heapq.nsmallest(k, [*heap, *zip(score.tolist(), ids[part].tolist())])
        for score, vec_id in heap:
            yield queries["row"].iat[n], queries["vec_id"].iat[n], vec_id, score


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the smallest
    Euclidean distance to each query, its own id left out, ties to smaller ids."""
    def vectors(rows: DataFrame) -> DataFrame:
        return (rows.select(F.monotonically_increasing_id().alias("row"),
                            F.col(id_col).cast("long").alias("vec_id"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
                .where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
                .withColumn("size", F.size("vector")))

    def blocks(rows: DataFrame, block: int) -> int:
        return max(1, -(-rows.count() // block))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    n_q, n_c = blocks(queries, QUERY_BLOCK), blocks(candidates, CANDIDATE_BLOCK)
    left = dealt(vectors(queries), "query_block", n_q, "candidate_block", n_c)
    right = dealt(vectors(candidates), "candidate_block", n_c, "query_block", n_q)

    def tile(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        rows = search_tile(q, c, k) if len(q) and len(c) else []
        return pd.DataFrame(rows, columns=["query_row", "query_id", "vec_id", "score"])

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(lists["score"], lists["vec_id"]))
        return pd.DataFrame({"query_id": lists["query_id"].iat[0], "rank": range(1, len(best) + 1),
                             "vec_id": [i for _, i in best], "score": [s for s, _ in best]})

    key = ["size", "query_block", "candidate_block"]
    return (left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(tile, FOUND)
            .groupBy("query_row").applyInPandas(
                merge, "query_id long, rank int, vec_id long, score double"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector of the embeddings table."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
