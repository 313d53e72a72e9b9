"""Compressing vectors to one byte a part, with exact integer arithmetic.

Components become whole numbers and vectors are cut into equal parts. Each part
has a codebook of typical values, found by rounds of assigning every part to its
nearest entry and moving the entries to the middle of their parts. A vector's code
names the nearest entry of each part.

Distances are taken after a Walsh-Hadamard transform, which multiplies every
squared distance by the (padded) part's length and needs only sums. Its slowest
waves say most about a part, so their differences are added up first, and entries
already further off than a known one drop out early. The result is exact.

Odd input: vectors that are null or hold null, NaN or infinity are left out. The
longest vector sets the length of the parts; shorter ones end in zeros. Whole
numbers beyond the bound that keeps all sums in 64 bits (2 ** 28 through the part's
length) count as that bound. Rows that repeat an id are coded each. With fewer
vectors than entries, the codebook is as small. An empty table gives an empty
result. Columns other than those asked for are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import run_folder
from cohortlab.sources.tables import read_table

SCALE = 256
#: Vectors compared with a codebook at a time.
ROWS_AT_ONCE = 4096


def finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def waves(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for parts of ``size`` (a power of two), its rows by
    sequency: the number of times that a wave changes sign."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (ties: the lower) and the squared distance
    times the part's length. Both arguments are transformed."""
    sums = (parts[:, :1] - entries[:, 0]) ** 2
    # One entry's whole distance bounds the least one.
    likely = entries[sums.argmin(axis=1)]
    bound = ((parts - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for wave in range(1, parts.shape[1]):
        sums = sums + (parts[row, wave] - entries[entry, wave]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(sums, first)
    best = np.flatnonzero(sums == least[row])
    best = best[np.flatnonzero(np.diff(row[best], prepend=-1))]
    return entry[best], least


@dataclass
class Codebooks:
    """``entries``: whole numbers by part, entry and position within the part."""

    entries: np.ndarray

    def whole(self, vectors: pd.Series) -> np.ndarray:
        """The vectors as whole numbers, by row, part and position."""
        parts, _, length = self.entries.shape
        return whole_numbers(vectors, parts, length)

    def assign(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of every part and its squared distance, both by row and part."""
        parts, _, length = self.entries.shape
        padded = 1 << (length - 1).bit_length()
        transform = waves(padded)[:, :length].T  # what the padding adds is zero
        entries = self.entries @ transform
        index = np.zeros(numbers.shape[:2], np.int64)
        distance = np.zeros_like(index)
        for at in range(0, len(numbers), ROWS_AT_ONCE):
            some = slice(at, at + ROWS_AT_ONCE)
            for part in range(parts):
                index[some, part], scaled = nearest_entries(numbers[some, part] @ transform,
                                                            entries[part])
                distance[some, part] = scaled // padded
        return index, distance

    def digest(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(vectors: pd.Series, parts: int, length: int) -> np.ndarray:
    bound = float((1 << 28) >> (length - 1).bit_length())
    numbers = np.zeros((len(vectors), parts * length))
    for row, vector in zip(numbers, vectors):
        row[:len(vector)] = vector
    return np.clip(np.floor(numbers * SCALE), -bound, bound).astype(np.int64).reshape(
        len(vectors), parts, length)


def moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the floor of the mean of the parts nearest to it. A task
    hands on one row of sums per number of the codebooks, whatever it has read."""
    parts, entries, length = books.entries.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, entries, length + 1), np.int64)
        for batch in batches:
            numbers = books.whole(batch["vector"])
            index, _ = books.assign(numbers)
            for part in range(parts):
                np.add.at(total[part, :, :length], index[:, part], numbers[:, part])
                total[part, :, length] += np.bincount(index[:, part], minlength=entries)
        yield pd.DataFrame({"slot": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("vector").mapInPandas(sums, "slot long, value long")
    found = cells.groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((parts, entries, length + 1), np.int64)
    total.ravel()[found["slot"]] = found["value"]
    n = total[..., length:]
    return Codebooks(np.where(n > 0, total[..., :length] // np.maximum(n, 1), books.entries))


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> Codebooks | None:
    """Codebooks of ``vectors`` (id, vector), begun from the vectors with the smallest
    ids. None if there are no vectors."""
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return None
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toPandas()
    length = max(1, -(-size // parts))
    books = Codebooks(whole_numbers(first["vector"], parts, length).transpose(1, 0, 2))
    for _ in range(rounds):
        books = moved(vectors, books)
    return books


def compress(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2,
             ) -> tuple[DataFrame, Codebooks | None]:
    """(id, label, code, error) of every usable vector, and the codebooks. ``code``
    has two hex digits a part; ``error`` is the squared distance between a vector's
    whole numbers and what its code stands for."""
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells 1 to 256 entries apart")
    vectors = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector")).where(
        finite(F.col("vector")))
    books = fit_codebooks(vectors.select("id", "vector"), parts, entries, rounds)

    @F.pandas_udf("code string, error long")
    def encode(vector: pd.Series) -> pd.DataFrame:
        index, distance = books.assign(books.whole(vector))
        return pd.DataFrame({"code": [bytes(row).hex() for row in index.astype(np.uint8)],
                             "error": distance.sum(axis=1)})

    codes = vectors.select("id", "label", encode("vector").alias("found")).select(
        "id", "label", "found.code", "found.error")
    return codes.withColumnsRenamed({"id": id_col, "label": label_col}), books


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over its label: how
    much the codes lose, and where."""
    codes, books = compress(read_table(spark, base_dir, "embeddings",
                                       ["vec_id", "embedding", "label"]))
    path = os.path.join(run_folder(spark, "vector-codes"), "codes")
    codes.write.parquet(path)
    codes = spark.read.parquet(path)
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(books and books.digest()).cast("string").alias("codebooks_sha256"))
