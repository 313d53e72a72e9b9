"""Packing documents into training sequences of a fixed number of tokens.

Harmonic packing: class k holds the pieces of about 1/k of a sequence, and k of
them fill one, so each worker closes sequences by counting, without looking for
the best fit and without talking to other workers. Documents are cut at the
reciprocal sizes, which leaves next to no padding.

Odd input: a null or empty text is the end token alone. Repeated rows are packed
each. An empty table gives an empty result. Columns other than the two named are
ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.bpe import encode_text, tokenizer_file
from cohortlab.sources.tables import read_table

CAPACITY = 2048
END_TOKEN = 1
#: A piece may fall short of its class's size by one part in so many.
SLACK = 64
SCHEMA = ("id {id}, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def cuts(length: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int, int]]:
    """(start, length, class) of the pieces of a document of ``length`` tokens."""
    start = 0
    while start < length:
        left = length - start
        if left >= capacity:
            k, size = 1, capacity
        else:
            k = capacity // left
            size = left
            if left < capacity // k - capacity // k // SLACK:
                k += 1
                size = capacity // k
        yield start, size, k
        start += size


class Packer:
    """Fills sequences of one worker; holds fewer than k pieces of each class k."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity, self.sequence, self.open, self.rows = capacity, first_sequence, {}, []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total,
                              self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc, ids: np.ndarray) -> None:
        for start, length, k in cuts(len(ids), self.capacity):
            pieces = self.open.setdefault(k, [])
            pieces.append((doc, start, ids[start:start + length].copy(), len(ids)))
            if len(pieces) == k:
                self.close(self.open.pop(k))

    def finish(self) -> None:
        """Join what is left in part-filled classes, largest pieces first, and cut
        it anew: full sequences, then ones whose sizes are powers of two."""
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        left, self.open = sum(len(p[2]) for p in rest), {}
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            pieces = []
            while room:
                doc, start, ids, total = rest.pop(0)
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, ids[room:], total))
                    ids = ids[:room]
                pieces.append((doc, start, ids, total))
                room -= len(ids)
            self.close(pieces)

    def taken(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens",
                                           "sequence_id", "offset"])


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY,
                   end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: id, start and length in its document's tokens,
    ids_crc32, doc_tokens, and its place: sequence_id and offset.

    Sequence ids are numbered from the partition's own range, so a task that
    runs again gives the same ones.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(TaskContext.get().partitionId() << 33, capacity)
        for batch in batches:
            for doc, text in zip(batch["id"].astype(object), batch["text"]):
                ids = encode_text(text or "", ranks_file)
                ids.append(end_token)
                packer.add(doc, np.array(ids, "<u4"))
            yield packer.taken()
        packer.finish()
        yield packer.taken()

    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    packed = rows.mapInPandas(pack, SCHEMA.format(id=rows.schema["id"].dataType.simpleString()))
    return packed.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                          tokenizer_file("byte_bpe_50k.tiktoken"))
