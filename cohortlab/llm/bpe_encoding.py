"""Byte-level BPE encoding and decoding of whole tables.

A word's tokens don't depend on its surroundings, so each distinct word is encoded
once for the whole table. Documents are cut into words and stored in blocks: the
block's distinct words, and every word's number by position. The words of all
blocks meet by hash and are encoded; their ids go back to the blocks, which put
their documents together again. Only distinct words and numbers are shuffled.

Odd input: a null or empty text has no tokens. Repeated rows are encoded each. An
empty table gives an empty result. Columns other than the two named are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.bpe import SPLIT_PATTERN, WHOLE, load_encoding, read_ranks, tokenizer_file
from cohortlab.session import run_folder
from cohortlab.sources.tables import read_table

#: White space as Unicode defines it, in Java's regular expressions too.
JAVA_PATTERN = "(?U)" + SPLIT_PATTERN
#: Parts that the words of all blocks are dealt out to by hash, at most.
MAX_PARTS = 4096
#: Documents of a block that are stored, and put together again, at a time.
ROW_DOCUMENTS = 1000


def squeezed(data: bytes) -> bytes:
    import zstandard
    return zstandard.ZstdCompressor(3).compress(data)


def expanded(data: bytes) -> bytes:
    import zstandard
    return zstandard.ZstdDecompressor().decompress(data)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, mostly small, in few bytes: compressed by digit."""
    return squeezed(np.ascontiguousarray(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpacked(data: bytes) -> np.ndarray:
    digits = np.frombuffer(expanded(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(digits.T).view("<u4").ravel()


def one_list(values: pa.Array) -> pa.Array:
    """A column with one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def in_pieces(flat, lengths: np.ndarray) -> Iterator:
    """Cut a sequence into consecutive pieces of the given lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return (flat[end - n:end] for end, n in zip(ends.tolist(), lengths.tolist()))


def store_blocks(docs: DataFrame, path: str) -> DataFrame:
    """Write (id, text) as blocks. A block's first row has its distinct words, from
    frequent to rare; the others have documents: ids, words per document, and the
    number of each word by position."""
    id_type = docs.schema["id"].dataType.simpleString()

    def block_rows(block: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column("words")
        coded = lists.flatten().dictionary_encode()
        numbers = coded.indices.to_numpy(zero_copy_only=False)
        # Words are numbered as they appear, and counted in that order.
        often = coded.indices.value_counts().field("counts").to_numpy()
        order = np.argsort(-often, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        words = coded.dictionary.take(pa.array(order))
        ids, sizes = batch.column("id"), lists.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.r_[0, np.cumsum(sizes, dtype=np.int64)]

        def row(ids: pa.Array, lengths: bytes | None, numbers: bytes | None, words: pa.Array):
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), one_list(ids), pa.array([lengths], pa.binary()),
                 pa.array([numbers], pa.binary()), one_list(words)],
                ["block", "ids", "lengths", "numbers", "words"])

        yield row(ids[:0], None, None, words)
        for at in range(0, len(ids), ROW_DOCUMENTS):
            to = min(at + ROW_DOCUMENTS, len(ids))
            yield row(ids[at:to], packed(sizes[at:to]), packed(place[numbers[ends[at]:ends[to]]]),
                      words[:0])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No name here holds a batch, so each is freed before the next is read, and
        # its memory given back, since the process lives on for later stages.
        for rows in map(block_rows, count(TaskContext.get().partitionId() << 33), batches):
            yield from rows
            pa.default_memory_pool().release_unused()

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(JAVA_PATTERN), 0)
    (docs.select("id", words.alias("words"))
     .mapInArrow(blocks, f"block long, ids array<{id_type}>, lengths binary, numbers binary, "
                         "words array<string>")
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def encoded_words(blocks: DataFrame, ranks_file: str) -> DataFrame:
    """(block, places, lengths, ids): the token ids of each block's words, in parts;
    places as distances from one to the next.
    Equal words of all blocks meet in one task, which encodes them once."""
    blocks = blocks.where("numbers IS NULL")
    parts = min(MAX_PARTS, max(1, blocks.count()))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, words in zip(batch["block"], batch["words"]):
                data = np.array([w.encode() for w in words], object)
                part = np.fromiter((zlib.crc32(w) % parts for w in data), np.int64, len(data))
                yield pd.DataFrame([
                    (p, block, packed(np.diff(at, prepend=0)), packed(np.array([len(w) for w in data[at]])),
                     squeezed(b"".join(data[at])))
                    for p in np.unique(part) for at in [np.flatnonzero(part == p)]],
                    columns=["part", "block", "places", "lengths", "words"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, known = load_encoding(ranks_file, WHOLE), {}
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                found = []
                for word in in_pieces(expanded(r.words), unpacked(r.lengths)):
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                    found.append(known[word])
                rows.append((r.block, r.places, packed(np.array([len(ids) for ids in found])),
                             packed(np.array([i for ids in found for i in ids]))))
            yield pd.DataFrame(rows, columns=["block", "places", "lengths", "ids"])

    return (blocks.select("block", "words")
            .mapInPandas(deal, "part long, block long, places binary, lengths binary, words binary")
            .repartition(parts, "part")
            .mapInPandas(encode, "block long, places binary, lengths binary, ids binary"))


def encode_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id",
                     text_col: str = "text", result: str = "tokens binary",
                     of_tokens: Callable[[bytes], tuple] = lambda tokens: (tokens,)) -> DataFrame:
    """(id, tokens): the token ids of every row's whole text, packed as
    little-endian unsigned 32-bit integers. ``of_tokens`` may make other columns
    (``result``) of them where documents are put together, so that long lists of
    ids don't travel on."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = store_blocks(rows, os.path.join(run_folder(docs.sparkSession, "bpe"), "blocks"))

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive by block, its encoded words before its documents."""
        block, parts, ids = None, [], None
        for r in (r for batch in batches for r in batch.itertuples()):
            if r.block != block:
                block, parts, ids = r.block, [], None
            if r.doc_ids is None:
                parts.append((np.cumsum(unpacked(r.places)), unpacked(r.lengths), unpacked(r.ids)))
                continue
            if ids is None:
                place, length, ids = (np.concatenate(p) for p in zip(*parts or [[np.zeros(0, int)] * 3]))
                # By word number: how many ids, and where they begin.
                n_ids, start = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
                n_ids[place], start[place] = length, np.cumsum(length, dtype=np.int64) - length
            out = []
            for doc, text in zip(r.doc_ids, in_pieces(unpacked(r.numbers), unpacked(r.lengths))):
                n = n_ids[text]
                shift = np.repeat(start[text] - np.cumsum(n) + n, n)
                out.append((doc, *of_tokens(ids[shift + np.arange(len(shift))].astype("<u4").tobytes())))
            yield pd.DataFrame(out, columns=columns).astype({"id": object})

    schema = f"id {rows.schema['id'].dataType.simpleString()}, {result}"
    columns = [column.split()[0] for column in schema.split(", ")]
    documents = blocks.where("numbers IS NOT NULL").select(
        "block", F.col("ids").alias("doc_ids"), "numbers", "lengths")
    both = documents.unionByName(encoded_words(blocks, ranks_file), allowMissingColumns=True)
    return (both.repartition("block").sortWithinPartitions("block", F.col("doc_ids").isNotNull())
            .mapInPandas(assemble, schema).withColumnRenamed("id", id_col))


@lru_cache(maxsize=1)
def token_bytes(ranks_file: str) -> dict[int, bytes]:
    return {i: token for token, i in read_ranks(ranks_file).items()}


def decode_tokens(tokens: bytes, ranks_file: str) -> bytes:
    """The bytes that packed token ids stand for."""
    table = token_bytes(ranks_file)
    return b"".join(map(table.__getitem__, np.frombuffer(tokens, "<u4").tolist()))


def decode_documents(encoded: DataFrame, ranks_file: str, tokens_col: str = "tokens",
                     bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` plus the bytes that its tokens stand for."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([decode_tokens(t, ranks_file) for t in column], dtype=object)

    return encoded.withColumn(bytes_col, decoded(tokens_col))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they
    decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])

    def digests(tokens: bytes) -> tuple[int, str, str]:
        return (len(tokens) // 4, sha256(tokens).hexdigest(),
                sha256(decode_tokens(tokens, ranks)).hexdigest())

    return encode_documents(docs, ranks, of_tokens=digests,
                            result="n_tokens long, ids_sha256 string, decoded_sha256 string")
