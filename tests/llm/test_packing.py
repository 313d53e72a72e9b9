"""Packed pieces rebuild every document's tokens and fill their sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cohortlab.llm import packing
from cohortlab.llm.bpe import encode_text, tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


def check(pieces, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(RANKS), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # their strings are ordinary text
    tokens = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.array(tokens[p.doc_id][p.start:p.start + p.length], "<u4")
        assert len(ids) == p.length > 0 and p.doc_tokens == len(tokens[p.doc_id])
        assert zlib.crc32(ids.tobytes()) == p.ids_crc32
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for spans, total in ([(by_doc[i], len(t)) for i, t in tokens.items()]
                         + [(s, None) for s in by_sequence.values()]):
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == total if total else at <= packing.CAPACITY
    used = [sum(n for _, n in s) for s in by_sequence.values()]
    padding = sum(packing.CAPACITY - n for n in used if n & (n - 1))
    return padding / sum(used)


def test_whole_table(spark, small_dir, sample):
    assert check(packing.packed_sequences(spark, small_dir).collect(), sample) < 0.01


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, "one"), (4, "word " * 40000), (5, "<|endoftext|>"), (6, "é\x00")]
    check(packing.pack_documents(documents(rows), RANKS).collect(), rows)
    twice = packing.pack_documents(documents([(1, "same"), (1, "same")]), RANKS).collect()
    assert [p.start for p in twice].count(0) == 2
    assert packing.pack_documents(documents([]), RANKS).count() == 0


def test_millions_of_white_space_characters(documents):
    rows = [(1, "a" + " " * 2_000_000 + "b"), (2, "\n" * 2_000_000)]
    pieces = packing.pack_documents(documents(rows), RANKS).collect()
    totals = {p.doc_id: p.doc_tokens for p in pieces}
    assert totals == {i: len(encode_text(t, RANKS)) + 1 for i, t in rows}
    assert sum(p.length for p in pieces) == sum(totals.values())


def test_cuts_use_whole_document():
    for n in range(1, 5000):
        pieces = list(packing.cuts(n))
        assert sum(length for _, length, _ in pieces) == n
        assert all(length * k <= packing.CAPACITY for _, length, k in pieces)
