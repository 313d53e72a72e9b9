"""Token ids against the library that defines them, and round trips."""

import hashlib

import numpy as np
import pytest

from cohortlab.llm import bpe_encoding
from cohortlab.llm.bpe import encode_text, load_encoding, tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_whole_table(spark, request, name):
    folder = request.getfixturevalue(name)
    encoding, want = load_encoding(RANKS), []
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = encoding.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((r.text or "").encode()).hexdigest()))
    found = map(tuple, bpe_encoding.encoded_documents(spark, folder).collect())
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_odd_rows(documents):
    letters = "".join(chr(c) for c in range(1, 0x3100) if not 0xD800 <= c < 0xE000)
    rows = [(1, None), (2, ""), (3, " \n\n  x \x85\xa0 y 　z\x1c\x00q"), (4, "I'll we've 'S '"),
            (5, letters), (6, "\U0001f600\U0001f600á ½² <|endoftext|>"), (7, "ab" * 50000),
            (None, "no id"), (3, "again"), (8, " ".join(letters))]
    encoded = bpe_encoding.encode_documents(documents(rows), RANKS)
    found = [(r.doc_id, np.frombuffer(r.tokens, "<u4").tolist(), bytes(r.decoded).decode())
             for r in bpe_encoding.decode_documents(encoded, RANKS).collect()]
    want = [(i, load_encoding(RANKS).encode_ordinary(t or ""), t or "") for i, t in rows]
    assert sorted(found, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("space", [" ", "\n", " \n\t", "\u3000"])
def test_long_white_space_is_split_like_short(space):
    for text in (f"a{space * 20_000}b c", f"{space * 20_000}", f"{space * 12_000}, 's{space * 9999}\nx"):
        assert encode_text(text, RANKS) == load_encoding(RANKS).encode_ordinary(text)


def test_millions_of_white_space_characters(documents):
    rows = [(1, "a" + " " * 2_000_000 + "b"), (2, "\n" * 2_000_000), (3, "short")]
    encoded = bpe_encoding.encode_documents(documents(rows), RANKS)
    for r in bpe_encoding.decode_documents(encoded, RANKS).collect():
        text = dict(rows)[r.doc_id]
        assert bytes(r.decoded).decode() == text
        assert np.frombuffer(r.tokens, "<u4").tolist() == encode_text(text, RANKS)


def test_empty_table(documents):
    assert bpe_encoding.encode_documents(documents([]), RANKS).count() == 0
