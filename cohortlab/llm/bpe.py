"""Byte-level BPE vocabularies stored as ranks (one ``base64 id`` line per token)."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Matches any text as one word.
WHOLE = "(?s).+"
#: The vocabulary library's own word split overflows its stack on a million
#: characters of white space in a row. Texts with such a run are split here.
LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN):
    """The vocabulary as a tiktoken encoding without special tokens."""
    import tiktoken
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern,
                             mergeable_ranks=read_ranks(path), special_tokens={})


def encode_text(text: str, path: str) -> list[int]:
    """The token ids of a text of any length."""
    if not LONG_SPACE.search(text):
        return load_encoding(path).encode_ordinary(text)
    import regex
    encoding = load_encoding(path, WHOLE)
    return [i for word in regex.findall(SPLIT_PATTERN, text) for i in encoding.encode_ordinary(word)]
