"""Common lines against a plain count in Python."""

import hashlib
from collections import defaultdict

import pytest

from cohortlab.llm import line_dedup

ENDS = " \t\n\x0b\f\r"
COMMON = "This line stands in many documents, word for word."
ROWS = ([(i, f"own {i}\n  {COMMON.upper() if i % 2 else COMMON}\t\nlast") for i in range(7)]
        + [(20, f"{COMMON}\n{COMMON}"), (21, None), (22, ""), (23, "\n\n"), (24, "short\n" * 3),
           (5, "another row of document five"), (25, "é" * 39), (26, "x\r\ny z"),
           (27, f"{COMMON}\n" * 4000), (None, COMMON), (6, f"own 6\n  {COMMON}\t\nlast")])


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(ENDS))
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    last = {k: max(x for x in ids if x is not None) for k, ids in holders.items() if len(ids) >= 5}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(key(x), i) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_odd_rows(documents):
    found = line_dedup.drop_common_lines(documents(ROWS))
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(ROWS)


def test_empty_table(documents):
    assert line_dedup.drop_common_lines(documents([])).count() == 0


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_whole_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "text").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in expected(rows)]
    found = line_dedup.common_line_removal(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
