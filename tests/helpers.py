"""Comparison helpers for tests: rows of a Spark result against rows of a
DuckDB query, matched after sorting, with a relative tolerance on doubles."""

import datetime
import math

import duckdb

TABLES = ["draft_normalized", "draft_preprocessed", "prospect_pool", "cohort_plan",
          "lambda_grid"]


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (0, f"{v:.5e}")
    if isinstance(v, datetime.datetime):
        return (0, v.replace(tzinfo=None).isoformat())
    return (0, repr(v))


def _close(a, b, rel=1e-7, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows, duck_rows, key_len=None, rel=1e-7):
    """Rows match one to one (order free). ``key_len`` leading columns form
    an exact key; without it whole rows are sorted."""
    def sort_key(r):
        return tuple(_key(v) for v in (r[:key_len] if key_len else r))
    a = sorted((tuple(r) for r in spark_rows), key=sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"
