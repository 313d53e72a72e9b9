"""CSV exports read from text: hand-made odd fields, Python's csv reader on the
stored files, and the scaled table's laws."""

import csv
import io
import math

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import export_jobs
from cohortlab.sources.csv_text import read_csv_text


def test_quotes_spaces_types_and_empty_files(spark):
    # File texts made up for the test.
    texts = ['id,name,big,ratio,none\n1," Ann, ""Jr"" ",5000000000,NaN,\n2,  bo ,1,,\n',
             "id,name,big,ratio,none\n", "id,name,big,ratio,none\n2,  bo ,1,,\n3,,2,1.5,", "", None]
    got = read_csv_text(spark.createDataFrame([(t,) for t in texts], "content string"))
    assert [t for _, t in got.dtypes] == ["int", "string", "bigint", "double", "string"]
    rows = sorted((tuple(r) for r in got.collect()), key=lambda r: r[0])
    assert rows[0][:3] == (1, ' Ann, "Jr" ', 5_000_000_000) and math.isnan(rows[0][3])
    assert rows[1:] == [(2, "  bo ", 1, None, None), (2, "  bo ", 1, None, None),
                        (3, None, 2, 1.5, None)]


def test_no_files(spark):
    assert read_csv_text(spark.createDataFrame([], "content string")).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_scan_matches_the_csv_module(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = export_jobs.csv_scan(spark, base)
    want = []
    for r in spark.read.parquet(f"{base}/csv_exports.parquet").collect():
        header, *lines = csv.reader(io.StringIO(r["content"] or ""))
        assert header == got.columns
        want += lines
    kinds = dict(got.dtypes)
    assert kinds["id"] == "bigint" and kinds["overall"] == "int" and kinds["height"] == "double"
    casts = {"string": str, "int": int, "bigint": int, "double": float}
    typed = [tuple(None if v == "" else casts[kinds[c]](v) for c, v in zip(got.columns, line))
             for line in want]
    assert sorted(map(repr, typed)) == sorted(repr(tuple(r)) for r in got.collect())


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_normalized_table_spans_zero_to_one(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = export_jobs.normalized_table_from_exports(spark, base)
    assert got.schema.simpleString() == spark.read.parquet(
        f"{base}/draft_normalized.parquet").schema.simpleString()
    assert got.count() == export_jobs.csv_scan(spark, base).select("id").distinct().count()
    for c in (c for c in got.columns if c.endswith("_norm")):
        low, high = got.where(~F.isnan(c)).agg(F.min(c), F.max(c)).first()
        assert (low, high) == (0.0, 1.0)
