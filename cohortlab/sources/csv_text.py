"""CSV exports kept as text: one table row holds one whole file.

Every file has the same header. Fields are separated by commas, a field in
double quotes may hold commas and doubled quotes, and a record is one line.
An empty field is null. Text is kept exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _fields(line: Column, names: Sequence[str]) -> Column:
    return F.from_csv(line, ", ".join(f"{n} string" for n in names), CSV_OPTIONS)


def records(files: DataFrame, content: str = "content",
            keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, <header columns>)``, all fields as text: one row per record.

    The header is read from one file; the lines of a file are spread over rows
    at once, so a task holds one file's text at a time. Null or empty files and
    files with only a header give no row; no file at all gives no column.
    """
    first = files.where(F.length(content) > 0).select(
        F.split(content, "\r?\n", 2)[0].alias("header")).first()
    if first is None:
        return files.select(*keep).limit(0)
    width = first["header"].count(",") + 1
    places = [f"c{i}" for i in range(width)]
    spark = files.sparkSession
    header = spark.createDataFrame([(first["header"],)], "line string").select(
        _fields(F.col("line"), places).alias("f")).select("f.*").first()
    names = [n for n in header if n is not None]
    lines = files.select(*keep, F.posexplode(F.split(content, "\r?\n")).alias("_pos", "_line"))
    parsed = (lines.where("_pos > 0 AND _line != ''")
              .select(*keep, _fields(F.col("_line"), places[:len(names)]).alias("_f")))
    return parsed.select(*keep, *[
        F.when(F.col(f"_f.{p}") != "", F.col(f"_f.{p}")).alias(n)
        for p, n in zip(places, names)])


def infer_types(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The narrowest of int, bigint, double and string that fits every value of
    a column; a column without values is a string. One pass, one result row."""
    def fits(c: str) -> list[Column]:
        x = F.col(f"`{c}`")
        whole, number = x.rlike(WHOLE), x.rlike(NUMBER)
        return [F.bool_and(whole & x.try_cast("int").isNotNull()),
                F.bool_and(whole & x.try_cast("bigint").isNotNull()), F.bool_and(number)]

    checks = rows.agg(*[check.alias(f"{i}_{k}") for i, c in enumerate(columns)
                        for k, check in enumerate(fits(c))]).first()
    return {c: next((t for k, t in enumerate(("int", "bigint", "double")) if checks[f"{i}_{k}"]),
                    "string") for i, c in enumerate(columns)}


def read_csv_text(files: DataFrame, content: str = "content",
                  keep: Sequence[str] = ()) -> DataFrame:
    """The records of all ``files`` as one table with inferred types."""
    rows = records(files, content, keep)
    columns = rows.columns[len(keep):]
    types = infer_types(rows, columns) if columns else {}
    return rows.select(*keep, *[F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()])
