"""Lines that many documents share: kept in one document, dropped elsewhere.

Lines are compared by key: stripped of ASCII white space at both ends, A-Z in
lower case. Only keys, hashed, are shuffled to count their documents. A common
key is folded on the map side before it moves.

Odd input: a null or empty text is one empty line. Rows that repeat a document
id count as one document. Columns other than the two named are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.tables import read_table

ENDS = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lines_without(lines: Column, dropped: Column) -> Column:
    """The lines, put together again by position, except the dropped positions."""
    positions = F.sequence(F.lit(0), F.size(lines) - 1)
    return F.array_join(F.transform(F.array_except(positions, dropped),
                                    lambda at: F.get(lines, at)), "\n")


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """One row per row of ``docs``: id, text without the common lines, n_lines
    (before dropping) and n_dropped.

    A line goes when its key has ``min_chars`` code points or more, stands in
    ``min_documents`` documents or more, and a larger document id holds it too.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    keys = (rows.select("id", "version", F.posexplode(F.split("text", "\n", -1))
                        .alias("position", "line"))
            .select("id", "version", "position", F.btrim("line", F.lit(ENDS)).alias("line"))
            .where(F.length("line") >= min_chars)
            .select("id", "version", "position",
                    F.unhex(F.md5(lower_ascii(F.col("line")))).alias("key")))
    common = (keys.groupBy("key", "id").agg(F.lit(1).alias("one"))
              .groupBy("key").agg(F.count(F.lit(1)).alias("documents"),
                                  F.max("id").alias("last_id"))
              .where(F.col("documents") >= min_documents))
    dropped = (keys.join(common, "key").where(~F.col("id").eqNullSafe(F.col("last_id")))
               .groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version"))
               .agg(F.collect_set("position").alias("dropped")))
    joined = rows.join(dropped, rows["id"].eqNullSafe(dropped["of_id"])
                       & (rows["version"] == dropped["of_version"]), "left")
    lines = joined.select("id", "text", "dropped", F.split("text", "\n", -1).alias("lines"))
    return lines.select(
        F.col("id").alias(id_col),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(lines_without(F.col("lines"), F.col("dropped"))).alias(text_col),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def common_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as common, and the digest
    of the text that is left."""
    kept = drop_common_lines(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
