"""Which pages to keep, judged by their address alone.

Rules name a host and the beginning of a path. Addresses that a rule fits carry
its verdict as their label; gradient-boosted trees learn from them how allowed and
blocked addresses look, and judge the rest.

Odd input: a null address, or one without ``://``, has an empty host and path and
is judged by the trees. Repeated rows are judged each. Columns other than the two
named are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "host_parts", "suffix_blocked"]
#: About so many addresses that rules fit, chosen by hash, train the trees. This
#: also bounds the table of suffixes.
TRAINING_ROWS = 20_000


def with_address_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` plus host (A-Z in lower case) and path."""
    url, pattern = F.coalesce(F.col(url_col), F.lit("")), r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase,
                            string.ascii_lowercase),
        "path": F.regexp_extract(url, pattern, 2)})


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, both null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col(
            "path").startswith("/" + path)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, said).otherwise(verdict)
    return rule, verdict


def lexical_features(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` (with host and path) plus one column for each lexical feature."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    length = F.length(url)
    chars = F.split(url, "")
    counts = F.transform(F.array_distinct(chars), lambda c: length - F.length(
        F.replace(url, c, F.lit(""))))
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, n: total - F.when(
        n > 0, n / length * F.log2(n / length)).otherwise(0.0))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return pages.withColumns({
        "length": length.cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "digits": F.when(length > 0, F.regexp_count(url, F.lit("[0-9]")) / length).otherwise(0.0),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")).cast("double"),
        "host_parts": F.size(F.split("host", r"\.")).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule (null if none fits) and verdict,
    allow or block. Where rules give one verdict only, or fit no page, the trees
    have nothing to tell apart: the rest gets that verdict, or allow."""
    rows = with_address_parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    rule, verdict = matching_rule(rules)
    rows = lexical_features(rows.withColumns({"rule": rule, "said": verdict}))
    labelled = rows.where("said IS NOT NULL").withColumn(
        "label", (F.col("said") == "block").cast("double"))
    seen = labelled.agg(F.count("label"), F.avg("label")).first()
    blocked = seen[1] or 0.0
    columns = ["id", "host", "path", "rule"]
    if not 0 < blocked < 1:
        only = "block" if blocked else "allow"
        return rows.select(*columns, F.coalesce("said", F.lit(only)).alias("verdict")
                           ).withColumnRenamed("id", id_col)

    share = min(1.0, TRAINING_ROWS / seen[0])
    # With the id, copies of one address are drawn one by one.
    sample = labelled.where(F.pmod(F.xxhash64("id", "url"), F.lit(1_000_000)) < share * 1_000_000)
    # Few rows of a suffix say little: ten rows of the overall share are added.
    suffixes = sample.groupBy("suffix").agg(
        ((F.sum("label") + 10 * blocked) / (F.count("label") + 10)).alias("suffix_blocked"))

    def featured(part: DataFrame) -> DataFrame:
        known = part.join(F.broadcast(suffixes), "suffix", "left")
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            known.fillna({"suffix_blocked": blocked}))

    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(
        featured(sample).select("features", "label").coalesce(4))
    judged = trees.transform(featured(rows))
    blocks = vector_to_array("probability")[1] >= 0.5
    return judged.select(*columns, F.coalesce("said", F.when(blocks, "block").otherwise("allow"))
                         .alias("verdict")).withColumnRenamed("id", id_col)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the address of every page."""
    return judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]))
