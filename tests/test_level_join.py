"""Naive Bayes scores by join against the inlined model, and a column with very
many levels."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import level_join, naive_bayes as nb

ROWS = [(i, "yes" if i % 3 else "no", float(i % 7), "hot" if i % 2 else f"team{i % 11}",
         None if i % 5 == 0 else "LRC"[i % 3]) for i in range(400)]
SCHEMA = "id long, label string, size double, team string, side string"


def test_equals_the_inlined_model(spark):
    """Nulls, NaN, unseen levels and a level that half of the rows share."""
    df = spark.createDataFrame(ROWS, SCHEMA)
    odd = spark.createDataFrame([(900, None, float("nan"), "unseen", None), (901, None, None, None, "L"),
                                 (901, None, None, None, "L")], SCHEMA)
    table = nb.fit(df, "label", ["size"], ["team", "side"])
    scored = df.unionByName(odd)
    assert level_join.hot_levels(scored, ["team"])["team"].count("hot") == 1
    want = nb.NaiveBayesModel.from_table(table, numeric=["size"], categorical=["team", "side"])
    want = sorted(map(tuple, want.transform(scored, ["id", "team"]).collect()), key=str)
    for limit in (0, 1000):
        got = level_join.score(scored, table, ["size"], ["team", "side"], ["id", "team"], max_rows=limit)
        assert got.columns == ["id", "team", "log_odds", "prediction"]
        got = sorted(map(tuple, got.collect()), key=str)
        assert [(g[0], g[1], g[3]) for g in got] == [(w[0], w[1], w[3]) for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_a_million_levels(spark):
    """Every level is seen once, in one class, so its ratio is known."""
    n = 1_000_000
    df = spark.range(n).select("id", F.when(F.col("id") % 2 == 0, "yes").otherwise("no").alias("label"),
                               F.concat(F.lit("v"), "id").alias("code"))
    table = nb.fit(df, "label", [], ["code"])
    scored = level_join.score(df, table, [], ["code"])
    ratio = math.log((2 / n) / 1e-9)
    row = scored.agg(F.count("*"), F.min("log_odds"), F.max("log_odds"),
                     F.count_if((F.col("prediction") == "yes") == (F.col("id") % 2 == 0))).first()
    assert tuple(row) == (n, pytest.approx(-ratio), pytest.approx(ratio), n)
