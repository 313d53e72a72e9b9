"""Scaled vectors and predictions made from them: equal to the column-wise way, and in
generated code that the JVM still compiles."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import ridge
from cohortlab.operators.features import OneHot, Scaler
from cohortlab.operators.stats import moments, moments_of_many
from cohortlab.plans import ridge_jobs

HUGE_METHOD = 8000  # bytes of one method, beyond which the JVM only interprets it


def test_vector_equals_single_columns(spark):
    rows = spark.createDataFrame(
        [("a", 1.0, 5.0), ("a", 3.0, 5.0), ("a", None, None), ("b", float("nan"), 2.0),
         ("b", 4.0, 8.0), ("b", 6.0, 9.0), ("other", 1.0, 1.0), (None, 2.0, 2.0)],
        "split string, x double, y double")
    for by in ("split", None):
        scaler = Scaler.fit(rows.filter("split IN ('a', 'b')"), ["x", "y"], "zscore", by)
        got = rows.select(scaler.vector(["x", "y"]).alias("v"),
                          F.array(scaler.expr("x"), scaler.expr("y")).alias("want")).collect()
        assert all(r["v"] == r["want"] for r in got) and len(got) == 8


def test_indicator_vector(spark):
    rows = spark.createDataFrame([("p", 1), ("q", None), (None, 2)], "c string, n int")
    onehot = OneHot.from_levels(["c", "n", "none"], [("c", "q"), ("c", "p"), ("n", "2")])
    assert [r[0] for r in rows.select(onehot.vector()).collect()] == [
        [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]


def test_generated_code_stays_compilable(spark, small_dir, capsys):
    ridge_jobs.prepare(spark, small_dir).base().explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < HUGE_METHOD


@pytest.mark.parametrize("interactions", [True, False])
def test_ridge_prediction(spark, interactions):
    rows = spark.createDataFrame([(1, [2.0, 3.0, 5.0]), (2, [1.0, None, 1.0])],
                                 "id long, _base array<double>")
    weights = np.array([1.0, 10.0, 100.0, 1000.0, 1e4, 1e5, 1e6][:7 if interactions else 4])
    got = {r["id"]: r["prediction"] for r in ridge.predict(
        rows, weights, 3, ["id"], interactions).collect()}
    products = 6e4 + 10e5 + 15e6 if interactions else 0.0
    assert got == {1: pytest.approx(5321.0 + products), 2: None}


def test_moments_of_many_columns_equal_those_of_few(spark):
    # Made-up values with a gap, a NaN and a column without any value.
    rows = spark.createDataFrame(
        [("a", 1.0, None, 3), ("a", 4.0, None, 5), ("b", float("nan"), None, 1), (None, None, None, 3)],
        "g string, x double, y double, n int")
    for by in ([], ["g"]):
        few, many = ({(r["g"] if by else None, r["column"]): (r["n"], r["mean"], r["variance"])
                      for r in make(rows, ["x", "y", "n"], by).collect()}
                     for make in (moments, moments_of_many))
        assert many == few
