"""Hand-sized cases with values worked out from the formulas."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.columns import threshold_label
from cohortlab.operators import naive_bayes as nb
from cohortlab.operators import ridge
from cohortlab.operators.features import OneHot, Scaler, pair_terms, with_pairs
from cohortlab.operators.metrics import batched_sse, evaluate_metric, ranking_auc, squared_error_summary
from cohortlab.operators.splits import (drop_columns, fold_layout, holdout_cut,
                                        kfold_assign, row_position, range_bucket)
from cohortlab.operators.stats import moments
from cohortlab.operators.versions import latest_rows


def test_mean_and_population_variance(spark):
    df = spark.createDataFrame([(0.0,), (4.0,), (None,), (float("nan"),)], "x double")
    r = moments(df, ["x"]).first()
    assert (r["n"], r["mean"], r["variance"]) == (2, 2.0, 4.0)


def test_scalers(spark):
    df = spark.createDataFrame([(0.0,), (4.0,)], "x double")
    var = Scaler.fit(df, ["x"], "variance")
    z = Scaler.fit(df, ["x"], "zscore")
    got = df.select(var.expr("x").alias("v"), z.expr("x").alias("z")).orderBy("v").collect()
    assert [(r["v"], r["z"]) for r in got] == [(-0.5, -1.0), (0.5, 1.0)]


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    s = Scaler.fit(df, ["x"], "zscore")
    assert [r[0] for r in df.select(s.expr("x")).collect()] == [0.0, 0.0]


@pytest.fixture()
def toy_model(spark):
    # x is numeric, c categorical; four rows per class.
    rows = [(1.0, "a", "yes"), (1.0, "a", "yes"), (3.0, "a", "yes"), (3.0, "b", "yes"),
            (4.0, "a", "no"), (4.0, "b", "no"), (8.0, "b", "no"), (8.0, "b", "no")]
    df = spark.createDataFrame(rows, "x double, c string, label string")
    table = nb.fit(df, "label", ["x"], ["c"])
    return table, nb.NaiveBayesModel.from_table(table, "yes", "no", ["x"], ["c"])


def test_naive_bayes_fit(toy_model):
    table, _ = toy_model
    rows = {(r["kind"], r["feature"], r["label"], r["level"]): r for r in table.collect()}
    assert rows[("gaussian", "x", "yes", None)]["mean"] == 2.0
    assert rows[("gaussian", "x", "yes", None)]["variance"] == 1.0
    assert rows[("gaussian", "x", "no", None)]["mean"] == 6.0
    assert rows[("gaussian", "x", "no", None)]["variance"] == 4.0
    assert rows[("category", "c", "yes", "a")]["prob"] == 0.75
    assert rows[("category", "c", "no", "a")]["prob"] == 0.25
    assert rows[("prior", None, "yes", None)]["prob"] == 0.5


def test_naive_bayes_log_odds(spark, toy_model):
    _, model = toy_model
    test = spark.createDataFrame([(1, 2.0, "a"), (2, 6.0, "b"), (3, 4.0, "a"),
                                  (4, 100.0, "a"), (5, None, "z")],
                                 "id int, x double, c string")
    got = {r["id"]: r for r in model.transform(test, ["id"]).collect()}
    assert got[1]["log_odds"] == pytest.approx(3.791759, abs=1e-6)
    assert got[2]["log_odds"] == pytest.approx(-8.405465, abs=1e-6)
    assert got[3]["log_odds"] == pytest.approx(0.291759, abs=1e-6)
    # Both densities underflow at 100, the log-odds stay finite.
    assert got[4]["log_odds"] == pytest.approx(-3695.708241, abs=1e-5)
    # A null value and an unseen level add nothing: the prior term alone.
    assert got[5]["log_odds"] == 0.0 and got[5]["prediction"] == "yes"


def test_threshold_label(spark):
    df = spark.createDataFrame([(0.0,), (float("nan"),), (-1e-12,)], "z double")
    got = [r[0] for r in df.select(threshold_label("z")).collect()]
    assert got == ["yes", "no", "no"]


def test_one_hot_uses_the_training_vocabulary(spark):
    train = spark.createDataFrame([("b",), ("a",)], "c string")
    test = spark.createDataFrame([("a",), ("z",)], "c string")
    oh = OneHot.fit(train, ["c"])
    assert oh.terms() == ["c_a", "c_b"]
    got = [tuple(r) for r in oh.transform(test).collect()]
    assert got == [(1.0, 0.0), (0.0, 0.0)]


def test_one_hot_name_collision():
    with pytest.raises(ValueError):
        OneHot.from_levels(["c", "c_x"], [("c", "x_y"), ("c_x", "y")])


def test_pairwise_products(spark):
    df = spark.createDataFrame([([2.0, 3.0, 5.0],)], "b array<double>")
    assert df.select(with_pairs(F.col("b"), 3)).first()[0] == [2.0, 3.0, 5.0, 6.0, 10.0, 15.0]
    assert [n for _, _, n in pair_terms(["a", "b", "c"])] == ["a_b", "a_c", "b_c"]


def test_pairwise_products_of_odd_rows(spark):
    rows = [[2.0, None, -3.0, 0.0], [None] * 4, [float("inf"), 0.0, 1.0, 2.0], None]
    df = spark.createDataFrame([(r,) for r in rows], "b array<double>")
    gap, empty, endless, none = (r[0] for r in df.select(with_pairs(F.col("b"), 4)).collect())
    assert gap == [*rows[0], None, -6.0, 0.0, None, None, -0.0] and str(gap[-1]) == "-0.0"
    assert empty == [None] * 10 and none is None
    assert np.isnan(endless[4]) and endless[5:] == [float("inf"), float("inf"), 0.0, 0.0, 2.0]
    for few in ([], [7.0]):
        one = spark.createDataFrame([(few,)], "b array<double>")
        assert one.select(with_pairs(F.col("b"), len(few))).first()[0] == few


def test_pairwise_products_need_no_list_of_pairs(spark):
    """The expression is as long for many terms as for few."""
    few, many = (len(str(with_pairs(F.col("b"), d))) for d in (10, 99))
    assert few == many


def _gram(x, t):
    z = np.hstack([np.ones((len(t), 1)), np.asarray(x)[:, None] if np.ndim(x) == 1 else x,
                   np.asarray(t)[:, None]])
    return z.T @ z


def test_ridge_small_system():
    g = _gram([0.0, 1.0, 2.0], [1.0, 3.0, 5.0])
    np.testing.assert_allclose(ridge.ridge_solve(g, 0.0), [1.0, 2.0], atol=1e-9)
    w = ridge.ridge_solve(g, 1.0)
    np.testing.assert_allclose(w, [1.0, 5.0 / 3.0], atol=1e-9)
    assert ridge.sse_from_gram(g, w) == pytest.approx(5.0 / 9.0)


def test_ridge_singular_gives_minimum_norm():
    x = np.array([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]])
    g = _gram(x, [1.0, 3.0, 5.0])
    np.testing.assert_allclose(ridge.ridge_solve(g, 0.0), [1.0, 1.0, 1.0], atol=1e-9)


@pytest.mark.parametrize("n,k,expected", [(100, 10, (11, 10)), (90, 10, (10, 10)),
                                          (5, 2, (2, 3))])
def test_fold_layout(n, k, expected):
    assert fold_layout(n, k) == expected


def test_fold_layout_overflow():
    with pytest.raises(ValueError):
        fold_layout(17, 10)


def test_fold_sizes(spark):
    df = spark.range(100).withColumnRenamed("id", "pos")
    sizes = {r["fold"]: r["count"] for r in kfold_assign(df, 100).groupBy("fold").count().collect()}
    assert sizes == {**{f: 11 for f in range(9)}, 9: 1}


def test_holdout_cut():
    assert holdout_cut(100, 0.33) == 67 and holdout_cut(10, 0.33) == 6


def test_metrics(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 2.0), (3, 3.0, 5.0)],
                               "id int, t double, prediction double")
    r = squared_error_summary(df).first()
    assert (r["n"], r["sse"]) == (3, 5.0)
    assert r["mse"] == pytest.approx(5 / 3) and r["rmse"] == pytest.approx(1.290994, abs=1e-6)
    assert batched_sse(df, "id", 2).first()["batched_sse"] == pytest.approx(2.0)
    assert batched_sse(df, "id", 3).first()["batched_sse"] == pytest.approx(5.0)
    mae = evaluate_metric(df, "mae", lambda t, p: F.avg(F.abs(t - p))).first()
    assert (mae["name"], mae["value"]) == ("mae", pytest.approx(1.0))


def test_row_position_ignores_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    for parts in (1, 7):
        d = df.repartition(parts)
        pos = row_position(d, ["k"], range_bucket(d, "k", 16))
        got = {r["k"]: r["pos"] for r in pos.collect()}
        assert got == {k: k for k in range(1000)}


def test_ranges_stay_even_beside_an_outlier(spark):
    df = spark.createDataFrame([(float(i),) for i in range(800)] + [(1e18,)], "k double")
    sizes = [r["count"] for r in
             df.groupBy(range_bucket(df, "k", 8).alias("b")).count().orderBy("b").collect()]
    assert len(sizes) == 8 and max(sizes) < 120


def test_ranking_auc(spark):
    rng = np.random.default_rng(1)
    rows = [(float(v), bool(y)) for v, y in zip(rng.integers(0, 40, 900), rng.random(900) < 0.3)]
    rows += [(math.inf, True), (math.inf, False), (math.inf, False)]
    yes, no = [v for v, y in rows if y], [v for v, y in rows if not y]
    won = sum((a < b) + (a == b) / 2 for a in yes for b in no)
    got = ranking_auc(spark.createDataFrame(rows, "v double, y boolean"), "v", "y").first()
    assert tuple(got) == (len(rows), len(yes), pytest.approx(won / len(yes) / len(no)))
    for some, want in (([], (0, 0, None)), ([(1.0, True)], (1, 1, None))):
        df = spark.createDataFrame(some, "v double, y boolean")
        assert tuple(ranking_auc(df, "v", "y").first()) == want


def test_drop_unknown_column_fails(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        drop_columns(df, ["b"])


def test_confusion_matrix_counts_every_row(spark):
    scored = spark.createDataFrame(
        [("yes", "yes"), ("yes", "no"), ("no", "no"), ("no", "no"), (None, "yes")],
        "label string, prediction string")
    got = {(r["label"], r["prediction"]): r["n"]
           for r in nb.confusion_matrix(scored).collect()}
    assert got == {("yes", "yes"): 1, ("yes", "no"): 1, ("no", "yes"): 0,
                   ("no", "no"): 2, (None, "yes"): 1}


def test_latest_rows_counts_versions_of_a_hot_key(spark):
    t = [datetime.datetime(2010, 1, d) for d in range(1, 6)]
    # Key 1 holds most rows: copies of five load times. Key 2 is stored
    # once, key 3 twice at one load time (exact copies).
    rows = ([(1, t[i % 5], f"v{i % 5}") for i in range(200)]
            + [(2, t[0], "only"), (3, t[2], "same"), (3, t[2], "same")])
    df = spark.createDataFrame(rows, "id long, loaded_at timestamp, value string")
    got = {r["id"]: (r["value"], r["versions"])
           for r in latest_rows(df, versions_col="versions").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        last = max(mine, key=lambda r: r[1])
        want[k] = (last[2], len({r[1] for r in mine}))
    assert got == want == {1: ("v4", 5), 2: ("only", 1), 3: ("same", 1)}
