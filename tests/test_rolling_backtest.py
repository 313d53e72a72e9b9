"""The ridge study year by year against its single-year form and plain counts."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import ridge
from cohortlab.operators.splits import hex_prefix_bucket, row_position, rows_ahead, seeded_shuffle
from cohortlab.plans import draft, ridge_jobs, scaling_jobs
from cohortlab.plans.scaling_jobs import ridge_rolling_backtest, ridge_scaling_study


def test_years(spark, small_dir):
    found = {r.draft_year: r for r in ridge_rolling_backtest(spark, small_dir).collect()}
    rows = ridge_jobs.regression_rows(spark, small_dir, range(2000, 2012), []).select(
        "draft_year", draft.TARGET).toPandas()
    games = {y: g[draft.TARGET].to_numpy() for y, g in rows.groupby("draft_year")}
    assert sorted(found) == [y for y in sorted(games) if all(y - k in games for k in (1, 2, 3))]
    for year, r in found.items():
        train = np.concatenate([games[year - k] for k in (1, 2, 3)])
        assert (r.n_train, r.n_test) == (len(train), len(games[year]))
        assert r.baseline_rmse == pytest.approx(((games[year] - train.mean()) ** 2).mean() ** 0.5)
    chosen = ridge_scaling_study(spark, small_dir).filter(
        "scale = 'std' AND fitted_on = 'train' AND chosen").first()
    same = found[2007]
    assert same.lam_idx == chosen.lam_idx
    assert (same.validation_rmse, same.test_rmse) == pytest.approx(
        (chosen.validation_rmse, chosen.test_rmse), rel=1e-6)


def test_rows_of_all_years_are_numbered_once(spark, small_dir, monkeypatch):
    """The backtest numbers no year's rows by themselves."""
    monkeypatch.setattr(ridge_jobs, "number_rows", None)
    assert ridge_rolling_backtest(spark, small_dir).count() > 1


def test_only_what_the_fits_read_is_dealt_out(spark, small_dir, monkeypatch):
    """Neither load times nor shuffle keys travel with the numbered rows."""
    stored, store = [], scaling_jobs.reliable_checkpoint
    monkeypatch.setattr(scaling_jobs, "reliable_checkpoint", lambda df: stored.append(df) or store(df))
    ridge_rolling_backtest(spark, small_dir)
    plan = stored[-1]._jdf.queryExecution().optimizedPlan().toString()
    dealt = re.search(r"RepartitionByExpression .*\n.*Project \[(.*)\]", plan)[1]
    assert set(re.findall(r"(\w+)#", dealt)) == {"_bucket", "id", "draft_year", *draft.REG_USED}


def test_places_by_keys_made_on_both_sides(spark):
    """Repeated and missing ids and groups get the places they get with stored keys."""
    rows = spark.range(60).select(F.when(F.col("id") % 9 > 0, F.col("id") % 40).alias("id"),
                                  F.when(F.col("id") % 7 > 0, F.col("id") % 3).alias("year"))
    order, bucket, names = ["shuffle_key", "id"], hex_prefix_bucket("shuffle_key", 1), {0: "a", 2: "b"}
    stored = rows_ahead(seeded_shuffle(rows), order, bucket, "year", names).drop("shuffle_key")
    made = rows_ahead(rows, order, bucket, "year", names, seeded_shuffle)
    assert made.columns == ["id", "year", "a", "b"]
    # Rows of one id have no order among themselves, so their places are compared as a set.
    places = [df.groupBy("id").agg(F.sort_array(F.collect_list("year")), F.min("a"), F.min("b"))
              .collect() for df in (stored, made)]
    assert sorted(places[0], key=str) == sorted(places[1], key=str) and len(places[0]) > 30


def test_places_among_groups_add_up_to_positions(spark):
    rows = seeded_shuffle(spark.range(500).withColumn("year", (F.col("id") * 7 % 5).cast("int")))
    order, bucket = ["shuffle_key", "id"], hex_prefix_bucket("shuffle_key", 1)
    ahead = rows_ahead(rows, order, bucket, "year", {y: f"y{y}" for y in range(5)})
    for years in ([0], [1, 2, 3], [0, 4]):
        some = F.col("year").isin(years)
        want = row_position(rows.filter(some), order, bucket).select("id", "pos").collect()
        got = ahead.filter(some).select("id", sum(F.col(f"y{y}") for y in years).alias("pos")).collect()
        assert sorted(got) == sorted(want) and len(got) == 100 * len(years)


def test_fit_without_a_matrix_gives_the_same_weights(spark, small_dir, monkeypatch):
    """Few terms, so that both ways can fit them."""
    prep = ridge_jobs.prepare(spark, small_dir, interactions=False)
    direct = ridge_jobs._fixed_weights(prep, 1.0)
    monkeypatch.setattr(ridge, "MAX_TERMS", 2)
    np.testing.assert_allclose(ridge_jobs._fixed_weights(prep, 1.0), direct, atol=1e-5)
