"""Streams split into several loads, stopped and restarted; staged jobs
resumed; the leave-one-year-out model against a refit per year."""

import os
import shutil

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import naive_bayes as nb
from cohortlab.operators.versions import latest_rows
from cohortlab.plans import draft
from cohortlab.plans import maintenance_jobs as M
from cohortlab.plans import naive_bayes_jobs as J
from cohortlab.plans import stream_jobs as S
from cohortlab.session import fingerprint, run_folder
from cohortlab.sources.files import source_key
from cohortlab.streaming.naive_bayes_stream import stream_class_statistics
from cohortlab.streaming.upsert import last_commit, stream_latest_versions

from helpers import assert_same_rows


def _split_loads(odd_dir, folder, parts):
    """Write the table as ``parts`` files in reverse row order, so later
    loads of a player often arrive before earlier ones."""
    table = pq.read_table(os.path.join(odd_dir, "draft_normalized.parquet"))
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"load-{k:02d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def test_stream_upsert_survives_a_restart(spark, odd_dir, scratch):
    source = os.path.join(scratch, "loads")
    os.makedirs(source)
    staged = os.path.join(scratch, "later")
    os.makedirs(staged)
    paths = _split_loads(odd_dir, staged, 6)
    root = os.path.join(scratch, "upsert")
    for p in paths[:3]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    stream_latest_versions(spark, source, root, max_files_per_trigger=1)
    for p in paths[3:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    got = stream_latest_versions(spark, source, root, max_files_per_trigger=2)
    want = latest_rows(spark.read.parquet(os.path.join(odd_dir, "draft_normalized.parquet")))
    cols = ["id", "draft_year", "sum_7yr_gp", "gp_greater_than_0", "loaded_at"]
    assert_same_rows(got.select(*cols).collect(), want.select(*cols).collect(), 1)
    again = stream_latest_versions(spark, source, root)
    assert again.count() == got.count()


def test_stream_statistics_match_a_batch_fit(spark, odd_dir, scratch):
    source = os.path.join(scratch, "loads")
    os.makedirs(source)
    _split_loads(odd_dir, source, 4)
    raw = spark.read.parquet(source)
    numeric, categorical = draft.nb_features(raw)
    keep = draft.years_filter(draft.NB_TRAIN_YEARS) & F.col(draft.LABEL).isNotNull()
    got = stream_class_statistics(spark, source, os.path.join(scratch, "nb"), draft.LABEL,
                                  numeric, categorical, keep, max_files_per_trigger=1)
    want = nb.fit(raw.filter(keep), draft.LABEL, numeric, categorical)
    order = ["kind", "feature", "label", "level"]
    assert_same_rows(got.select(*order, "n", "mean", "variance", "prob").collect(),
                     want.select(*order, "n", "mean", "variance", "prob").collect(), 4, rel=1e-9)


def test_nightly_refresh_resumes(spark, small_dir, scratch):
    run = os.path.join(scratch, "nightly")
    # A run stopped after its first step: only the merged table exists.
    stream_latest_versions(spark, os.path.join(small_dir, "draft_preprocessed.parquet"),
                           os.path.join(run, "current"))
    assert not os.path.exists(os.path.join(run, "runs"))
    resumed = M.nightly_draft_refresh(spark, small_dir, out_dir=run).collect()
    fresh = M.nightly_draft_refresh(spark, small_dir, out_dir=os.path.join(scratch, "n2"))
    assert_same_rows(resumed, fresh.collect(), 1)
    assert_same_rows(M.nightly_draft_refresh(spark, small_dir, out_dir=run).collect(),
                     resumed, 1)


@pytest.fixture()
def growing_dir(spark, small_dir, scratch):
    """The small tables, the draft tables as folders that later loads can join."""
    base = os.path.join(scratch, "tables")
    os.makedirs(base)
    for t in ("draft_preprocessed", "draft_normalized"):
        spark.read.parquet(f"{small_dir}/{t}.parquet").write.parquet(f"{base}/{t}.parquet")
    shutil.copy(f"{small_dir}/prospect_pool.parquet", base)
    return base


def _later_load(spark, base, table):
    """One player's row as a load of the year 2090, with values made up for the test."""
    row = latest_rows(spark.read.parquet(f"{base}/{table}.parquet")).orderBy("id").limit(1)
    weight = "weight" if table == "draft_preprocessed" else "weight_norm"
    return row.withColumns({"loaded_at": F.lit("2090-01-01").cast("timestamp_ntz"),
                            "sum_7yr_gp": F.lit(777.0), weight: F.lit(0.5)}).toArrow()


def test_later_load_replaces_only_its_player(spark, growing_dir, scratch):
    out = os.path.join(scratch, "versions")
    before = {r["id"]: r for r in M.current_player_versions(spark, growing_dir, out).collect()}
    load = _later_load(spark, growing_dir, "draft_preprocessed")
    # The next delivery holds the new load alone.
    later = os.path.join(scratch, "later")
    os.makedirs(later)
    pq.write_table(load, os.path.join(later, "draft_preprocessed.parquet"))
    for _ in range(2):
        after = {r["id"]: r for r in M.current_player_versions(spark, later, out).collect()}
        changed = [i for i in before if before[i] != after[i]]
        assert after.keys() == before.keys() and changed == load.column("id").to_pylist()
        assert after[changed[0]]["sum_7yr_gp"] == 777.0
        assert after[changed[0]]["versions"] == before[changed[0]]["versions"] + 1


def test_nightly_refresh_merges_a_later_load(spark, growing_dir, scratch):
    out = os.path.join(scratch, "nightly")
    M.nightly_draft_refresh(spark, growing_dir, out)
    load = _later_load(spark, growing_dir, "draft_preprocessed")
    pq.write_table(load, f"{growing_dir}/draft_preprocessed.parquet/later.parquet")
    got = M.nightly_draft_refresh(spark, growing_dir, out)
    assert_same_rows(got.collect(), M.score_prospect_pool(spark, growing_dir).collect(), 1)
    assert last_commit(spark, os.path.join(out, "current", "table")) == 1


def test_stream_jobs_keep_their_state_when_loads_arrive(spark, growing_dir):
    S.stream_upsert_draft_rows(spark, growing_dir)
    S.streaming_naive_bayes_update(spark, growing_dir)
    load = _later_load(spark, growing_dir, "draft_normalized")
    source = f"{growing_dir}/draft_normalized.parquet"
    pq.write_table(load, f"{source}/later.parquet")
    got = S.stream_upsert_draft_rows(spark, growing_dir)
    want = latest_rows(spark.read.parquet(source)).select(*got.columns)
    assert_same_rows(got.collect(), want.collect(), 1)
    root = run_folder(spark, "stream_upsert_draft_rows", fingerprint(source_key(spark, source)))
    assert last_commit(spark, os.path.join(root, "table")) == 1
    con = duckdb.connect()
    con.execute(f"CREATE VIEW draft_normalized AS FROM read_parquet('{source}/*.parquet')")
    model = S.streaming_naive_bayes_update(spark, growing_dir)
    assert_same_rows(model.collect(),
                     con.execute(S.STREAMING_NAIVE_BAYES_UPDATE_SQL).fetchall(), 4)


def test_model_table_round_trip(spark, small_dir, scratch):
    direct = J.naive_bayes_draft_job(spark, small_dir, out_dir=os.path.join(scratch, "a"))
    loaded = J.naive_bayes_model_roundtrip(spark, small_dir, out_dir=os.path.join(scratch, "b"))
    assert_same_rows(direct.select("id", "log_odds", "prediction").collect(),
                     loaded.collect(), 1, rel=1e-15)


def test_leave_one_year_out_matches_refits(spark, odd_dir):
    got = {r["draft_year"]: r for r in J.naive_bayes_leave_one_year_out(spark, odd_dir).collect()}
    cur = draft.current_rows(spark, odd_dir, draft.NORMALIZED)
    numeric, categorical = draft.nb_features(cur)
    for year in sorted(got):
        table = nb.fit(cur.filter(F.col("draft_year") != year), draft.LABEL, numeric,
                       categorical)
        model = nb.NaiveBayesModel.from_table(table, "yes", "no", numeric, categorical)
        scored = model.transform(cur.filter(F.col("draft_year") == year),
                                 ["id", F.col(draft.LABEL).alias("label")])
        acc = nb.accuracy(scored).first()
        assert (got[year]["test_rows"], got[year]["correct"]) == (acc["test_rows"],
                                                                  acc["correct"])


def test_validation_counts_every_stored_row(spark, odd_dir):
    fails = M.validation_failures(spark, odd_dir)
    raw = spark.read.parquet(os.path.join(odd_dir, "draft_preprocessed.parquet"))
    bad_labels = raw.filter(~F.coalesce(F.col(draft.LABEL).isin("yes", "no"),
                                        F.lit(False))).count()
    assert fails.filter("source_table = 'draft_preprocessed' AND reason = 'label'").count() \
        == bad_labels


def test_current_rows_are_idempotent(spark, odd_dir):
    cur = draft.current_rows(spark, odd_dir, draft.PREPROCESSED)
    again = latest_rows(cur)
    assert cur.count() == again.count() == cur.select("id").distinct().count()
    assert cur.exceptAll(again).count() == 0
