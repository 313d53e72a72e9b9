"""Toxicity scores against held-out labels."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import toxicity


def test_held_out_labels(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    scored = toxicity.toxicity_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    cells = {(r.toxic, r.predicted): r["count"] for r in scored.where("held_out")
             .join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    caught = cells[1, 1] / (cells[1, 1] + cells.get((1, 0), 0))
    blamed = cells.get((0, 1), 0) / (cells[0, 0] + cells.get((0, 1), 0))
    assert caught > 0.85 and blamed < 0.01
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, "you are an idiot"), (4, "a calm sentence"), (None, "no id"),
            (3, "you are an idiot"), (6, "calm words " * 20000)]
    labels = spark.createDataFrame([(4, None), (None, 1), (2, 0), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(rows), labels)
    docs = documents(rows).withColumn("score", F.lit("clash"))
    scores = {r.doc_id: r.made for r in toxicity.score_toxicity(docs, model, score_col="made").collect()}
    assert scores[3] >= 0.7 > max(v for k, v in scores.items() if k != 3)
    assert scores[1] == scores[2]
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "2", "4", "6", "None"]


def test_nothing_to_learn_from(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents([]), labels).count() == 0
    assert toxicity.drop_toxic(documents([(1, "what a pathetic clown"), (2, "fine")]), labels).count() == 1


def test_held_out_third(spark):
    import zlib
    rows = spark.range(50).select("id", toxicity.held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in rows)
    assert spark.range(1).selectExpr("CAST(NULL AS long) AS doc_id").select(
        toxicity.held_out()).first()[0] is False


def test_label_model_outvotes_a_wrong_label():
    np = pytest.importorskip("numpy")
    fired = np.zeros((400, 6), "f4")
    fired[:100, :5] = np.random.default_rng(1).random((100, 5)) < 0.7
    given = np.r_[np.ones(100, int), np.zeros(300, int)]
    given[0], fired[0] = 0, [1, 1, 1, 1, 1, 0]
    p = toxicity.posterior_labels(fired, given)
    assert p[0] > 0.5 and p[200] < 0.05
