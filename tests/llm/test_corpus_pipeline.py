"""Every stage of the pipeline on the smallest table and on odd rows. The
credential is made up for the test."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_stages(spark, scratch, request, name):
    folder = request.getfixturevalue(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for number, (stage, step) in enumerate(corpus_pipeline.STAGES):
        kept = step(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/{stage}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{stage}")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > 0
    assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_one_of_near_copies_stays(spark, documents):
    words = [f"word{i * i % 997}" for i in range(3000)]
    changed = " ".join(words[:1500] + ["another"] + words[1501:])
    docs = documents([(3, " ".join(words)), (2, changed), (8, "different " * 9), (None, "no id")])
    left = corpus_pipeline.without_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "8", "None"]


def test_masked_text_is_counted_anew(spark):
    docs = spark.createDataFrame(
        [(1, "password=hunter2222", "en", "a", 19), (2, None, None, None, None), (3, "x", "en", "a", 7)],
        "doc_id long, text string, lang string, source string, n_chars long")
    rows = {r.doc_id: (r.text, r.n_chars) for r in
            corpus_pipeline.with_secrets_masked(spark, docs, "").collect()}
    assert rows == {1: ("[secret]", 8), 2: (None, None), 3: ("x", 7)}


def test_empty_tables(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_masking_leaves_other_columns_alone(spark, documents):
    """Names that the stage uses itself may stand in the table."""
    docs = documents([(1, "token=abcdefgh"), (2, None)]).selectExpr(
        "*", "7L AS n_chars", "1 AS before", "2 AS known_spans")
    masked = corpus_pipeline.with_secrets_masked(spark, docs, "")
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [(1, "[secret]", "en", 8, 1, 2), (2, None, "en", 7, 1, 2)]
