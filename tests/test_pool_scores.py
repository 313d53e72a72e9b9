"""Every prospect gets a prediction, also those with missing features."""

from cohortlab.plans import ridge_jobs


def check(scored, spark, small_dir):
    pool = spark.read.parquet(f"{small_dir}/prospect_pool.parquet")
    assert pool.where("css_rank IS NULL").count() > 0
    assert scored.count() == pool.count()
    assert scored.where("predicted_gp IS NULL OR isnan(predicted_gp)").count() == 0


def test_ridge(spark, small_dir):
    check(ridge_jobs.ridge_score_pool(spark, small_dir), spark, small_dir)
