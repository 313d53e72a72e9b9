import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""
    def build(rows, parts=3):
        return spark.createDataFrame([(i, t, "en") for i, t in rows], DOCUMENTS).repartition(parts)
    return build


@pytest.fixture(scope="session")
def sample(spark, small_dir):
    """The smallest documents table, as (doc_id, text) pairs and its folder."""
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text) for r in rows]
