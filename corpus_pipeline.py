"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir) and returns what it keeps of ``docs``,
with the columns of the documents table; the last returns the packed pieces.
Stages are written to the shared folder and read again, so each works on a
stored table and a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.bpe import tokenizer_file
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.secret_scan import mask_secrets
from cohortlab.llm.simhash_dedup import near_duplicate_groups
from cohortlab.llm.streaming_dedup import drop_exact_duplicates
from cohortlab.llm.toxicity import drop_toxic
from cohortlab.session import run_folder
from cohortlab.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return drop_toxic(docs, read_table(spark, base_dir, "labels", ["doc_id", "toxic"]))


def without_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group that is equal but for white space."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate component.
    Documents without an id can't be told apart and all stay."""
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BITS)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def with_secrets_masked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, secrets in their texts masked and n_chars counted anew."""
    masked = mask_secrets(docs.select(F.struct("*").alias("before"), "text"))
    changed = ~F.col("text").eqNullSafe(F.col("before.text"))
    n_chars = F.when(changed, F.length("text").cast("long")).otherwise(F.col("before.n_chars"))
    return masked.select(F.col("before").withField("text", F.col("text"))
                         .withField("n_chars", n_chars).alias("after")).select("after.*")


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("secrets", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, base_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
