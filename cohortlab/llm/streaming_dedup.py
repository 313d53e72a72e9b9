"""Exact duplicates of texts, found by a stream with keyed state on disk.

Every arriving row carries a digest of its normalised text. A streaming
aggregation keyed by that digest keeps, without expiry, the digest, the identifier of
the row that stays and a locator of that row; its state lives in RocksDB, so it
may outgrow memory, and its checkpoint lies in the shared folder, so it survives
a lost executor. Every call starts with an empty state and digests all rows. Texts
behind a digest that was hit more than once are then compared byte by byte.

Odd input: a null text counts as empty; white-space-only texts equal the empty
one. A null identifier loses every tie. Of rows repeated whole, one stays. An
empty table gives an empty result. Columns other than the two named are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.session import run_folder
from cohortlab.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
#: At most so many digests (about 100 bytes each) are sent to every executor.
MAX_SENT_DIGESTS = 500_000
#: Memory of all state stores of an executor together; the rest is on disk.
STATE_MEMORY_MB = "256"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256_of(text: Column) -> Column:
    return F.sha2(text, 256)


def _rank(row: str = "") -> Column:
    """Sorts the row that stays first: most code points, then smallest id."""
    return F.struct((-F.col(f"{row}n_chars")).alias("shorter"),
                    F.col(f"{row}id").isNull().alias("no_id"),
                    F.col(f"{row}id").alias("id"), F.col(f"{row}locator").alias("locator"))


def digest_state(arrivals: DataFrame) -> DataFrame:
    """One row per digest seen so far: ``group_size`` and ``best``, the
    identifier and locator of the row that stays. ``arrivals`` (id, n_chars,
    locator, digest) may be a stream; there is no watermark, so no key expires."""
    return arrivals.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"),
                                          F.min(_rank()).alias("best"))


def run_stream(spark: SparkSession, arrivals_dir: str, work_dir: str,
               files_per_batch: int) -> DataFrame:
    """Feed every arrivals file that the checkpoint has not seen to the keyed
    state and return the latest state of each digest."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Many small stores would otherwise reserve far more disk than they fill.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # The stores of an executor share one bound, however many it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", STATE_MEMORY_MB)
    schema = spark.read.parquet(arrivals_dir).schema
    updates = os.path.join(work_dir, "updates")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch={batch_id}"))

    stream = (session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(arrivals_dir))
    (digest_state(stream).writeStream.outputMode("update").foreachBatch(store)
     .option("checkpointLocation", os.path.join(work_dir, "state"))
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.read.parquet(updates).groupBy("digest")
            .agg(F.max_by(F.struct("group_size", "best"), "batch").alias("latest"))
            .select("digest", "latest.*"))


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          digest: Callable[[Column], Column] = sha256_of,
                          files_per_batch: int = 10_000) -> DataFrame:
    """One row per row of ``docs``: id, keep_id (the row of its group that
    stays), group_size, kept and the digest of the normalised text.

    ``digest`` may be weak: where the byte comparison finds different texts
    behind one digest, those texts are grouped by their bytes instead.
    """
    spark = docs.sparkSession
    work_dir = run_folder(spark, "streaming-dedup")
    arrivals_dir = os.path.join(work_dir, "arrivals")
    texts = docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit("")))
                        .cast("long").alias("n_chars"),
                        without_white_space(F.col(text_col)).alias("bytes"))
    (texts.select("id", "n_chars", F.monotonically_increasing_id().alias("locator"),
                  digest(F.col("bytes")).alias("digest"))
     .write.parquet(arrivals_dir))
    arrivals = spark.read.parquet(arrivals_dir)
    if arrivals.isEmpty():
        groups = digest_state(arrivals)
    else:
        groups = run_stream(spark, arrivals_dir, work_dir, files_per_batch)

    # Up to a checked number, the digests go to the texts, which then stay in place.
    hits_dir = os.path.join(work_dir, "hits")
    groups.where("group_size > 1").select("digest").write.parquet(hits_dir)
    hits = spark.read.parquet(hits_dir)
    if hits.count() <= MAX_SENT_DIGESTS:
        hits = F.broadcast(hits)
    keyed = texts.withColumn("digest", digest(F.col("bytes")))
    compared_dir = os.path.join(work_dir, "collisions")
    (keyed.join(hits, "digest", "left_semi").groupBy("digest").agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
     .where(F.col("low") != F.col("high")).select("digest").write.parquet(compared_dir))
    collisions = spark.read.parquet(compared_dir)

    hit = arrivals.join(groups, "digest")
    columns = ["id", "keep_id", "group_size", "kept", "digest"]
    found = hit.select("id", F.col("best.id").alias("keep_id"), "group_size",
                       (F.col("locator") == F.col("best.locator")).alias("kept"), "digest")
    if not collisions.isEmpty():
        same = Window.partitionBy("digest", "bytes")
        first = same.orderBy(F.desc("n_chars"), F.asc_nulls_last("id"))
        regrouped = keyed.join(collisions, "digest", "left_semi").select(
            "id", F.first("id").over(first).alias("keep_id"),
            F.count(F.lit(1)).over(same).alias("group_size"),
            (F.row_number().over(first) == 1).alias("kept"), "digest")
        found = found.join(collisions, "digest", "left_anti").select(columns).union(regrouped)
    return found.select(columns).withColumnsRenamed({"id": id_col})


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept."""
    kept = (find_exact_duplicates(docs, id_col, text_col).where("kept")
            .select(F.col(id_col).alias("id"), "digest"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       sha256_of(without_white_space(F.col(text_col))).alias("digest"),
                       F.length(text_col).alias("n_chars"))
    same = Window.partitionBy("id", "digest").orderBy(F.desc("n_chars"))
    joined = rows.join(kept, rows["id"].eqNullSafe(kept["id"])
                       & (rows["digest"] == kept["digest"]), "left_semi")
    return (joined.withColumn("place", F.row_number().over(same)).where("place = 1")
            .select("row.*"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The duplicate group of every document and whether the document stays."""
    found = find_exact_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    return found.withColumnRenamed("digest", "text_sha256")
