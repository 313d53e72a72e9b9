"""Writing and reading result tables.

* Parquet tables for models and scored rows (full double precision).
* Tab-separated text with a header for result tables meant for people.
* Stages: a table written once per run folder, with a completion marker, so
  a job stopped half way resumes from the stages it finished.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing that folder) and return the table
    read back, so later steps read the stored rows, not the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tsv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Tab-separated text with a header line. Doubles are written with
    Java's shortest round-trip form, so they read back unchanged.

    ``single_file`` is for small result tables (an error curve, a report):
    their rows are gathered in one task so the folder holds one file.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("sep", "\t").option("header", True)
     .csv(path))


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_tsv`` with its schema."""
    return (spark.read.option("sep", "\t").option("header", True)
            .schema(schema).csv(path))


def _marker(path: str) -> str:
    return path.rstrip("/") + ".done"


def stage_done(spark: SparkSession, path: str) -> bool:
    """Whether the stage at ``path`` finished (its marker was written)."""
    try:
        spark.read.parquet(_marker(path)).limit(1).collect()
        return True
    except AnalysisException:
        return False


def run_stage(spark: SparkSession, path: str,
              build: Callable[[], DataFrame]) -> DataFrame:
    """Write ``build()`` to ``path`` unless an earlier run finished it, then
    read the stored table.

    The marker is written only after the table's own commit, so a stop
    between the two simply reruns the stage (the write replaces the folder).
    """
    if not stage_done(spark, path):
        build().write.mode("overwrite").parquet(path)
        spark.range(1).write.mode("overwrite").parquet(_marker(path))
    return spark.read.parquet(path)


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> list[tuple]:
    """(files, digest of names, lengths and modification times) of each path.

    Uses the ``binaryFile`` source with the content column pruned, so only
    file metadata is listed; the driver receives one row per path. A changed
    or added input file changes the result.
    """
    digest = F.xxhash64("path", "length", F.col("modificationTime").cast("string"))
    return [tuple(spark.read.format("binaryFile").load(p)
                  .agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(38,0)")).cast("string"))
                  .first()) for p in paths]


def source_key(spark: SparkSession, path: str) -> tuple:
    """What names a table as a source of loads over time.

    A folder grows by further files and keeps its name, so state built from it
    stays valid. A table stored as one file can only be replaced whole, so a
    changed file counts as another source.
    """
    _, name = stream_location(spark, path)
    return (path,) if name is None else (path, *input_fingerprint(spark, [path]))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for reading a table as a file stream.

    A streaming file source watches a folder. A table stored as a folder of
    part files is watched as it is; a table stored as one file is watched
    through its parent folder, filtered to that file name.
    """
    files = (spark.read.format("binaryFile").load(path).select("path")
             .limit(2).collect())
    name = os.path.basename(path.rstrip("/"))
    if len(files) == 1 and os.path.basename(files[0]["path"]) == name:
        return os.path.dirname(path.rstrip("/")) or ".", name
    return path, None
