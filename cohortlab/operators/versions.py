"""Row versions: several loads of one key, the latest one current.

Input tables are raw exports. A key (a player id) may be stored several times:
exact repeats of a row, and revisions loaded later. The current row of a key
is the one with the greatest load time; rows equal in key and load time are
copies, so that choice is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str | list[str] = "id", order: str = "loaded_at",
                versions_col: str | None = None) -> DataFrame:
    """One row per ``key`` (a column or several): the row with the greatest ``order``.

    Plan: one hash shuffle on the key, a sort within each partition and a
    ``row_number() = 1`` filter, which Spark turns into a partial top-1 before
    the shuffle (``WindowGroupLimit``), so repeated keys are thinned out on the
    map side. A key with very many loads does not enlarge the shuffle.

    With ``versions_col``, that column counts the distinct ``order`` values
    stored for the key. The count comes from two partial aggregations (by key
    and load time, then by key), so copies collapse on the map side and no
    task ever holds all rows of a key; it is joined to the single current row
    of each key.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    latest = (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1).drop("_rank"))
    if not versions_col:
        return latest
    versions = (df.groupBy(key, order).agg(F.count(F.lit(1)).alias("_copies"))
                .groupBy(key).agg(F.count(F.lit(1)).alias(versions_col)))
    return latest.join(versions, key, "inner").select(*df.columns, versions_col)


def upsert(target: DataFrame | None, updates: DataFrame, key: str | list[str] = "id",
           order: str = "loaded_at") -> DataFrame:
    """Merge ``updates`` into ``target`` by key: a later load replaces the
    stored row of its key, an older or equal one changes nothing."""
    if target is None:
        return latest_rows(updates, key, order)
    combined = target.unionByName(updates.select(*target.columns))
    return latest_rows(combined, key, order)


def version_audit(df: DataFrame, key: str = "id", order: str = "loaded_at",
                  label: str | None = None) -> DataFrame:
    """Keys stored more than once: row count, distinct versions, first and
    last load time and, with ``label``, whether the non-null labels differ.

    Two partial aggregations (by key and load time, then by key), so a key
    with a third of all rows is pre-aggregated on the map side.
    """
    per_version = df.groupBy(key, order).agg(
        F.count(F.lit(1)).alias("_rows"),
        *([F.min(label).alias("_lmin"), F.max(label).alias("_lmax")]
          if label else []))
    aggs = [F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min(order).alias("first_loaded"),
            F.max(order).alias("last_loaded")]
    if label:
        aggs += [F.min("_lmin").alias("_lmin"), F.max("_lmax").alias("_lmax")]
    per_key = per_version.groupBy(key).agg(*aggs).filter(F.col("rows") > 1)
    out = [key, F.col("rows").cast("long").alias("rows"),
           F.col("versions").cast("long").alias("versions"),
           "first_loaded", "last_loaded"]
    if label:
        out.append(F.coalesce(F.col("_lmin") != F.col("_lmax"), F.lit(False))
                   .alias("label_changed"))
    return per_key.select(*out)

