"""Reading the input tables.

Tables are Parquet files or folders named ``<name>.parquet`` under one base
folder. Callers name the columns they need, so the scan reads only those
(``ReadSchema`` in the plan) and filters on them reach the Parquet reader.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df
