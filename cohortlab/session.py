"""Session helpers: where jobs keep checkpoints and written tables.

A cluster names one shared folder in ``spark.checkpoint.dir``. Every job of
this library writes its tables and reliable checkpoints below that folder, so
that a lost executor or a restarted driver finds them again. Only a local
session (tests, a laptop) without that setting gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local
    session gets a fresh scratch folder (set as its checkpoint folder too); a
    cluster session raises, because a machine-local folder would not survive
    the loss of the machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every "
            "executor can reach")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="cohortlab-")
    return _LOCAL_ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a job reads the same intermediate rows several times (fits that
    take several passes, one Spark job per training epoch). Unlike a cache the
    rows survive the loss of the executors that computed them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one run of ``job``.

    With ``key`` the folder is fixed (``<root>/<job>/<key>``), so a job that is
    stopped and started again finds the stages it already finished. Without it
    every call gets a new folder.
    """
    key = key or uuid.uuid4().hex
    return os.path.join(shared_root(spark), job, key)


def fingerprint(*parts: object) -> str:
    """A short stable digest of the given values, used as a run key."""
    digest = hashlib.sha1()
    for part in parts:
        digest.update(repr(part).encode("utf-8"))
        digest.update(b"\x00")
    return digest.hexdigest()[:16]


def local_session(app_name: str = "cohortlab", cores: int = 8,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
