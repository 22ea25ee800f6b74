"""Session settings and the shared state folder.

Jobs that write tables (the synced dimension, the failure log, the
outbox, landed streams) keep them under the folder that the cluster names
in ``spark.checkpoint.dir``.  That folder is shared by every executor, so
written tables and checkpoints survive the loss of any one machine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Set by use_state_folder.
_state_folder: str | None = None

# Settings every jobwatch session wants: adaptive execution re-plans joins
# from runtime sizes (small sides become broadcasts only once measured),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "jobwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_state_folder(path: str) -> None:
    """Name the folder for sessions that set no ``spark.checkpoint.dir``.

    For tests and single-machine runs.  On a cluster, set
    ``spark.checkpoint.dir`` to shared storage instead; it comes first.
    """
    global _state_folder
    _state_folder = path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    State in a machine-local folder would not survive the loss of an
    executor, so a session that names no folder is refused unless the
    program has called :func:`use_state_folder`.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or _state_folder
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobwatch keeps written tables "
                "and checkpoints in that shared folder")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/jobwatch/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries run inside go as soon as each has ended.

    Otherwise they fill the disks until the JVM happens to collect garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
