"""Scans of the scheduler exports, the monitor's state and backup manifests.

Each table is read with its declared schema.  A table lives at
``<folder>/<name>.parquet`` (a file or a folder of Parquet files); the
operators accept any DataFrame with the same columns, so JDBC or CSV
exports work as well.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.functions.text import guid_key
from jobwatch.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in an export folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one known table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class JobSources(NamedTuple):
    """Scheduler exports: catalog, categories and run history."""
    catalog: DataFrame
    categories: DataFrame
    history: DataFrame


class MonitorState(NamedTuple):
    """The monitor's own tables: job dimension and failure log."""
    jobs: DataFrame
    log: DataFrame


class BackupManifests(NamedTuple):
    """Backup media, their header rows and file lists, and the servers."""
    sets: DataFrame
    headers: DataFrame
    files: DataFrame
    servers: DataFrame


def read_job_sources(spark: SparkSession, folder: str) -> JobSources:
    """Scan catalog, categories and history; GUIDs trimmed and lower-cased.

    Every stored row is kept (repeated history rows included); only the
    job GUID columns are normalised so that later joins match.
    """
    catalog = read_table(spark, folder, "job_catalog")
    history = read_table(spark, folder, "job_history")
    return JobSources(
        catalog=catalog.withColumn("job_id", guid_key(F.col("job_id"))),
        categories=read_table(spark, folder, "job_categories"),
        history=history.withColumn("job_id", guid_key(F.col("job_id"))),
    )


def read_monitor_state(spark: SparkSession, folder: str) -> MonitorState:
    """Scan the job dimension and the failure log."""
    return MonitorState(jobs=read_table(spark, folder, "monitored_jobs"),
                        log=read_table(spark, folder, "failure_log"))


def read_backup_manifests(spark: SparkSession, folder: str) -> BackupManifests:
    """Scan backup media, header rows, file lists and servers, typed."""
    return BackupManifests(sets=read_table(spark, folder, "backup_sets"),
                           headers=read_table(spark, folder, "backup_headers"),
                           files=read_table(spark, folder, "backup_files"),
                           servers=read_table(spark, folder, "sql_servers"))
