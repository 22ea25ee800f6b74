"""Streaming jobs over an export folder's run history.

The export's history file is read as a file stream; every job processes
what is available and stops.  Called again with the same ``state`` folder, it
goes on from its checkpoint and takes up new files only; without one it starts
from the beginning in a folder of its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobwatch.plans.settings import DEFAULT_AS_OF, DEFAULT_LOOKBACK_MINUTES
from jobwatch.session import new_run_folder
from jobwatch.sources.readers import read_table, table_path
from jobwatch.sources.schemas import FAILURE_LOG, LOG_COLUMNS
from jobwatch.streaming import jobs as st


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    # A glob names the export whether it is one file or a folder of files.
    return st.history_stream(spark, table_path(folder, "job_history") + "*")


def streaming_history_dedupe(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """History landed from a stream, each instance once."""
    root = state or new_run_folder(spark, "streaming_history_dedupe")
    st.land_history(_stream(spark, folder), f"{root}/history", f"{root}/checkpoint")
    return st.landed_history(spark, f"{root}/history")


def streaming_failure_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Hourly failed-run counts per job maintained from a stream."""
    root = state or new_run_folder(spark, "streaming_failure_counts")
    st.count_failures_hourly(_stream(spark, folder), f"{root}/state", f"{root}/checkpoint")
    return st.hourly_failure_counts(spark, f"{root}/state")


def streaming_job_status(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Latest run outcome of every job, maintained from a stream."""
    root = state or new_run_folder(spark, "streaming_job_status")
    st.update_status_board(_stream(spark, folder), f"{root}/state", f"{root}/checkpoint")
    return st.status_board(spark, f"{root}/state")


def alert_suppression(spark: SparkSession, folder: str, mute_minutes: int = 240, state: str | None = None) -> DataFrame:
    """Alerts on streamed failures, each job muted for some hours after one."""
    root = state or new_run_folder(spark, "alert_suppression")
    st.suppress_alerts(_stream(spark, folder), f"{root}/state", f"{root}/checkpoint", mute_minutes)
    return st.raised_alerts(spark, f"{root}/state")


def monitor_stream(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                   minutes: int = DEFAULT_LOOKBACK_MINUTES, state: str | None = None) -> DataFrame:
    """Failure collection over streamed history; returns the resulting log."""
    root = state or new_run_folder(spark, "monitor_stream")
    log_path = f"{root}/failure_log"
    logged = read_table(spark, folder, "failure_log").select(*LOG_COLUMNS)
    st.monitor_history(_stream(spark, folder), read_table(spark, folder, "job_catalog"),
                       read_table(spark, folder, "job_categories"),
                       read_table(spark, folder, "monitored_jobs"), log_path,
                       f"{root}/state", f"{root}/checkpoint", lambda: as_of, minutes, logged)
    return logged.unionByName(spark.read.schema(FAILURE_LOG).parquet(log_path).select(*LOG_COLUMNS))
