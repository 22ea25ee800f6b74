"""Jobs of the alert run and the report over an export folder."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.functions.packed import ntz_literal, run_end, run_start
from jobwatch.operators import alerts as al
from jobwatch.operators import report as rp
from jobwatch.plans.alerting import run_alerts
from jobwatch.plans.store import MonitorStore, run_monitor, run_nightly
from jobwatch.plans.settings import (DEFAULT_ALERT_ADDRESS, DEFAULT_AS_OF,
                                     DEFAULT_LOOKBACK_MINUTES, DEFAULT_MAIL_PROFILE,
                                     DEFAULT_SERVER_NAME)
from jobwatch.session import new_run_folder
from jobwatch.sources.readers import read_job_sources, read_monitor_state, read_table
from jobwatch.sources.schemas import FAILURE_LOG, MONITORED_JOBS
from jobwatch.sources.sinks import write_new_table


def pending_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of failure-log rows not yet notified."""
    return al.pending_count(read_table(spark, folder, "failure_log"))


def pending_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with pending failures, with name and alert address."""
    state = read_monitor_state(spark, folder)
    return al.pending_jobs(state.log, state.jobs)


def render_digests(spark: SparkSession, folder: str,
                   server_name: str = DEFAULT_SERVER_NAME) -> DataFrame:
    """One HTML digest per job with pending failures."""
    state = read_monitor_state(spark, folder)
    return al.render_digests(state.log, state.jobs, server_name)


def missing_alert_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Pending jobs whose digest would go nowhere."""
    state = read_monitor_state(spark, folder)
    return al.missing_alert_recipients(state.log, state.jobs)


def _alert(spark: SparkSession, folder: str, purpose: str, server_name: str,
           default_to: str | None, profile: str) -> tuple[str, DataFrame]:
    """The folder and the outbox rows of an alert run on the export's log."""
    root = new_run_folder(spark, purpose)
    state = read_monitor_state(spark, folder)
    return root, run_alerts(spark, state.log, state.jobs, f"{root}/outbox", f"{root}/staging", server_name, default_to, profile)


def route_alerts(spark: SparkSession, folder: str,
                 default_to: str | None = DEFAULT_ALERT_ADDRESS,
                 profile: str = DEFAULT_MAIL_PROFILE,
                 server_name: str = DEFAULT_SERVER_NAME) -> DataFrame:
    """Outbox rows of an alert run, appended to its outbox table."""
    _, outbox = _alert(spark, folder, "route_alerts", server_name, default_to, profile)
    return outbox.select("job_id", "profile_name", "recipients", "subject", "body_format")


def mark_notified(spark: SparkSession, folder: str,
                  server_name: str = DEFAULT_SERVER_NAME) -> DataFrame:
    """Sent flags of the log after an alert run, written as a new version.

    The version holds ids and flags; the log's texts stay where they are.
    """
    root, outbox = _alert(spark, folder, "mark_notified", server_name, None, DEFAULT_MAIL_PROFILE)
    flags = read_table(spark, folder, "failure_log").select("job_failure_id", "instance_id", "has_email_been_sent_to_operator")
    write_new_table(al.mark_notified(flags, outbox), f"{root}/sent_flags")
    return spark.read.parquet(f"{root}/sent_flags").select(*flags.columns)


def send_failure_alerts(spark: SparkSession, folder: str,
                        server_name: str = DEFAULT_SERVER_NAME,
                        default_to: str | None = None,
                        profile: str = DEFAULT_MAIL_PROFILE) -> DataFrame:
    """A whole alert run; returns the outbox rows it appended."""
    _, outbox = _alert(spark, folder, "send_failure_alerts", server_name, default_to,
                       profile)
    return outbox


def alert_volume_by_recipient(spark: SparkSession, folder: str,
                              default_to: str | None = DEFAULT_ALERT_ADDRESS,
                              server_name: str = DEFAULT_SERVER_NAME) -> DataFrame:
    """Digests and failures each recipient would receive next."""
    state = read_monitor_state(spark, folder)
    digests = al.render_digests(state.log, state.jobs, server_name)
    outbox = al.route_alerts(digests, state.jobs, default_to, DEFAULT_MAIL_PROFILE)
    return al.alert_volume_by_recipient(outbox)


def failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered report of every logged failure, newest first."""
    state = read_monitor_state(spark, folder)
    return rp.failure_report(state.log, state.jobs)


def failures_of_inactive_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Logged failures of disabled or deleted jobs."""
    state = read_monitor_state(spark, folder)
    return rp.failures_of_inactive_jobs(state.log, state.jobs)


def nightly_monitor_run(spark: SparkSession, folder: str,
                        as_of: datetime = DEFAULT_AS_OF,
                        minutes: int = DEFAULT_LOOKBACK_MINUTES,
                        server_name: str = DEFAULT_SERVER_NAME,
                        default_to: str | None = DEFAULT_ALERT_ADDRESS,
                        profile: str = DEFAULT_MAIL_PROFILE) -> DataFrame:
    """Collect the last day's failures, send alerts, read the report.

    The monitor's state is seeded from the export into a fresh store.
    """
    store = MonitorStore(spark, new_run_folder(spark, "nightly_monitor_run"))
    state = read_monitor_state(spark, folder)
    store.seed(state.jobs, state.log)
    return run_nightly(store, read_job_sources(spark, folder), as_of, minutes, server_name,
                       default_to, profile)


def pending_alert_age(spark: SparkSession, folder: str,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How long each job's pending failures have waited for an alert."""
    state = read_monitor_state(spark, folder)
    return al.pending_alert_age(state.log, state.jobs, as_of)


def scheduled_monitor_runs(spark: SparkSession, folder: str,
                           runs: tuple[datetime, ...] = (datetime(2026, 2, 28, 12), datetime(2026, 3, 1)),
                           minutes: int = DEFAULT_LOOKBACK_MINUTES,
                           default_to: str | None = DEFAULT_ALERT_ADDRESS,
                           server_name: str = DEFAULT_SERVER_NAME,
                           profile: str = DEFAULT_MAIL_PROFILE) -> DataFrame:
    """Alerts of successive monitor runs on one store that starts empty.

    Each run sees the history that had ended by its time, and continues
    from the dimension, log and outbox that the last one stored.
    """
    store = MonitorStore(spark, new_run_folder(spark, "scheduled_monitor_runs"))
    store.seed(spark.createDataFrame([], MONITORED_JOBS), spark.createDataFrame([], FAILURE_LOG))
    sources = read_job_sources(spark, folder)
    end = run_end(run_start(F.col("run_date"), F.col("run_time")), F.col("run_duration"))
    sent = []
    for as_of in runs:
        seen = sources.history.where(end.isNull() | (end <= ntz_literal(as_of)))
        alerts = run_monitor(store, sources._replace(history=seen), as_of, minutes, server_name, default_to, profile)
        sent.append(alerts.select(ntz_literal(as_of).alias("run_time"), "job_id", "recipients", "failure_count", "instance_ids"))
    return reduce(DataFrame.unionByName, sent)
