"""The monitor on its own stored state: first runs, failed writes and reruns."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobwatch.operators.sequence import restore_sequence
from jobwatch.plans import alerts, alerting, analytics
from jobwatch.plans.store import MonitorStore, run_monitor
from jobwatch.session import checkpointed
from jobwatch.sources.readers import read_backup_manifests, read_job_sources, read_monitor_state
from jobwatch.sources.schemas import FAILURE_LOG, MONITORED_JOBS

ARGS = (datetime(2026, 3, 1), 1440, "SQLPRD-0001", "ops@example.net", "P")


def test_runs_from_an_empty_store_alert_each_failure_once(spark, small):
    rows = alerts.scheduled_monitor_runs(spark, small).collect()
    ids = [i for r in rows for i in r["instance_ids"]]
    assert len(ids) == len(set(ids)) > 0
    assert all(r["failure_count"] == len(r["instance_ids"]) for r in rows)
    assert len({r["run_time"] for r in rows}) == 2


def test_a_run_that_failed_after_queueing_is_repeated_safely(spark, small, tmp_path, monkeypatch):
    store = MonitorStore(spark, str(tmp_path / "store"))
    store.seed(spark.createDataFrame([], MONITORED_JOBS), spark.createDataFrame([], FAILURE_LOG))
    sources = read_job_sources(spark, small)

    append = alerting.append_rows

    def broken(*args):
        append(*args)
        raise OSError("made up for the test: storage went away")

    with monkeypatch.context() as patch:
        patch.setattr(alerting, "append_rows", broken)
        with pytest.raises(OSError):
            run_monitor(store, sources, *ARGS)
    queued, rejected = store.outbox.count(), store.rejects.count()
    assert queued > 0
    assert run_monitor(store, sources, *ARGS).count() == 0
    assert store.outbox.count() == queued and store.rejects.count() == rejected
    sent = store.outbox.select(F.explode("instance_ids").alias("instance_id"))
    assert store.read("log").join(sent, "instance_id").where(~F.col("has_email_been_sent_to_operator")).count() == 0


def test_alert_runs_write_no_second_log(spark, small, tmp_path):
    store = MonitorStore(spark, str(tmp_path / "store"))
    store.seed(*read_monitor_state(spark, small))
    before = {p: p.stat().st_size for p in (tmp_path / "store" / "log").rglob("*.parquet")}
    run_monitor(store, read_job_sources(spark, small), *ARGS)
    after = {p: p.stat().st_size for p in (tmp_path / "store" / "log").rglob("*.parquet")}
    assert before.items() <= after.items() and len(list((tmp_path / "store" / "log").iterdir())) == 1
    added = spark.read.parquet(*[str(p) for p in after.keys() - before.keys()])
    assert added.count() == store.stored("log").count() - read_monitor_state(spark, small).log.count()
    assert store.read("log").where("NOT has_email_been_sent_to_operator").join(store.read("jobs"), "job_id").count() == 0


def test_report_numbers_no_message_texts(spark, small, monkeypatch):
    from jobwatch.operators import keys
    kept = []
    monkeypatch.setattr(keys, "checkpointed", lambda df: kept.append(df.columns) or checkpointed(df))
    assert alerts.failure_report(spark, small).count() > 0
    assert kept and not any("message" in column for columns in kept for column in columns)


def test_damaged_backups_are_left_out(spark, small):
    m = read_backup_manifests(spark, small)
    key = ["server_id", "database_name"]
    first = restore_sequence(m.headers, m.sets).where("step = 1").select(*key, "backup_id")
    newest = first.select(F.col("backup_id").alias("bad")).distinct()
    damaged = (m.headers.join(newest, F.col("backup_id") == F.col("bad"), "left")
               .withColumn("IsDamaged", F.col("bad").isNotNull() | F.coalesce("IsDamaged", F.lit(False))).drop("bad"))
    again = restore_sequence(damaged, m.sets).where("step = 1").select(*key, "backup_id")
    assert again.count() > 0
    assert again.join(newest, F.col("backup_id") == F.col("bad")).count() == 0


@pytest.mark.parametrize("name", [
    "job_failure_rates", "step_failure_hotspots", "top_failing_jobs", "category_rollup", "failure_heatmap",
    "retry_outcomes", "message_id_summary", "mean_time_between_failures", "run_duration_stats",
    "duration_percentiles", "duration_anomalies", "approx_failing_jobs_per_day", "recovery_times", "failure_streaks",
    "long_running_runs", "overlapping_runs", "assemble_runs", "job_change_impact"])
def test_message_texts_are_not_read(spark, small, name):
    plan = getattr(analytics, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "job_history" in plan or "instance_id" in plan
    assert "message#" not in plan
