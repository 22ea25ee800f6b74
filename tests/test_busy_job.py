"""Incident queries over a history in which one job holds most of the runs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from jobwatch.operators import incidents
from jobwatch.plans import analytics, streams
from jobwatch.plans.oracle import oracle_queries
from jobwatch.sources.schemas import JOB_CATALOG, JOB_HISTORY
from tests.rows import duckdb_over, duckdb_rows, spark_rows


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory) -> str:
    """An export made up for the test: job 0 runs every few minutes, the others now and then."""
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("busy")
    names = [f.name for f in JOB_HISTORY.fields]
    rows = []
    for job in range(12):
        at = datetime(2026, 2, 1, 0, 0, job)
        while at < datetime(2026, 2, 9):
            outage = datetime(2026, 2, 5, 3) <= at < datetime(2026, 2, 5, 6)
            seconds = rng.choice([0, 5, 59, 61, 300, 300, 4000 if at.day > 5 else 10])
            status = 0 if rng.random() < (0.9 if outage else 0.1) else 1
            rows.append({"instance_id": len(rows) + 1, "job_id": f"{job:08X}-0000-0000-0000-00000000000A", "step_id": 0,
                         "step_name": "(run outcome)", "run_status": status, "run_date": int(at.strftime("%Y%m%d")),
                         "run_time": int(at.strftime("%H%M%S")), "retries_attempted": 0, "sql_message_id": 0, "sql_severity": 0,
                         "run_duration": seconds // 3600 * 10000 + seconds // 60 % 60 * 100 + seconds % 60})
            at += timedelta(seconds=rng.choice([0, 60, 120, 180, 240]) if job == 0 else rng.choice([7200, 7200, 7201, 30000]))
    rows += rows[::50]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOB_HISTORY).coalesce(1).write.parquet(f"{folder}/job_history.parquet")
    catalog = [{"job_id": f"{job:08x}-0000-0000-0000-00000000000a", "name": f"job {job}", "enabled": job != 3, "version_number": 1,
                "date_created": datetime(2026, 1, 1), "date_modified": datetime(2026, 1, 1)} for job in range(11)]
    spark.createDataFrame([tuple(r.get(f.name) for f in JOB_CATALOG.fields) for r in catalog], JOB_CATALOG).coalesce(1).write.parquet(
        f"{folder}/job_catalog.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["failure_cascades", "missed_runs", "outage_windows", "failure_survival", "duration_shifts"])
def test_busy_job_matches_reference_sql(spark, busy, monkeypatch, name):
    monkeypatch.setattr(incidents, "JOBS_PER_PART", 2)
    con = duckdb_over(busy, "*.parquet/*.parquet")
    columns, expected = duckdb_rows(con, oracle_queries()[name])
    got = getattr(analytics, name)(spark, busy)
    assert got.columns == columns
    assert expected and spark_rows(got) == expected


def test_pairs_of_failing_jobs_are_not_shuffled(spark, busy):
    # In an outage nearly every two jobs make a pair, and few pairs are results.
    plan = analytics.failure_cascades(spark, busy)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffles and not any("first_job" in line or "next_job" in line for line in shuffles)


def test_alerts_of_a_busy_job(spark, busy):
    _, expected = duckdb_rows(duckdb_over(busy, "*.parquet/*.parquet"), oracle_queries()["alert_suppression"])
    assert len(expected) > 50 and spark_rows(streams.alert_suppression(spark, busy)) == expected


def test_empty_history_gives_empty_results(spark, busy):
    history = spark.read.parquet(f"{busy}/job_history.parquet").limit(0)
    catalog = spark.read.parquet(f"{busy}/job_catalog.parquet")
    for result in (incidents.failure_cascades(history), incidents.missed_runs(history, catalog, datetime(2026, 3, 1)),
                   incidents.outage_windows(history), incidents.failure_survival(history), incidents.duration_shifts(history)):
        assert result.count() == 0
