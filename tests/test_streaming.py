"""Streams over history split into several files, in shuffled order, with
extra copies of rows, processed in two runs with a restart in between."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobwatch.operators import failures as fl
from jobwatch.plans import monitor
from jobwatch.sources.readers import read_table, table_path
from jobwatch.sources.schemas import FAILURE_LOG
from jobwatch.sources.sinks import write_new_table
from jobwatch.plans.oracle import oracle_queries
from jobwatch.streaming import jobs as st
from tests.rows import duckdb_over, duckdb_rows, spark_rows


def split_history(folder: str, target: Path, parts: int, by_job: bool = False) -> list[Path]:
    """Write the history as ``parts`` files in shuffled row order; every
    tenth row is copied into the next file as well.  With ``by_job`` all
    rows of a job go to the same file and copies only ever arrive after
    their original, so no job's rows span two deliveries."""
    table = pq.read_table(table_path(folder, "job_history"))
    order = np.random.default_rng(7).permutation(table.num_rows)
    if by_job:
        jobs = table.column("job_id").to_pylist()
        buckets = np.array([zlib.crc32(jobs[i].lower().encode()) % parts for i in order])
    else:
        buckets = np.arange(table.num_rows) % parts
    paths = []
    for i in range(parts):
        own = order[buckets == i]
        earlier = (i - 1) % parts if not by_job or i > 0 else -1
        extra = order[(buckets == earlier) & (np.arange(table.num_rows) % 10 == 0)]
        path = target / f"part-{i:02d}.parquet"
        pq.write_table(table.take(pa.array(np.concatenate([own, extra]))), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(small, tmp_path):
    (tmp_path / "all").mkdir()
    files = split_history(small, tmp_path / "all", 4)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    return files, incoming


def deliver(files, incoming: Path, names):
    for path in files:
        if path.name in names:
            (incoming / path.name).write_bytes(path.read_bytes())


def two_runs(spark, files, incoming, run):
    deliver(files, incoming, {files[0].name, files[1].name})
    run(st.history_stream(spark, str(incoming), files_per_batch=1))
    deliver(files, incoming, {files[2].name, files[3].name})
    run(st.history_stream(spark, str(incoming), files_per_batch=1))
    run(st.history_stream(spark, str(incoming), files_per_batch=1))


def test_landing_holds_each_row_once(spark, small, staged, tmp_path):
    files, incoming = staged
    landed, checkpoint = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    two_runs(spark, files, incoming, lambda s: st.land_history(s, landed, checkpoint))
    got = st.landed_history(spark, landed)
    expected = read_table(spark, small, "job_history").distinct()
    assert spark_rows(got) == spark_rows(expected)


def test_alerts_do_not_depend_on_deliveries(spark, small, staged, tmp_path):
    files, incoming = staged
    state = str(tmp_path / "alerts")
    two_runs(spark, files, incoming, lambda s: st.suppress_alerts(s, state, str(tmp_path / "c"), 240))
    _, expected = duckdb_rows(duckdb_over(small), oracle_queries()["alert_suppression"])
    assert spark_rows(st.raised_alerts(spark, state)) == expected


def test_small_batches_leave_one_file_for_each_date(spark, small, tmp_path):
    landed = tmp_path / "landed"
    st.land_history(st.history_stream(spark, table_path(small, "job_history") + "*"), str(landed), str(tmp_path / "c"))
    files = {p.parent: 0 for p in landed.rglob("*.parquet")}
    assert len(list(landed.rglob("*.parquet"))) <= len(files) + 4


def test_stream_monitor_equals_batch_collection(spark, small, tmp_path):
    (tmp_path / "all").mkdir()
    files = split_history(small, tmp_path / "all", 4, by_job=True)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    log_path = str(tmp_path / "log")
    write_new_table(read_table(spark, small, "failure_log"), log_path)

    def run(stream):
        st.monitor_history(stream, read_table(spark, small, "job_catalog"),
                           read_table(spark, small, "job_categories"),
                           read_table(spark, small, "monitored_jobs"), log_path,
                           str(tmp_path / "state"), str(tmp_path / "ckpt"),
                           lambda: monitor.DEFAULT_AS_OF, 10080)

    two_runs(spark, files, incoming, run)
    streamed = spark.read.schema(FAILURE_LOG).parquet(log_path)
    batch = monitor.collect_failures(spark, small, minutes=10080)
    columns = fl.FAILURE_COLUMNS
    new = streamed.join(read_table(spark, small, "failure_log").select("instance_id"),
                        "instance_id", "left_anti")
    assert spark_rows(new.select(*columns)) == spark_rows(batch.select(*columns))
    assert streamed.select("instance_id").distinct().count() == streamed.count()
