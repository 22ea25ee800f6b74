"""The command line lists every job and runs one into a Parquet folder."""

from __future__ import annotations

import inspect

import pytest

from jobwatch.__main__ import jobs, main
from jobwatch.plans import backups
from jobwatch.plans.store import MonitorStore

from tests.rows import spark_rows


def test_every_listed_job_takes_spark_and_a_folder():
    registry = jobs()
    for name in ("collect_failures", "send_failure_alerts", "restore_commands",
                 "restore_sequence", "read_job_sources", "monitor_stream", "log_chains"):
        assert name in registry
    for fn in registry.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]


def test_list_prints_one_line_per_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(jobs())
    assert all(line.split()[0] in jobs() for line in lines)


def test_run_writes_the_job_result(spark, small, tmp_path):
    out = str(tmp_path / "restore_commands")
    assert main(["run", "restore_commands", small, out]) == 0
    written = spark.read.parquet(out)
    expected = backups.restore_commands(spark, small)
    assert written.columns == expected.columns
    assert spark_rows(written) == spark_rows(expected)


def test_unknown_job_is_refused(small, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", small, str(tmp_path / "out")])


def test_monitor_runs_on_its_stored_state(spark, small, tmp_path, capsys):
    store = MonitorStore(spark, str(tmp_path / "store"))
    queued = []
    for as_of in ("2026-02-28T12:00:00", "2026-03-01", "2026-03-01"):
        assert main(["monitor", small, store.root, "--as-of", as_of]) == 0
        queued.append(int(capsys.readouterr().out.split()[0]))
    assert queued[0] > 0 and queued[2] == 0
    sent = [i for r in store.outbox.collect() for i in r["instance_ids"]]
    logged = [r["instance_id"] for r in store.read("log").collect()]
    assert sorted(sent) == sorted(set(sent)) == sorted(logged)


def test_stream_goes_on_from_its_state(spark, small, tmp_path):
    state = str(tmp_path / "state")
    for run in ("first", "second"):
        assert main(["run", "monitor_stream", small, str(tmp_path / run), "--state", state]) == 0
    first, second = (spark.read.parquet(str(tmp_path / run)) for run in ("first", "second"))
    assert spark_rows(first) == spark_rows(second)
    assert len(list((tmp_path / "state" / "checkpoint" / "commits").glob("[0-9]*"))) == 1
    with pytest.raises(SystemExit):
        main(["run", "restore_commands", small, str(tmp_path / "none"), "--state", state])
