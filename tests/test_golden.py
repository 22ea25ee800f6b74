"""Hand-derived cases of the monitor's rules, on small made-up tables.

All GUIDs, names, messages and addresses below are invented for the
tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobwatch.operators import alerts as al
from jobwatch.operators import dimension as dim
from jobwatch.operators import restore as rs
from jobwatch.plans.collection import new_failure_rows
from jobwatch.sources.readers import JobSources
from jobwatch.sources import schemas as S

G = {n: f"00000000-0000-0000-0000-00000000000{n}" for n in (1, 2, 3, 9)}
AS_OF = datetime(2024, 3, 1, 12, 0, 0)


def history_row(instance, job, step, status, run_date, run_time, duration, message="m"):
    return (instance, G[job].upper(), step, f"step {step}", 50000 + step, 16 if step else 0,
            message, status, run_date, run_time, duration, step % 3)


CLASSIFICATION_ROWS = [
    history_row(1, 1, 1, 0, 20240301, 10000, 130),
    history_row(2, 1, 2, 0, 20240301, 10130, 0, "step two failed"),
    history_row(3, 1, 0, 0, 20240301, 10000, 130, "run failed"),
    history_row(4, 2, 0, 0, 20240301, 5, 0, None),
    history_row(5, 2, 1, 0, 20240229, 235950, 20),
    history_row(6, 2, 0, 1, 20240229, 235950, 100),
    history_row(7, 3, 1, 0, 20240301, 20000, 10),
    history_row(8, 3, 0, 0, 20240301, 20000, 11),
    history_row(9, 3, 0, 0, 20240229, 120000, 5),
    history_row(10, 1, 2, 0, 20240229, 130000, 10000),
    history_row(11, 1, 0, 0, 20240229, 110000, 30000),
    history_row(12, 2, 1, 2, 20240301, 30000, 1),
    history_row(13, 3, 1, 0, 20240301, 40000, 1),
    history_row(14, 9, 1, 0, 20240301, 50000, 1),
    history_row(15, 9, 0, 0, 20240301, 60000, 1),
]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


@pytest.fixture()
def job_tables(spark):
    created = ts("2023-06-01 00:00:00")
    jobs = spark.createDataFrame(
        [(i, G[i], f"job {i}", created, created, "", None, None, None, True, False)
         for i in (1, 2, 3)], S.MONITORED_JOBS)
    catalog = spark.createDataFrame(
        [(G[i], f"job {i}", True, None, None, 1, created, created) for i in (1, 2, 3)],
        S.JOB_CATALOG)
    categories = spark.createDataFrame([], S.JOB_CATEGORIES)
    log = spark.createDataFrame(
        [(100, 3, 13, ts("2024-03-01 04:00:00"), ts("2024-03-01 04:00:01"), 1, "step 1",
          "", "m", 16, 50001, 1, False)], S.FAILURE_LOG)
    return jobs, catalog, categories, log


def classify(spark, rows, job_tables, as_of=AS_OF, minutes=1440):
    jobs, catalog, categories, log = job_tables
    history = spark.createDataFrame(rows, S.JOB_HISTORY)
    synced = dim.sync_job_dimension(jobs, catalog, categories)
    new, rejects, _ = new_failure_rows(JobSources(catalog, categories, history), synced, log,
                                       as_of, minutes)
    return ({r["instance_id"]: r for r in new.collect()},
            {r["instance_id"]: r["reason"] for r in rejects.collect()})


def test_classification(spark, job_tables):
    new, rejects = classify(spark, CLASSIFICATION_ROWS, job_tables)
    assert {i: r["failure_class"] for i, r in new.items()} == {
        2: "job_step", 4: "job_only", 5: "step_only", 7: "step_only", 8: "job_only",
        10: "step_only"}
    assert rejects == {14: "unknown_job", 15: "unknown_job"}
    step = new[2]
    assert (step["job_start_time"], step["job_failure_time"]) == (
        ts("2024-03-01 01:00:00"), ts("2024-03-01 01:01:30"))
    assert (step["job_failure_message"], step["job_step_failure_message"]) == (
        "run failed", "step two failed")
    assert step["job_failure_step_number"] == 2 and step["job_id"] == 1
    only = new[4]
    assert only["job_failure_time"] == ts("2024-03-01 00:00:05")
    assert (only["job_failure_message"], only["job_failure_step_name"],
            only["job_step_severity"], only["job_step_message_id"],
            only["retries_attempted"]) == ("", "", -1, -1, 0)
    assert new[5]["job_failure_time"] == ts("2024-03-01 00:00:10")
    assert new[5]["job_failure_message"] == ""
    assert new[10]["job_failure_time"] == ts("2024-02-29 14:00:00")
    assert sorted(r["job_failure_id"] for r in new.values()) == list(range(101, 107))
    assert [new[i]["job_failure_id"] for i in sorted(new)] == list(range(101, 107))


def test_long_null_and_invalid_durations(spark, job_tables):
    rows = [history_row(20, 1, 0, 0, 20240301, 10000, 1020038),
            history_row(21, 2, 0, 0, 20240301, 10000, None),
            history_row(22, 3, 0, 0, 0, 10000, 5)]
    new, rejects = classify(spark, rows, job_tables)
    assert new[20]["job_failure_time"] == ts("2024-03-05 07:00:38")
    assert new[21]["job_failure_time"] == new[21]["job_start_time"]
    assert rejects == {22: "bad_date"}


def test_step_polled_before_its_outcome_stays_step_only(spark, job_tables):
    jobs, catalog, categories, log = job_tables
    early = [r for r in CLASSIFICATION_ROWS if r[0] in (1, 2)]
    first, _ = classify(spark, early, job_tables)
    assert first[2]["failure_class"] == "step_only"
    logged = log.unionByName(spark.createDataFrame(
        [(101, 1, 2, ts("2024-03-01 01:01:30"), ts("2024-03-01 01:01:30"), 2, "step 2", "",
          "m", 16, 50002, 2, False)], S.FAILURE_LOG))
    second, _ = classify(spark, [r for r in CLASSIFICATION_ROWS if r[0] in (1, 2, 3)],
                         (jobs, catalog, categories, logged))
    assert second == {}


def test_dimension_cases(spark):
    old, new = ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")
    guid = {k: f"aaaaaaaa-0000-0000-0000-00000000000{k}" for k in range(1, 7)}
    jobs = spark.createDataFrame([
        (10, guid[1], "a", old, old, "c1", None, "a@example.org", None, True, False),
        (11, guid[2], "b", old, old, "c1", None, None, None, True, False),
        (12, guid[3], "c", old, old, "c1", None, None, None, True, False),
        (13, guid[4], "d", old, old, "c1", None, None, None, False, True),
        (14, guid[5].upper(), "e", old, old, "c1", None, None, None, False, True),
    ], S.MONITORED_JOBS)
    catalog = spark.createDataFrame([
        (guid[1].upper(), "a renamed", True, None, 1, 1, old, new),
        (guid[2], "b renamed", True, None, 1, 1, old, old),
        (guid[4], "d", True, None, 1, 1, old, old),
        (guid[5], "e", True, None, 1, 1, old, new),
        (guid[6], "new job", False, None, 99, 1, new, new),
    ], S.JOB_CATALOG)
    categories = spark.createDataFrame([(1, "Cat one")], S.JOB_CATEGORIES)
    synced = {r["job_id_guid"]: r for r in
              dim.sync_job_dimension(jobs, catalog, categories).collect()}
    assert synced[guid[6]]["job_id"] == 15 and synced[guid[6]]["job_category_name"] == ""
    assert synced[guid[6]]["job_alert_send_email"] is None
    a = synced[guid[1]]
    assert (a["job_id"], a["job_name"], a["job_alert_send_email"], a["job_category_name"]) == (
        10, "a renamed", "a@example.org", "Cat one")
    assert synced[guid[2]]["job_name"] == "b"
    c = synced[guid[3]]
    assert (c["is_enabled"], c["is_deleted"], c["job_last_modified_datetime"]) == (False, True, old)
    assert synced[guid[4]]["is_deleted"] is True
    e = synced[guid[5]]
    assert (e["is_deleted"], e["is_enabled"]) == (False, True)
    changes = {r["job_id_guid"]: r["change"] for r in
               dim.dimension_changes(jobs, catalog, categories).collect()}
    assert changes == {guid[1]: "updated", guid[2]: "unchanged", guid[3]: "soft_deleted",
                       guid[4]: "unchanged", guid[5]: "updated", guid[6]: "inserted"}


def test_alert_digests(spark):
    t = ts("2024-01-05 09:07:59")
    jobs = spark.createDataFrame([
        (1, "g-1", "Nightly <load>", t, t, "", None, "one@example.org", None, True, False),
        (2, "g-2", "Cleanup", t, t, "", None, None, None, False, True),
    ], S.MONITORED_JOBS)
    log = spark.createDataFrame([
        (1, 1, 11, t, ts("2024-11-15 00:07:00"), 1, "s1", "a<b & c", "x", 16, 1, 0, False),
        (2, 1, 10, t, t, 0, "", "first", "", -1, -1, 0, False),
        (3, 2, 20, t, t, 0, "", "late", "", -1, -1, 0, False),
        (4, 2, 19, t, t, 0, "", "old", "", -1, -1, 0, True),
    ], S.FAILURE_LOG)
    digests = al.render_digests(log, jobs, "SRV&1")
    outbox = {r["job_id"]: r for r in al.route_alerts(digests, jobs, None, "P").collect()}
    assert set(outbox) == {1, 2}
    assert all("Total Failed Jobs: 3</th>" in r["body"] for r in outbox.values())
    assert outbox[2]["recipients"] is None and outbox[2]["failure_count"] == 1
    body = outbox[1]["body"]
    assert body.startswith("At least one failure has occurred on SRV&amp;1:<html>")
    assert outbox[1]["subject"] == "Failed Job Alert: SRV&amp;1"
    assert "a&lt;b &amp; c" in body and "Nightly &lt;load&gt;" in body
    assert body.index("first") < body.index("a&lt;b")
    assert '<td valign="top">Jan  5 2024  9:07AM</td>' in body
    assert '<td valign="top">Nov 15 2024 12:07AM</td>' in body
    assert outbox[1]["instance_ids"] == [10, 11]
    marked = al.mark_notified(log, digests)
    assert marked.where(~F.col("has_email_been_sent_to_operator")).count() == 0
    assert al.render_digests(marked, jobs, "SRV&1").count() == 0


def restore_inputs(spark, names=("a", "b", "c"), database="shop"):
    sets = spark.createDataFrame([(1, 7, "/b/s.bak")], S.BACKUP_SETS)
    servers = spark.createDataFrame([(7, "srv", "/d/", "/l/")], S.SQL_SERVERS)
    header = [None] * len(S.BACKUP_HEADERS.fields)
    header[0], header[10], header[6] = 1, database, 1
    headers = spark.createDataFrame([tuple(header)], S.BACKUP_HEADERS)
    file_rows = []
    for file_id, kind, name in zip((1, 2, 3), ("D", "L", "D"), names):
        row = [None] * len(S.BACKUP_FILES.fields)
        row[0], row[1], row[3], row[7] = 1, name, kind, file_id
        file_rows.append(tuple(row))
    files = spark.createDataFrame(file_rows, S.BACKUP_FILES)
    return sets, headers, files, servers


def test_restore_command_text(spark):
    sets, headers, files, servers = restore_inputs(spark)
    default = rs.restore_commands(sets, headers, files, servers).first()["command"]
    verbatim = rs.restore_commands(sets, headers, files, servers, verbatim=True).first()["command"]
    assert default == ("RESTORE DATABASE [shop] FROM DISK = N'/b/s.bak' WITH REPLACE,STATS=2,"
                       "RECOVERY, MOVE N'a' TO N'/d/a.mdf', MOVE N'b' TO N'/l/b.ldf', "
                       "MOVE N'c' TO N'/d/c.ndf'")
    assert verbatim == ("RESTORE DATABASE shop FROM DISK = N'/b/s.bak' WITH REPLACE,STATS=2,"
                        "RECOVERY, MOVE N'a' TO N'/d/a.mdf', MOVE N'b' TO N'/l/b.ldf', "
                        "MOVE N'c' TO N'/d/c.ndf '")


def test_restore_command_edge_cases(spark):
    sets, headers, files, servers = restore_inputs(spark, names=("a", None, "c"))
    assert rs.restore_commands(sets, headers, files, servers).first()["command"] is None
    no_files = files.limit(0)
    prefix = rs.restore_commands(sets, headers, no_files, servers).first()["command"]
    assert prefix == "RESTORE DATABASE [shop] FROM DISK = N'/b/s.bak' WITH REPLACE,STATS=2,RECOVERY"
    assert rs.restore_commands(sets, headers.limit(0), files, servers).count() == 0
    sets, headers, files, servers = restore_inputs(spark, names=("o'brien", "b", "c"),
                                                   database="we]ird")
    quoted = rs.restore_commands(sets, headers, files, servers).first()["command"]
    assert quoted.startswith("RESTORE DATABASE [we]]ird]")
    assert "MOVE N'o''brien' TO N'/d/o''brien.mdf'" in quoted
    long_name = "x" * 5000
    sets, headers, files, servers = restore_inputs(spark, names=(long_name, "b", "c"))
    commands = rs.restore_commands(sets, headers, files, servers)
    assert rs.long_restore_commands(commands).first()["command_length"] > 10000


def test_quality_rules_on_broken_rows(spark):
    from jobwatch.operators import quality as qc
    t = ts("2026-02-01 00:00:00")
    jobs = spark.createDataFrame([
        (1, "AB-1", "x" * 129, t, t, "", None, None, None, True, False),
        (2, " ab-1", "ok", t, None, "", None, None, None, True, False),
    ], S.MONITORED_JOBS)
    log = spark.createDataFrame([
        (10, 1, 500, t, t, 0, "s" * 251, "", "", -1, -1, 0, False),
        (11, 9, 500, t, t, 0, "", None, "", -1, -1, 0, False),
    ], S.FAILURE_LOG)
    catalog = spark.createDataFrame([
        ("AB-1", "n" * 129, True, None, 7, 1, t, t),
        ("ab-1 ", None, True, None, None, 1, t, t),
    ], S.JOB_CATALOG)
    categories = spark.createDataFrame([(1, "c")], S.JOB_CATEGORIES)

    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(qc.check_dimension_rules(jobs)) == [
        ("1", "duplicate_key", "job_id_guid"), ("1", "length", "job_name"),
        ("2", "duplicate_key", "job_id_guid"), ("2", "not_null", "job_last_modified_datetime")]
    assert rows(qc.check_log_rules(log, jobs)) == [
        ("10", "duplicate_key", "instance_id"), ("10", "length", "job_failure_step_name"),
        ("11", "duplicate_key", "instance_id"), ("11", "foreign_key", "job_id"),
        ("11", "not_null", "job_failure_message")]
    assert rows(qc.check_catalog_rules(catalog, categories)) == [
        ("ab-1", "duplicate_key", "job_id"), ("ab-1", "foreign_key", "category_id"),
        ("ab-1", "length", "name"), ("ab-1", "not_null", "name")]


def test_interval_joins_with_an_absurd_duration(spark):
    from jobwatch.operators import timeline as tl
    rows = [
        history_row(1, 1, 0, 1, 20240301, 10000, 2147483647),
        history_row(2, 1, 0, 0, 20240301, 20000, 100),
        history_row(3, 1, 1, 1, 20240301, 20030, 10),
        history_row(4, 1, 0, 1, 20240305, 0, 0),
        history_row(5, 2, 0, 1, 20240301, 10000, 500),
    ]
    history = spark.createDataFrame(rows, S.JOB_HISTORY)
    pairs = sorted((r["first_instance"], r["second_instance"], r["overlap_seconds"])
                   for r in tl.overlapping_runs(history).collect())
    assert pairs == [(1, 2, 60)]
    steps = {r["instance_id"]: r["step_rows"] for r in tl.assemble_runs(history).collect()}
    assert steps == {1: 1, 2: 1, 4: 0, 5: 0}


def _present(value):
    """Sort key putting missing values lowest, as Spark orders NULL in a struct."""
    return (value is not None, value)


def _latest_key(r):
    return tuple(map(_present, (r["BackupFinishDate"] is not None, r["BackupFinishDate"],
                                r["LastLSN"], r["backup_id"], r["Position"], r["FirstLSN"],
                                r["CheckpointLSN"], r["from_disk"])))


def _restore_walk(headers: list[dict], sets: dict[int, tuple[int, str]]) -> list[tuple]:
    """The restore sequence computed one database at a time in plain Python."""
    out = []
    rows = [dict(h, server_id=sets[h["backup_id"]][0], from_disk=sets[h["backup_id"]][1])
            for h in headers if h["DatabaseName"] is not None and h["backup_id"] in sets and not h.get("IsDamaged")]
    for db in sorted({(r["server_id"], r["DatabaseName"]) for r in rows}):
        mine = [r for r in rows if (r["server_id"], r["DatabaseName"]) == db]
        fulls = [r for r in mine if r["BackupType"] == 1]
        if not fulls:
            continue
        full = max(fulls, key=_latest_key)
        diffs = [r for r in mine if r["BackupType"] == 5
                 and None not in (r["DifferentialBaseLSN"], full["CheckpointLSN"],
                                  r["LastLSN"], full["LastLSN"])
                 and r["DifferentialBaseLSN"] == full["CheckpointLSN"]
                 and r["LastLSN"] > full["LastLSN"]]
        diff = max(diffs, key=_latest_key) if diffs else None
        steps = [(db, "full", full)] + ([(db, "differential", diff)] if diff else [])
        reach = (diff or full)["LastLSN"]
        logs = {}
        for r in mine:
            if (r["BackupType"] == 2 and None not in (r["FirstLSN"], r["LastLSN"], reach)
                    and r["LastLSN"] > reach):
                key = (r["FirstLSN"], r["LastLSN"])
                logs[key] = min(logs.get(key, r), r,
                                key=lambda x: (x["backup_id"], x["Position"], x["from_disk"]))
        for key in sorted(logs):
            if key[0] > reach:
                break
            if key[1] > reach:
                steps.append((db, "log", logs[key]))
                reach = key[1]
        out += [(sid, name, i + 1, kind, r["backup_id"], r["Position"], r["FirstLSN"],
                 r["LastLSN"], r["from_disk"])
                for i, ((sid, name), kind, r) in enumerate(steps)]
    return out


def test_restore_sequence_on_odd_rows_matches_a_plain_walk(spark, odd):
    import pyarrow.parquet as pq
    from jobwatch.plans import backups
    headers = pq.read_table(f"{odd}/backup_headers.parquet").to_pylist()
    sets = {r["backup_id"]: (r["server_id"], r["from_disk"])
            for r in pq.read_table(f"{odd}/backup_sets.parquet").to_pylist()}
    expected = sorted(_restore_walk(headers, sets), key=lambda r: r[:3])
    got = sorted((tuple(r) for r in backups.restore_sequence(spark, odd).collect()),
                 key=lambda r: r[:3])
    assert len(expected) > 0
    assert got == expected


def test_restore_sequence_of_a_hot_database_split_over_ranges(spark):
    import random
    from decimal import Decimal
    from jobwatch.operators.sequence import restore_sequence
    rng = random.Random(7)
    headers, sets, next_id = [], {}, iter(range(1, 100000))

    def add(database, kind, first, last, checkpoint=None, base=None, position=1,
            backup_id=None, server=1):
        backup_id = backup_id or next(next_id)
        sets.setdefault(backup_id, (server, f"/b/{backup_id}.bak"))
        headers.append({"backup_id": backup_id, "DatabaseName": database, "BackupType": kind,
                        "Position": position, "FirstLSN": Decimal(first),
                        "LastLSN": Decimal(last),
                        "CheckpointLSN": None if checkpoint is None else Decimal(checkpoint),
                        "DifferentialBaseLSN": None if base is None else Decimal(base),
                        "BackupFinishDate": datetime(2026, 1, 1, 0, 0, len(headers) % 60)
                        .replace(minute=len(headers) // 60 % 60, hour=len(headers) // 3600)})
        return backup_id

    # A made-up fleet: "hot" holds most log backups, with repeats, overlaps,
    # logs older than its base and one gap near the end.
    add("hot", 1, 100, 200, checkpoint=150)
    add("hot", 5, 150, 400, base=150)
    lsn = 100
    for i in range(600):
        step = rng.randint(1, 30)
        first = lsn - rng.randint(0, 5) if i % 17 else lsn
        if i == 550:
            first = lsn + 1000
        media = add("hot", 2, first, lsn + step)
        if i % 23 == 0:
            add("hot", 2, first, lsn + step, position=2, backup_id=media)
            add("hot", 2, first, lsn + step)
        if i % 31 == 0:
            add("hot", 2, first, lsn + step // 2 + 1)
        lsn = (lsn + 1000 if i == 550 else lsn) + step
    add("cold", 1, 10, 20, checkpoint=15)
    for first, last in ((20, 30), (30, 40), (25, 35), (41, 50)):
        add("cold", 2, first, last)
    add("cold", 2, 10, 20, server=2)
    add("nofull", 2, 1, 2)
    names = [f.name for f in S.BACKUP_HEADERS.fields]
    header_df = spark.createDataFrame(
        [tuple(h.get(n) for n in names) for h in headers], S.BACKUP_HEADERS)
    set_df = spark.createDataFrame([(k, *v) for k, v in sets.items()], S.BACKUP_SETS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = sorted(tuple(r) for r in restore_sequence(header_df, set_df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = sorted(_restore_walk(headers, sets))
    assert len([r for r in expected if r[1] == "hot"]) > 100
    assert got == expected
