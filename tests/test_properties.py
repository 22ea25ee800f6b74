"""Properties of the runs: idempotence, stable ids, zone independence,
plan shape, and brute-force checks of operators SQL cannot state."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobwatch.operators import history as hist
from jobwatch.operators.keys import number_rows
from jobwatch.plans import alerts, analytics, backups, monitor
from jobwatch.plans.collection import run_collection
from jobwatch.sources.readers import read_job_sources, read_monitor_state, read_table
from jobwatch.sources.schemas import FAILURE_LOG
from jobwatch.sources.sinks import write_new_table
from tests.rows import duckdb_over


def test_second_collection_appends_nothing(spark, small, tmp_path):
    log_path = str(tmp_path / "log")
    write_new_table(read_table(spark, small, "failure_log"), log_path)
    sources, state = read_job_sources(spark, small), read_monitor_state(spark, small)
    as_of = datetime(2026, 3, 1)
    first = run_collection(spark, sources, state.jobs, log_path, str(tmp_path / "j1"),
                           str(tmp_path / "r1"), str(tmp_path / "s"), as_of, 10080)
    appended = first.new_failures.count()
    assert appended > 0
    second = run_collection(spark, sources, first.jobs, log_path, str(tmp_path / "j2"),
                            str(tmp_path / "r2"), str(tmp_path / "s"), as_of, 10080)
    assert second.new_failures.count() == 0
    log = spark.read.schema(FAILURE_LOG).parquet(log_path)
    assert log.count() == read_table(spark, small, "failure_log").count() + appended
    assert log.select("instance_id").distinct().count() == log.count()
    assert log.select("job_failure_id").distinct().count() == log.count()


def test_numbering_does_not_depend_on_partitions(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("k"))
    one = {r["k"]: r["n"] for r in number_rows(df, [F.col("k").desc()], "n", 5, 1).collect()}
    many = {r["k"]: r["n"] for r in number_rows(df.repartition(13), [F.col("k").desc()], "n",
                                                 5, 7).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(6, 2006))
    assert one[1999] == 6


def test_decoding_ignores_session_time_zone(spark, small):
    history = read_table(spark, small, "job_history")
    rows = {}
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows[zone] = sorted(map(tuple, hist.normalize_history(history).collect()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows["UTC"] == rows["America/New_York"] == rows["Asia/Kolkata"]


def physical_plan(spark, df, capsys) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_lookback_filters_reach_the_scan(spark, small, capsys):
    plan = physical_plan(spark, monitor.recent_failures(spark, small), capsys)
    assert "PushedFilters" in plan
    assert "EqualTo(run_status,0)" in plan
    assert "GreaterThanOrEqual(run_date," in plan


@pytest.mark.parametrize("name", ["collect_failures", "failure_report", "recovery_times",
                                  "failure_streaks", "overlapping_runs", "log_chains"])
def test_plans_stay_in_the_jvm(spark, small, name, capsys):
    module = next(m for m in (monitor, alerts, analytics, backups) if hasattr(m, name))
    plan = physical_plan(spark, getattr(module, name)(spark, small), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("name", ["restore_sequence", "log_chain_gaps", "log_chains"])
def test_lsn_ordered_windows_never_span_a_whole_database(spark, small, name, capsys):
    import re
    plan = physical_plan(spark, getattr(backups, name)(spark, small), capsys)
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    ordered_by_lsn = [spec for spec in specs if "FirstLSN" in spec]
    assert ordered_by_lsn
    for spec in ordered_by_lsn:
        assert spec.startswith("__range")


def _outcomes(con):
    return con.execute("""
        WITH h AS (SELECT DISTINCT * FROM job_history)
        SELECT lower(trim(job_id)) AS g, instance_id, run_status,
               try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d')
                 + to_seconds(CAST((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60
                                   + run_time % 100 AS BIGINT)) AS s,
               CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60
                    + run_duration % 100 AS BIGINT) AS d
        FROM h WHERE step_id = 0 AND run_date BETWEEN 10000101 AND 99991231
          AND try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') IS NOT NULL""").df()


def test_log_chains_match_union_find(spark, odd):
    con = duckdb_over(odd)
    ranges = con.execute("""
        SELECT s.server_id, h."DatabaseName" AS db, h."FirstLSN" AS f, h."LastLSN" AS l, count(*) AS n
        FROM backup_headers h JOIN backup_sets s USING (backup_id)
        WHERE h."DatabaseName" IS NOT NULL AND h."BackupType" = 2
          AND h."FirstLSN" IS NOT NULL AND h."LastLSN" IS NOT NULL
        GROUP BY 1, 2, 3, 4""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_start = defaultdict(list)
    for server, db, f, l, _ in ranges:
        by_start[(server, db, f)].append((server, db, f, l))
    for server, db, f, l, _ in ranges:
        for other in by_start.get((server, db, l), []):
            parent[find((server, db, f, l))] = find(other)
    chains = defaultdict(lambda: [None, None, 0, 0])
    for server, db, f, l, n in ranges:
        c = chains[find((server, db, f, l))]
        c[0] = f if c[0] is None else min(c[0], f)
        c[1] = l if c[1] is None else max(c[1], l)
        c[2] += 1
        c[3] += n
    expected = sorted((k[0], k[1], int(v[0]), int(v[1]), v[2], v[3]) for k, v in chains.items())
    got = sorted((r["server_id"], r["database_name"], int(r["first_lsn"]), int(r["last_lsn"]),
                  r["ranges"], r["sets"]) for r in backups.log_chains(spark, odd).collect())
    assert got == expected


def test_approximate_distinct_jobs_per_day(spark, odd):
    con = duckdb_over(odd)
    o = _outcomes(con)
    exact = o[o.run_status == 0].groupby(o.s.dt.date).g.nunique()
    got = {r["day"]: r["approx_jobs"] for r in analytics.approx_failing_jobs_per_day(spark, odd).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_percentiles_are_actual_durations_near_the_rank(spark, odd):
    con = duckdb_over(odd)
    runs = con.execute("""
        WITH h AS (SELECT DISTINCT * FROM job_history)
        SELECT lower(trim(job_id)) AS g,
               CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60
                    + run_duration % 100 AS BIGINT) AS d
        FROM h WHERE step_id = 0 AND run_status = 1 AND run_duration IS NOT NULL""").df()
    durations = {g: sorted(v) for g, v in runs.groupby("g").d}
    for row in analytics.duration_percentiles(spark, odd).collect():
        values = durations[row["job_id_guid"]]
        n = len(values)
        assert row["runs"] == n
        for p, got in ((0.5, row["p50_seconds"]), (0.95, row["p95_seconds"])):
            rank = math.ceil(p * n)
            slack = 0 if n <= 100 else max(1, int(0.01 * n))
            allowed = set(values[max(0, rank - 1 - slack):rank + slack])
            assert got in allowed


def test_top_failure_messages_within_bounds(spark, odd):
    con = duckdb_over(odd)
    exact = dict(con.execute("""
        WITH h AS (SELECT DISTINCT * FROM job_history)
        SELECT trim(regexp_replace(regexp_replace(lower(message), '[0-9]+', '#', 'g'), '\\s+', ' ', 'g')),
               count(*) FROM h WHERE step_id > 0 AND run_status = 0 AND message IS NOT NULL
        GROUP BY 1""").fetchall())
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = {r["signature"]: r["approx_failures"]
           for r in analytics.approx_top_failure_messages(spark, odd).collect()}
    assert len(got) == min(10, len(exact))
    for signature, count in got.items():
        assert abs(count - exact[signature]) <= 0.001 * total
        assert exact[signature] >= tenth - 0.002 * total
    for signature, count in exact.items():
        if count > tenth + 0.002 * total:
            assert signature in got


def test_restore_sequences_are_gap_free(spark, small):
    steps = backups.restore_sequence(spark, small).toPandas()
    assert len(steps) > 0
    for _, seq in steps.groupby(["server_id", "database_name"]):
        seq = seq.sort_values("step")
        assert list(seq.step) == list(range(1, len(seq) + 1))
        assert seq.iloc[0].backup_type == "full"
        reach = seq[seq.backup_type != "log"].last_lsn.max()
        for _, log in seq[seq.backup_type == "log"].iterrows():
            assert log.first_lsn <= reach < log.last_lsn
            reach = log.last_lsn


def test_peak_concurrency_matches_a_sweep(spark, small):
    o = _outcomes(duckdb_over(small))
    o = o.assign(e=o.s + pd.to_timedelta(o.d.fillna(0), unit="s"))
    o = o[o.e > o.s]
    events = sorted([(t, 1) for t in o.s] + [(t, -1) for t in o.e])
    peaks, running, i = defaultdict(int), 0, 0
    while i < len(events):
        t = events[i][0]
        while i < len(events) and events[i][0] == t:
            running += events[i][1]
            i += 1
        hour = t.floor("h")
        peaks[hour] = max(peaks[hour], running)
    for _, run in o.iterrows():
        hour = run.s.floor("h") + pd.Timedelta(hours=1)
        while hour < run.e:
            peaks[hour] = max(peaks[hour], 1)
            hour += pd.Timedelta(hours=1)
    got = {pd.Timestamp(r["hour_start"]): r["peak"]
           for r in analytics.peak_concurrency(spark, small).collect()}
    expected = {h: p for h, p in peaks.items() if p >= 1}
    assert set(got) >= set(expected)
    for hour, peak in got.items():
        assert peak >= expected.get(hour, 1)


@pytest.mark.parametrize("ranges", ["1", "37"])
def test_gaps_do_not_depend_on_range_count(spark, odd, ranges):
    from jobwatch.plans.oracle import oracle_queries
    from tests.rows import duckdb_rows, spark_rows
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = spark_rows(backups.log_chain_gaps(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    _, expected = duckdb_rows(duckdb_over(odd), oracle_queries()["log_chain_gaps"])
    assert got == expected


def test_nightly_rerun_adds_no_log_or_outbox_rows(spark, small, tmp_path):
    from jobwatch.plans.store import MonitorStore, run_nightly
    store = MonitorStore(spark, str(tmp_path / "store"))
    state = read_monitor_state(spark, small)
    store.seed(state.jobs, state.log)
    sources = read_job_sources(spark, small)
    args = (datetime(2026, 3, 1), 10080, "SQLPRD-0001", "ops@example.net", "P")
    first = run_nightly(store, sources, *args)
    report = spark_rows_of(first)
    log_rows, outbox_rows = store.read("log").count(), store.outbox.count()
    assert log_rows > state.log.count() and outbox_rows > 0
    assert store.read("log").where(~F.col("has_email_been_sent_to_operator")).join(
        state.jobs.select("job_id"), "job_id").count() == 0
    second = run_nightly(store, sources, *args)
    assert store.read("log").count() == log_rows
    assert store.outbox.count() == outbox_rows
    assert (store.current("jobs"), store.current("log")) == (3, 1)
    assert spark_rows_of(second) == report


def spark_rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_partitioned_history_rerun_replaces_partitions(spark, odd, tmp_path):
    from jobwatch.plans.storage import rows_per_run_date, store_history
    path = str(tmp_path / "history")
    history = read_table(spark, odd, "job_history")
    store_history(history, path)
    first = sorted(map(tuple, rows_per_run_date(spark, path).collect()))
    store_history(history.where(F.col("run_date") == 20260215), path)
    assert sorted(map(tuple, rows_per_run_date(spark, path).collect())) == first
    assert sum(n for _, n in first) == history.select("instance_id").distinct().count()
    assert (tmp_path / "history" / "run_date=20260215").is_dir()


def test_connected_components_match_union_find_on_random_graphs(spark):
    import random
    from jobwatch.operators.components import connected_components
    rng = random.Random(11)
    nodes, edges = [], []
    for g in range(40):
        labels = ["".join(rng.choice("abcdefghij") for _ in range(3)) for _ in range(25)]
        labels = sorted(set(labels), key=lambda _: rng.random())
        nodes += [(g, x) for x in labels]
        for _ in range(rng.randint(0, 40)):
            a, b = rng.choice(labels), rng.choice(labels)
            edges.append((g, a, b))
            if rng.random() < 0.2:
                edges.append((g, b, a))
    got = connected_components(
        spark.createDataFrame(nodes, "g int, node string"),
        spark.createDataFrame(edges, "g int, a string, b string"), ["g"]).collect()
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, a, b in edges:
        parent[find((g, a))] = find((g, b))
    expected, actual = defaultdict(set), defaultdict(set)
    for n in nodes:
        expected[find(n)].add(n)
    for r in got:
        actual[r["component"]].add((r["g"], r["node"]))
    assert len(got) == len(nodes)
    assert sorted(map(sorted, expected.values())) == sorted(map(sorted, actual.values()))


def test_a_leaf_between_two_centres_joins_them(spark):
    from jobwatch.operators.components import connected_components
    nodes = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "d")], "g int, node string")
    edges = spark.createDataFrame([(1, "a", "c"), (1, "b", "c")], "g int, a string, b string")
    labels = {(r["g"], r["node"]): r["component"]
              for r in connected_components(nodes, edges, ["g"]).collect()}
    assert labels[(1, "a")] == labels[(1, "b")] == labels[(1, "c")] != labels[(2, "d")]


def test_long_log_chains_across_partitions_match_union_find(spark):
    import random
    from decimal import Decimal
    from jobwatch.operators.chains import log_chains
    from jobwatch.sources import schemas as S
    rng = random.Random(5)
    # Made-up log backups: a long chain for "hot" with forks, repeats and a
    # gap, and a short chain on another server.
    ranges, lsn = [], 1000
    for i in range(700):
        step = rng.randint(1, 50)
        ranges.append((1, "hot", lsn, lsn + step))
        if i % 40 == 0:
            ranges.append((1, "hot", lsn, lsn + step + 3))
        if i % 55 == 0:
            ranges.append((1, "hot", lsn, lsn + step))
        lsn += step + (10 if i == 350 else 0)
    ranges += [(2, "cold", 5, 9), (2, "cold", 9, 12), (2, "cold", 13, 20)]
    names = [f.name for f in S.BACKUP_HEADERS.fields]
    headers = []
    for backup_id, (_, database, first, last) in enumerate(ranges, start=1):
        row = dict(backup_id=backup_id, DatabaseName=database, BackupType=2, Position=1,
                   FirstLSN=Decimal(first), LastLSN=Decimal(last))
        headers.append(tuple(row.get(n) for n in names))
    sets = [(backup_id, server, f"/b/{backup_id}.trn")
            for backup_id, (server, *_) in enumerate(ranges, start=1)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = sorted((r["server_id"], r["database_name"], int(r["first_lsn"]), int(r["last_lsn"]),
                      r["ranges"], r["sets"])
                     for r in log_chains(spark.createDataFrame(headers, S.BACKUP_HEADERS),
                                         spark.createDataFrame(sets, S.BACKUP_SETS)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    distinct = sorted(set(ranges))
    parent = {r: r for r in distinct}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in distinct:
        for b in distinct:
            if a[:2] == b[:2] and a[3] == b[2]:
                parent[find(a)] = find(b)
    chains = defaultdict(list)
    for r in distinct:
        chains[find(r)].append(r)
    expected = sorted((c[0][0], c[0][1], min(r[2] for r in c), max(r[3] for r in c), len(c),
                       sum(ranges.count(r) for r in c)) for c in chains.values())
    assert len([c for c in expected if c[1] == "hot"]) >= 2
    assert got == expected


def test_failing_jobs_of_any_span_of_days(spark, small, tmp_path):
    """Estimates stay within their error, also where days are added later and twice."""
    from jobwatch.operators.history import decoded_outcomes
    from jobwatch.operators.runs import failing_jobs_between
    from jobwatch.plans.analytics import add_failing_jobs
    from jobwatch.sources.readers import read_table
    history, path = read_table(spark, small, "job_history"), str(tmp_path / "days")
    for part in ("run_date < 20260212", "run_date >= 20260212", "run_date = 20260212"):
        add_failing_jobs(history.where(part), path)
    jobs = {}
    for day, job in decoded_outcomes(history.where("run_status = 0")).selectExpr("to_date(run_start)", "job_id_guid").collect():
        jobs.setdefault(day, set()).add(job)
    got = {(r["first_day"], r["last_day"]): r["approx_jobs"] for r in failing_jobs_between(spark.read.parquet(path)).collect()}
    assert len(got) == len(jobs) * (len(jobs) + 1) // 2
    for (first, last), estimate in got.items():
        exact = len(set().union(*[found for day, found in jobs.items() if first <= day <= last]))
        assert abs(estimate - exact) <= max(1, exact * 0.05)


def test_daily_classes_count_the_collected_failures(spark, small):
    from collections import Counter
    from jobwatch.plans.analytics import failure_class_daily
    from jobwatch.plans.monitor import collect_failures
    collected = collect_failures(spark, small, minutes=43200).select("job_failure_time", "failure_class").collect()
    expected = Counter((r["job_failure_time"].date(), r["failure_class"]) for r in collected)
    assert {(r["day"], r["failure_class"]): r["failures"] for r in failure_class_daily(spark, small).collect()} == expected
