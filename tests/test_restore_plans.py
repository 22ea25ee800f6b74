"""Restore plans against searches over single databases in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from jobwatch.operators.cheapest import cheapest_restore
from jobwatch.operators.retention import TELLING, removable_backups
from jobwatch.plans import backups
from jobwatch.sources import schemas as S
from jobwatch.sources.readers import read_backup_manifests

TARGET = datetime(2026, 2, 20, 12)


def databases(headers: list[dict], sets: dict[int, int]) -> dict[tuple, list[dict]]:
    found = defaultdict(list)
    for h in headers:
        if h["DatabaseName"] is not None and h["backup_id"] in sets:
            found[sets[h["backup_id"]], h["DatabaseName"]].append(h)
    return found


def follows(before: dict, log: dict) -> bool:
    return None not in (log["FirstLSN"], log["LastLSN"], before["LastLSN"]) and log["FirstLSN"] <= before["LastLSN"] < log["LastLSN"]


def plain_cheapest(rows: list[dict], target: datetime) -> int | None:
    """Least bytes over all plans of one database, log by log in order of LastLSN."""
    rows = [r for r in rows if not r["IsDamaged"] and r["CompressedBackupSize"] is not None]
    done = [r for r in rows if r["BackupFinishDate"] is not None and r["BackupFinishDate"] <= target]
    fulls = [r for r in done if r["BackupType"] == 1 and r["LastLSN"] is not None]
    reached = [(f, f["CompressedBackupSize"]) for f in fulls]
    reached += [(d, f["CompressedBackupSize"] + d["CompressedBackupSize"]) for d in done if d["BackupType"] == 5 for f in fulls
                if None not in (d["DifferentialBaseLSN"], d["LastLSN"], f["CheckpointLSN"])
                and d["DifferentialBaseLSN"] == f["CheckpointLSN"] and d["LastLSN"] > f["LastLSN"]]
    ends = []
    for log in sorted((r for r in rows if r["BackupType"] == 2 and r["LastLSN"] is not None), key=lambda r: r["LastLSN"]):
        costs = [cost for before, cost in reached if follows(before, log)]
        if costs:
            cost = min(costs) + log["CompressedBackupSize"]
            reached.append((log, cost))
            if log["BackupStartDate"] is not None and log["BackupStartDate"] >= target:
                ends.append(cost)
    return min(ends, default=None)


def check_plan(plan, total: int, rows: list[dict], target: datetime) -> None:
    by_key = {(r["backup_id"], r["Position"]): r for r in rows}
    steps = [by_key[tuple(p)] for p in plan]
    assert sum(s["CompressedBackupSize"] for s in steps) == total
    kinds = [s["BackupType"] for s in steps]
    logs = 2 if kinds[1] == 5 else 1
    assert kinds[0] == 1 and set(kinds[logs:]) == {2}
    assert all(follows(a, b) for a, b in zip(steps[logs - 1:], steps[logs:], strict=False))
    assert steps[-1]["BackupStartDate"] >= target


def made_up_fleet(seed: int) -> tuple[list[dict], dict[int, int]]:
    """Backups made up for the test: "busy" holds most, with overlaps, copies and gaps."""
    rng = random.Random(seed)
    headers, sets = [], {}
    for name, n in (("busy", 900), ("small", 30), ("tiny", 12), ("late", 25)):
        lsn, checkpoint = 100, None
        for i in range(n):
            start = datetime(2026, 2, 18) + timedelta(minutes=i * 6000 // n + rng.randint(-20, 20))
            kind = 1 if i % 150 == 0 or rng.random() < 0.02 else 5 if rng.random() < 0.15 else 2
            first, last = lsn - rng.choice([0, 0, 0, 0, 3, 25]), lsn + rng.randint(1, 20)
            if kind == 2:
                lsn = last + (7 if rng.random() < 0.004 else 0)
            else:
                last = lsn + rng.choice([-5, 0, 2])
            if kind == 1:
                checkpoint = lsn
            for _ in range(rng.choice([1, 1, 1, 2])):
                backup_id = len(headers) // 2 + 1
                sets[backup_id] = 1
                headers.append({"backup_id": backup_id, "Position": len(headers) % 2 + 1, "DatabaseName": name, "BackupType": kind,
                                "FirstLSN": Decimal(first), "LastLSN": Decimal(last), "CheckpointLSN": Decimal(checkpoint or 1),
                                "DifferentialBaseLSN": Decimal(checkpoint or 1), "IsDamaged": rng.random() < 0.01,
                                "BackupStartDate": start, "BackupFinishDate": start + timedelta(minutes=rng.randint(0, 30)),
                                "CompressedBackupSize": rng.randint(0, 50) * (20 if kind == 1 else 1)})
                start += timedelta(minutes=rng.choice([0, 10]))
    return headers, sets


def frames(spark, headers, sets):
    names = [f.name for f in S.BACKUP_HEADERS.fields]
    return (spark.createDataFrame([tuple(h.get(n) for n in names) for h in headers], S.BACKUP_HEADERS),
            spark.createDataFrame([(i, server, f"/b/{i}.bak") for i, server in sets.items()], S.BACKUP_SETS))


@pytest.mark.parametrize("seed", [1, 2])
def test_cheapest_restore_of_a_busy_database(spark, seed):
    headers, sets = made_up_fleet(seed)
    target = datetime(2026, 2, 21)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cheapest_restore(*frames(spark, headers, sets), target).collect()}
    found = databases(headers, sets)
    assert got.keys() == found.keys() and got[1, "busy"][0] is not None
    for key, rows in found.items():
        total, plan = got[key]
        assert total == plain_cheapest(rows, target)
        assert (plan is None) == (total is None)
        if plan:
            check_plan(plan, total, rows, target)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cheapest_restore_of_exported_manifests(spark, request, which):
    manifests = read_backup_manifests(spark, request.getfixturevalue(which))
    headers = [r.asDict() for r in manifests.headers.collect()]
    sets = {r["backup_id"]: r["server_id"] for r in manifests.sets.collect()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cheapest_restore(manifests.headers, manifests.sets, TARGET).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: plain_cheapest(rows, TARGET) for k, rows in databases(headers, sets).items()}
    assert any(v[0] for v in got.values())


def latest(rows: list[dict]) -> dict:
    return max(rows, key=lambda r: (r["BackupFinishDate"], r["LastLSN"] or -1, r["backup_id"], r["Position"]))


def plain_needed(rows: list[dict], moment: datetime) -> set[int]:
    """Media of one database that a restore to ``moment`` reads."""
    rows = [r for r in rows if not r["IsDamaged"]]
    done = [r for r in rows if r["BackupFinishDate"] is not None and r["BackupFinishDate"] <= moment]
    fulls = [r for r in done if r["BackupType"] == 1]
    if not fulls:
        return set()
    full = latest(fulls)
    diffs = [r for r in done if r["BackupType"] == 5 and None not in (r["DifferentialBaseLSN"], full["CheckpointLSN"], r["LastLSN"], full["LastLSN"])
             and r["DifferentialBaseLSN"] == full["CheckpointLSN"] and r["LastLSN"] > full["LastLSN"]]
    needed = {full["backup_id"]} | ({latest(diffs)["backup_id"]} if diffs else set())
    reach = (latest(diffs) if diffs else full)["LastLSN"]
    logs = [r for r in rows if r["BackupType"] == 2 and None not in (r["FirstLSN"], r["LastLSN"], reach) and r["LastLSN"] > reach]
    for log in sorted(logs, key=lambda r: (r["FirstLSN"], r["LastLSN"], r["backup_id"], r["Position"])):
        if log["FirstLSN"] > reach:
            break
        if log["LastLSN"] > reach:
            needed.add(log["backup_id"])
            reach = log["LastLSN"]
            if log["BackupStartDate"] is not None and log["BackupStartDate"] >= moment:
                break
    return needed


def plain_removable(headers: list[dict], sets: dict[int, int], keep_from: datetime) -> dict[int, int]:
    needed = {h["backup_id"] for h in headers if any(h[c] is None for c in TELLING)}
    for rows in databases(headers, sets).values():
        times = {t for r in rows for t in (r["BackupStartDate"], r["BackupFinishDate"]) if t is not None and t >= keep_from} | {keep_from}
        for moment in {t + timedelta(microseconds=d) for t in times for d in (-1, 0, 1)}:
            if moment >= keep_from:
                needed |= plain_needed(rows, moment)
    files = {h["backup_id"] for h in headers} & sets.keys() - needed
    return {i: sum(h["CompressedBackupSize"] or 0 for h in headers if h["backup_id"] == i) for i in files}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_removable_backups_of_a_busy_database(spark, seed):
    headers, sets = made_up_fleet(seed)
    keep_from = datetime(2026, 2, 20)
    got = {r["backup_id"]: r["bytes"] for r in removable_backups(*frames(spark, headers, sets), keep_from).collect()}
    expected = plain_removable(headers, sets, keep_from)
    assert expected and len(expected) < len(sets)
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_removable_backups_of_exported_manifests(spark, request, which):
    manifests = read_backup_manifests(spark, request.getfixturevalue(which))
    headers = [r.asDict() for r in manifests.headers.collect()]
    sets = {r["backup_id"]: r["server_id"] for r in manifests.sets.collect()}
    keep_from = datetime(2026, 2, 15)
    got = {r["backup_id"]: r["bytes"] for r in removable_backups(manifests.headers, manifests.sets, keep_from).collect()}
    assert got == plain_removable(headers, sets, keep_from)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scripts_and_estimates_follow_the_restore_sequences(spark, request, which):
    folder = request.getfixturevalue(which)
    manifests = read_backup_manifests(spark, folder)
    headers = {(r["backup_id"], r["Position"]): r for r in manifests.headers.collect()}
    single = {r["backup_id"]: r["command"] for r in backups.restore_commands(spark, folder).collect()}
    steps = defaultdict(list)
    for r in sorted(backups.restore_sequence(spark, folder).collect(), key=lambda r: r["step"]):
        steps[r["server_id"], r["database_name"]].append(r)
    got = {(r["server_id"], r["database_name"], r["step"]): r["command"] for r in backups.restore_scripts(spark, folder).collect()}
    assert len(got) == sum(map(len, steps.values())) > 0
    for (server, name), found in steps.items():
        for r in found:
            command = got[server, name, r["step"]]
            kind = "LOG" if r["backup_type"] == "log" else "DATABASE"
            head = f"RESTORE {kind} [{name.replace(']', ']]')}] FROM DISK = N'{r['from_disk'].replace(chr(39), chr(39) * 2)}' WITH FILE={r['position']},"
            options = ("REPLACE," if r["step"] == 1 else "") + "STATS=2," + ("" if r["step"] == len(found) else "NO") + "RECOVERY"
            if r["step"] > 1:
                assert command == head + options
            elif command is not None:
                assert command.startswith(head + options)
                if r["backup_id"] in single:  # the same files move in the command for this file alone
                    assert command[len(head + options):] == single[r["backup_id"]].split("STATS=2,RECOVERY", 1)[1]
    expected = {}
    for key in databases([r.asDict() for r in headers.values()], {r["backup_id"]: r["server_id"] for r in manifests.sets.collect()}):
        used = [headers[r["backup_id"], r["position"]] for r in steps.get(key, [])]
        seconds = sum(int((h["BackupFinishDate"] - h["BackupStartDate"]).total_seconds()) for h in used
                      if None not in (h["BackupFinishDate"], h["BackupStartDate"]))
        total = expected.setdefault(key[0], [0, 0, 0, 0, 0])
        for i, value in enumerate((1, not used, sum(h["CompressedBackupSize"] or 0 for h in used), seconds)):
            total[i] += value
        total[4] = max(total[4], seconds)
    assert {r["server_id"]: list(r)[2:] for r in backups.fleet_restore_estimate(spark, folder).collect()} == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_exposure_is_the_age_of_the_last_restorable_point(spark, request, which):
    folder, as_of = request.getfixturevalue(which), datetime(2026, 3, 1)
    manifests = read_backup_manifests(spark, folder)
    finished = {(r["backup_id"], r["Position"]): r["BackupFinishDate"] for r in manifests.headers.collect()}
    last = {}
    for r in sorted(backups.restore_sequence(spark, folder).collect(), key=lambda r: r["step"]):
        last[r["server_id"], r["database_name"]] = finished[r["backup_id"], r["position"]]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in backups.recovery_exposure(spark, folder, as_of).collect()}
    sets = {r["backup_id"]: r["server_id"] for r in manifests.sets.collect()}
    assert got == {key: (last.get(key), last.get(key) and int((as_of - last[key]).total_seconds()))
                   for key in databases([r.asDict() for r in manifests.headers.collect()], sets)}
