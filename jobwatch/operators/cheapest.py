"""The cheapest way to restore a database to a given moment.

Backups form a graph: a full or differential set leads to every log set that
starts at or before its last LSN and goes beyond it, and each log set to the
next ones.  Wanted is the path of the fewest bytes from any full backup to a
log set that reaches the moment.

A busy database may hold a large share of all log sets, so its path is not
searched in one task.  An LSN that no log range crosses is a *junction*: every
path over it stops there.  Junctions cut the logs into clusters that depend on
each other only through what it costs to get to their ends.

* In a plain chain, each log range is a cluster of its own.  Only ranges that
  overlap share one, and a small shortest-path search solves it.
* From one junction to another costs the sum of the clusters between them,
  which is the difference of two running sums.  The best start before each
  cluster is then a running minimum.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.packed import ntz_literal
from jobwatch.operators.backups import DIFFERENTIAL, FULL, LOG, database_headers
from jobwatch.operators.keys import range_tagged, running_aggregates
from jobwatch.session import checkpointed

_DB = ["server_id", "database_name"]
_CLUSTER = [*_DB, "stretch", "cluster"]
_SETS = pa.list_(pa.struct([("backup_id", pa.int64()), ("position", pa.int16())]))
# Ways through a cluster: from its first LSN or from a base inside it, to its last LSN or to the moment.
WAYS = ["through", "arriving", "starting", "whole"]


def restore_bases(rows: DataFrame, target: datetime) -> DataFrame:
    """``lsn, cost, path``: the cheapest full (and differential) backup that ends at each LSN."""
    done = rows.where(F.col("BackupFinishDate") <= ntz_literal(target))
    one = F.struct("backup_id", F.col("Position").alias("position"))
    fulls = (done.where((F.col("BackupType") == FULL) & F.col("LastLSN").isNotNull())
             .groupBy(*_DB, "LastLSN", "CheckpointLSN").agg(F.min(F.struct(F.col("CompressedBackupSize").alias("cost"), one.alias("set"))).alias("full")))
    diffs = (done.where(F.col("BackupType") == DIFFERENTIAL)
             .select(*_DB, F.col("DifferentialBaseLSN").alias("CheckpointLSN"), F.col("LastLSN").alias("lsn"), "CompressedBackupSize", one.alias("set"))
             .join(fulls, [*_DB, "CheckpointLSN"]).where(F.col("lsn") > F.col("LastLSN")))
    return (fulls.select(*_DB, F.col("LastLSN").alias("lsn"), F.col("full.cost").alias("cost"), F.array("full.set").alias("path"))
            .unionByName(diffs.select(*_DB, "lsn", (F.col("full.cost") + F.col("CompressedBackupSize")).alias("cost"),
                                      F.array("full.set", "set").alias("path")))
            .groupBy(*_DB, "lsn").agg(F.min(F.struct("cost", "path")).alias("base")).select(*_DB, "lsn", "base.cost", "base.path"))


def log_clusters(logs: DataFrame, bases: DataFrame) -> DataFrame:
    """Logs and the bases that they continue, by ``stretch`` (no gap inside) and ``cluster``."""
    rows = logs.withColumn("base", F.lit(False)).unionByName(bases.withColumn("base", F.lit(True)), allowMissingColumns=True)
    # A log that starts at a base's LSN continues it, so it comes first.
    order = ["lsn", "base", "last"]
    rows = range_tagged(rows, [F.col(c) for c in (*_DB, *order)])
    rows = running_aggregates(rows, _DB, order, {"reach": (F.max, F.col("last"))}, inclusive=False)
    first = ~F.col("base") & F.coalesce(F.col("lsn") >= F.col("reach"), F.lit(True))
    gap = ~F.col("base") & F.coalesce(F.col("lsn") > F.col("reach"), F.lit(False))
    rows = running_aggregates(rows, _DB, order, {
        "cluster": (F.sum, first.cast("long")), "stretch": (F.sum, gap.cast("long"))}, inclusive=True)
    return rows.where(~F.col("base") | (F.col("lsn") < F.col("reach")))


def cheapest_ways(logs: list[dict], bases: list[tuple]) -> tuple:
    """Cheapest (cost, path) over ``logs`` to their last LSN, and to the moment.

    ``bases`` are (LSN, cost, path so far) in order of LSN.  A path is a chain
    of (sets, path before), None at its start; a result is None if there is no way.
    """
    places, costs, paths = [], [], []  # a later place is only kept with costs above all earlier ones

    def reached(place, cost: int, path) -> None:
        while costs and costs[-1] >= cost:
            for kept in (places, costs, paths):
                kept.pop()
        places.append(place)
        costs.append(cost)
        paths.append(path)

    arrived, waiting, end = None, list(reversed(bases)), None
    for end, group in groupby(sorted(logs, key=itemgetter("last")), key=itemgetter("last")):
        while waiting and waiting[-1][0] < end:
            reached(*waiting.pop())
        found = []
        for log in group:
            at = bisect_left(places, log["lsn"])
            if at == len(places):
                continue
            found.append((costs[at] + log["cheapest"]["cost"], ([log["cheapest"]["set"]], paths[at])))
            if log["final"] is not None:
                way = (costs[at] + log["final"]["cost"], ([log["final"]["set"]], paths[at]))
                arrived = way if arrived is None else min(arrived, way, key=itemgetter(0))
        if found:
            reached(end, *min(found, key=itemgetter(0)))
    return (costs[-1], paths[-1]) if places and places[-1] == end else None, arrived


def _listed(path) -> list[dict]:
    parts = []
    while path is not None:
        sets, path = path
        parts.append(sets)
    return [one for sets in reversed(parts) for one in sets]


def solve_clusters(rows: DataFrame) -> DataFrame:
    """For each cluster, cost and path of its four :data:`WAYS`."""
    schema = pa.schema([("server_id", pa.int32()), ("database_name", pa.string()), ("stretch", pa.int64()), ("cluster", pa.int64()),
                        *[(way, pa.struct([("cost", pa.int64()), ("path", _SETS)])) for way in WAYS]])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = []
            for row in batch.to_pylist():
                logs = [x for x in row["rows"] if not x["base"]]
                bases = sorted(((x["lsn"], x["cost"], (x["path"], None)) for x in row["rows"] if x["base"]), key=itemgetter(0))
                ways = (*cheapest_ways(logs, [(min(x["lsn"] for x in logs), 0, None)]), *cheapest_ways(logs, bases))
                solved.append({**{c: row[c] for c in _CLUSTER},
                               **{name: way and {"cost": way[0], "path": _listed(way[1])} for name, way in zip(WAYS, ways, strict=True)}})
            yield pa.RecordBatch.from_pylist(solved, schema=schema)

    way = "struct<cost:long,path:array<struct<backup_id:long,position:smallint>>>"
    return (rows.groupBy(*_CLUSTER).agg(F.collect_list(F.struct("base", "lsn", "last", "cheapest", "final", "cost", "path")).alias("rows"))
            .mapInArrow(solve, "server_id int, database_name string, stretch long, cluster long, " + ", ".join(f"{w} {way}" for w in WAYS)))


def cheapest_restore(headers: DataFrame, sets: DataFrame, target: datetime) -> DataFrame:
    """Per database: the backups that restore it to ``target`` while reading the fewest bytes.

    A plan is a full backup, at most one differential on it and at least one
    log; the last log began at or after ``target``.  Damaged sets and those
    of unknown size are left out.  ``total_bytes`` and ``plan`` are NULL for a
    database that cannot be restored to that moment.
    """
    databases = database_headers(headers, sets).select("server_id", F.col("DatabaseName").alias("database_name")).distinct()
    sound = headers.where(~F.coalesce("IsDamaged", F.lit(False)) & F.col("CompressedBackupSize").isNotNull())
    rows = database_headers(sound, sets).withColumnRenamed("DatabaseName", "database_name")
    priced = F.struct(F.col("CompressedBackupSize").alias("cost"), F.struct("backup_id", F.col("Position").alias("position")).alias("set"))
    logs = (rows.where((F.col("BackupType") == LOG) & (F.col("FirstLSN") < F.col("LastLSN")))
            .groupBy(*_DB, F.col("FirstLSN").alias("lsn"), F.col("LastLSN").alias("last"))
            .agg(F.min(priced).alias("cheapest"), F.min(F.when(F.col("BackupStartDate") >= ntz_literal(target), priced)).alias("final")))
    ways = checkpointed(solve_clusters(log_clusters(logs, restore_bases(rows, target))))
    part = [*_DB, "stretch"]
    costs = range_tagged(ways.select(*_CLUSTER, *[F.col(f"{w}.cost").alias(w) for w in WAYS]), [F.col(c) for c in _CLUSTER])
    costs = running_aggregates(costs, part, ["cluster"], {"before": (F.sum, F.col("through"))}, inclusive=False)
    saved = F.when(F.col("starting").isNotNull(), F.struct(
        (F.col("before") + F.col("through") - F.col("starting")).alias("saved"), "cluster"))
    costs = running_aggregates(costs, part, ["cluster"], {"start": (F.max, saved)}, inclusive=False)
    over_junctions = F.struct((F.col("before") + F.col("arriving") - F.col("start.saved")).alias("total"), F.col("start.cluster").alias("first"),
                              F.col("cluster").alias("last"), "stretch")
    inside = F.struct(F.col("whole").alias("total"), F.col("cluster").alias("first"), F.col("cluster").alias("last"), "stretch")
    best = (costs.select(*_DB, F.explode(F.array(over_junctions, inside)).alias("best")).where(F.col("best.total").isNotNull())
            .groupBy(*_DB).agg(F.min("best").alias("best")).select(*_DB, "best.*"))
    cluster = F.col("cluster")
    path = (F.when(F.col("first") == F.col("last"), F.col("whole.path")).when(cluster == F.col("first"), F.col("starting.path"))
            .when(cluster == F.col("last"), F.col("arriving.path")).otherwise(F.col("through.path")))
    plans = (ways.join(best, part).where(cluster.between(F.col("first"), F.col("last")))
             .groupBy(*_DB, "total").agg(F.array_sort(F.collect_list(F.struct("cluster", path.alias("path")))).alias("parts")))
    return databases.join(plans, _DB, "left").select(*_DB, F.col("total").alias("total_bytes"), F.flatten("parts.path").alias("plan"))
