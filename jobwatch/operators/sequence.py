"""Restore sequences: full, differential and log backups, in order.

For every database: its latest full backup, then the latest differential
taken on that full (differential base LSN equal to the full's checkpoint
LSN), then the log backups that carry the database forward from there,
up to the first gap in the log chain.  A log that adds nothing past what
earlier ones already cover is skipped, and a log range held on several
media is restored once, from the lowest (backup_id, position).

Walking the logs needs running values over a database's logs in LSN
order.  A window over a whole database would put a busy database (one
may hold a large share of all backups) into one task, so the logs are
range-partitioned on (database, LSN) and each running value is taken in
two levels: inside a range, then carried across the database's earlier
ranges by a table with one row per (database, range).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.packed import ntz_literal
from jobwatch.operators.backups import DIFFERENTIAL, LOG, database_headers
from jobwatch.operators.keys import range_tagged, running_aggregates

_DB = ["server_id", "database_name"]


def _latest(rows: DataFrame, label: str) -> DataFrame:
    best = F.max(F.struct(F.col("BackupFinishDate").isNotNull().alias("has_finish"),
                          F.col("BackupFinishDate").alias("finished"),
                          F.col("LastLSN").alias("last"), "backup_id",
                          F.col("Position").alias("position"),
                          F.col("FirstLSN").alias("first"),
                          F.col("CheckpointLSN").alias("checkpoint"), "from_disk"))
    return rows.groupBy(*_DB).agg(best.alias(label))


def restore_sequence(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Ordered backup sets restoring each database to its latest point.

    Damaged sets are left out: a chain starts from the newest sound full
    backup and ends before a damaged log that has no sound copy.
    """
    sound = headers.where(~F.coalesce("IsDamaged", F.lit(False)))
    rows = database_headers(sound, sets).withColumnRenamed("DatabaseName", "database_name")
    full = _latest(rows.where(F.col("BackupType") == 1), "full")
    diffs = rows.where(F.col("BackupType") == DIFFERENTIAL).join(full, _DB).where(
        (F.col("DifferentialBaseLSN") == F.col("full.checkpoint"))
        & (F.col("LastLSN") > F.col("full.last")))
    base = full.join(_latest(diffs, "diff"), _DB, "left").withColumn(
        "base_last", F.coalesce(F.col("diff.last"), F.col("full.last")))
    logs = (rows.where((F.col("BackupType") == LOG) & F.col("FirstLSN").isNotNull()
                       & F.col("LastLSN").isNotNull())
            .join(base.select(*_DB, "base_last",
                              F.col("diff").isNotNull().alias("has_diff")), _DB)
            .where(F.col("LastLSN") > F.col("base_last"))
            .groupBy(*_DB, "base_last", "has_diff", "FirstLSN", "LastLSN")
            .agg(F.min(F.struct("backup_id", F.col("Position").alias("position"),
                                "from_disk")).alias("m")))
    logs = range_tagged(logs, [F.col(c) for c in (*_DB, "FirstLSN", "LastLSN")])
    # The reach before a log: the greatest LastLSN of the database's
    # earlier logs, or the full/differential base when that is greater.
    lsn_order = ["FirstLSN", "LastLSN"]
    reach = running_aggregates(logs, _DB, lsn_order, {"reach": (F.max, F.col("LastLSN"))},
                               inclusive=False)
    reach = reach.withColumn("reach", F.greatest("base_last", "reach"))
    # A log is kept while no gap has appeared up to it and it reaches
    # past everything before it; before the first gap, the kept logs up
    # to a row are counted by the running sum of "reaches further".
    walked = running_aggregates(reach, _DB, lsn_order, {
        "broken": (F.max, (F.col("FirstLSN") > F.col("reach")).cast("int")),
        "kept_upto": (F.sum, (F.col("LastLSN") > F.col("reach")).cast("long")),
    }, inclusive=True)
    kept = walked.where((F.col("broken") == 0) & (F.col("LastLSN") > F.col("reach")))
    log_steps = kept.select(
        *_DB, F.lit("log").alias("backup_type"), "m.backup_id", "m.position",
        F.col("FirstLSN").alias("first_lsn"), F.col("LastLSN").alias("last_lsn"),
        "m.from_disk",
        (F.col("kept_upto") + F.when(F.col("has_diff"), 2).otherwise(1)).alias("step"))

    def head(label: str, kind: str, step: int) -> DataFrame:
        return base.where(F.col(label).isNotNull()).select(
            *_DB, F.lit(kind).alias("backup_type"), f"{label}.backup_id",
            f"{label}.position", F.col(f"{label}.first").alias("first_lsn"),
            F.col(f"{label}.last").alias("last_lsn"), f"{label}.from_disk",
            F.lit(step).alias("step"))

    steps = head("full", "full", 1).unionByName(head("diff", "differential", 2)) \
        .unionByName(log_steps)
    return steps.select(*_DB, F.col("step").cast("int").alias("step"), "backup_type",
                        "backup_id", "position", "first_lsn", "last_lsn", "from_disk")


def recovery_exposure(headers: DataFrame, sets: DataFrame, as_of: datetime) -> DataFrame:
    """Per database: the latest point its backups restore, and its age at ``as_of``.

    Both are NULL for a database that cannot be restored.
    """
    databases = database_headers(headers, sets).select("server_id", F.col("DatabaseName").alias("database_name")).distinct()
    last = (restore_sequence(headers, sets).groupBy(*_DB)
            .agg(F.max(F.struct("step", "backup_id", "position")).alias("last"))
            .select(*_DB, "last.backup_id", F.col("last.position").alias("Position")))
    ends = last.join(headers.select("backup_id", "Position", F.col("BackupFinishDate").alias("recoverable_to")),
                     ["backup_id", "Position"])
    return (databases.join(ends, _DB, "left")
            .select(*_DB, "recoverable_to",
                    F.timestamp_diff("SECOND", F.col("recoverable_to"), ntz_literal(as_of)).alias("exposure_seconds")))


def fleet_restore_estimate(headers: DataFrame, sets: DataFrame, servers: DataFrame) -> DataFrame:
    """Per server: what restoring all its databases would read, and how long it would take.

    A step is taken to last as long as its backup did.  ``total_seconds`` is
    for one database after another, ``longest_seconds`` for all at once.
    """
    databases = database_headers(headers, sets).select("server_id", F.col("DatabaseName").alias("database_name")).distinct()
    seconds = F.coalesce(F.timestamp_diff("SECOND", F.col("BackupStartDate"), F.col("BackupFinishDate")), F.lit(0))
    facts = headers.select("backup_id", F.col("Position").alias("position"), F.coalesce("CompressedBackupSize", F.lit(0)).alias("bytes"),
                           seconds.alias("seconds"))
    restores = (restore_sequence(headers, sets).join(facts, ["backup_id", "position"])
                .groupBy(*_DB).agg(F.sum("bytes").alias("bytes"), F.sum("seconds").alias("seconds")))
    none = F.lit(0).cast("long")
    return (databases.join(restores, _DB, "left").groupBy("server_id").agg(
        F.count(F.lit(1)).alias("databases"), F.count_if(F.col("bytes").isNull()).alias("unrestorable"),
        F.coalesce(F.sum("bytes"), none).alias("bytes"), F.coalesce(F.sum("seconds"), none).alias("total_seconds"),
        F.coalesce(F.max("seconds"), none).alias("longest_seconds"))
        .join(servers.select("server_id", "server_name"), "server_id", "left")
        .select("server_id", "server_name", "databases", "unrestorable", "bytes", "total_seconds", "longest_seconds"))
