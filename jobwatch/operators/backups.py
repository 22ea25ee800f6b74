"""Fleet backup analytics over header rows of the backup manifests.

A *database* is (server_id, DatabaseName) with names compared exactly;
header rows join ``backup_sets`` on ``backup_id`` for the server.
Backup types: 1 full, 2 transaction log, 5 differential.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.packed import ntz_literal

from jobwatch.operators.keys import range_tagged, running_aggregates

FULL, LOG, DIFFERENTIAL = 1, 2, 5
MEBIBYTE = 1048576


def database_headers(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Header rows of known media that name a database, with server_id."""
    return (headers.where(F.col("DatabaseName").isNotNull())
            .join(sets.select("backup_id", "server_id", "from_disk"), "backup_id"))


def latest_full_backups(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Most recent full backup set of every database and its media file.

    Latest finish time wins, then the higher backup_id, then the higher
    position; NULL finish times rank last.  Copy-only backups count.
    """
    fulls = database_headers(headers, sets).where(F.col("BackupType") == FULL)
    best = F.max(F.struct(F.col("BackupFinishDate").isNotNull().alias("has_finish"),
                          F.col("BackupFinishDate").alias("finished"),
                          "backup_id", F.col("Position").alias("position"), "from_disk"))
    return (fulls.groupBy("server_id", F.col("DatabaseName").alias("database_name"))
            .agg(best.alias("b"))
            .select("server_id", "database_name", "b.backup_id", "b.position",
                    "b.finished", "b.from_disk"))


def backup_inventory(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Per database: full, differential and log set counts, bytes, first and last start."""
    rows = database_headers(headers, sets)
    kind = F.col("BackupType")
    return rows.groupBy("server_id", F.col("DatabaseName").alias("database_name")).agg(
        F.count_if(kind == FULL).alias("full_sets"),
        F.count_if(kind == DIFFERENTIAL).alias("diff_sets"),
        F.count_if(kind == LOG).alias("log_sets"),
        F.sum("BackupSize").cast("decimal(38,0)").alias("total_bytes"),
        F.min("BackupStartDate").alias("first_start"),
        F.max("BackupStartDate").alias("last_start"))


def log_ranges(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Log backup header rows with both LSN bounds."""
    return (database_headers(headers, sets)
            .where((F.col("BackupType") == LOG) & F.col("FirstLSN").isNotNull()
                   & F.col("LastLSN").isNotNull()))


def log_chain_gaps(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Log backups whose first LSN lies past every earlier log's last LSN.

    Per database, logs are ordered by FirstLSN, LastLSN, backup_id and
    Position; the greatest LastLSN of all earlier rows is the LSN the
    next log must start at or before.  The running maximum is taken in
    two levels so that a database with very many logs is not one task:
    inside contiguous ranges of the order, then carried across ranges by
    a table with one row per (database, range).
    """
    db = ["server_id", "DatabaseName"]
    within = ["FirstLSN", "LastLSN", "backup_id", "Position"]
    logs = range_tagged(log_ranges(headers, sets), [F.col(c) for c in db + within])
    reach = running_aggregates(logs, db, within, {"expected_lsn": (F.max, F.col("LastLSN"))},
                               inclusive=False)
    return (reach.where(F.col("FirstLSN") > F.col("expected_lsn"))
            .select("server_id", F.col("DatabaseName").alias("database_name"),
                    "backup_id", F.col("Position").alias("position"),
                    F.col("FirstLSN").alias("first_lsn"), "expected_lsn"))


def damaged_backups(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Header rows flagged damaged or with incomplete metadata."""
    damaged = F.coalesce(F.col("IsDamaged"), F.lit(False))
    incomplete = F.coalesce(F.col("HasIncompleteMetaData"), F.lit(False))
    return (headers.where(damaged | incomplete)
            .join(sets.select("backup_id", "server_id"), "backup_id", "left")
            .select("backup_id", F.col("Position").alias("position"),
                    F.col("DatabaseName").alias("database_name"), "server_id",
                    damaged.alias("is_damaged"), incomplete.alias("incomplete")))


def backup_throughput(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Per server: sets, bytes, seconds of backup time and MiB per second."""
    rows = (headers.where(F.col("BackupSize").isNotNull()
                          & F.col("BackupStartDate").isNotNull()
                          & F.col("BackupFinishDate").isNotNull())
            .join(sets.select("backup_id", "server_id"), "backup_id"))
    seconds = F.timestamp_diff("SECOND", F.col("BackupStartDate"), F.col("BackupFinishDate"))
    per_server = rows.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("sets"),
        F.sum("BackupSize").cast("decimal(38,0)").alias("total_bytes"),
        F.sum(seconds).cast("long").alias("total_seconds"))
    rate = F.when(F.col("total_seconds") != 0,
                  F.col("total_bytes").cast("double") / MEBIBYTE / F.col("total_seconds"))
    return per_server.withColumn("mb_per_second", rate)


def backup_compression_ratio(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """Per server: compressed over raw bytes of compressed backup sets."""
    rows = (headers.where(F.coalesce(F.col("Compressed"), F.lit(False))
                          & F.col("BackupSize").isNotNull()
                          & F.col("CompressedBackupSize").isNotNull())
            .join(sets.select("backup_id", "server_id"), "backup_id"))
    per_server = rows.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("sets"),
        F.sum("BackupSize").cast("decimal(38,0)").alias("raw_bytes"),
        F.sum("CompressedBackupSize").cast("long").alias("compressed_bytes"))
    return per_server.withColumn(
        "ratio", F.col("compressed_bytes").cast("double") / F.col("raw_bytes").cast("double"))


def databases_without_recent_full(headers: DataFrame, sets: DataFrame, as_of,
                                  days: int = 7) -> DataFrame:
    """Databases whose latest full backup finished before ``as_of - days``.

    Every database with any backup set is considered; one with no full
    backup at all is listed with a NULL ``last_full``.
    """
    rows = database_headers(headers, sets)
    per_db = rows.groupBy("server_id", F.col("DatabaseName").alias("database_name")).agg(
        F.max(F.when(F.col("BackupType") == FULL, F.col("BackupFinishDate"))).alias("last_full"),
        F.count(F.lit(1)).alias("backup_sets"))
    limit = ntz_literal(as_of - timedelta(days=days))
    return per_db.where(F.col("last_full").isNull() | (F.col("last_full") < limit))
