"""Jobs of restore planning and fleet backup analytics over an export folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobwatch.operators import backups as bk
from jobwatch.operators import cheapest as ch
from jobwatch.operators import restore as rs
from jobwatch.operators import retention as rt
from jobwatch.operators.chains import log_chains as chains_of
from jobwatch.operators.sequence import fleet_restore_estimate as estimate_of
from jobwatch.operators.sequence import recovery_exposure as exposure_of
from jobwatch.operators.sequence import restore_sequence as sequence_of
from jobwatch.plans.settings import DEFAULT_AS_OF
from jobwatch.sources.readers import read_backup_manifests


def read_backup_manifests_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed file list of every media file, rows as stored."""
    return read_backup_manifests(spark, folder).files


def backup_database(spark: SparkSession, folder: str) -> DataFrame:
    """Database each media file restores."""
    m = read_backup_manifests(spark, folder)
    return rs.backup_database(m.headers, m.sets)


def relocate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Target path of every database file in every backup."""
    m = read_backup_manifests(spark, folder)
    return rs.relocate_files(m.files, m.sets, m.servers)


def restore_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Restore command of every media file, names bracketed and quoted."""
    m = read_backup_manifests(spark, folder)
    return rs.restore_commands(m.sets, m.headers, m.files, m.servers)


def restore_commands_verbatim(spark: SparkSession, folder: str) -> DataFrame:
    """Restore commands in the original tool's exact text."""
    m = read_backup_manifests(spark, folder)
    return rs.restore_commands(m.sets, m.headers, m.files, m.servers, verbatim=True)


def long_restore_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Restore commands longer than a 4,000-character buffer."""
    return rs.long_restore_commands(restore_commands(spark, folder))


def restore_target_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Backups that would move two files onto one path."""
    return rs.restore_target_conflicts(relocate_files(spark, folder))


def latest_full_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent full backup of every database."""
    m = read_backup_manifests(spark, folder)
    return bk.latest_full_backups(m.headers, m.sets)


def backup_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Backup set counts, bytes and time span per database."""
    m = read_backup_manifests(spark, folder)
    return bk.backup_inventory(m.headers, m.sets)


def log_chain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Log backups that skip log records."""
    m = read_backup_manifests(spark, folder)
    return bk.log_chain_gaps(m.headers, m.sets)


def log_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken chains of log backups per database."""
    m = read_backup_manifests(spark, folder)
    return chains_of(m.headers, m.sets)


def restore_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Backup sets to restore, in order, to reach each database's latest point."""
    m = read_backup_manifests(spark, folder)
    return sequence_of(m.headers, m.sets)


def damaged_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Backup sets flagged damaged or incomplete."""
    m = read_backup_manifests(spark, folder)
    return bk.damaged_backups(m.headers, m.sets)


def backup_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Backup throughput per server."""
    m = read_backup_manifests(spark, folder)
    return bk.backup_throughput(m.headers, m.sets)


def backup_compression_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compression savings per server."""
    m = read_backup_manifests(spark, folder)
    return bk.backup_compression_ratio(m.headers, m.sets)


def databases_without_recent_full(spark: SparkSession, folder: str,
                                  as_of: datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Databases without a full backup in the week before ``as_of``."""
    m = read_backup_manifests(spark, folder)
    return bk.databases_without_recent_full(m.headers, m.sets, as_of, days)


def recovery_exposure(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Work each database would lose now: time since its backups' latest point."""
    m = read_backup_manifests(spark, folder)
    return exposure_of(m.headers, m.sets, as_of)


def cheapest_restore(spark: SparkSession, folder: str, target: datetime = datetime(2026, 2, 20, 12)) -> DataFrame:
    """Backups that restore each database to ``target`` while reading the fewest bytes."""
    m = read_backup_manifests(spark, folder)
    return ch.cheapest_restore(m.headers, m.sets, target)


def removable_backups(spark: SparkSession, folder: str, keep_from: datetime = datetime(2026, 2, 15)) -> DataFrame:
    """Media files that no restore to a moment since ``keep_from`` needs."""
    m = read_backup_manifests(spark, folder)
    return rt.removable_backups(m.headers, m.sets, keep_from)


def restore_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """The commands that restore each database to its latest recoverable point."""
    m = read_backup_manifests(spark, folder)
    return rs.restore_scripts(sequence_of(m.headers, m.sets), m.files, m.sets, m.servers)


def fleet_restore_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """How long each server would take to restore all its databases."""
    m = read_backup_manifests(spark, folder)
    return estimate_of(m.headers, m.sets, m.servers)
