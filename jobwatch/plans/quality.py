"""Data-quality jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobwatch.operators import quality as qc
from jobwatch.sources.readers import read_backup_manifests, read_table


def check_catalog_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Violations in the scheduler catalog."""
    return qc.check_catalog_rules(read_table(spark, folder, "job_catalog"),
                                  read_table(spark, folder, "job_categories"))


def check_history_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Violations in run history."""
    return qc.check_history_rules(read_table(spark, folder, "job_history"),
                                  read_table(spark, folder, "job_catalog"),
                                  read_table(spark, folder, "monitored_jobs"))


def check_dimension_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Violations in the job dimension."""
    return qc.check_dimension_rules(read_table(spark, folder, "monitored_jobs"))


def check_log_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Violations in the failure log."""
    return qc.check_log_rules(read_table(spark, folder, "failure_log"),
                              read_table(spark, folder, "monitored_jobs"))


def check_manifest_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Violations in the backup manifests."""
    m = read_backup_manifests(spark, folder)
    return qc.check_manifest_rules(m.sets, m.headers, m.files, m.servers)
