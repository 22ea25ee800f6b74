"""Storing exported history: partitioned tables and merged exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.operators.history import merge_history_export, partition_by_run_date
from jobwatch.session import new_run_folder
from jobwatch.sources.readers import read_table
from jobwatch.sources.schemas import HISTORY_COLUMNS, JOB_HISTORY
from jobwatch.sources.sinks import write_new_table


def store_history(history: DataFrame, path: str) -> None:
    """Write history partitioned by run date, one row per instance.

    Partitions are overwritten dynamically: a rerun replaces the dates it
    writes and leaves the others, so a partition is never doubled.
    """
    (partition_by_run_date(history).select(*HISTORY_COLUMNS).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("run_date").parquet(path))


def rows_per_run_date(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored in each run-date partition."""
    return (spark.read.schema(JOB_HISTORY).parquet(path)
            .groupBy("run_date").agg(F.count(F.lit(1)).alias("rows")))


def partition_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the export's history by run date; report rows per date."""
    path = f"{new_run_folder(spark, 'partition_history')}/job_history"
    store_history(read_table(spark, folder, "job_history"), path)
    return rows_per_run_date(spark, path)


def merge_history(spark: SparkSession, stored: DataFrame, export: DataFrame,
                  out_path: str) -> DataFrame:
    """Write stored history merged with an export to a new location."""
    write_new_table(merge_history_export(stored, export), out_path)
    return spark.read.parquet(out_path)
