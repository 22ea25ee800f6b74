"""Writers for the monitor's state.

Parquet has no in-place update, so state follows three rules:

* a new version of a table (the synced job dimension, a failure log with
  updated sent flags) goes to a new location, never over its own input;
* append-only tables (failure log, outbox, rejects) get new rows that were
  first materialised in a staging folder, because the plan producing them
  usually reads the table they are appended to;
* every write goes through Spark's output committer, so a lost executor
  only retries its tasks and a failed job leaves no partial table behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_new_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a location that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def append_rows(spark: SparkSession, rows: DataFrame, path: str,
                staging_root: str, columns: list[str] | None = None) -> DataFrame:
    """Append ``rows`` to the table at ``path`` and return the staged rows.

    The rows are written to a fresh staging folder first, which cuts their
    lineage from the target table, and then appended from there (only
    ``columns`` when given; the staged rows keep every column).
    """
    staging = f"{staging_root.rstrip('/')}/staging-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    (staged.select(*columns) if columns else staged).write.mode("append").parquet(path)
    return staged


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table that may not have been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:  # a missing path raises AnalysisException
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise
