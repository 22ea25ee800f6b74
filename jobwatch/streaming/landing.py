"""Exactly-once landing of streamed rows keyed by ``instance_id``.

A landed table is partitioned by ``batch`` and ``run_date``.  History
copies are identical rows, so a copy always carries the same run date as
the row it repeats: de-duplicating a batch only has to read the landed
partitions of the run dates present in that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobwatch.functions.packed import valid_run_date
from jobwatch.operators.history import dedupe_history


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a batch-partitioned table; empty when nothing was landed yet."""
    full = StructType(schema.fields + [StructField("batch", LongType(), True)])
    try:
        return spark.read.schema(full).option("basePath", path).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], full)
        raise


def unseen_rows(spark: SparkSession, batch: DataFrame, landed_path: str,
                schema: StructType, batch_id: int) -> DataFrame:
    """Rows of ``batch`` (one per instance) not landed by an earlier batch.

    Of the landed table, only partitions between the batch's first and last
    real run date are read, and the few of dates that do not exist.
    """
    rows = dedupe_history(batch)
    real = F.when(valid_run_date(F.col("run_date")), F.col("run_date"))
    first, last = rows.agg(F.min(real), F.max(real)).first()
    near = F.lit(False) if first is None else F.col("run_date").between(first, last)
    prior = (read_partitioned(spark, landed_path, schema)
             .where((F.col("batch") < batch_id) & (near | ~valid_run_date(F.col("run_date"))))
             .select("instance_id", "run_date"))
    return rows.join(prior, ["instance_id", "run_date"], "left_anti").select(*rows.columns)


def write_batch(rows: DataFrame, landed_path: str, batch_id: int) -> None:
    """Replace this batch's folder of the landed table, by run date.

    Rows are put in ranges of run date first, so a task writes a few dates
    only: a small batch leaves one file for each date, and a large date is
    split over several.
    """
    (rows.repartitionByRange("run_date", "instance_id").write.mode("overwrite").partitionBy("run_date")
     .parquet(f"{landed_path}/batch={batch_id}"))
