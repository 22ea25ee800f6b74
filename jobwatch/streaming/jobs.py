"""Streaming jobs: landing, hourly failure counts, a status board, the monitor."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from jobwatch.functions.packed import (epoch_seconds, from_epoch_seconds,
                                       valid_run_date)
from jobwatch.operators.history import decode_runs, history_columns
from jobwatch.operators.muting import raise_alerts
from jobwatch.plans.collection import run_collection
from jobwatch.sources.readers import JobSources
from jobwatch.sources.schemas import JOB_HISTORY, MONITORED_JOBS
from jobwatch.streaming.landing import read_partitioned, unseen_rows, write_batch


def history_stream(spark: SparkSession, path: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Run history files under ``path`` read as a stream, typed."""
    reader = spark.readStream.schema(JOB_HISTORY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None],
         checkpoint: str) -> None:
    """Process everything available now, one ``handler`` call per batch."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def land_history(stream: DataFrame, landed_path: str, checkpoint: str) -> None:
    """Land streamed history so that the table holds each instance once."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(unseen_rows(spark, batch, landed_path, JOB_HISTORY, batch_id),
                    landed_path, batch_id)

    _run(stream, handle, checkpoint)


def landed_history(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed history table with its twelve stored columns."""
    return history_columns(read_partitioned(spark, landed_path, JOB_HISTORY))


COUNTED = StructType([StructField("instance_id", LongType()),
                      StructField("run_date", IntegerType())])
DELTAS = StructType([StructField("job_id_guid", StringType()),
                     StructField("window_start", TimestampNTZType()),
                     StructField("failures", LongType())])


def hour_of(ts) -> F.Column:
    """Start of the clock hour holding ``ts`` (``timestamp_ntz``)."""
    return from_epoch_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)


def _failed_outcomes(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("step_id") == 0) & (F.col("run_status") == 0)
                      & valid_run_date(F.col("run_date")))


def count_failures_hourly(stream: DataFrame, state_path: str, checkpoint: str) -> None:
    """Maintain per-batch deltas of hourly failed-outcome counts per job.

    Late rows count in the hour they started; a row seen before (by any
    earlier batch) is not counted again.
    """
    spark = stream.sparkSession
    seen_path, deltas_path = f"{state_path}/counted", f"{state_path}/deltas"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = unseen_rows(spark, _failed_outcomes(batch), seen_path, COUNTED, batch_id)
        write_batch(new.select("instance_id", "run_date"), seen_path, batch_id)
        deltas = decode_runs(new).groupBy("job_id_guid", hour_of(F.col("run_start"))
                                          .alias("window_start")).agg(
            F.count(F.lit(1)).alias("failures"))
        deltas.write.mode("overwrite").parquet(f"{deltas_path}/batch={batch_id}")
        batch.unpersist()

    _run(stream, handle, checkpoint)


def hourly_failure_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Current hourly failed-run counts per job from the stored deltas."""
    deltas = read_partitioned(spark, f"{state_path}/deltas", DELTAS)
    return deltas.groupBy("job_id_guid", "window_start").agg(
        F.sum("failures").cast("long").alias("failures"))


BOARD = StructType([StructField("job_id_guid", StringType()),
                    StructField("instance_id", LongType()),
                    StructField("run_status", IntegerType()),
                    StructField("run_start", TimestampNTZType()),
                    StructField("run_end", TimestampNTZType()),
                    StructField("outcomes", LongType())])


def _latest_struct(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}run_start").alias("run_start"),
                    F.col(f"{prefix}instance_id").alias("instance_id"),
                    F.col(f"{prefix}run_status").alias("run_status"),
                    F.col(f"{prefix}run_end").alias("run_end"))


def _latest_version(spark: SparkSession, path: str, schema: StructType,
                    before: int) -> DataFrame:
    versions = read_partitioned(spark, path, schema).where(F.col("batch") < before)
    last = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(last if last is not None else -1))


def update_status_board(stream: DataFrame, state_path: str, checkpoint: str) -> None:
    """Keep a board with each job's latest outcome and its outcome count.

    Each batch merges its unseen outcomes into the previous board version
    (one row per job) and writes the result as the batch's version.
    """
    spark = stream.sparkSession
    seen_path, board_path = f"{state_path}/seen", f"{state_path}/board"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        outcomes = batch.where((F.col("step_id") == 0) & valid_run_date(F.col("run_date")))
        new = unseen_rows(spark, outcomes, seen_path, COUNTED, batch_id)
        write_batch(new.select("instance_id", "run_date"), seen_path, batch_id)
        delta = decode_runs(new).groupBy("job_id_guid").agg(
            F.count(F.lit(1)).alias("__n"), F.max(_latest_struct()).alias("__new"))
        prev = _latest_version(spark, board_path, BOARD, batch_id).select(
            "job_id_guid", "outcomes", _latest_struct().alias("__old"))
        merged = prev.join(delta, "job_id_guid", "full_outer")
        latest = F.greatest("__old", "__new")
        board = merged.select(
            "job_id_guid", latest["instance_id"].alias("instance_id"),
            latest["run_status"].alias("run_status"), latest["run_start"].alias("run_start"),
            latest["run_end"].alias("run_end"),
            (F.coalesce("outcomes", F.lit(0)) + F.coalesce("__n", F.lit(0)))
            .cast("long").alias("outcomes"))
        board.write.mode("overwrite").parquet(f"{board_path}/batch={batch_id}")
        batch.unpersist()

    _run(stream, handle, checkpoint)


def status_board(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest version of the status board."""
    latest = _latest_version(spark, f"{state_path}/board", BOARD, 1 << 62)
    return latest.select(*[f.name for f in BOARD.fields])


FAILURES = StructType([StructField("instance_id", LongType()),
                       StructField("job_id_guid", StringType()),
                       StructField("t", LongType()),
                       StructField("run_date", IntegerType())])
ALERTS = StructType([StructField("job_id_guid", StringType()),
                     StructField("t", LongType()),
                     StructField("instance_id", LongType()),
                     StructField("muted", LongType())])


def suppress_alerts(stream: DataFrame, state_path: str, checkpoint: str, mute_minutes: int) -> None:
    """Raise alerts on failed runs, muting each job for some time after one.

    Each batch stores its unseen failures (ids and times only), then works
    out the alerts of the jobs among them anew, so a late failure counts as
    if it had come in order.  They are written as the batch's version.
    """
    spark = stream.sparkSession
    failures_path, alerts_path = f"{state_path}/failures", f"{state_path}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = decode_runs(unseen_rows(spark, _failed_outcomes(batch), failures_path, FAILURES, batch_id))
        write_batch(new.select("instance_id", "job_id_guid", epoch_seconds(F.col("run_end")).alias("t"), "run_date"), failures_path, batch_id)
        stored = read_partitioned(spark, failures_path, FAILURES).where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("job_id_guid").distinct()
        alerts = raise_alerts(stored.join(touched, "job_id_guid", "left_semi"), mute_minutes)
        alerts.write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")

    _run(stream, handle, checkpoint)


def raised_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """Every alert with the number of failures muted after it, from each job's latest version."""
    versions = read_partitioned(spark, f"{state_path}/alerts", ALERTS)
    latest = versions.groupBy("job_id_guid").agg(F.max("batch").alias("batch"))
    return versions.join(latest, ["job_id_guid", "batch"]).select(
        "instance_id", "job_id_guid", from_epoch_seconds(F.col("t")).alias("alert_time"), "muted")


def monitor_history(stream: DataFrame, catalog: DataFrame, categories: DataFrame,
                    jobs: DataFrame, log_path: str, state_path: str, checkpoint: str,
                    clock: Callable[[], datetime], minutes: int,
                    earlier_log: DataFrame | None = None) -> None:
    """Failure collection as a stream: one poll per micro-batch.

    New failures go to ``log_path``; those of ``earlier_log`` are known too.

    Each batch lands its unseen history rows, then runs a collection poll
    (sync, lookback, classification, skip logged, append) over the landed
    history with ``as_of = clock()``.  The dimension of batch n is the
    version batch n - 1 wrote (``jobs`` for the first).  A replayed batch
    rewrites its own folders, and the log skips instances already logged,
    so nothing is logged twice.
    """
    spark = stream.sparkSession
    landed, versions = f"{state_path}/history", f"{state_path}/jobs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(unseen_rows(spark, batch, landed, JOB_HISTORY, batch_id), landed, batch_id)
        previous = _latest_version(spark, versions, MONITORED_JOBS, batch_id)
        dimension = jobs if previous.limit(1).count() == 0 else previous.drop("batch")
        sources = JobSources(catalog, categories, landed_history(spark, landed))
        run_collection(spark, sources, dimension, log_path,
                       f"{versions}/batch={batch_id}", f"{state_path}/rejects/batch={batch_id}",
                       f"{state_path}/staging", clock(), minutes, replace_outputs=True, earlier_log=earlier_log)

    _run(stream, handle, checkpoint)
