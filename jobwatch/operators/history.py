"""Run history: de-duplication, decoding, the lookback and the last step.

Exported history repeats some rows verbatim, so every operator keeps one
row per ``instance_id``.  Filters always run before the de-duplication:
copies are identical, so filtering first is equivalent and shuffles only
the rows that survive.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.packed import (clock_run_time, lookback_date_bound, ntz_literal,
                                       packed_seconds,
                                       run_end, run_start, status_label,
                                       valid_run_date)
from jobwatch.functions.text import guid_key
from jobwatch.sources.schemas import HISTORY_COLUMNS

# Columns of a decoded failure row (the monitor's staging layout).
RECENT_COLUMNS = ["instance_id", "job_id_guid", "job_start_time",
                  "job_failure_time", "failure_message",
                  "job_failure_step_number", "job_step_severity",
                  "retries_attempted", "step_name", "sql_message_id"]


def dedupe_history(history: DataFrame, *columns: str) -> DataFrame:
    """One row per ``instance_id``; copies of a row are identical.

    Only ``instance_id`` and the named ``columns`` are kept (all, if none
    is named), so long message texts are neither read nor shuffled unless
    they are asked for.

    Because copies are identical, removing repeated whole rows leaves one
    row per instance.  That plans as a hash aggregate (combined map-side,
    so copies collapse before the shuffle), where a first-value per
    instance id would need a sort-based aggregate over the text columns.
    """
    return (history.select("instance_id", *columns) if columns else history).distinct()


def decode_runs(history: DataFrame) -> DataFrame:
    """Add ``job_id_guid``, ``run_start`` and ``run_end`` to history rows.

    ``run_start`` is NULL when ``run_date`` is not a real date.
    """
    start = run_start(F.col("run_date"), F.col("run_time"))
    return (history
            .withColumn("job_id_guid", guid_key(F.col("job_id")))
            .withColumn("run_start", start)
            .withColumn("run_end", run_end(start, F.col("run_duration"))))


def decoded_outcomes(history: DataFrame) -> DataFrame:
    """Distinct run outcomes (step 0) with a real date, decoded."""
    rows = history.where((F.col("step_id") == 0) & valid_run_date(F.col("run_date")))
    return decode_runs(dedupe_history(rows, "job_id", "run_status", "run_date", "run_time", "run_duration"))


def _staging_projection(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "instance_id", "job_id_guid",
        F.col("run_start").alias("job_start_time"),
        F.col("run_end").alias("job_failure_time"),
        F.coalesce(F.col("message"), F.lit("")).alias("failure_message"),
        F.col("step_id").alias("job_failure_step_number"),
        F.col("sql_severity").alias("job_step_severity"),
        "retries_attempted", "step_name", "sql_message_id")


def normalize_history(history: DataFrame) -> DataFrame:
    """Decode every distinct history row and label its status.

    Start is midnight of ``run_date`` plus ``secs(run_time)``; end adds
    ``secs(run_duration)``, a NULL duration counting as 0.  An invalid
    date gives NULL start and end.  NULL messages become ``''``.
    """
    decoded = decode_runs(dedupe_history(history))
    return decoded.select(
        "instance_id", "job_id_guid",
        F.col("run_start").alias("job_start_time"),
        F.col("run_end").alias("job_failure_time"),
        F.coalesce(F.col("message"), F.lit("")).alias("failure_message"),
        F.col("step_id").alias("job_failure_step_number"),
        F.col("sql_severity").alias("job_step_severity"),
        "retries_attempted", "step_name", "sql_message_id", "run_status",
        status_label(F.col("run_status")).alias("job_status"),
        packed_seconds(F.col("run_duration")).alias("duration_seconds"))


def lookback_cutoff(as_of: datetime, minutes: int) -> datetime:
    """The exclusive lower bound of the lookback window (year 1 at most)."""
    try:
        return as_of - timedelta(minutes=minutes)
    except OverflowError:
        return datetime.min


def lookback_rows(history: DataFrame, as_of: datetime, minutes: int) -> DataFrame:
    """Rows that can start after the cutoff, found with pushed-down filters.

    Two disjoint scans: rows on or after the run-date bound (a plain
    column test, so it prunes date partitions and row groups), and rows
    before it whose ``run_time`` is not a clock value and may reach past
    the bound (row-group statistics on ``run_time`` skip nearly all of
    them).  The exact start test runs afterwards.
    """
    bound = F.lit(lookback_date_bound(as_of, minutes))
    return (history.where(F.col("run_date") >= bound)
            .unionByName(history.where((F.col("run_date") < bound) & ~clock_run_time())))


def lookback_failures(history: DataFrame, as_of: datetime, minutes: int | None = 1440) -> DataFrame:
    """Failed rows starting strictly after the cutoff, copies not yet removed.

    With ``minutes`` None there is no cutoff: every failed row with a real
    date is kept.

    There is no upper bound: a row starting after ``as_of`` is kept.  The
    status test and a run-date bound reach the Parquet scan; the exact
    start test runs on the decoded value.
    """
    if minutes is None:
        decoded = decode_runs(history.where(F.col("run_status") == 0))
        return _staging_projection(decoded.where(F.col("run_start").isNotNull()))
    cutoff = lookback_cutoff(as_of, minutes)
    failed = lookback_rows(history.where(F.col("run_status") == 0), as_of, minutes)
    decoded = decode_runs(failed).where(F.col("run_start") > ntz_literal(cutoff))
    return _staging_projection(decoded)


def recent_failures(history: DataFrame, as_of: datetime,
                    minutes: int = 1440) -> DataFrame:
    """Failed rows (steps and outcomes) in the lookback, one per instance."""
    return dedupe_history(lookback_failures(history, as_of, minutes))


def last_failed_step(recent: DataFrame) -> DataFrame:
    """Per (job, failure end time), the failed step with the highest number.

    Ties on the step number go to the highest ``instance_id``.  Written
    as a max over a struct, so it aggregates partially before the shuffle
    instead of sorting whole window partitions.
    """
    steps = recent.where(F.col("job_failure_step_number") > 0)
    ranked = F.struct(*[F.col(c) for c in
                        ["job_failure_step_number", "instance_id"]
                        + [c for c in RECENT_COLUMNS
                           if c not in ("job_failure_step_number", "instance_id",
                                        "job_id_guid", "job_failure_time")]])
    best = (steps.groupBy("job_id_guid", "job_failure_time")
            .agg(F.max(ranked).alias("best")))
    return best.select(*[F.col(c) if c in ("job_id_guid", "job_failure_time")
                         else F.col(f"best.{c}").alias(c) for c in RECENT_COLUMNS])


def history_columns(df: DataFrame) -> DataFrame:
    """The twelve stored history columns, in their declared order."""
    return df.select(*HISTORY_COLUMNS)


def merge_history_export(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert an export into stored history by instance id, first write wins.

    Every stored row is kept; an export row is added only when its
    instance id is not stored.  ``origin`` says which side a row came
    from.  Copies within either side count once, so merging the same
    export again changes nothing.
    """
    kept = dedupe_history(stored).select(*HISTORY_COLUMNS).withColumn("origin", F.lit("stored"))
    added = (dedupe_history(export).join(stored.select("instance_id"), "instance_id", "left_anti")
             .select(*HISTORY_COLUMNS).withColumn("origin", F.lit("export")))
    return kept.unionByName(added)


def partition_by_run_date(history: DataFrame, ranges: int | None = None) -> DataFrame:
    """History de-duplicated and range-partitioned on (run_date, instance_id).

    Copies share both keys, so one range shuffle both removes them and
    gives each write task a contiguous slice of dates: a task writes one
    or two date folders, and a large date is split over several tasks.
    """
    n = ranges or int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (history.repartitionByRange(n, "run_date", "instance_id")
            .dropDuplicates(["run_date", "instance_id"]))
