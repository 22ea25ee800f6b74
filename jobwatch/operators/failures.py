"""Failure correlation: outcomes against their last failed step.

An *outcome* is a failed whole-run row (step 0) in the lookback; a *step*
is the last failed step of a (job, end time) group.  They match on equal
job GUID and equal end time, which gives three classes:

* ``job_step``  - an outcome and the step that ended with it;
* ``job_only``  - an outcome with no failed step ending at that second;
* ``step_only`` - a failed step with no failed outcome ending with it,
  whatever became of the run (succeeded, cancelled, still running).

All three come out of one window over (job, end time), so the lookback
rows are shuffled once, instead of once per join of the three classes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions.packed import ntz_literal, valid_run_date
from jobwatch.functions.text import guid_key
from jobwatch.operators.dimension import job_keys
from jobwatch.operators.history import dedupe_history, lookback_failures
from jobwatch.operators.keys import assign_ids

JOB_STEP, JOB_ONLY, STEP_ONLY = "job_step", "job_only", "step_only"

CANDIDATE_COLUMNS = ["instance_id", "job_id_guid", "job_start_time",
                     "job_failure_time", "job_failure_step_number",
                     "job_failure_step_name", "job_failure_message",
                     "job_step_failure_message", "job_step_severity",
                     "job_step_message_id", "retries_attempted", "failure_class"]

FAILURE_COLUMNS = ["instance_id", "job_id", "job_start_time", "job_failure_time",
                   "job_failure_step_number", "job_failure_step_name",
                   "job_failure_message", "job_step_failure_message",
                   "job_step_severity", "job_step_message_id", "retries_attempted"]


def correlate_failures(recent: DataFrame) -> DataFrame:
    """Classify lookback rows into ``job_step``, ``job_only``, ``step_only``.

    Per (job, end time): the step with the highest number (then
    instance) is the last failed step; when several outcomes share the
    key, a ``job_step`` row takes the one with the highest instance.
    Every outcome of a key without a step is a ``job_only`` row.

    Repeated rows may be passed in: copies share the (job, end time) key,
    so one shuffle on that key serves both the de-duplication and the
    window.
    """
    recent = recent.repartition("job_id_guid", "job_failure_time").distinct()
    group = Window.partitionBy("job_id_guid", "job_failure_time")
    is_step = F.col("job_failure_step_number") > 0
    step_rank = F.struct("job_failure_step_number", "instance_id")
    outcome = F.struct(F.col("instance_id").alias("id"),
                       F.col("job_start_time").alias("start"),
                       F.col("failure_message").alias("message"))
    flagged = recent.select(
        "*",
        F.max(F.when(is_step, step_rank)).over(group).alias("__last_step"),
        F.max(F.when(~is_step, outcome)).over(group).alias("__outcome"))
    last_step = is_step & (step_rank == F.col("__last_step"))
    has_outcome = F.col("__outcome").isNotNull()
    kept = flagged.where(last_step | (~is_step & F.col("__last_step").isNull()))
    cls = (F.when(~is_step, F.lit(JOB_ONLY))
           .when(has_outcome, F.lit(JOB_STEP)).otherwise(F.lit(STEP_ONLY)))

    def step_text(column: str, default):
        return F.when(is_step, F.col(column)).otherwise(F.lit(default))

    return kept.select(
        "instance_id", "job_id_guid",
        F.when(is_step & has_outcome, F.col("__outcome.start"))
         .otherwise(F.col("job_start_time")).alias("job_start_time"),
        "job_failure_time",
        F.col("job_failure_step_number").cast("int").alias("job_failure_step_number"),
        step_text("step_name", "").alias("job_failure_step_name"),
        F.when(~is_step, F.col("failure_message"))
         .when(has_outcome, F.col("__outcome.message"))
         .otherwise(F.lit("")).alias("job_failure_message"),
        step_text("failure_message", "").alias("job_step_failure_message"),
        step_text("job_step_severity", -1).alias("job_step_severity"),
        step_text("sql_message_id", -1).alias("job_step_message_id"),
        step_text("retries_attempted", 0).alias("retries_attempted"),
        cls.alias("failure_class"))


def attach_job_ids(candidates: DataFrame, jobs: DataFrame) -> DataFrame:
    """Inner-join candidates to the dimension's lowest id per GUID."""
    return candidates.join(job_keys(jobs), "job_id_guid")


def failure_candidates(history: DataFrame, jobs: DataFrame, as_of: datetime,
                       minutes: int = 1440) -> DataFrame:
    """Classified lookback failures of known jobs, before skipping logged ones."""
    classified = correlate_failures(lookback_failures(history, as_of, minutes))
    return attach_job_ids(classified, jobs)


def failures_of_class(candidates: DataFrame, failure_class: str) -> DataFrame:
    """The candidates of one class, in the log's column layout."""
    return candidates.where(F.col("failure_class") == failure_class).select(
        *FAILURE_COLUMNS)


def exclude_logged(candidates: DataFrame, log: DataFrame,
                   lowest_candidate: int | None = None) -> DataFrame:
    """Drop candidates whose ``instance_id`` the log already holds.

    Only the log's ``instance_id`` column is read, and the anti-join is
    not null-aware, so it can shuffle and sort-merge instead of
    broadcasting the log.  ``lowest_candidate`` (the smallest candidate
    id, when known) limits the log to ids at or above it; the test
    reaches the Parquet scan, where row-group statistics skip the old
    part of an append-only log written in instance order.
    """
    logged = log.select("instance_id")
    if lowest_candidate is not None:
        logged = logged.where(F.col("instance_id") >= F.lit(lowest_candidate))
    return candidates.join(logged, "instance_id", "left_anti")


def number_failures(new_failures: DataFrame, log: DataFrame) -> DataFrame:
    """Log ids for new failures, after the log's maximum, by instance."""
    return assign_ids(new_failures, log, "job_failure_id", [F.col("instance_id")])


def as_log_rows(numbered: DataFrame) -> DataFrame:
    """Numbered failures in the log's layout, sent flag false, plus class."""
    return numbered.select(
        "job_failure_id", "job_id", "instance_id", "job_start_time",
        "job_failure_time",
        F.col("job_failure_step_number").cast("smallint").alias("job_failure_step_number"),
        "job_failure_step_name", "job_failure_message", "job_step_failure_message",
        "job_step_severity", "job_step_message_id", "retries_attempted",
        F.lit(False).alias("has_email_been_sent_to_operator"), "failure_class")


def bad_date_rejects(history: DataFrame) -> DataFrame:
    """Failed rows whose ``run_date`` is not a real date, at any time."""
    bad = history.where((F.col("run_status") == 0) & ~valid_run_date(F.col("run_date")))
    return dedupe_history(bad.select("instance_id", "job_id")).select(
        "instance_id", guid_key(F.col("job_id")).alias("job_id_guid"),
        F.lit("bad_date").alias("reason"))


def history_rejects(history: DataFrame, jobs: DataFrame, as_of: datetime,
                    minutes: int = 1440) -> DataFrame:
    """Failed rows that cannot be logged: unknown jobs and invalid dates.

    ``jobs`` is any table with a ``job_id_guid`` column naming the known
    jobs (the synced dimension, or catalog and dimension GUIDs together).
    """
    recent = lookback_failures(history, as_of, minutes)
    known = jobs.select(guid_key(F.col("job_id_guid")).alias("job_id_guid")).distinct()
    unknown = (recent.join(known, "job_id_guid", "left_anti")
               .select("instance_id", "job_id_guid", F.lit("unknown_job").alias("reason"))
               .distinct())
    return unknown.unionByName(bad_date_rejects(history))


def missed_failures(history: DataFrame, jobs: DataFrame, log: DataFrame,
                    covered_until: datetime) -> DataFrame:
    """Failures the log should hold for the period its polls covered.

    Classifies every failed row of the history at once (as one poll with
    an unbounded lookback) and keeps candidates of known jobs starting at
    or before ``covered_until`` whose instance the log lacks: failures
    missed by skipped polls, to be backfilled or reported.
    """
    everything = lookback_failures(history, covered_until, minutes=None)
    candidates = attach_job_ids(correlate_failures(everything), jobs).where(
        F.col("job_start_time") <= ntz_literal(covered_until))
    return exclude_logged(candidates, log).select(
        "instance_id", "job_id", "failure_class", "job_start_time", "job_failure_time")
