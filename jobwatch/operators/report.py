"""The numbered failure report and views over the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.operators.keys import number_rows

REPORT_COLUMNS = ["RowNumber", "job_name", "job_category_name", "is_enabled",
                  "is_deleted", "job_failure_step_number", "job_failure_step_name",
                  "job_start_time", "job_failure_time", "job_failure_message",
                  "job_step_failure_message", "retries_attempted",
                  "has_email_been_sent_to_operator", "instance_id"]


def failure_report(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every log row with its job's current name, category and flags.

    ``RowNumber`` runs from 1 by start time, failure time and instance id,
    all descending.  Numbering is range-partitioned, not a one-task
    window over the whole log.
    """
    dims = jobs.select("job_id", "job_name", "job_category_name", "is_enabled", "is_deleted")
    times = ["job_start_time", "job_failure_time", "instance_id"]
    # Only keys and times are numbered; message texts join the finished numbers.
    keys = log.join(jobs.select("job_id"), "job_id", "left_semi").select("job_failure_id", *times)
    numbered = number_rows(keys, [F.col(c).desc() for c in times], "RowNumber").select("job_failure_id", "RowNumber")
    return log.join(numbered, "job_failure_id").join(dims, "job_id").select(*REPORT_COLUMNS)


def failures_of_inactive_jobs(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Logged failures of jobs now disabled or deleted."""
    dims = jobs.select("job_id", "job_name", "is_enabled", "is_deleted")
    return (log.join(dims, "job_id")
            .where(~F.col("is_enabled") | F.col("is_deleted"))
            .select("job_failure_id", "job_id", "job_name", "is_enabled", "is_deleted",
                    "job_failure_time", "has_email_been_sent_to_operator"))
