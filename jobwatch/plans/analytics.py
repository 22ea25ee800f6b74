"""Run-history analytics jobs over an export folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobwatch.operators import incidents as inc
from jobwatch.operators import runs as rn
from jobwatch.operators import templates as tp
from jobwatch.operators import timeline as tl
from jobwatch.plans.monitor import _collect
from jobwatch.plans.settings import DEFAULT_AS_OF
from jobwatch.session import new_run_folder
from jobwatch.sources.readers import read_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_history")


def orphan_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of jobs neither catalog nor dimension knows."""
    return rn.orphan_history(_history(spark, folder), read_table(spark, folder, "job_catalog"),
                             read_table(spark, folder, "monitored_jobs"))


def failure_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs by weekday and hour."""
    return rn.failure_heatmap(_history(spark, folder))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Retried steps that recovered or still failed, per job."""
    return rn.retry_outcomes(_history(spark, folder))


def message_id_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed steps per error number and severity."""
    return rn.message_id_summary(_history(spark, folder))


def message_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed-step messages grouped by signature."""
    return rn.message_signatures(_history(spark, folder))


def approx_top_failure_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent failure signatures."""
    return rn.approx_top_failure_messages(_history(spark, folder))


def message_search(spark: SparkSession, folder: str, term: str = "timeout") -> DataFrame:
    """History rows whose message mentions ``term``."""
    return rn.message_search(_history(spark, folder), term)


def recovery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Next successful run after every failed run."""
    return tl.recovery_times(_history(spark, folder))


def mean_time_between_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time between failed runs per job."""
    return rn.mean_time_between_failures(_history(spark, folder))


def stale_jobs(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
               days: int = 7) -> DataFrame:
    """Enabled jobs without a recent run outcome."""
    return rn.stale_jobs(read_table(spark, folder, "job_catalog"), _history(spark, folder),
                         as_of, days)


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs per job, per category and in total."""
    return rn.category_rollup(_history(spark, folder), read_table(spark, folder, "job_catalog"),
                              read_table(spark, folder, "job_categories"))


def job_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts and failure rate per job."""
    return rn.job_failure_rates(_history(spark, folder))


def step_failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Executions, failures and retries per job step."""
    return rn.step_failure_hotspots(_history(spark, folder))


def top_failing_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty jobs with the most failed runs."""
    return rn.top_failing_jobs(_history(spark, folder), read_table(spark, folder, "job_catalog"))


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest and current streaks of failed runs per job."""
    return tl.failure_streaks(_history(spark, folder))


def run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics of successful runs per job."""
    return rn.run_duration_stats(_history(spark, folder))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of successful durations per job."""
    return rn.duration_percentiles(_history(spark, folder))


def long_running_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs longer than three times the job's median."""
    return tl.long_running_runs(_history(spark, folder))


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of overlapping runs of one job."""
    return tl.overlapping_runs(_history(spark, folder))


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Peak number of concurrently running jobs per hour."""
    return tl.peak_concurrency(_history(spark, folder))


def assemble_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run outcomes with counts of their steps."""
    return tl.assemble_runs(_history(spark, folder))


def duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Successful runs far above their job's mean duration."""
    return rn.duration_anomalies(_history(spark, folder))


def approx_failing_jobs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct failing jobs per day."""
    return rn.approx_failing_jobs_per_day(_history(spark, folder))


def failure_class_daily(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                        minutes: int = 43200) -> DataFrame:
    """Daily new failures per class from one month-long collection run."""
    _, result = _collect(spark, folder, as_of, minutes, "failure_class_daily")
    return rn.failure_class_daily(result.new_failures)


def job_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rates before and after each job's last modification."""
    return rn.job_change_impact(_history(spark, folder), read_table(spark, folder, "job_catalog"))


def failure_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs that tend to fail within an hour after another job has failed."""
    return inc.failure_cascades(_history(spark, folder))


def missed_runs(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Runs that enabled jobs skipped, judged by their usual interval."""
    return inc.missed_runs(_history(spark, folder), read_table(spark, folder, "job_catalog"), as_of)


def outage_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of hours in which far more runs failed than usual."""
    return inc.outage_windows(_history(spark, folder))


def failure_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a job runs a number of days without failing."""
    return inc.failure_survival(_history(spark, folder))


def duration_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each job became slower for good, and how sure that is."""
    return inc.duration_shifts(_history(spark, folder))


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of every failure message, with the words that vary masked."""
    return tp.message_templates(_history(spark, folder))


def add_failing_jobs(history: DataFrame, path: str) -> None:
    """Append the daily summaries of new ``history`` to the store at ``path``.

    Only the given rows are read, however long the stored history is.
    """
    rn.daily_failing_jobs(history).write.mode("append").parquet(path)


def rolling_failing_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct failing jobs in any span of days, from daily summaries."""
    path = f"{new_run_folder(spark, 'rolling_failing_jobs')}/failing_jobs"
    add_failing_jobs(_history(spark, folder), path)
    return rn.failing_jobs_between(spark.read.parquet(path))
