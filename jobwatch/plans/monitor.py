"""Jobs of the failure monitor over an export folder.

Each function takes ``(spark, folder)`` and keyword parameters and
returns a DataFrame; see the operators for the rules they apply.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.operators import dimension as dim
from jobwatch.operators import failures as fl
from jobwatch.operators import history as hist
from jobwatch.plans.collection import run_collection
from jobwatch.plans.settings import DEFAULT_AS_OF, DEFAULT_LOOKBACK_MINUTES
from jobwatch.session import new_run_folder
from jobwatch.sources.readers import (read_job_sources, read_monitor_state,
                                      read_table)
from jobwatch.sources.schemas import FAILURE_LOG, HISTORY_COLUMNS, LOG_COLUMNS
from jobwatch.sources.sinks import write_new_table


def _synced_dimension(spark: SparkSession, folder: str) -> DataFrame:
    src = read_job_sources(spark, folder)
    return dim.sync_job_dimension(read_table(spark, folder, "monitored_jobs"),
                                  src.catalog, src.categories)


def read_job_sources_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed run history with trimmed, lower-cased job GUIDs, rows as stored."""
    return read_job_sources(spark, folder).history.select(*HISTORY_COLUMNS)


def dedupe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run history with one row per instance id."""
    return hist.dedupe_history(read_table(spark, folder, "job_history"))


def normalize_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct history row decoded and labelled."""
    return hist.normalize_history(read_table(spark, folder, "job_history"))


def recent_failures(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                    minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Failed history rows starting within the lookback."""
    return hist.recent_failures(read_table(spark, folder, "job_history"), as_of, minutes)


def last_failed_step(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                     minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Highest failed step per (job, end time) within the lookback."""
    return hist.last_failed_step(recent_failures(spark, folder, as_of, minutes))


def _candidates(spark: SparkSession, folder: str, as_of: datetime,
                minutes: int) -> DataFrame:
    history = read_table(spark, folder, "job_history")
    return fl.failure_candidates(history, _synced_dimension(spark, folder), as_of, minutes)


def failures_with_step(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                       minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Failed outcomes and the failed step that ended with them."""
    return fl.failures_of_class(_candidates(spark, folder, as_of, minutes), fl.JOB_STEP)


def failures_without_step(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                          minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Failed outcomes with no failed step ending at the same second."""
    return fl.failures_of_class(_candidates(spark, folder, as_of, minutes), fl.JOB_ONLY)


def step_only_failures(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                       minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Failed steps with no failed outcome ending at the same second."""
    return fl.failures_of_class(_candidates(spark, folder, as_of, minutes), fl.STEP_ONLY)


def exclude_logged(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                   minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Candidates of all three classes that the failure log does not hold."""
    log = read_table(spark, folder, "failure_log")
    return fl.exclude_logged(_candidates(spark, folder, as_of, minutes), log).select(
        "instance_id", "failure_class")


def history_rejects(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                    minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Failed rows of unknown jobs in the lookback and rows with invalid dates."""
    src = read_job_sources(spark, folder)
    known = read_table(spark, folder, "monitored_jobs").select("job_id_guid").unionByName(
        src.catalog.select(F.col("job_id").alias("job_id_guid")))
    return fl.history_rejects(src.history, known, as_of, minutes)


class CollectionRun:
    """Folders of one collection run; the log folder takes only new failures."""

    def __init__(self, spark: SparkSession, folder: str, purpose: str):
        self.root = new_run_folder(spark, purpose)
        self.log_path = f"{self.root}/failure_log"
        self.jobs_path = f"{self.root}/monitored_jobs"
        self.rejects_path = f"{self.root}/rejects"
        self.staging = f"{self.root}/staging"


def _collect(spark: SparkSession, folder: str, as_of: datetime, minutes: int,
             purpose: str):
    run = CollectionRun(spark, folder, purpose)
    state = read_monitor_state(spark, folder)
    result = run_collection(spark, read_job_sources(spark, folder), state.jobs,
                            run.log_path, run.jobs_path, run.rejects_path, run.staging,
                            as_of, minutes, earlier_log=state.log)
    return run, result


def collect_failures(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                     minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """A whole collection run; returns the failures it appended."""
    _, result = _collect(spark, folder, as_of, minutes, "collect_failures")
    return result.new_failures


def assign_failure_ids(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                       minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Log ids of the failures a collection run appends."""
    return collect_failures(spark, folder, as_of, minutes).select(
        "instance_id", "job_failure_id")


def append_failures(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                    minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """The whole failure log after a collection run added to it."""
    run, _ = _collect(spark, folder, as_of, minutes, "append_failures")
    return read_table(spark, folder, "failure_log").select(*LOG_COLUMNS).unionByName(
        spark.read.schema(FAILURE_LOG).parquet(run.log_path).select(*LOG_COLUMNS))


def job_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows in dimension shape with category names resolved."""
    src = read_job_sources(spark, folder)
    return dim.job_snapshot(read_table(spark, folder, "job_catalog"), src.categories)


def upsert_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension after merging the catalog snapshot, without soft deletes."""
    src = read_job_sources(spark, folder)
    return dim.upsert_jobs(read_table(spark, folder, "monitored_jobs"),
                           dim.job_snapshot(src.catalog, src.categories))


def soft_delete_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension with jobs missing from the catalog disabled and deleted."""
    return dim.soft_delete_jobs(read_table(spark, folder, "monitored_jobs"),
                                read_table(spark, folder, "job_catalog"))


def sync_job_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the dimension with the catalog and write it to a new location."""
    path = f"{new_run_folder(spark, 'sync_job_dimension')}/monitored_jobs"
    write_new_table(_synced_dimension(spark, folder), path)
    return spark.read.parquet(path)


def dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a catalog sync does to every job."""
    src = read_job_sources(spark, folder)
    return dim.dimension_changes(read_table(spark, folder, "monitored_jobs"),
                                 src.catalog, src.categories)


def assign_job_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate ids for catalog jobs new to the dimension."""
    src = read_job_sources(spark, folder)
    snapshot = dim.job_snapshot(src.catalog, src.categories)
    return dim.assign_job_ids(snapshot, read_table(spark, folder, "monitored_jobs")).select(
        "job_id_guid", "job_id")




# End of the period the exported failure log's polls covered.
LOG_COVERED_UNTIL = datetime(2026, 2, 28, 18, 0, 0)


def missed_failures(spark: SparkSession, folder: str,
                    covered_until: datetime = LOG_COVERED_UNTIL) -> DataFrame:
    """Failures of the covered period that the failure log lacks."""
    history = read_table(spark, folder, "job_history")
    log = read_table(spark, folder, "failure_log")
    return fl.missed_failures(history, _synced_dimension(spark, folder), log, covered_until)
