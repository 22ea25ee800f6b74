"""The failure-collection run: sync, decode, classify, skip, append.

Write order makes a rerun safe after a crash at any point: the synced
dimension goes to a new location first, then new failures are appended
to the log (a rerun skips them because they are logged), then rejects.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.operators.dimension import sync_job_dimension
from jobwatch.operators.failures import (as_log_rows, attach_job_ids,
                                         bad_date_rejects, correlate_failures,
                                         exclude_logged, number_failures)
from jobwatch.operators.history import lookback_failures
from jobwatch.sources.readers import JobSources
from jobwatch.sources.schemas import FAILURE_LOG, LOG_COLUMNS, MONITORED_JOBS, REJECTS
from jobwatch.sources.sinks import append_rows, read_or_empty, write_new_table


class CollectionResult(NamedTuple):
    """Tables left by one collection run."""
    jobs: DataFrame
    new_failures: DataFrame
    rejects: DataFrame


def new_failure_rows(sources: JobSources, jobs: DataFrame, log: DataFrame,
                     as_of: datetime, minutes: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New log rows (numbered, with class) and rejects, both lazy.

    ``jobs`` is the synced dimension.  Unknown jobs in the lookback and
    failed rows with invalid dates become rejects; every other candidate
    not yet logged becomes a log row.  The candidates are cached for the
    run (returned third, to be unpersisted): their smallest instance id
    bounds the part of the log to read.
    """
    recent = lookback_failures(sources.history, as_of, minutes)
    candidates = attach_job_ids(correlate_failures(recent), jobs).persist()
    lowest = candidates.agg(F.min("instance_id")).first()[0]
    rows = as_log_rows(number_failures(exclude_logged(candidates, log, lowest), log))
    known = jobs.select(F.col("job_id_guid")).distinct()
    unknown = (recent.join(known, "job_id_guid", "left_anti")
               .select("instance_id", "job_id_guid", F.lit("unknown_job").alias("reason"))
               .distinct())
    return rows, unknown.unionByName(bad_date_rejects(sources.history)), candidates


def run_collection(spark: SparkSession, sources: JobSources, jobs: DataFrame,
                   log_path: str, jobs_out: str, rejects_out: str, staging: str,
                   as_of: datetime, minutes: int,
                   replace_outputs: bool = False, earlier_log: DataFrame | None = None,
                   known_rejects: DataFrame | None = None) -> CollectionResult:
    """Sync the dimension to ``jobs_out``, append new failures to the log
    at ``log_path`` and write rejects to ``rejects_out``.

    ``earlier_log`` holds failures logged elsewhere, which are read but not
    written; ``known_rejects`` are not written again.  ``replace_outputs`` lets a replayed streaming batch overwrite the
    dimension and rejects folders named for its batch id; otherwise both
    locations must be new.
    """
    write = (lambda df, path: df.write.mode("overwrite").parquet(path)) \
        if replace_outputs else write_new_table
    write(sync_job_dimension(jobs, sources.catalog, sources.categories), jobs_out)
    synced = spark.read.schema(MONITORED_JOBS).parquet(jobs_out)
    log = read_or_empty(spark, log_path, FAILURE_LOG)
    if earlier_log is not None:
        log = earlier_log.select(*log.columns).unionByName(log)
    rows, rejects, cached = new_failure_rows(sources, synced, log, as_of, minutes)
    staged = append_rows(spark, rows, log_path, staging, columns=LOG_COLUMNS)
    if known_rejects is not None:
        rejects = rejects.join(known_rejects, ["instance_id", "job_id_guid", "reason"], "left_anti")
    write(rejects, rejects_out)
    cached.unpersist()
    return CollectionResult(synced, staged,
                            spark.read.schema(REJECTS).parquet(rejects_out))
