"""Run-history analytics: rates, durations, messages, calendars.

*Outcomes* are distinct whole-run rows (step 0) with a real run date,
decoded to ``run_start`` / ``run_end``; *steps* are distinct rows with
step_id > 0.  Everything here is a grouped aggregate (partial
aggregation before the shuffle), so a job holding a large share of the
history does not concentrate work in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions.packed import ntz_literal, packed_seconds, valid_run_date
from jobwatch.functions.text import guid_key, message_signature
from jobwatch.operators.history import decode_runs, decoded_outcomes, dedupe_history
from jobwatch.session import checkpointed

FAILED, SUCCEEDED, RETRY, CANCELLED = 0, 1, 2, 3


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("job_id_guid", guid_key(F.col("job_id")))


def _count(cond) -> F.Column:
    return F.count_if(cond)


def orphan_history(history: DataFrame, catalog: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per GUID unknown to catalog and dimension: rows, failed outcomes, start span."""
    known = (catalog.select(guid_key(F.col("job_id")).alias("job_id_guid"))
             .unionByName(jobs.select(guid_key(F.col("job_id_guid")).alias("job_id_guid"))))
    rows = (_keyed(history).join(known.distinct(), "job_id_guid", "left_anti")
            .dropDuplicates(["instance_id"]))
    return decode_runs(rows).groupBy("job_id_guid").agg(
        F.count(F.lit(1)).alias("rows"),
        _count((F.col("step_id") == 0) & (F.col("run_status") == FAILED)).alias("failed_outcomes"),
        F.min("run_start").alias("first_start"), F.max("run_start").alias("last_start"))


def failure_heatmap(history: DataFrame) -> DataFrame:
    """Failed outcomes by weekday (1 = Monday) and hour of their start."""
    failed = decoded_outcomes(history.where(F.col("run_status") == FAILED))
    return failed.groupBy(
        (F.weekday("run_start") + 1).alias("weekday"),
        F.hour("run_start").alias("hour")).agg(F.count(F.lit(1)).alias("failures"))


def retry_outcomes(history: DataFrame) -> DataFrame:
    """Per job: retried step rows that then succeeded or still failed."""
    rows = dedupe_history(history.where((F.col("step_id") > 0) & (F.col("retries_attempted") > 0)),
                          "job_id", "run_status", "retries_attempted")
    return _keyed(rows).groupBy("job_id_guid").agg(
        _count(F.col("run_status") == SUCCEEDED).alias("recovered"),
        _count(F.col("run_status") == FAILED).alias("failed_after_retry"),
        F.count(F.lit(1)).alias("retry_rows"),
        F.sum("retries_attempted").cast("long").alias("total_retries"))


def _failed_steps(history: DataFrame, *columns: str) -> DataFrame:
    return _keyed(dedupe_history(history.where((F.col("step_id") > 0) & (F.col("run_status") == FAILED)),
                                 "job_id", *columns))


def message_id_summary(history: DataFrame) -> DataFrame:
    """Failed steps per (error number, severity) with jobs touched and date span."""
    return _failed_steps(history, "sql_message_id", "sql_severity", "run_date").groupBy("sql_message_id", "sql_severity").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("job_id_guid").alias("jobs"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"))


def signed_failures(history: DataFrame) -> DataFrame:
    """Failed steps with a message, with the message's signature."""
    return (_failed_steps(history, "message").where(F.col("message").isNotNull())
            .withColumn("signature", message_signature(F.col("message"))))


def message_signatures(history: DataFrame) -> DataFrame:
    """Failed-step messages grouped by signature."""
    return signed_failures(history).groupBy("signature").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("job_id_guid").alias("jobs"))


def approx_top_failure_messages(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent failure signatures with their counts.

    Counts are exact: one grouped count (combined map-side) followed by a
    top-k that keeps only ``k`` rows per partition before merging.
    """
    counts = signed_failures(history).groupBy("signature").agg(
        F.count(F.lit(1)).alias("approx_failures"))
    return counts.orderBy(F.col("approx_failures").desc(), F.col("signature")).limit(k)


def message_search(history: DataFrame, term: str) -> DataFrame:
    """History rows whose message contains ``term``, ignoring case."""
    hits = history.where(F.lower(F.col("message")).contains(F.lower(F.lit(term))))
    return _keyed(dedupe_history(hits, "job_id", "step_id", "run_status", "run_date", "message")).select(
        "instance_id", "job_id_guid", "step_id", "run_status", "run_date", "message")


def mean_time_between_failures(history: DataFrame) -> DataFrame:
    """Per job with two or more failed outcomes: mean seconds between starts."""
    failed = decoded_outcomes(history.where(F.col("run_status") == FAILED))
    per_job = failed.groupBy("job_id_guid").agg(
        F.count(F.lit(1)).alias("failures"), F.min("run_start").alias("first_failure"),
        F.max("run_start").alias("last_failure")).where(F.col("failures") >= 2)
    span = F.timestamp_diff("SECOND", F.col("first_failure"), F.col("last_failure"))
    return per_job.withColumn("mtbf_seconds",
                              span.cast("double") / (F.col("failures") - 1))


def stale_jobs(catalog: DataFrame, history: DataFrame, as_of: datetime,
               days: int = 7) -> DataFrame:
    """Enabled catalog jobs without an outcome starting in the last ``days``."""
    since = as_of - timedelta(days=days)
    outcomes = decoded_outcomes(history).where(F.col("run_start") < ntz_literal(as_of))
    per_job = outcomes.groupBy("job_id_guid").agg(
        F.max("run_start").alias("last_start"),
        F.max((F.col("run_start") >= ntz_literal(since)).cast("int")).alias("recent"))
    enabled = catalog.where(F.col("enabled")).select(
        guid_key(F.col("job_id")).alias("job_id_guid"), "name")
    return (enabled.join(per_job, "job_id_guid", "left")
            .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
            .select("job_id_guid", "name", "last_start"))


def category_rollup(history: DataFrame, catalog: DataFrame,
                    categories: DataFrame) -> DataFrame:
    """Failed outcomes per catalog job, per category, and in total."""
    failed = _keyed(dedupe_history(history.where((F.col("step_id") == 0) & (F.col("run_status") == FAILED)),
                                   "job_id"))
    per_job_counts = failed.groupBy("job_id_guid").agg(F.count(F.lit(1)).alias("failures"))
    names = categories.select("category_id", F.col("name").alias("category_name"))
    jobs = (catalog.select(guid_key(F.col("job_id")).alias("job_id_guid"), "category_id")
            .join(names, "category_id", "left")
            .select("job_id_guid",
                    F.coalesce("category_name", F.lit("")).alias("job_category_name")))
    per_job = per_job_counts.join(jobs, "job_id_guid")
    job_rows = per_job.select(F.lit("job").alias("level"), "job_category_name",
                              "job_id_guid", "failures")
    category_rows = per_job.groupBy("job_category_name").agg(
        F.sum("failures").alias("failures")).select(
        F.lit("category").alias("level"), "job_category_name",
        F.lit(None).cast("string").alias("job_id_guid"), "failures")
    total = per_job.agg(F.coalesce(F.sum("failures"), F.lit(0)).alias("failures")).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("job_category_name"),
        F.lit(None).cast("string").alias("job_id_guid"), F.col("failures").cast("long"))
    return job_rows.unionByName(category_rows).unionByName(total)


def job_failure_rates(history: DataFrame) -> DataFrame:
    """Per job over all outcomes: runs, failed, succeeded, cancelled, failure rate."""
    outcomes = _keyed(dedupe_history(history.where(F.col("step_id") == 0), "job_id", "run_status"))
    per_job = outcomes.groupBy("job_id_guid").agg(
        F.count(F.lit(1)).alias("runs"),
        _count(F.col("run_status") == FAILED).alias("failed"),
        _count(F.col("run_status") == SUCCEEDED).alias("succeeded"),
        _count(F.col("run_status") == CANCELLED).alias("cancelled"))
    return per_job.withColumn("failure_rate", F.col("failed") / F.col("runs"))


def step_failure_hotspots(history: DataFrame) -> DataFrame:
    """Per (job, step number): executions, failures, retries, failure rate."""
    steps = _keyed(dedupe_history(history.where(F.col("step_id") > 0), "job_id", "step_id", "run_status"))
    per_step = steps.groupBy("job_id_guid", "step_id").agg(
        F.count(F.lit(1)).alias("executions"),
        _count(F.col("run_status") == FAILED).alias("failures"),
        _count(F.col("run_status") == RETRY).alias("retries"))
    return per_step.withColumn("failure_rate", F.col("failures") / F.col("executions"))


def top_failing_jobs(history: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` jobs with most failed outcomes, with their catalog names."""
    failed = _keyed(dedupe_history(history.where((F.col("step_id") == 0) & (F.col("run_status") == FAILED)),
                                   "job_id"))
    counts = failed.groupBy("job_id_guid").agg(F.count(F.lit(1)).alias("failed"))
    top = counts.orderBy(F.col("failed").desc(), F.col("job_id_guid")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("failed").desc(), F.col("job_id_guid"))).cast("int"))
    names = catalog.select(guid_key(F.col("job_id")).alias("job_id_guid"),
                           F.col("name").alias("job_name"))
    return ranked.join(names, "job_id_guid", "left").select(
        "rank", "job_id_guid", "failed", "job_name")


def _successful_durations(history: DataFrame) -> DataFrame:
    rows = dedupe_history(history.where((F.col("step_id") == 0)
                                        & (F.col("run_status") == SUCCEEDED)
                                        & F.col("run_duration").isNotNull()), "job_id", "run_duration")
    return _keyed(rows).withColumn("duration_seconds",
                                   packed_seconds(F.col("run_duration")))


def run_duration_stats(history: DataFrame) -> DataFrame:
    """Per job: successful runs and their shortest, longest and mean duration."""
    return _successful_durations(history).groupBy("job_id_guid").agg(
        F.count(F.lit(1)).alias("runs"), F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
        F.avg("duration_seconds").alias("avg_seconds"))


def duration_percentiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per job: median and 95th percentile of successful run durations.

    ``percentile_approx`` returns the smallest duration whose rank reaches
    the requested fraction, with rank error at most n / ``accuracy``; its
    sketches merge across partitions, so a busy job is not one task.
    """
    quantiles = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (_successful_durations(history).groupBy("job_id_guid")
            .agg(F.count(F.lit(1)).alias("runs"), quantiles.alias("q"))
            .select("job_id_guid", "runs", F.col("q")[0].cast("long").alias("p50_seconds"),
                    F.col("q")[1].cast("long").alias("p95_seconds")))


def duration_anomalies(history: DataFrame, min_runs: int = 10,
                       threshold: float = 3.0) -> DataFrame:
    """Successful runs more than ``threshold`` population deviations above the mean."""
    runs = decoded_outcomes(history.where((F.col("run_status") == SUCCEEDED)
                                          & F.col("run_duration").isNotNull())).withColumn(
        "duration_seconds", packed_seconds(F.col("run_duration")))
    stats = runs.groupBy("job_id_guid").agg(
        F.count(F.lit(1)).alias("__n"), F.avg("duration_seconds").alias("__mean"),
        F.stddev_pop("duration_seconds").alias("__sd"))
    z = (F.col("duration_seconds") - F.col("__mean")) / F.col("__sd")
    return (runs.join(stats.where((F.col("__n") >= min_runs) & (F.col("__sd") > 0)),
                      "job_id_guid")
            .withColumn("z", z).where(F.col("z") > threshold)
            .select("instance_id", "job_id_guid", "duration_seconds", "z"))


def approx_failing_jobs_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct failing jobs per calendar day (HyperLogLog++)."""
    failed = decoded_outcomes(history.where(F.col("run_status") == FAILED))
    return failed.groupBy(F.to_date("run_start").alias("day")).agg(
        F.approx_count_distinct("job_id_guid", rsd).alias("approx_jobs"))


def daily_failing_jobs(history: DataFrame, lg_size: int = 14) -> DataFrame:
    """``day, jobs``: for each day, a sketch of the jobs with a failed run.

    Sketches merge without counting a job twice, so a day may have several:
    a late row or a repeated export adds one and changes no estimate.
    """
    failed = decoded_outcomes(history.where(F.col("run_status") == FAILED))
    return failed.groupBy(F.to_date("run_start").alias("day")).agg(F.hll_sketch_agg("job_id_guid", lg_size).alias("jobs"))


def failing_jobs_between(daily: DataFrame) -> DataFrame:
    """``first_day, last_day, approx_jobs`` for every span between two days of ``daily``.

    Merging all days of each span would read every sketch again and again.
    Days are merged into blocks of 1, 2, 4, ... days first, as many blocks
    of a size as there are days.  Any span is then the union of two blocks,
    one from its start and one up to its end; that they overlap does no harm.
    """
    days = daily.groupBy("day").agg(F.hll_union_agg("jobs").alias("jobs"))
    # One row for each day of the history, so the numbering may run in one task.
    days = checkpointed(days.withColumn("i", F.row_number().over(Window.orderBy("day")).cast("long")))
    blocks = [days.select("i", F.lit(0).alias("level"), "jobs")]
    for level in range(max(days.count(), 1).bit_length() - 1):
        width = 1 << level
        second = blocks[-1].select((F.col("i") - width).alias("i"), F.col("jobs").alias("more"))
        blocks.append(checkpointed(blocks[-1].join(second, "i").select("i", F.lit(level + 1).alias("level"), F.hll_union("jobs", "more").alias("jobs"))))
    blocks = reduce(DataFrame.unionByName, blocks)
    dates = days.select("i", "day")
    spans = (dates.select(F.col("day").alias("first_day"), "i", F.explode(F.sequence("i", F.lit(days.count()))).alias("last"))
             .join(dates.select(F.col("i").alias("last"), F.col("day").alias("last_day")), "last")
             .withColumn("level", F.floor(F.log2(F.col("last") - F.col("i") + 1) + 1e-9).cast("int")))
    ends = blocks.select((F.col("i") + F.pow(F.lit(2), F.col("level")).cast("long") - 1).alias("last"), "level", F.col("jobs").alias("more"))
    return (spans.join(blocks, ["i", "level"]).join(ends, ["last", "level"])
            .select("first_day", "last_day", F.hll_sketch_estimate(F.hll_union("jobs", "more")).alias("approx_jobs")))


def failure_class_daily(new_failures: DataFrame) -> DataFrame:
    """Newly collected failures per calendar day of failure and class."""
    return new_failures.groupBy(F.to_date("job_failure_time").alias("day"),
                                "failure_class").agg(F.count(F.lit(1)).alias("failures"))


def job_change_impact(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Failure rates of each job before and after its last modification.

    Only jobs with outcomes on both sides are returned; an outcome that
    starts at the moment of the change counts as after it.
    """
    jobs = catalog.select(guid_key(F.col("job_id")).alias("job_id_guid"), "job_id", "name", "date_modified")
    outcomes = decoded_outcomes(history).select("job_id_guid", "run_start", "run_status")
    before, failed = F.col("run_start") < F.col("date_modified"), F.col("run_status") == FAILED
    return (outcomes.join(jobs, "job_id_guid").groupBy("job_id", "name", "date_modified")
            .agg(_count(before).alias("runs_before"), _count(before & failed).alias("failed_before"),
                 _count(~before).alias("runs_after"), _count(~before & failed).alias("failed_after"))
            .where((F.col("runs_before") > 0) & (F.col("runs_after") > 0))
            .withColumn("rate_before", F.col("failed_before") / F.col("runs_before"))
            .withColumn("rate_after", F.col("failed_after") / F.col("runs_after")))
