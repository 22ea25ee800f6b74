"""Order-dependent run analytics without one task per job.

Recovery times, failure streaks, overlaps and concurrency all follow a
job's outcomes in time.  A window over a whole job would put a busy job
(one job may hold a large share of the history) into a single task.
Instead each job's timeline is cut into fixed time buckets: work inside a
bucket is a window over (job, bucket), and what must cross buckets is
carried by a small table with one row per (job, bucket).  Interval joins
use the same buckets as equi-join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions.packed import (epoch_seconds, from_epoch_seconds, packed_seconds,
                                       valid_run_date)
from jobwatch.operators.history import decode_runs, decoded_outcomes, dedupe_history
from jobwatch.operators.keys import RANGE, range_tagged, running_aggregates

HOUR = 3600
FAILED, SUCCEEDED, RETRY = 0, 1, 2


def _bucket(seconds: Column, width: int) -> Column:
    return F.floor(seconds / F.lit(width)).cast("long")


def _timed_outcomes(history: DataFrame) -> DataFrame:
    return decoded_outcomes(history).select(
        "job_id_guid", "instance_id", "run_status", "run_start", "run_end",
        epoch_seconds(F.col("run_start")).alias("start_s"),
        epoch_seconds(F.col("run_end")).alias("end_s"),
        "run_duration")


def recovery_times(history: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """For every failed outcome, the job's next successful outcome.

    The recovery is the success with the least (start, instance) among
    those starting strictly later; ``recovery_seconds`` is its end minus
    the failure's end.  Found first inside the failure's time bucket,
    else in the earliest later bucket holding a success.
    """
    runs = _timed_outcomes(history).withColumn("b", _bucket(F.col("start_s"), bucket_seconds))
    success = F.when(F.col("run_status") == SUCCEEDED,
                     F.struct(F.col("start_s").alias("s"), F.col("instance_id").alias("id"),
                              F.col("end_s").alias("e")))
    # Latest first, so that each frame grows by a row instead of being read anew.
    later = (Window.partitionBy("job_id_guid", "b").orderBy(F.desc("start_s"))
             .rangeBetween(Window.unboundedPreceding, -1))
    local = runs.withColumn("__local", F.min(success).over(later))
    buckets = runs.groupBy("job_id_guid", "b").agg(F.min(success).alias("__first"))
    following = (Window.partitionBy("job_id_guid").orderBy(F.desc("b"))
                 .rowsBetween(Window.unboundedPreceding, -1))
    carried = buckets.select("job_id_guid", "b",
                             F.min("__first").over(following).alias("__next"))
    failed = local.where(F.col("run_status") == FAILED).join(carried, ["job_id_guid", "b"])
    found = F.coalesce(F.col("__local"), F.col("__next"))
    return failed.select(
        "instance_id", "job_id_guid", found["id"].alias("recovered_instance_id"),
        (found["e"] - F.col("end_s")).cast("long").alias("recovery_seconds"))


def failure_streaks(history: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Per job: longest run of consecutive failed outcomes, its start, open streak.

    Outcomes are ordered by start, then instance.  Inside each time
    bucket, streaks are islands of failures; a bucket summary (rows,
    leading and trailing failure runs, best inner streak) is then folded
    in bucket order with windows over the small summary table.
    """
    runs = (_timed_outcomes(history)
            .withColumn("b", _bucket(F.col("start_s"), bucket_seconds))
            .withColumn("fail", F.col("run_status") == FAILED))
    in_bucket = Window.partitionBy("job_id_guid", "b").orderBy("start_s", "instance_id")
    by_kind = Window.partitionBy("job_id_guid", "b", "fail").orderBy("start_s", "instance_id")
    ranked = (runs.withColumn("rn", F.row_number().over(in_bucket))
              .withColumn("island", F.col("rn") - F.row_number().over(by_kind)))
    sizes = ranked.groupBy("job_id_guid", "b").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_s").alias("first_s"))
    islands = (ranked.where("fail").groupBy("job_id_guid", "b", "island")
               .agg(F.count(F.lit(1)).alias("len"), F.min("rn").alias("lo"),
                    F.max("rn").alias("hi"), F.min("start_s").alias("s"))
               .join(sizes, ["job_id_guid", "b"]))
    summary = islands.groupBy("job_id_guid", "b").agg(
        F.max(F.when(F.col("lo") == 1, F.col("len"))).alias("prefix"),
        F.max(F.when(F.col("hi") == F.col("n"), F.struct(F.col("len").alias("len"),
                                                          F.col("s").alias("s")))).alias("suf"),
        F.min(F.when((F.col("lo") > 1) & (F.col("hi") < F.col("n")),
                     F.struct((-F.col("len")).alias("k"), F.col("s").alias("s")))).alias("inner"))
    b = (sizes.join(summary, ["job_id_guid", "b"], "left")
         .withColumn("prefix", F.coalesce("prefix", F.lit(0)))
         .withColumn("suffix", F.coalesce(F.col("suf.len"), F.lit(0)))
         .withColumn("suffix_s", F.col("suf.s"))
         .withColumn("all_fail", F.col("prefix") == F.col("n")))
    job = Window.partitionBy("job_id_guid").orderBy("b")
    before = job.rowsBetween(Window.unboundedPreceding, -1)
    b = (b.withColumn("next_first_s", F.lead("first_s").over(job))
         .withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
         .withColumn("job_first_s", F.min("first_s").over(before)))
    b = b.withColumn("brk", F.max(F.when(~F.col("all_fail"), F.struct(
        F.col("b").alias("b"), (F.col("n_before") + F.col("n")).alias("through"),
        F.col("suffix").alias("suffix"), F.col("suffix_s").alias("suffix_s"),
        F.col("next_first_s").alias("next_s")))).over(before))
    run_in = F.when(F.col("brk").isNull(), F.col("n_before")).otherwise(
        F.col("brk.suffix") + F.col("n_before") - F.col("brk.through"))
    b = b.withColumn("run_in", run_in).withColumn(
        "open_s", F.when(F.col("run_in") == 0, F.lit(None))
        .when(F.col("brk").isNull(), F.col("job_first_s"))
        .when(F.col("brk.suffix") > 0, F.col("brk.suffix_s"))
        .otherwise(F.col("brk.next_s")))
    closing_len = F.col("run_in") + F.col("prefix")
    closing = F.when(~F.col("all_fail") & (closing_len > 0), F.struct(
        (-closing_len).alias("k"),
        F.when(F.col("run_in") > 0, F.col("open_s")).otherwise(F.col("first_s")).alias("s")))
    is_last = F.lead("b").over(job).isNull()
    out_len = F.when(F.col("all_fail"), F.col("run_in") + F.col("n")).otherwise(F.col("suffix"))
    out_s = F.when(F.col("all_fail"),
                   F.when(F.col("run_in") > 0, F.col("open_s")).otherwise(F.col("first_s"))
                   ).otherwise(F.col("suffix_s"))
    b = (b.withColumn("closing", closing)
         .withColumn("is_last", is_last)
         .withColumn("open_len", F.when(F.col("is_last"), out_len))
         .withColumn("open", F.when(F.col("is_last") & (out_len > 0),
                                    F.struct((-out_len).alias("k"), out_s.alias("s")))))
    best = F.least(F.min("closing"), F.min("inner"), F.min("open"))
    per_job = b.groupBy("job_id_guid").agg(best.alias("best"),
                                          F.max("open_len").alias("current_streak"))
    return per_job.select(
        "job_id_guid",
        F.coalesce(-F.col("best.k"), F.lit(0)).cast("long").alias("longest_streak"),
        from_epoch_seconds(F.col("best.s")).alias("streak_start"),
        F.col("current_streak").cast("long").alias("current_streak"))


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``median`` (the ceil(n/2)-th smallest ``value``) and ``n`` of each group.

    Built from a histogram of distinct values for each group, so the ordered
    window runs over distinct values, not over every row of a busy job.
    """
    hist = rows.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = (hist.withColumn("cum", F.sum("c").over(upto))
                  .withColumn("n", F.sum("c").over(Window.partitionBy(*keys))))
    return (cumulative.where(F.col("cum") >= F.ceil(F.col("n") / 2))
            .groupBy(*keys).agg(F.min("v").alias("median"), F.first("n").alias("n")))


def successful_medians(history: DataFrame) -> DataFrame:
    """Exact median of each job's successful durations."""
    runs = _timed_outcomes(history).where((F.col("run_status") == SUCCEEDED)
                                          & F.col("run_duration").isNotNull())
    runs = runs.withColumn("d", packed_seconds(F.col("run_duration")))
    return exact_medians(runs, ["job_id_guid"], "d").select("job_id_guid", F.col("median").alias("median_seconds"))


def long_running_runs(history: DataFrame, factor: float = 3.0) -> DataFrame:
    """Outcomes lasting more than ``factor`` times the job's median success."""
    runs = _timed_outcomes(history).where(F.col("run_duration").isNotNull()).withColumn(
        "duration_seconds", packed_seconds(F.col("run_duration")))
    return (runs.join(successful_medians(history), "job_id_guid")
            .where(F.col("duration_seconds") > F.lit(factor) * F.col("median_seconds"))
            .select("instance_id", "job_id_guid", "run_status", "duration_seconds",
                    "median_seconds"))


def _probe_buckets(start: Column, last: Column, width: int,
                   last_build: Column | None = None) -> Column:
    """Buckets an interval probes; ``last_build`` caps them at the last
    bucket the other side holds for the job, so an absurd duration
    expands only over the job's actual span."""
    top = _bucket(last, width)
    if last_build is not None:
        top = F.least(top, F.greatest(last_build, _bucket(start, width)))
    return F.explode(F.sequence(_bucket(start, width), top))


def _last_bucket(build: DataFrame) -> DataFrame:
    return build.groupBy("job_id_guid").agg(F.max("b").alias("__last_b"))


def overlapping_runs(history: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Pairs of outcomes of one job whose [start, end) intervals overlap.

    Each run probes the buckets its interval covers; the other run is
    found through the bucket of its start, so each pair is met once.
    """
    runs = _timed_outcomes(history).where(F.col("end_s") > F.col("start_s"))
    build = runs.select("job_id_guid", F.col("instance_id").alias("b_id"),
                        F.col("start_s").alias("b_start"), F.col("end_s").alias("b_end"),
                        _bucket(F.col("start_s"), bucket_seconds).alias("b"))
    probe = runs.join(_last_bucket(build), "job_id_guid").select(
        "job_id_guid", F.col("instance_id").alias("a_id"),
        F.col("start_s").alias("a_start"), F.col("end_s").alias("a_end"),
        _probe_buckets(F.col("start_s"), F.col("end_s") - 1, bucket_seconds,
                       F.col("__last_b")).alias("b"))
    pairs = probe.join(build, ["job_id_guid", "b"]).where(
        (F.col("b_start") >= F.col("a_start")) & (F.col("b_start") < F.col("a_end"))
        & ((F.col("b_start") > F.col("a_start")) | (F.col("a_id") < F.col("b_id"))))
    return pairs.select(
        "job_id_guid", F.least("a_id", "b_id").alias("first_instance"),
        F.greatest("a_id", "b_id").alias("second_instance"),
        (F.least("a_end", "b_end") - F.greatest("a_start", "b_start"))
        .cast("long").alias("overlap_seconds"))


def assemble_runs(history: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Every outcome with counts of the job's steps starting within it.

    A step belongs to an outcome of its job when outcome start <= step
    start <= outcome end; a step inside two overlapping runs counts for
    both.  Outcomes of jobs without steps keep zero counts.
    """
    outcomes = _timed_outcomes(history)
    steps = decode_runs(dedupe_history(history.where(
        (F.col("step_id") > 0) & valid_run_date(F.col("run_date"))),
        "job_id", "run_status", "run_date", "run_time", "run_duration")).select(
        "job_id_guid", F.col("run_status").alias("step_status"),
        epoch_seconds(F.col("run_start")).alias("step_s"))
    build = steps.withColumn("b", _bucket(F.col("step_s"), bucket_seconds))
    probe = outcomes.join(_last_bucket(build), "job_id_guid").select(
        "job_id_guid", "instance_id", "start_s", "end_s",
        _probe_buckets(F.col("start_s"), F.col("end_s"), bucket_seconds,
                       F.col("__last_b")).alias("b"))
    matched = probe.join(build, ["job_id_guid", "b"]).where(
        (F.col("step_s") >= F.col("start_s")) & (F.col("step_s") <= F.col("end_s")))
    counts = matched.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("step_rows"),
        F.count_if(F.col("step_status") == FAILED).alias("failed_step_rows"),
        F.count_if(F.col("step_status") == RETRY).alias("retry_rows"))
    return outcomes.join(counts, "instance_id", "left").select(
        "job_id_guid", "instance_id", "run_start", "run_end", "run_status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["step_rows", "failed_step_rows", "retry_rows"]])


def peak_concurrency(history: DataFrame) -> DataFrame:
    """For each clock hour, the most outcomes running at one instant.

    A run is running at t when start <= t < end.  The count at each hour
    boundary comes from a running sum over the hours with a start or end;
    inside an hour, start and end events are summed per second (at most
    3,600 rows per hour) before a running sum finds the peak.
    """
    runs = _timed_outcomes(history).where(F.col("end_s") > F.col("start_s"))
    first_h = F.ceil(F.col("start_s") / HOUR).cast("long")
    after_h = F.ceil(F.col("end_s") / HOUR).cast("long")
    deltas = (runs.select(first_h.alias("h"), F.lit(1).alias("d"))
              .unionByName(runs.select(after_h.alias("h"), F.lit(-1).alias("d")))
              .groupBy("h").agg(F.sum("d").alias("d")))
    # The hours in which something happens, in ranges; the count then stays the
    # same up to the next such hour, and hours without any run are never listed.
    eventful = (deltas.unionByName(runs.select(_bucket(F.col("start_s"), HOUR).alias("h"), F.lit(0).cast("long").alias("d")))
                .unionByName(runs.select(_bucket(F.col("end_s"), HOUR).alias("h"), F.lit(0).cast("long").alias("d")))
                .groupBy("h").agg(F.sum("d").alias("d"), F.lit(0).alias("all")))
    eventful = range_tagged(eventful, [F.col("h")])
    counted = running_aggregates(eventful, ["all"], ["h"], {"carry": (F.sum, F.col("d"))}, inclusive=True)
    ahead = Window.partitionBy(RANGE).orderBy("h")
    firsts = eventful.groupBy(RANGE).agg(F.min("h").alias("first"))
    following = firsts.select(RANGE, F.lead("first").over(Window.orderBy(RANGE)).alias("after"))
    counted = (eventful.select(RANGE, "h", F.lead("h").over(ahead).alias("next"))
               .join(following, RANGE).join(counted.select("h", "carry"), "h"))
    until = F.coalesce("next", "after", F.col("h") + 1)
    carry = counted.select(F.explode(F.when(F.col("carry") > 0, F.sequence(F.col("h"), until - 1))
                                     .otherwise(F.array("h"))).alias("h"), "carry")
    events = (runs.select(F.col("start_s").alias("t"), F.lit(1).alias("d"))
              .unionByName(runs.select(F.col("end_s").alias("t"), F.lit(-1).alias("d")))
              .where(F.col("t") % HOUR != 0)
              .groupBy(_bucket(F.col("t"), HOUR).alias("h"), "t")
              .agg(F.sum("d").alias("d")))
    within = Window.partitionBy("h").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    inner = (events.withColumn("run", F.sum("d").over(within))
             .groupBy("h").agg(F.max("run").alias("rise")))
    peaks = carry.join(inner, "h", "left").select(
        "h", F.greatest(F.col("carry"), F.col("carry") + F.coalesce("rise", F.lit(0)))
        .alias("peak"))
    return peaks.where(F.col("peak") >= 1).select(
        from_epoch_seconds(F.col("h") * HOUR).alias("hour_start"),
        F.col("peak").cast("long").alias("peak"))
