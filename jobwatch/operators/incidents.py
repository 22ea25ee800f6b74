"""Incidents that no single failure shows: cascades, missed runs, outages.

All of it follows run outcomes through time, and one job may hold a large
share of them.  So no window covers a whole job: hours are summarised by
grouped aggregates, and running values over a job's timeline come from
:func:`~jobwatch.operators.keys.running_aggregates`.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions.packed import epoch_seconds, from_epoch_seconds, ntz_literal
from jobwatch.functions.text import guid_key
from jobwatch.operators.history import decoded_outcomes
from jobwatch.operators.keys import range_tagged, running_aggregates
from jobwatch.operators.timeline import FAILED, HOUR, exact_medians
from jobwatch.session import checkpointed

DAY = 86400
# A group of the cascade search compares about the square of this many jobs that fail close together.
JOBS_PER_PART = 2000


def failure_cascades(history: DataFrame, within_seconds: int = HOUR, min_followed: int = 3) -> DataFrame:
    """Ordered pairs of jobs where the second one fails soon after the first.

    A failure is followed by another job if that job has a failure ending
    1 to ``within_seconds`` later.  Pairs with fewer than ``min_followed``
    such failures are left out.

    Failures are never paired with each other.  Time is cut into buckets of
    ``within_seconds``; what follows a failure then lies in its own bucket
    or in the next one.  In the own bucket, only the other job's last
    failure matters, and in the next one only its first.  So each job
    sends one row for each bucket, however often it failed there.

    An outage makes many jobs fail together, and nearly all pairs of them stay
    below ``min_followed``.  First and next jobs are therefore dealt into
    blocks, and each two blocks meet in one group.  It sees all there is about
    its pairs and counts them on the spot, so that only results leave it.
    """
    failed = decoded_outcomes(history.where(F.col("run_status") == FAILED)).select(
        "job_id_guid", epoch_seconds(F.col("run_end")).alias("t"))
    seconds = checkpointed(failed.where(F.col("job_id_guid").isNotNull()).groupBy("job_id_guid", "t").agg(F.count(F.lit(1)).alias("n"))
                           .withColumn("b", F.floor(F.col("t") / within_seconds)))
    totals = (seconds.groupBy("job_id_guid").agg(F.sum("n").alias("failures"))
              .where(F.col("failures") >= min_followed))
    ends = (seconds.where(F.col("t").isNotNull())
            .groupBy("job_id_guid", "b").agg(F.min("t").alias("soonest"), F.max("t").alias("latest")))
    together = ends.groupBy("b").agg(F.count(F.lit(1)).cast("double").alias("jobs")).agg(F.sqrt(2 * F.sum(F.col("jobs") * F.col("jobs"))))
    blocks = int((together.first()[0] or 0) / JOBS_PER_PART) + 1
    block, every = F.pmod(F.xxhash64("job_id_guid"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    first = (seconds.where(F.col("t").isNotNull()).join(totals, "job_id_guid")
             .select(block.alias("x"), every.alias("y"), F.col("job_id_guid").alias("job"), "failures", "b", "t", "n"))
    following = ends.select(every.alias("x"), block.alias("y"), F.col("job_id_guid").alias("job"), F.col("b").alias("bucket"), "soonest", "latest")

    def count(first: pa.Table, following: pa.Table) -> pa.Table:
        return _count_followed(first, following, within_seconds, min_followed)

    return (first.groupBy("x", "y").cogroup(following.groupBy("x", "y"))
            .applyInArrow(count, "first_job string, next_job string, followed long, failures long")
            .withColumn("share", F.col("followed") / F.col("failures")))


def _count_followed(first: pa.Table, following: pa.Table, within: int, min_followed: int) -> pa.Table:
    """Pairs of a job of ``first`` and one of ``following`` with at least ``min_followed`` failures followed."""
    names = [pa.array(t["job"].to_pylist(), pa.string()).dictionary_encode() for t in (first, following)]
    job, other = (x.indices.to_numpy().astype(np.int64) for x in names)
    failures, b, t, n = (first[c].to_numpy() for c in ("failures", "b", "t", "n"))
    # Failures in order of bucket, job and time; a run is one job's failures in one bucket.
    order = np.lexsort((t, job, b))
    job, failures, b, t, n = (x[order] for x in (job, failures, b, t, n))
    begins = np.flatnonzero(np.diff(b, prepend=-1) | np.diff(job, prepend=-1))
    run = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(b)))
    at, upto = run * within + t - b * within, np.append(0, np.cumsum(n))
    # Failures before ``until`` are followed in their own bucket, those from ``since`` on in the next one.
    bucket, soonest, latest = (following[c].to_numpy() for c in ("bucket", "soonest", "latest"))
    others = max(len(names[1].dictionary), 1)
    cells, place = np.unique(np.concatenate([bucket, bucket - 1]) * others + np.tile(other, 2), return_inverse=True)
    until, since = np.zeros(len(cells), dtype=np.int64), np.full(len(cells), within)
    until[place[:len(other)]] = latest - bucket * within
    since[place[len(other):]] = soonest - bucket * within
    bucket, other = np.divmod(cells, others)
    low, high = (np.searchsorted(bucket, b[begins], side) for side in ("left", "right"))
    pairs = np.cumsum(high - low)
    x = np.repeat(np.arange(len(begins)), high - low)
    y = np.arange(len(x)) + np.repeat(high - pairs, high - low)
    left_out = upto[np.searchsorted(at, x * within + since[y])] - upto[np.searchsorted(at, x * within + until[y])]
    followed = (upto[np.append(begins[1:], len(b))] - upto[begins])[x] - np.maximum(left_out, 0)
    same = pc.index_in(names[0].dictionary, names[1].dictionary).fill_null(-1).to_numpy(zero_copy_only=False)
    found = (followed > 0) & (same[job[begins]][x] != other[y])
    pair, followed = (job[begins][x] * others + other[y])[found], followed[found]
    order = np.argsort(pair)
    pair, followed = pair[order], followed[order]
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    total = np.add.reduceat(followed, starts) if len(starts) else followed
    pair, total = pair[starts][total >= min_followed], total[total >= min_followed]
    of_job = np.zeros(len(names[0].dictionary), dtype=np.int64)
    of_job[job] = failures
    a, z = np.divmod(pair, others)
    return pa.table({"first_job": names[0].dictionary.take(pa.array(a)), "next_job": names[1].dictionary.take(pa.array(z)),
                     "followed": pa.array(total, pa.int64()), "failures": pa.array(of_job[a])})


def missed_runs(history: DataFrame, catalog: DataFrame, as_of: datetime, min_gaps: int = 3) -> DataFrame:
    """Gaps between a job's starts that are longer than one and a half usual intervals.

    The usual interval is the median gap between the distinct starts of an
    enabled job; jobs with fewer than ``min_gaps`` gaps have none.  The time
    from the last start to ``as_of`` counts as a gap too, without a next
    start.
    """
    starts = (decoded_outcomes(history).where(F.col("run_start") < ntz_literal(as_of))
              .select("job_id_guid", epoch_seconds(F.col("run_start")).alias("t")).distinct())
    jobs = catalog.where("enabled").select("job_id", guid_key(F.col("job_id")).alias("job_id_guid"))
    starts = range_tagged(starts.join(jobs.select("job_id_guid"), "job_id_guid", "left_semi"),
                          [F.col("job_id_guid"), F.col("t")])
    gaps = (running_aggregates(starts, ["job_id_guid"], ["t"], {"last": (F.max, F.col("t"))}, inclusive=False)
            .where(F.col("last").isNotNull())
            .select("job_id_guid", "last", F.col("t").alias("next"), (F.col("t") - F.col("last")).alias("gap")))
    usual = (exact_medians(gaps, ["job_id_guid"], "gap").where(F.col("n") >= min_gaps)
             .select("job_id_guid", F.col("median").alias("interval_seconds")))
    now = epoch_seconds(ntz_literal(as_of))
    open_gaps = (starts.groupBy("job_id_guid").agg(F.max("t").alias("last"))
                 .select("job_id_guid", "last", F.lit(None).cast("long").alias("next"), (now - F.col("last")).alias("gap")))
    interval = F.col("interval_seconds")
    return (gaps.unionByName(open_gaps).join(usual, "job_id_guid").where(F.col("gap") * 2 > interval * 3)
            .join(jobs, "job_id_guid")
            .select("job_id", from_epoch_seconds(F.col("last")).alias("last_start"),
                    from_epoch_seconds(F.col("next")).alias("next_start"), "interval_seconds",
                    (F.floor((F.col("gap") * 2 + interval) / (interval * 2)) - 1).alias("missed")))


def outage_windows(history: DataFrame, sigmas: float = 3.0, min_jobs: int = 2) -> DataFrame:
    """Stretches of hours in which far more runs failed than usual.

    Of the n runs ending in an hour, n * p are expected to fail, where p is
    the share of failures in the whole history.  The hour is disturbed if
    its failures exceed that by over ``sigmas`` standard deviations of a
    binomial count, and at least ``min_jobs`` jobs are among them.  Adjoining
    disturbed hours make one outage.
    """
    hour = F.floor(epoch_seconds(F.col("run_end")) / HOUR)
    by_job = (decoded_outcomes(history).groupBy(hour.alias("h"), "job_id_guid")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("run_status") == FAILED).alias("f")))
    hours = by_job.groupBy("h").agg(F.sum("n").alias("n"), F.sum("f").alias("f"), F.count_if(F.col("f") > 0).alias("jobs"))
    usual = hours.agg((F.sum("f") / F.sum("n")).alias("p"))
    n, p = F.col("n"), F.col("p")
    disturbed = (hours.join(F.broadcast(usual)).where(
        (F.col("f") > n * p + sigmas * F.sqrt(n * p * (1 - p))) & (F.col("jobs") >= min_jobs)).select("h", "n", "f"))
    begins = disturbed.join(disturbed.select((F.col("h") + 1).alias("h"), F.lit(True).alias("goes_on")), "h", "left")
    tagged = range_tagged(begins.withColumn("all", F.lit(0)), [F.col("h")])
    outages = running_aggregates(tagged, ["all"], ["h"], {
        "outage": (F.max, F.when(F.col("goes_on").isNull(), F.col("h")))}, inclusive=True).select("outage", "h", "n", "f")
    jobs = (by_job.where(F.col("f") > 0).join(outages.select("outage", "h"), "h")
            .groupBy("outage").agg(F.countDistinct("job_id_guid").alias("failed_jobs")))
    return (outages.groupBy("outage").agg(F.max("h").alias("last"), F.sum("n").alias("runs"), F.sum("f").alias("failed_runs"))
            .join(jobs, "outage")
            .select(from_epoch_seconds(F.col("outage") * HOUR).alias("outage_start"),
                    from_epoch_seconds((F.col("last") + 1) * HOUR).alias("outage_end"), "runs", "failed_runs", "failed_jobs"))


def failure_survival(history: DataFrame) -> DataFrame:
    """Chance that a job runs a number of days without failing (product-limit estimate).

    A spell without failure opens at a job's first run and at each failure
    after it.  It ends at the next failure; the last spell of a job is
    unfinished, and counts as long as it could be watched.  The result has
    one row for each length in days at which spells ended, so its windows
    run over as many rows as the history has days at most.
    """
    runs = decoded_outcomes(history).select("job_id_guid", "instance_id", "run_status",
                                            epoch_seconds(F.col("run_start")).alias("t"))
    failed = F.col("run_status") == FAILED
    jobs = runs.groupBy("job_id_guid").agg(
        F.min(F.struct("t", "instance_id")).alias("first"), F.max("t").alias("last"), F.max(F.when(failed, F.col("t"))).alias("last_failed"))
    tagged = range_tagged(runs.where(failed).drop("run_status"), [F.col(c) for c in ("job_id_guid", "t", "instance_id")])
    ended = (running_aggregates(tagged, ["job_id_guid"], ["t", "instance_id"], {"opened": (F.max, F.col("t"))}, inclusive=False)
             .join(jobs.select("job_id_guid", "first"), "job_id_guid")
             .where(F.col("instance_id") != F.col("first.instance_id"))
             .select((F.col("t") - F.coalesce("opened", "first.t")).alias("length"), F.lit(1).alias("failed")))
    unfinished = jobs.select((F.col("last") - F.coalesce("last_failed", "first.t")).alias("length"), F.lit(0).alias("failed"))
    lengths = (ended.unionByName(unfinished).groupBy(F.floor(F.col("length") / DAY).alias("days"))
               .agg(F.count(F.lit(1)).alias("spells"), F.sum("failed").alias("failed")))
    longer = Window.orderBy(F.desc("days"))
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (lengths.withColumn("at_risk", F.sum("spells").over(longer)).where(F.col("failed") > 0)
            .select("days", "at_risk", "failed", F.product(1 - F.col("failed") / F.col("at_risk")).over(upto).alias("survival")))


def duration_shifts(history: DataFrame, min_runs: int = 20) -> DataFrame:
    """The most likely moment of a lasting slowdown of each job (Pettitt's test).

    For a split of a job's successful runs, U counts the pairs across it
    whose later run is longer, minus those whose later run is shorter.  Pairs
    on one side cancel out, so U is a running sum over the runs: of how many
    runs of the job last longer than this one, minus how many last shorter.
    No pair is ever formed.
    """
    job = ["job_id_guid"]
    runs = decoded_outcomes(history.where((F.col("run_status") == 1) & F.col("run_duration").isNotNull())).select(
        *job, "instance_id", epoch_seconds(F.col("run_start")).alias("t"), F.timestamp_diff("SECOND", "run_start", "run_end").alias("d"))
    shorter = Window.partitionBy(*job).orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (runs.groupBy(*job, "d").agg(F.count(F.lit(1)).alias("same"))
             .withColumn("n", F.sum("same").over(Window.partitionBy(*job)))
             .where(F.col("n") >= min_runs)
             .withColumn("less", F.coalesce(F.sum("same").over(shorter), F.lit(0)))
             .select(*job, "d", "n", (F.col("n") - F.col("same") - F.col("less") * 2).alias("longer")))
    order = ["t", "instance_id"]
    tagged = range_tagged(runs.join(ranks, [*job, "d"]), [F.col(c) for c in (*job, *order)])
    splits = running_aggregates(tagged, job, order, {"u": (F.sum, F.col("longer"))}, inclusive=True)
    best = F.max(F.struct("u", (-F.col("t")).alias("t"), (-F.col("instance_id")).alias("id"), "n"))
    shifts = (splits.groupBy(*job).agg(best.alias("best")).where(F.col("best.u") > 0)
              .select(*job, F.col("best.u").alias("u"), F.col("best.n").alias("n"), F.struct(-F.col("best.t"), -F.col("best.id")).alias("shift")))
    sides = (tagged.select(*job, "t", "instance_id", "d").join(shifts.select(*job, "shift"), job)
             .withColumn("after", F.struct("t", "instance_id") > F.col("shift")))
    medians = exact_medians(sides, [*job, "after"], "d").groupBy(*job).agg(*[
        F.max(F.when(F.col("after") == (side == "after"), F.col(c))).alias(f"{name}_{side}")
        for c, name in (("n", "runs"), ("median", "median")) for side in ("before", "after")])
    changed = sides.where("after").groupBy(*job).agg(F.min("t").alias("changed"))
    n, u = F.col("n").cast("double"), F.col("u").cast("double")
    return (shifts.join(medians, job).join(changed, job)
            .select(*job, from_epoch_seconds(F.col("changed")).alias("changed_at"), "runs_before", "runs_after", "median_before",
                    "median_after", F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n))).alias("p_value")))
