"""Alerts on failing jobs, with further failures muted for some time after each.

A job's first failure raises an alert; so does the first one that ends at
least the muting time after its last alert.  Taken literally, that walks through
a job's failures one by one.  Instead every failure points to the one that would
raise the next alert if it had raised one itself.  Alerts are what can be
reached over these pointers from failures that always raise one: a job's first,
and those after a calm as long as the muting time.  Each round doubles the
pointers' reach, so rounds grow with the logarithm of the longest unbroken run of
alerts, and no job is ever one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.operators.keys import RANGE, range_tagged, running_aggregates
from jobwatch.session import checkpointed

_JOB = ["job_id_guid"]
_AT = [*_JOB, "t"]


def _with_next(moments: DataFrame, mute_seconds: int) -> DataFrame:
    """Add ``next``: the job's first moment at least ``mute_seconds`` later.

    Such a moment lies in the next bucket of that width, or else opens the
    first bucket after it that holds any.
    """
    bucket = F.floor(F.col("t") / mute_seconds)
    due = F.floor(F.col("t") / mute_seconds) + 1
    points = moments.select(*_JOB, bucket.alias("b"), "t", F.lit(None).cast("long").alias("source"))
    probes = moments.select(*_JOB, due.alias("b"), (F.col("t") + mute_seconds).alias("t"), F.col("t").alias("source"))
    # Latest first, so that each frame grows by a row instead of being read anew.
    onwards = Window.partitionBy(*_JOB, "b").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, 0)
    near = points.unionByName(probes).withColumn("near", F.min(F.when(F.col("source").isNull(), F.col("t"))).over(onwards))
    later = Window.partitionBy(*_JOB).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = near.groupBy(*_JOB, "b").agg(F.min(F.when(F.col("source").isNull(), F.col("t"))).alias("opens"))
    far = buckets.select(*_JOB, "b", F.min("opens").over(later).alias("far"))
    return moments.join(near.where(F.col("source").isNotNull()).join(far, [*_JOB, "b"]).select(
        *_JOB, F.col("source").alias("t"), F.coalesce("near", "far").alias("next")), _AT)


def raise_alerts(failures: DataFrame, mute_minutes: int) -> DataFrame:
    """``job_id_guid, t, instance_id, muted``: the failures that raise alerts.

    ``failures`` has ``job_id_guid``, ``instance_id`` and ``t``, its end in
    seconds.  ``muted`` counts the job's failures from this alert to its next.
    """
    mute = mute_minutes * 60
    moments = failures.groupBy(*_AT).agg(F.min("instance_id").alias("instance_id"), F.count(F.lit(1)).alias("n"))
    moments = range_tagged(moments, [F.col(c) for c in _AT])
    moments = running_aggregates(moments, _JOB, ["t"], {"last": (F.max, F.col("t")), "before": (F.sum, F.col("n"))}, inclusive=False)
    moments = checkpointed(_with_next(moments.drop(RANGE), mute))
    alerts = checkpointed(moments.where(F.coalesce(F.col("last") + mute <= F.col("t"), F.lit(True))).select(*_AT))
    jumps, known = moments.where(F.col("next").isNotNull()).select(*_AT, "next"), alerts.count()
    while True:
        alerts = checkpointed(alerts.unionByName(alerts.join(jumps, _AT).select(*_JOB, F.col("next").alias("t"))).distinct())
        if (found := alerts.count()) == known:
            break
        known = found
        onwards = jumps.select(*_JOB, F.col("t").alias("next"), F.col("next").alias("after"))
        jumps = checkpointed(jumps.join(onwards, [*_JOB, "next"]).select(*_AT, F.col("after").alias("next")))
    following = moments.select(*_JOB, F.col("t").alias("next"), F.col("before").alias("upto"))
    total = moments.groupBy(*_JOB).agg(F.sum("n").alias("total"))
    return (alerts.join(moments, _AT).join(following, [*_JOB, "next"], "left").join(total, _JOB)
            .select(*_AT, "instance_id", (F.coalesce("upto", "total") - F.col("before") - 1).alias("muted")))
