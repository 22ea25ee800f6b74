"""Dense surrogate ids and global numbering without a single-task window.

A window ordered over a whole table runs in one task.  Instead, rows are
range-partitioned on the sort key, each range is numbered locally, and a
small table of per-range counts (one row per range, so its size is
bounded by the partition count, not by the data) supplies each range's
offset.  The tagged rows are checkpointed so that the range a row falls
in is fixed before counts and numbers are taken from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.session import checkpointed

RANGE = "__range"
_BUCKET, _COUNT, _OFFSET = RANGE, "__range_rows", "__range_offset"


def range_tagged(df: DataFrame, order: list[Column], ranges: int | None = None) -> DataFrame:
    """Rows tagged with ``__range``: the index of their range in ``order``.

    Ranges are contiguous and ascending in ``order`` (range 0 holds the
    first rows); sampling picks the boundaries, so ranges are balanced
    whatever the key distribution.  The tagged rows are checkpointed so
    the tag is fixed for every later use.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(df.repartitionByRange(n, *order)
                        .withColumn(_BUCKET, F.spark_partition_id()))


def number_rows(df: DataFrame, order: list[Column], id_col: str,
                start: int = 0, ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in the total ``order``.

    ``order`` must be a total order (end it with a unique column) so the
    numbers do not depend on partitioning or on re-execution.
    """
    tagged = range_tagged(df, order, ranges)
    counts = tagged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_COUNT))
    offsets = counts.select(
        _BUCKET,
        (F.sum(_COUNT).over(Window.orderBy(_BUCKET)) - F.col(_COUNT)).alias(_OFFSET))
    local = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order))
    return (tagged.join(F.broadcast(offsets), _BUCKET)
            .withColumn(id_col, (F.lit(start) + F.col(_OFFSET) + local).cast("long"))
            .drop(_BUCKET, _OFFSET))


def running_aggregates(tagged: DataFrame, part: list[str], order: list[str],
                       aggs: dict, inclusive: bool) -> DataFrame:
    """Add running ``F.max`` / ``F.sum`` columns over ``part`` in ``order``.

    ``tagged`` comes from :func:`range_tagged` on ``part`` then ``order``.
    ``aggs`` maps a new column to (``F.max`` or ``F.sum``, value); each is
    taken over the rows of the same ``part`` before this one
    (``inclusive`` adds the row itself).  A window over a whole ``part``
    would run a large one in a single task, so the aggregate is taken
    inside the row's range, then combined with the same aggregate over
    the part's earlier ranges from a table with one row per (part, range).
    """
    upto = 0 if inclusive else -1
    in_range = (Window.partitionBy(RANGE, *part).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, upto))
    before = Window.partitionBy(*part).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    summary = tagged.groupBy(*part, RANGE).agg(
        *[fn(value).alias(f"__range_{name}") for name, (fn, value) in aggs.items()])
    carried = summary.select(*part, RANGE, *[
        fn(f"__range_{name}").over(before).alias(f"__carry_{name}")
        for name, (fn, _) in aggs.items()])
    out = tagged.select("*", *[fn(value).over(in_range).alias(f"__local_{name}")
                               for name, (fn, value) in aggs.items()])
    out = out.join(carried, [*part, RANGE])
    for name, (fn, _) in aggs.items():
        local, carry = F.col(f"__local_{name}"), F.col(f"__carry_{name}")
        out = out.withColumn(name, F.greatest(local, carry) if fn is F.max
                             else F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    return out.drop(*[c for c in out.columns if c.startswith(("__local_", "__carry_"))])


def max_value(df: DataFrame, column: str) -> int:
    """Largest value of an integer key, 0 for an empty table."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(new: DataFrame, existing: DataFrame, id_col: str,
               order: list[Column]) -> DataFrame:
    """Give ``new`` rows ids continuing after ``existing``'s largest id.

    The n-th new row in ``order`` gets ``max(existing.id_col) + n``;
    existing ids never change.
    """
    return number_rows(new, order, id_col, start=max_value(existing, id_col))
