"""Backups that no restore to a moment since a given date would need.

Restoring to a moment takes the newest full backup finished by then, the
newest differential on it, and the logs that follow up to that moment.  So a
database goes through *states*: each lasts from the end of one full or
differential backup to the end of the next.  A state needs its own sets, and
the logs after them until one began when the next state had already started.

Which logs follow one another does not depend on the state.  They and the
states are put in one order, by LSN, and walked once.  On the way it is enough
to know until when the longest-lasting state lasts that still needs logs.  The
walk runs in ranges, so that a busy database is not one task: what is still
needed at the end of a range goes on into the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.functions.packed import EPOCH, ntz_literal
from jobwatch.operators.backups import DIFFERENTIAL, FULL, LOG, database_headers
from jobwatch.operators.keys import RANGE, range_tagged, running_aggregates

_DB = ["server_id", "database_name"]
_STRETCH = [*_DB, "stretch"]
# Without all of these, a header row does not tell whether a restore needs it.
TELLING = ["DatabaseName", "BackupType", "FirstLSN", "LastLSN", "CheckpointLSN", "DifferentialBaseLSN", "BackupStartDate", "BackupFinishDate"]
GAP, RECORD, STATE = 0, 1, 2
FOREVER = 2 ** 62


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), time)


def _with_until(events: DataFrame) -> DataFrame:
    """Add ``until``: the database's next ``at``, or :data:`FOREVER`."""
    events = range_tagged(events.withColumn("back", -F.col("at")), [F.col(c) for c in (*_DB, "back")])
    later = running_aggregates(events, _DB, ["back"], {"later": (F.max, F.col("back"))}, inclusive=False)
    return later.withColumn("until", F.coalesce(-F.col("later"), F.lit(FOREVER))).drop("back", "later", RANGE)


def restore_states(rows: DataFrame) -> DataFrame:
    """``at, until, full, diff``: the sets that restores start from, for all moments."""
    done = rows.where(F.col("BackupFinishDate").isNotNull()).withColumn("finished", _micros(F.col("BackupFinishDate")))
    one = F.struct("finished", F.col("LastLSN").alias("last"), "backup_id", F.col("Position").alias("position"),
                   F.col("CheckpointLSN").alias("checkpoint"))
    fulls = _with_until(done.where(F.col("BackupType") == FULL).groupBy(*_DB, F.col("finished").alias("at")).agg(F.max(one).alias("full")))
    diffs = (done.where(F.col("BackupType") == DIFFERENTIAL).select(*_DB, F.col("DifferentialBaseLSN").alias("checkpoint"), one.alias("diff"))
             .join(fulls.withColumn("checkpoint", F.col("full.checkpoint")), [*_DB, "checkpoint"])
             .where(F.col("diff.last") > F.col("full.last")).withColumn("at", F.greatest("at", "diff.finished")).where(F.col("at") < F.col("until")))
    return _with_until(fulls.select(*_DB, "at", "full").unionByName(diffs.select(*_DB, "at", "full", "diff"), allowMissingColumns=True)
                       .groupBy(*_DB, "at").agg(F.max("full").alias("full"), F.max("diff").alias("diff")))


def log_steps(rows: DataFrame) -> DataFrame:
    """Log sets that reach beyond all before them, and the gaps between them, by ``edge`` (an LSN)."""
    logs = (rows.where((F.col("BackupType") == LOG) & F.col("FirstLSN").isNotNull() & F.col("LastLSN").isNotNull())
            .groupBy(*_DB, "FirstLSN", "LastLSN")
            .agg(F.min(F.struct("backup_id", F.col("Position").alias("position"), "BackupStartDate")).alias("set")))
    order = ["FirstLSN", "LastLSN"]
    logs = running_aggregates(range_tagged(logs, [F.col(c) for c in (*_DB, *order)]), _DB, order,
                              {"reach": (F.max, F.col("LastLSN"))}, inclusive=False)
    logs = logs.where(F.coalesce(F.col("LastLSN") > F.col("reach"), F.lit(True)))
    gaps = logs.where(F.coalesce(F.col("FirstLSN") > F.col("reach"), F.lit(True)))
    return (logs.select(*_DB, F.col("LastLSN").alias("edge"), F.lit(RECORD).alias("kind"), _micros(F.col("set.BackupStartDate")).alias("time"),
                        "set.backup_id", "set.position")
            .unionByName(gaps.select(*_DB, F.col("FirstLSN").alias("edge"), F.lit(GAP).alias("kind")), allowMissingColumns=True))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each stretch of a range; ``lasting`` is what still needs logs after a row.

    ``passed`` is the latest start of the logs before a row: a state from an
    earlier range that lasts longer needs the row too.
    """
    stretch, lasting, passed = None, -1, -1
    for batch in batches:
        out = []
        for *key, kind, time in zip(*(batch.column(i).to_pylist() for i in range(len(_STRETCH) + 3)), strict=True):
            if key != stretch:
                stretch, lasting, passed = key, -1, -1
            out.append((lasting >= 0, passed, lasting := max(lasting, time) if kind == STATE else lasting if time is None or lasting > time else -1))
            if kind == RECORD and time is not None:
                passed = max(passed, time)
        needed, before, after = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(needed, pa.bool_()), pa.array(before, pa.int64()), pa.array(after, pa.int64())],
                                         names=[*batch.schema.names, "needed", "passed", "lasting"])


def needed_logs(steps: DataFrame, states: DataFrame) -> DataFrame:
    """``backup_id, position`` of the log sets that some of ``states`` needs."""
    last = F.when(F.col("diff").isNotNull(), F.col("diff.last")).otherwise(F.col("full.last"))
    starts = states.select(*_DB, last.alias("edge"), F.lit(STATE).alias("kind"), F.col("until").alias("time")).where(F.col("edge").isNotNull())
    order = ["edge", "kind"]
    rows = range_tagged(steps.unionByName(starts, allowMissingColumns=True), [F.col(c) for c in (*_DB, *order)])
    rows = running_aggregates(rows, _DB, order, {"stretch": (F.sum, (F.col("kind") == GAP).cast("long"))}, inclusive=True)
    columns = [*_STRETCH, RANGE, "kind", "time", "edge", "backup_id", "position"]
    rows = rows.where(F.col("kind") != GAP).select(*columns).repartition(*_STRETCH, RANGE).sortWithinPartitions(*_STRETCH, RANGE, *order)
    types = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    walked = rows.mapInArrow(_walk, f"{types}, needed boolean, passed long, lasting long")
    # Take what lasts at the end of a range on into the later ranges of its stretch.
    ends = walked.groupBy(*_STRETCH, RANGE).agg(
        F.max_by("lasting", F.struct(*order)).alias("lasting"), F.max(F.when(F.col("kind") == RECORD, F.col("time"))).alias("passed"))

    def carry(state: Column, end: Column) -> Column:
        left = F.when(state["lasting"] > F.coalesce(end["passed"], F.lit(-1)), state["lasting"]).otherwise(-1)
        return F.struct(F.greatest(left, end["lasting"]).alias("lasting"),
                        F.array_append(state["found"], F.struct(end[RANGE].alias(RANGE), state["lasting"].alias("carried"))).alias("found"))

    start = F.struct(F.lit(-1).cast("long").alias("lasting"), F.array().cast(f"array<struct<{RANGE}:int,carried:long>>").alias("found"))
    carried = (ends.groupBy(*_STRETCH).agg(F.array_sort(F.collect_list(F.struct(RANGE, "lasting", "passed"))).alias("ends"))
               .select(*_STRETCH, F.inline(F.aggregate("ends", start, carry, lambda state: state["found"]))))
    return (walked.where(F.col("kind") == RECORD).join(carried, [*_STRETCH, RANGE])
            .where(F.col("needed") | (F.col("carried") > F.col("passed"))).select("backup_id", "position"))


def removable_backups(headers: DataFrame, sets: DataFrame, keep_from: datetime) -> DataFrame:
    """Media files without which every database stays restorable to any moment since ``keep_from``.

    A file stays if one of its sets is needed or has a header that does not
    tell its use.  Damaged sets and logs behind a gap are never needed.
    """
    rows = database_headers(headers.where(~F.coalesce("IsDamaged", F.lit(False))), sets).withColumnRenamed("DatabaseName", "database_name")
    states = restore_states(rows).where(F.col("until") > _micros(ntz_literal(keep_from)))
    heads = states.select(F.explode(F.array("full", "diff")).alias("set")).where(F.col("set").isNotNull()).select("set.backup_id")
    needed = heads.unionByName(needed_logs(log_steps(rows), states).select("backup_id")).distinct()
    unclear = F.greatest(*[F.col(c).isNull() for c in TELLING])
    files = (headers.groupBy("backup_id").agg(F.sum(F.coalesce("CompressedBackupSize", F.lit(0))).alias("bytes"), F.max(unclear).alias("unclear"))
             .where(~F.col("unclear")))
    return (sets.join(files, "backup_id").join(needed, "backup_id", "left_anti")
            .select("backup_id", "server_id", "from_disk", "bytes"))
