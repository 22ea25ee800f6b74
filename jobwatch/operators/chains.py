"""Log backup chains: connected runs of log ranges per database.

Two log ranges of a database are linked when one's LastLSN equals the
other's FirstLSN.  Instead of pairing every range that ends at an LSN
with every range that starts there (quadratic in a busy LSN), each range
links to a node for that LSN (a joint), which exists only when some
range ends there and some range starts there.  Chains are the connected
components of that graph.

Most chains are long paths, and connected-components rounds grow with
the logarithm of a path's length.  So the ranges are first
range-partitioned in LSN order, and inside each partition a run of
ranges that each start where the previous one ends (already linked) is
contracted into one node.  Only joints touching two or more runs are
kept, so the components step sees only links between runs, and its
rounds depend on how many partitions a chain spans, not on its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.operators.backups import log_ranges
from jobwatch.operators.components import connected_components
from jobwatch.operators.keys import RANGE, range_tagged

_DB = ["server_id", "database_name"]


def log_chains(headers: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per chain: LSN span, distinct ranges and header rows."""
    rows = log_ranges(headers, sets).withColumnRenamed("DatabaseName", "database_name")
    ranges = rows.groupBy(*_DB, "FirstLSN", "LastLSN").agg(F.count(F.lit(1)).alias("sets"))
    ranges = range_tagged(ranges, [F.col(c) for c in (*_DB, "FirstLSN", "LastLSN")])
    in_order = Window.partitionBy(RANGE, *_DB).orderBy("FirstLSN", "LastLSN")
    starts_run = F.coalesce(F.lag("LastLSN").over(in_order) != F.col("FirstLSN"), F.lit(True))
    ranges = ranges.withColumn("run", F.sum(starts_run.cast("long")).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))

    lsn_type = ranges.schema["FirstLSN"].dataType
    # Runs sort before joints, so they take the smaller ids and centre the stars.
    run_node = F.struct(F.lit(0).alias("kind"), F.lit(None).cast(lsn_type).alias("lsn"),
                        F.col(RANGE).cast("long").alias("part"), F.col("run").alias("run"))

    def joint_node(lsn):
        return F.struct(F.lit(1).alias("kind"), lsn.cast(lsn_type).alias("lsn"),
                        F.lit(None).cast("long").alias("part"),
                        F.lit(None).cast("long").alias("run"))

    ends = ranges.select(*_DB, F.col("LastLSN").alias("lsn")).distinct()
    starts = ranges.select(*_DB, F.col("FirstLSN").alias("lsn")).distinct()
    joints = ends.join(starts, [*_DB, "lsn"])
    touches = (ranges.join(joints.withColumnRenamed("lsn", "LastLSN"), [*_DB, "LastLSN"])
               .select(*_DB, RANGE, "run", F.col("LastLSN").alias("lsn"))
               .unionByName(ranges.join(joints.withColumnRenamed("lsn", "FirstLSN"),
                                        [*_DB, "FirstLSN"])
                            .select(*_DB, RANGE, "run", F.col("FirstLSN").alias("lsn")))
               .distinct())
    shared = (touches.groupBy(*_DB, "lsn").agg(F.count(F.lit(1)).alias("runs"))
              .where(F.col("runs") > 1).drop("runs"))
    edges = touches.join(shared, [*_DB, "lsn"]).select(
        *_DB, run_node.alias("a"), joint_node(F.col("lsn")).alias("b"))
    nodes = ranges.select(*_DB, run_node.alias("node")).unionByName(
        shared.select(*_DB, joint_node(F.col("lsn")).alias("node")))
    labels = connected_components(nodes, edges, _DB)
    labelled = ranges.join(labels.where(F.col("node.kind") == 0).select(
        *_DB, F.col("node.part").cast("int").alias(RANGE), F.col("node.run").alias("run"),
        "component"), [*_DB, RANGE, "run"])
    return labelled.groupBy(*_DB, "component").agg(
        F.min("FirstLSN").alias("first_lsn"), F.max("LastLSN").alias("last_lsn"),
        F.count(F.lit(1)).alias("ranges"), F.sum("sets").alias("sets")).drop("component")
