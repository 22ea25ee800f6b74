"""Connected components of a large graph with DataFrame joins.

Alternates the *large-star* and *small-star* steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) until every
component is a star around its smallest node.  Each step is one
aggregate and one join, and the number of rounds grows with the
logarithm of the component size, not with its diameter.

Nodes of any orderable type (inside ``group`` columns that components
never cross) are first given dense ``long`` ids, so the rounds shuffle
and compare 8-byte keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.operators.keys import number_rows
from jobwatch.session import checkpointed


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, no self-loops, no repeats."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .distinct())


def _min_smaller(edges: DataFrame) -> DataFrame:
    """m(u): the smallest neighbour below u, for every u with one."""
    return edges.groupBy("hi").agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to m(u), or to u when u is minimal."""
    m = _min_smaller(edges).withColumnRenamed("hi", "lo")
    return _canonical(edges.join(m, "lo", "left").select(
        F.col("hi").alias("a"), F.coalesce("m", "lo").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and each of its smaller neighbours to m(u)."""
    m = _min_smaller(edges)
    spokes = edges.join(m, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centres = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centres))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds when no node is the larger end of one edge and the smaller
    end of another, and no node is the larger end of two edges (a leaf
    between two centres would leave them unlabelled as one component).
    """
    ends = (edges.select(F.col("hi").alias("v"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo"))
            .unionByName(edges.select(F.col("lo").alias("v"), F.lit(0).alias("as_hi"),
                                      F.lit(1).alias("as_lo"))))
    bad = (ends.groupBy("v").agg(F.sum("as_hi").alias("as_hi"), F.max("as_lo").alias("as_lo"))
           .where((F.col("as_hi") > 1) | ((F.col("as_hi") > 0) & (F.col("as_lo") > 0))))
    return bad.limit(1).count() == 0


def _edge_digest(edges: DataFrame) -> tuple:
    """Differs between two edge tables that hold different edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _star_forest(pairs: DataFrame) -> DataFrame:
    """Rewrite edges ``(a, b)`` until every component is a star.

    Returns ``(hi, lo)``: every node but the smallest of its component,
    linked to that smallest node.  Each round's edges are checkpointed to
    the shared checkpoint folder, which bounds lineage.
    """
    current = checkpointed(_canonical(pairs))
    while not _is_star_forest(current):
        following = checkpointed(_small_star(_large_star(current)))
        if _edge_digest(following) == _edge_digest(current):
            raise RuntimeError("a round of connected components changed no edge")
        current = following
    return current


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that has an edge to another one.

    ``component`` is the smallest node reachable over the edges
    ``(a, b)``, whose ends may be of any orderable type.
    """
    stars = _star_forest(edges)
    centres = stars.select(F.col("lo").alias("node")).distinct()
    return (stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(centres.select("node", F.col("node").alias("component"))))


def connected_components(nodes: DataFrame, edges: DataFrame, group: list[str]) -> DataFrame:
    """Label every node with a ``long`` id shared by exactly its component.

    ``nodes`` has ``group`` columns and ``node``; ``edges`` has ``group``
    columns, ``a`` and ``b`` (values of ``node``).  Returns ``group``
    columns, ``node`` and ``component``.
    """
    keys = [*group, "node"]
    ids = number_rows(nodes.select(*keys).distinct(), [F.col(c) for c in keys], "__id")
    a_ids = ids.select(*group, F.col("node").alias("a"), F.col("__id").alias("ia"))
    b_ids = ids.select(*group, F.col("node").alias("b"), F.col("__id").alias("ib"))
    pairs = (edges.join(a_ids, [*group, "a"]).join(b_ids, [*group, "b"])
             .select(F.col("ia").alias("a"), F.col("ib").alias("b")))
    centre = _star_forest(pairs).select(F.col("hi").alias("__id"), F.col("lo").alias("m"))
    return (ids.join(centre, "__id", "left")
            .select(*group, "node", F.coalesce("m", "__id").alias("component")))
