"""Mix documents to target weights along a tree such as domain > language > source.

Every node of the tree has a weight among its siblings.  The token budget
flows from the root down: each node's share is split among its children by
weight, and no child gets more than its documents hold over
``max_epochs`` passes.  What a child cannot use goes to its siblings in
proportion to their weights; only what the whole family cannot use goes
back to the parents' siblings, because a family's capacity already bounds
what its parent was given.

Each leaf then takes whole passes over its documents and a part of one
more, in an order drawn from the seed.  The part starts as a prefix.  Where a
document does not fit into what is left, it is passed over, and the leaf goes
on with those that do fit until none is left.  Each such step is a *cut*: up to
a hash value, all documents of at most so many tokens are in.  So choosing
documents needs no shuffle of their texts: a leaf is a few numbers, found from
bucketed sums, and no leaf's documents meet in one task.  What a leaf still
cannot spend goes to a sibling, and what a family cannot spend to another one.

Defined results: a NULL level value counts as ``unknown``.  A NULL or
empty text has no tokens; it costs nothing and stays while its leaf has
tokens left.  Rows that repeat an id and a length are chosen together.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.session import checkpointed

# Leaf tables up to this many rows (some MB) are broadcast; larger ones are joined by shuffling.
BROADCAST_LEAVES = 50_000
UNKNOWN = "unknown"


def estimated_tokens(text: Column) -> Column:
    """About one token for every four bytes."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def split_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float],
                 budget: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` (tokens) to ``leaves``, which has the level columns and ``tokens``.

    ``weights`` maps a node's path, such as ``news/en``, to its weight
    among its siblings; nodes it does not name weigh 1, and those of
    weight 0 get nothing.
    """
    named = F.create_map(*[F.lit(x) for item in (weights or {"": 1.0}).items() for x in item]).cast("map<string,double>")
    given = leaves.groupBy().agg(F.lit(float(budget)).alias("given"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("room"))
                 .withColumn("weight", F.coalesce(named[F.concat_ws("/", *path)], F.lit(1.0))))
        nodes = nodes.join(given, parent) if parent else nodes.crossJoin(F.broadcast(given))
        # Fill the children in the order in which they run full.  As long as they
        # do, the level rises; its highest value is where the rest is shared.
        family = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), path[-1])
        before = F.coalesce(F.sum("room").over(family.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        total = F.sum("weight").over(Window.partitionBy(*parent))
        lighter = F.coalesce(F.sum("weight").over(family.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        given = (nodes.where(F.col("weight") > 0)
                 .withColumn("level", (F.col("given") - before) / F.greatest(total - lighter, F.col("weight")))
                 .withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
                 .select(*path, F.least("room", F.col("weight") * F.col("level")).alias("given")))
    return (leaves.join(given, list(levels), "left")
            .withColumn("budget", F.round(F.coalesce("given", F.lit(0.0))).cast("long")).drop("given"))


def _order(id_column: str, seed: int, epoch: Column) -> Column:
    """A document's place in an epoch: 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed), epoch), 1)


def _taken(cuts: str, place: Column, n_tokens: Column) -> Column:
    """Whether some cut holds a document."""
    return F.exists(cuts, lambda cut: (place <= cut["end"]) & (n_tokens <= cut["most"]))


def _fill(placed: DataFrame, parts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add cuts to every leaf of ``parts`` until no document fits into what is left of its ``room``."""
    key = [*levels, "bucket"]
    upto = Window.partitionBy(*levels).orderBy("bucket")
    inside = Window.partitionBy(*key).orderBy("place")
    # ``most`` is the longest document that a leaf still takes, and -1 once it is done.
    parts = checkpointed(parts.withColumn("most", F.col("room")))
    while parts.where("most >= 0").limit(1).count():
        left = (placed.join(_small(parts.where("most >= 0")), list(levels))
                .where((F.col("n_tokens") <= F.col("most")) & ~_taken("cuts", F.col("place"), F.col("n_tokens"))))
        full = checkpointed(left.groupBy(*key).agg(F.sum("n_tokens").alias("held"), F.first("room").alias("room"))
                            .withColumn("before", F.sum("held").over(upto) - F.col("held"))
                            .where((F.col("before") <= F.col("room")) & (F.col("before") + F.col("held") > F.col("room")))
                            .select(*key, "before"))
        misfit = (left.join(_small(full), key)
                  .withColumn("sum", F.col("before") + F.sum("n_tokens").over(inside))
                  .withColumn("spent", F.col("before") + F.coalesce(
                      F.sum("n_tokens").over(inside.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .where(F.col("sum") > F.col("room"))
                  .groupBy(*levels).agg(F.min(F.struct("place", "spent", "n_tokens")).alias("misfit")))
        cut = F.struct(F.coalesce(F.col("misfit.place") - 1, F.lit(2 ** 63 - 1)).alias("end"), "most")
        room = F.col("room") - F.col("misfit.spent")
        parts = checkpointed(parts.join(misfit, list(levels), "left").select(
            *levels, "rest", room.alias("room"),
            F.when(room > 0, F.least(room, F.col("misfit.n_tokens") - 1)).otherwise(-1).alias("most"),
            F.when(F.col("most") >= 0, F.array_append("cuts", cut)).otherwise(F.col("cuts")).alias("cuts")))
    return parts.select(*levels, "rest", "cuts")


def _pool_unspent(placed: DataFrame, parts: DataFrame, levels: Sequence[str], family: Sequence[str]) -> DataFrame:
    """Add ``room``: what each family has not spent, for its leaf with the shortest document left out.

    It is -1 for the other leaves, and where no document fits.
    """
    taken = _taken("cuts", F.col("place"), F.col("n_tokens"))
    state = (placed.join(_small(parts), list(levels)).groupBy(*levels)
             .agg(F.sum(F.when(taken, F.col("n_tokens")).otherwise(0)).alias("spent"),
                  F.min(F.when(~taken, F.col("n_tokens"))).alias("shortest")))
    siblings = Window.partitionBy(*family)
    return (parts.join(state, list(levels))
            .withColumn("unspent", F.sum(F.col("rest") - F.col("spent")).over(siblings))
            .withColumn("turn", F.row_number().over(siblings.orderBy(F.asc_nulls_last("shortest"), *levels)))
            .withColumn("room", F.when((F.col("turn") == 1) & (F.col("shortest") <= F.col("unspent")), F.col("unspent")).otherwise(-1))
            .select(*levels, "rest", "room", "cuts"))


def plan_mixture(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, float], share: float,
                 max_epochs: int, seed: int) -> DataFrame:
    """One row for each leaf: its ``epochs`` (whole passes) and ``cuts`` (part of one more).

    ``docs`` has ``doc_id``, the level columns and ``n_tokens``.  The
    budget is ``share`` of all tokens.
    """
    docs = checkpointed(docs.select("doc_id", *levels, "n_tokens"))
    leaves = docs.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = split_budget(leaves, levels, weights, share * total, max_epochs)
    leaves = checkpointed(leaves.withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0))
                          .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                          .withColumn("buckets", F.ceil(F.sqrt("docs"))))
    # A leaf of n documents has about sqrt(n) buckets of sqrt(n) documents each.
    placed = (docs.join(_small(leaves.select(*levels, "epochs", "buckets")), list(levels))
              .withColumn("place", _order("doc_id", seed, F.col("epochs")))
              .withColumn("bucket", F.floor(F.col("place") / F.lit(2.0 ** 63) * F.col("buckets"))))
    placed = checkpointed(placed.select(*levels, "place", "bucket", "n_tokens"))
    parts = _fill(placed, leaves.where((F.col("rest") > 0) | (F.col("tokens") == 0))
                  .select(*levels, "rest", F.col("rest").alias("room"), F.array().cast("array<struct<end:long,most:long>>").alias("cuts")), levels)
    for depth in range(len(levels) - 1, -1, -1):
        parts = _fill(placed, _pool_unspent(placed, parts, levels, levels[:depth]), levels)
    return (leaves.join(parts.select(*levels, "cuts"), list(levels), "left")
            .select(*levels, "tokens", "budget", "epochs", F.coalesce("cuts", F.array()).alias("cuts")))


def _small(leaves: DataFrame) -> DataFrame:
    """``leaves`` with a broadcast hint if its measured size allows one."""
    return F.broadcast(leaves) if leaves.count() <= BROADCAST_LEAVES else leaves


def mix_documents(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], share: float,
                  max_epochs: int = 1, seed: int = 0, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``copies``: how often the mixture holds each document.

    ``levels`` names the tree's levels, top first, with their values.
    Added columns that clash with one of ``docs`` are kept apart by their
    prefix ``mix_``, except for ``copies``, which replaces an old one.
    """
    names = [f"mix_{name}" for name in levels]
    values = {f"mix_{name}": F.coalesce(value.cast("string"), F.lit(UNKNOWN)) for name, value in levels.items()}
    placed = docs.withColumns(values)
    plan = checkpointed(plan_mixture(
        placed.select(F.col(id_column).alias("doc_id"), *names, estimated_tokens(F.col(text)).alias("n_tokens")),
        names, weights, share, max_epochs, seed))
    plan = _small(plan.select(*names, F.col("epochs").alias("mix_epochs"), F.col("cuts").alias("mix_cuts")))
    extra = _taken("mix_cuts", _order(id_column, seed, F.col("mix_epochs")), estimated_tokens(F.col(text))).cast("long")
    return (placed.join(plan, names)
            .withColumn("copies", F.col("mix_epochs") + extra)
            .select(*[c for c in docs.columns if c != "copies"], *names, "copies"))
