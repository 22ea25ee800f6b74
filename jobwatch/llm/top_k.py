"""Exact top-k inner products by the three-phase uniform threshold method.

A score is the sum of partial scores over ``PARTS`` groups of dimensions.

1. Every block of vectors lists, for each query and each part, the
   entries with the highest partial scores, with their totals.  The k-th
   best total so far is a lower bound on the final k-th score.
2. That bound divided by the number of parts is the cutoff, which goes to
   every block.  Whatever reaches the bound in total must reach the cutoff
   in some part, so entries below it in every part are left out unseen.
3. The totals of the remaining entries are worked out exactly, and each
   block returns its best k of those that reach the bound.

Queries meet the vectors block by block: both sides are packed into blocks
of bounded size, and a task holds one pair of blocks.  Equal scores go to
the smaller id.  A block returns at most k entries for each query however
many vectors are tied.

Components are turned into ``floor(scale * x)``.  Vectors that are NULL,
empty, or hold a NULL or non-finite component take no part; shorter vectors
count as padded with zeros.  Rows repeated in full count once, and a query
is never compared with rows of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.session import checkpointed

PARTS = 2
VECTOR_BLOCK = 4096
QUERY_BLOCK = 512
RESULT = "query_id long, vec_id long, score long"


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Whole-number vectors ``(vec_id, v)`` of equal length."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad)
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")).distinct())
    whole = checkpointed(whole)
    length = whole.agg(F.max(F.size("v"))).first()[0] or 0
    return whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("v"))))


def pack(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` vectors and their number."""
    blocks = -(-vectors.count() // size)
    packed = (vectors.withColumn(f"{name}_block", F.pmod(F.xxhash64("vec_id", "v"), F.lit(max(blocks, 1))))
              .groupBy(f"{name}_block").agg(F.collect_list(F.struct("vec_id", "v")).alias("x"))
              .select(f"{name}_block", F.col("x.vec_id").alias(f"{name}_ids"), F.flatten("x.v").alias(f"{name}_values")))
    return packed, blocks


def _matrix(ids: pa.Scalar, values: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids, values = ids.values.to_numpy(), values.values.to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], values.reshape(len(ids), -1)[order]


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """One (query, vector) matrix for each part; doubles where they are exact."""
    top = [float(np.abs(x).max(initial=0)) for x in (queries, vectors)]
    if top[0] * top[1] * queries.shape[1] < 2 ** 53:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    edges = np.linspace(0, queries.shape[1], PARTS + 1).astype(int)
    return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of one row; ties go to the first ones."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > bound), np.flatnonzero(scores == bound)
        return np.concatenate([above, level[:k - len(above)]])
    return np.arange(len(scores))


def _rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    query = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
    ids = np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)])
    scores = np.concatenate([f[2] for f in found] or [np.zeros(0)]).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best of all other vectors for each query."""
    vectors = quantize(vectors, scale)
    queries, n_blocks = pack(vectors.where(is_query), QUERY_BLOCK, "q")
    blocks, _ = pack(vectors, VECTOR_BLOCK, "v")
    pairs = (blocks.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks, 1) - 1)).cast("array<long>")))
             .join(queries, "q_block").select("q_block", "q_ids", "q_values", "v_ids", "v_values"))

    def first_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (query_ids, q), (ids, v) = (_matrix(batch.column(c)[i], batch.column(c + 1)[i]) for c in (1, 3))
                parts = _partial_scores(q, v)
                total, found = sum(parts), []
                for row, query in enumerate(query_ids):
                    other = np.flatnonzero(ids != query)
                    listed = np.unique(np.concatenate([other[_best(p[row, other], k)] for p in parts]))
                    listed = listed[_best(total[row, listed], k)]
                    found.append((query, ids[listed], total[row, listed]))
                yield _rows(found)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = (pairs.mapInArrow(first_lists, RESULT).withColumn("rank", F.row_number().over(best))
              .where(F.col("rank") == k).select("query_id", F.col("score").alias("bound")))
    # Fewer than k rows leave a query without a bound; then everything counts.
    of_block = F.pmod(F.xxhash64("vec_id", "v"), F.lit(max(n_blocks, 1)))
    bounds = (vectors.where(is_query).select(F.col("vec_id").alias("query_id"), of_block.alias("q_block"))
              .join(bounds, "query_id", "left").groupBy("q_block")
              .agg(F.map_from_entries(F.collect_set(F.struct("query_id", "bound"))).alias("bounds")))

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (query_ids, q), (ids, v) = (_matrix(batch.column(c)[i], batch.column(c + 1)[i]) for c in (1, 3))
                bound = dict(batch.column(5)[i].as_py())
                parts, found = _partial_scores(q, v), []
                for row, query in enumerate(query_ids):
                    least = bound.get(query)
                    least = -np.inf if least is None else least
                    able = np.logical_or.reduce([p[row] >= least / PARTS for p in parts])
                    entries = np.flatnonzero(able & (ids != query))
                    total = sum(p[row, entries] for p in parts)
                    entries, total = entries[total >= least], total[total >= least]
                    top = _best(total, k)
                    found.append((query, ids[entries[top]], total[top]))
                yield _rows(found)

    return (pairs.join(bounds, "q_block").mapInArrow(remaining, RESULT)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
