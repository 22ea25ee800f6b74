"""Nearest vectors against all inner products."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from jobwatch.llm import top_k as module
from jobwatch.llm.queries import nearest_vectors


def plain_top_k(vectors: dict[int, list | None], queries, k: int) -> set[tuple[int, int, int, int]]:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()
             if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_export_tables(spark, data_dir, monkeypatch):
    monkeypatch.setattr(module, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(module, "QUERY_BLOCK", 3)
    for scale in ("sf0.01", "odd"):
        folder = str(data_dir / scale)
        vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
        got = {tuple(r) for r in nearest_vectors(spark, folder).collect()}
        assert got == plain_top_k(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_ties_odd_vectors_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "VECTOR_BLOCK", 7)
    nan = float("nan")
    vectors = {0: [0.5, -0.25], 1: None, 2: [], 3: [0.1, None], 4: [nan, 1.0], 5: [float("inf"), 0.0], 6: [0.1], 50: [-1.0, 2.0]}
    rows = [(i, v) for i, v in vectors.items()]
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame(rows + rows[:1], schema).withColumn("score", F.lit("extra"))
    got = {tuple(r) for r in module.top_k(few, F.col("vec_id") % 50 == 0, 3).collect()}
    assert len(got) == 4 and {r[2] for r in got if r[0] == 0} == {6, 50}
    vectors = {i: [1.0, 1.0] for i in range(60)}
    got = {tuple(r) for r in module.top_k(spark.createDataFrame(list(vectors.items()), schema), F.col("vec_id") % 50 == 0, 3).collect()}
    assert got == plain_top_k(vectors, [0, 50], 3)
    assert module.top_k(few.limit(0), F.lit(True), 3).count() == 0
