"""Vector codes against plain k-means that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobwatch.llm import vector_codes as module
from jobwatch.llm.vector_codes import books_digest, compress_vectors, move_entries, nearest_entries, with_label_errors


def plain_codes(rows, parts: int, entries: int, rounds: int):
    """Codes and error by row, and the final codebooks, in plain Python."""
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[2]))
    width = len(kept[0][2]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for *_, v in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(book))

    for _ in range(rounds):
        own = [[nearest(v[p], books[p])[1] for p in range(parts)] for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                members = [v[p] for v, o in zip(cut, own, strict=True) if o[p] == e]
                if members:
                    books[p][e] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return ([(i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), label) for (i, label, _), f in zip(kept, found, strict=True)], books)


def check(frame, rows, parts, entries, rounds):
    assigned, books = compress_vectors(frame, parts, entries, rounds)
    expected, plain_books = plain_codes(rows, parts, entries, rounds)
    got = with_label_errors(assigned).select("vec_id", F.lower(F.hex("codes")), "error", "label", "label_error").collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(expected, key=lambda r: r[:3])
    assert books.tolist() == plain_books
    sums = {}
    for *_, error, label in expected:
        sums[label] = sums.get(label, 0) + error
    assert all(r["label_error"] == sums[r["label"]] for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_tables(spark, data_dir, monkeypatch, scale):
    monkeypatch.setattr(module, "CHUNK_ROWS", 64)
    frame = spark.read.parquet(str(data_dir / scale / "embeddings.parquet"))
    rows = [tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()]
    check(frame.repartition(3), rows, 16, 64, 2)


def test_ties_odd_vectors_and_few_rows(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.01, 0.0, 0.01]) for _ in range(4)], None if i % 3 else 1) for i in range(200)]
    rows += [(200, None, 1), (201, [], 1), (202, [0.1, None, 0.2, 0.3], 1), (203, [float("nan")] * 4, 1), (204, [float("inf"), 0.0, 0.0, 0.0], 2), rows[5]]
    schema = "vec_id long, embedding array<float>, label int"
    frame = spark.createDataFrame(rows, schema).withColumn("codes", F.lit("x"))
    check(frame, rows, 2, 16, 3)
    check(spark.createDataFrame(rows[:3], schema), rows[:3], 2, 64, 2)
    empty, books = compress_vectors(frame.limit(0))
    assert empty.count() == 0 and books_digest(books) == books_digest(np.zeros((16, 0, 0)))


def test_starting_from_any_entry_finds_the_nearest():
    rng = np.random.default_rng(1)
    for spread in (3, 1000):
        x, book = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (20, 3))
        assert (move_entries(x, rng.integers(0, 20, 500), book) == nearest_entries(x, book)).all()
