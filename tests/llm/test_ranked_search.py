"""Ranked search against the scores of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobwatch.llm import ranked_search as module
from jobwatch.llm.queries import ranked_documents
from jobwatch.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k: int) -> set[tuple]:
    held = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in set(items):
        scores = []
        for (i, counts), size in zip(held, sizes, strict=True):
            m = 100 - 25 + 25 * size * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if t in counts)
            if score:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_tables(spark, data_dir, monkeypatch, scale):
    monkeypatch.setattr(module, "INDEX_ENTRIES", 5000)
    monkeypatch.setattr(module, "WAVE", 7)
    folder = str(data_dir / scale)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(i, "text").collect()]
                   for name, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = [tuple(r) for r in ranked_documents(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_ranking(docs, items, 20)


def test_ties_odd_rows_and_blocks(spark, monkeypatch):
    # Texts made up for the test.
    texts = ["a b", "A b c", None, "", "--", "a " * 5000, "É é ß", "b" * 3000, "x1 2y", "a b", "C"] + ["c d"] * 60
    docs = [(i * 7 % 71, text) for i, text in enumerate(texts)] + [(None, "a b"), (5, "a b"), (5, "a b")]
    items = [(1, "a a c"), (2, "É X1"), (3, None), (4, "?"), (5, "c d"), (5, "c d"), (6, "unseen"), (None, "b")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("x"))
    for block in (4_000_000, 5):
        monkeypatch.setattr(module, "BLOCK_CHARS", block)
        got = [tuple(r) for r in rank_documents(frame, asked, 10).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_ranking(docs, items, 10)
    assert rank_documents(frame.limit(0), asked, 10).count() == 0
    assert rank_documents(frame, asked.limit(0), 10).count() == 0
