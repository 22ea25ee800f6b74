"""Repeated bytes and phrases against a plain search for every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobwatch.llm import passages, suffix_dedup
from jobwatch.llm.phrase_dedup import drop_repeated_phrases
from jobwatch.llm.suffix_dedup import drop_repeated_bytes, prefix_borders, sort_suffixes


def plain_bytes(docs: dict[int, str | None], length: int = 100) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc in sorted(docs):
        data = (docs[doc] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out[doc] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), int(gone.sum()), spans)
    return out


def plain_words(docs: dict[int, str | None], length: int = 35) -> dict[int, tuple]:
    words = {doc: (text or "").encode().split() for doc, text in docs.items()}
    counts = Counter(tuple(w[i:i + length]) for w in words.values() for i in range(len(w) - length + 1))
    out = {}
    for doc, w in words.items():
        gone = np.zeros(len(w), dtype=bool)
        for i in range(len(w) - length + 1):
            if counts[tuple(w[i:i + length])] > 1:
                gone[i:i + length] = True
        out[doc] = (b" ".join(x for x, g in zip(w, gone, strict=True) if not g), len(w), int(gone.sum()))
    return out


def made_up_texts() -> dict[int, str | None]:
    """Texts with copies, near copies, shared passages and periodic stretches."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = prose(60), prose(12)
    texts: list[str | None] = [prose(rng.randint(1, 150)) for _ in range(60)]
    texts += [t.replace(rng.choice(t.split()), "X", 1) for t in texts[:20]]
    texts += [f"{prose(30)} {passage} {prose(30)}" for _ in range(10)]
    texts += [f"{prose(30)}\n{line}\t{prose(40)}" for _ in range(25)]
    texts += [f"{prose(20)} {passage[k:k + rng.randint(90, 130)]}{prose(9)}" for k in range(0, 200, 9)]
    texts += [None, "", " ", "a" * 99, "a" * 100, "a" * 101, "b" * 350, "ab " * 120, "ab " * 121, "\n".join([line] * 9)]
    texts += texts[:15]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(params=[1000, 2], ids=["grouped", "spread"])
def docs(spark, texts, request, monkeypatch):
    monkeypatch.setattr(passages, "SPREAD_VARIANTS", request.param)
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("kept", F.lit("x")).repartition(6)


@pytest.mark.parametrize("bits", [36, 60])
def test_order_of_keys_with_ties(bits):
    keys = np.random.default_rng(5).integers(0, 1 << 10, 3000) << bits - 10
    order = suffix_dedup._order(keys, bits)
    assert sorted(order) == list(range(3000))
    assert (np.diff(keys[order]) >= 0).all()


def test_repeated_bytes(docs, texts):
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in drop_repeated_bytes(docs).collect()}
    assert got == plain_bytes(texts)


def test_repeated_phrases(docs, texts):
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_words"], r["n_removed"]) for r in drop_repeated_phrases(docs).collect()}
    assert got == plain_words(texts)


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("variants", [1000, 2])
def test_repeated_rows_count_as_one_document(spark, texts, monkeypatch, partitions, variants):
    monkeypatch.setattr(passages, "SPREAD_VARIANTS", variants)
    rows = [row for row in texts.items() for _ in range(1 + row[0] % 3)]
    # A partition's rows take turns, so that repeats of a row meet in one partition or in none.
    table = spark.createDataFrame(spark.sparkContext.parallelize(
        [row for i in range(partitions) for row in rows[i::partitions]], partitions), "doc_id long, text string")
    got = [(r["doc_id"], (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])) for r in drop_repeated_bytes(table).collect()]
    expected = plain_bytes(texts)
    assert sorted(got) == sorted((doc, expected[doc]) for doc, _ in rows)


def test_rows_without_an_id_stay_whole(spark, texts):
    big = 2 ** 62
    numbered = {big + i: text for i, text in texts.items()}
    loose = [texts[i] for i in range(0, len(texts), 9)] + ["only here " * 50]
    table = spark.createDataFrame([*numbered.items(), *[(None, t) for t in loose]], "doc_id long, text string").repartition(5)
    for drop, plain in ((drop_repeated_bytes, plain_bytes), (drop_repeated_phrases, plain_words)):
        rows = drop(table).collect()
        assert {r["doc_id"]: (bytes(r["kept"]), *tuple(r)[2:]) for r in rows if r["doc_id"] is not None} == plain(numbered)
        unnumbered = [r for r in rows if r["doc_id"] is None]
        assert len(unnumbered) == len(loose) and not any(r["n_removed"] for r in unnumbered)


def test_documents_of_an_export(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in drop_repeated_bytes(docs).collect()}
    assert got == plain_bytes(texts)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_words"], r["n_removed"]) for r in drop_repeated_phrases(docs).collect()}
    assert got == plain_words(texts)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_bytes(empty).count() == drop_repeated_phrases(empty).count() == 0


def test_borders_of_common_prefixes():
    rng = np.random.default_rng(3)
    for symbols, length in ((2, 5), (3, 12), (30, 3)):
        text = np.append(rng.integers(1, symbols + 1, 500), 0)
        text[200:260] = text[20:80]
        order = sort_suffixes(text, length)
        turned = [tuple(np.roll(text, -i)[:length]) for i in order]
        assert turned == sorted(turned)
        expected = [i == 0 or turned[i] != turned[i - 1] for i in range(len(text))]
        assert prefix_borders(text, order, length).tolist() == expected
