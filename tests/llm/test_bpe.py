"""Byte-pair encoding gives the ids of the tiktoken library and decodes exactly."""

from __future__ import annotations

import gc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobwatch.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_ranks_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, dtype="<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(), st.text("abe ", min_size=5), st.text("aA1'st \n", max_size=60)))
def test_same_ids_as_the_library(ranks, library, text):
    text = text.encode("utf-8", "replace").decode()
    assert ids(bpe.Encoder(ranks).encode(text)) == library.encode_ordinary(text)


def test_very_long_pieces(ranks, library):
    for text in ("a" * 30_001, "abcab" * 8_000, "hello" * 5_000 + "é" * 4_000, " " * 20_000 + "x"):
        assert ids(bpe.Encoder(ranks).encode(text)) == library.encode_ordinary(text)


def test_columns_round_trip(spark, ranks, library):
    texts = ["plain words, 12 of them", "", None, "<|endoftext|> ünï\n\n  x", "plain words, 12 of them", "é" * 3000]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = docs.select("doc_id", bpe.encode_text(spark, ranks, F.col("text")).alias("packed"))
    rows = encoded.withColumn("decoded", bpe.decode_ids(spark, ranks, F.col("packed"))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert ids(bytes(row["packed"])) == library.encode_ordinary(text or "")
        assert bytes(row["decoded"]).decode() == (text or "")
    assert encoded.limit(0).count() == 0


def test_large_batches_are_converted_in_parts():
    texts = [c * 50_000 for c in "abcdefghijklmnopqrst"] + [None]
    parts = list(bpe.convert_in_chunks(lambda text: (text or "none").encode(), iter([pa.array(texts), pa.array(texts[:1])])))
    assert max(len(part) for part in parts) <= 6
    assert [x.decode() for part in parts for x in part.to_pylist()] == [*texts[:-1], "none", texts[0]]


def test_workers_drop_the_encoder_with_other_work(spark, ranks):
    def encoders(batches):
        gc.collect()
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "Encoder" for x in gc.get_objects())]})

    texts = spark.range(0, 8, 1, 4).select(F.col("id").cast("string").alias("text"))
    assert len(texts.select(bpe.encode_text(spark, ranks, F.col("text"))).collect()) == 8
    assert {row["n"] for row in spark.range(0, 8, 1, 4).mapInArrow(encoders, "n long").collect()} == {0}
