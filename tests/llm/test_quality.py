"""Quality counts against plain Python, and verdicts against labelled documents."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from jobwatch.llm.quality import judge_documents
from jobwatch.llm.queries import document_quality


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i:i + 3])].append(i)
    repeated = {j for places in at.values() if len(places) > 1 for i in places for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def test_export_tables(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = str(data_dir / scale)
        texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = document_quality(spark, folder).collect()
        assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {i: plain_counts(t) for i, t in texts.items()}
        assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_good_documents_stay_and_debris_goes(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (document_quality(spark, folder).where("NOT base_failed").join(labels, "doc_id")
            .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect())
    kept = {r["quality"]: r["kept"] for r in rows}
    assert kept[1] > 0.99 and kept[0] < 0.2


def test_odd_rows(spark):
    # Texts made up for the test.
    texts = [None, "", " \n", "a b", "a a a a", "x\nx\n\n x\n", "one two three " * 30_000, "é ü ß" * 20, "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("x")).withColumn("q_words", F.lit(1))
    got = {r["doc_id"]: tuple(r)[1:7] for r in judge_documents(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert judge_documents(docs.limit(0)).count() == 0
