"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from jobwatch.llm import line_dedup
from jobwatch.llm.line_dedup import drop_repeated_lines, linked_lines, repeated_lines


def plain_repeats(docs: dict[int, str | None], min_words: int = 1, similarity: float = 0.8) -> set[tuple[int, int]]:
    lines = [((doc, i), set(line.encode().split())) for doc in sorted(docs) for i, line in enumerate((docs[doc] or "").split("\n"))]
    lines = [(place, words) for place, words in lines if len(words) >= min_words]
    gone = set()
    for i, (place, words) in enumerate(lines):
        for _, other in lines[:i]:
            common = len(words & other)
            if common >= similarity * (len(words) + len(other) - common) - 1e-9:
                gone.add(place)
                break
    return gone


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_lines_match_a_comparison_of_all_pairs(spark, similarity):
    # Lines made up for the test: copies, small edits, other orders and short ones.
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    pool = [rng.choices(vocabulary, k=rng.choice([1, 2, 3, 4, 5, 6, 10, 25, 60])) for _ in range(60)]
    docs: dict[int, str | None] = {}
    for doc in range(80):
        lines = []
        for _ in range(rng.randint(0, 5)):
            words = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rng.shuffle(words)
            lines.append("\t".join(words))
        docs[doc * 3] = "\n".join(lines)
    docs |= {1: None, 2: "", 4: "\n\n"}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    got = {tuple(r) for r in repeated_lines(table, similarity=similarity).collect()}
    assert got == plain_repeats(docs, similarity=similarity)


def test_every_link_between_different_lines_is_found(spark):
    # Made up for the test: variants of one line that all match each other, copies of them, and a chain of lines.
    passage = [f"w{i}" for i in range(40)]
    texts = [" ".join([*passage[:i], f"edit{i}", *passage[i + 1:]]) for i in range(0, 40, 2)]
    texts += texts[:5] + [" ".join(f"c{i}" for i in range(start, start + 20)) for start in range(0, 12, 2)]
    sets = [frozenset(text.split()) for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in linked_lines(docs).collect()}
    assert {i: r["n_links"] for i, r in rows.items()} == {
        i: sum(len(x & y) >= 0.8 * len(x | y) for y in set(sets) - {x}) for i, x in enumerate(sets)}
    assert len({(r["class_id"], sets[i]) for i, r in rows.items()}) == len({r["class_id"] for r in rows.values()}) == len(set(sets))
    assert {(i, 0) for i, r in rows.items() if r["repeated"]} == plain_repeats(dict(enumerate(texts)))


def test_links_are_counted_without_a_row_for_each(spark, monkeypatch):
    # Lines made up for the test: near copies of one passage, dealt into several blocks.
    passage = [f"w{i}" for i in range(40)]
    edits = [(i, j) for i in range(40) for j in range(i + 1, 40)][::4]
    texts = [" ".join(f"{word}x" if i in edit else word for i, word in enumerate(passage)) for edit in edits]
    written, stored = [], line_dedup._stored

    def counted(rows):
        table = stored(rows)
        written.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "_stored", counted)
    monkeypatch.setattr(line_dedup, "BLOCK_CLASSES", 50, raising=False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in linked_lines(docs).collect()}
    sets = [set(text.split()) for text in texts]
    links = [sum(len(x & y) >= 0.8 * len(x | y) for y in sets) - 1 for x in sets]
    assert [rows[i]["n_links"] for i in range(len(texts))] == links
    assert [rows[i]["repeated"] for i in range(len(texts))] == [i > 0 for i in range(len(texts))]
    assert max(written) < 10 * len(texts) < sum(links) / 2


def test_prefix_words_are_shuffled_once(spark, monkeypatch):
    # Lines made up for the test: long and short ones, of which some nearly match.
    rng = random.Random(3)
    lines = [rng.choices([f"w{i}" for i in range(900)], k=k) for k in (20, 60, 70, 90, 150, 240) for _ in range(20)]
    texts = [" ".join([*line[:-edit], *(f"e{edit}" for _ in range(edit))]) for line in lines for edit in (1, 2, 9)]
    plans, stored = [], line_dedup._stored

    def explained(rows):
        rows.collect()
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return stored(rows)

    monkeypatch.setattr(line_dedup, "_stored", explained)
    monkeypatch.setattr(line_dedup, "REMEMBERED", 4, raising=False)
    docs = spark.createDataFrame(list(enumerate(texts + texts[::7])), "doc_id long, text string").repartition(3)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {tuple(r) for r in repeated_lines(docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == plain_repeats(dict(enumerate(texts + texts[::7])))
    assert "ReusedExchange" in next(plan for plan in plans if "LeftSemi" in plan)


def test_documents_of_an_export(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    gone = plain_repeats(texts)
    expected = {}
    for doc, text in texts.items():
        rest = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone)
        if rest is None or rest.split() or not any(d == doc for d, _ in gone):
            expected[doc] = rest
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in result.collect()} == expected


def test_short_lines_go_with_their_document(spark):
    # Texts made up for the test.
    text = "Menu\n\none two three four five six\nRead more"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "more Read\nnew"), (4, "a b c d"), (5, "a b c d e")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == {1: text, 3: "new", 4: "a b c d"}
    assert {tuple(r) for r in repeated_lines(docs, min_words=5).collect()} == {(2, 2)}


def test_odd_rows(spark):
    # Texts made up for the test.
    line = "one two three four five"
    rows = [(1, f"{line}\nshort line\n{line}"), (2, line), (2, line), (3, None), (4, ""), (None, line),
            (5, "x y z " * 60_000 + "\nown words stand in here only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit("extra")).withColumn("key", F.lit(1))
    got = sorted(((r["doc_id"], r["text"]) for r in drop_repeated_lines(docs).collect()), key=repr)
    assert got == sorted([(1, f"{line}\nshort line"), (3, None), (4, ""), (None, line), rows[-1]], key=repr)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
