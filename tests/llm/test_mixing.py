"""Budgets flow through the tree as a plain recursive split gives them."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from jobwatch.llm.mixing import estimated_tokens, mix_documents, split_budget


def plain_split(rooms: dict[str, float], weights: dict[str, float], budget: float) -> dict[str, float]:
    """Share out again and again until nobody overflows."""
    shares, open_ = {k: 0.0 for k in rooms}, {k for k in rooms if weights.get(k, 1.0) > 0}
    left = budget
    while open_:
        total = sum(weights.get(k, 1.0) for k in open_)
        full = {k for k in open_ if rooms[k] <= left * weights.get(k, 1.0) / total}
        if not full:
            return shares | {k: left * weights.get(k, 1.0) / total for k in open_}
        shares |= {k: rooms[k] for k in full}
        left -= sum(rooms[k] for k in full)
        open_ -= full
    return shares


def test_budgets_match_a_recursive_split(spark):
    leaves = {("web", "en", "a"): 900, ("web", "en", "b"): 50, ("web", "de", "a"): 30, ("web", "de", "c"): 10,
              ("news", "en", "a"): 100, ("news", "fr", "d"): 5, ("books", "en", "z"): 0, ("books", "de", "y"): 700}
    weights = {"web": 2.0, "news": 3.0, "web/en": 4.0, "web/en/b": 9.0, "books/de": 0.5}
    table = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "x string, y string, z string, tokens long")
    for budget in (10, 200, 900, 5000):
        given = {"": float(budget)}
        for depth in (1, 2, 3):
            families = defaultdict(lambda: defaultdict(float))
            for path, tokens in leaves.items():
                families["/".join(path[:depth - 1])]["/".join(path[:depth])] += 2 * tokens
            given |= {k: v for parent, rooms in families.items()
                      for k, v in plain_split(rooms, weights, given[parent]).items()}
        got = {"/".join(r[:3]): r["budget"] for r in split_budget(table, ["x", "y", "z"], weights, budget, 2).collect()}
        for path in leaves:
            assert abs(got["/".join(path)] - given["/".join(path)]) <= 1


def mixed(docs, share, epochs=1, seed=3):
    return mix_documents(docs, {"lang": F.col("lang"), "source": F.col("source")}, {"en": 3.0}, share, epochs, seed)


def test_leaves_stay_within_budget_and_seeds_differ(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    total = docs.agg(F.sum(estimated_tokens(F.col("text")))).first()[0]
    half = mixed(docs, 0.5)
    assert half.count() == docs.count() and half.where("copies NOT IN (0, 1)").count() == 0
    used = half.where("copies = 1").agg(F.sum(estimated_tokens(F.col("text")))).first()[0]
    assert 0.499 * total < used <= 0.5 * total + 100, used / total
    chosen = {r[0] for r in half.where("copies = 1").select("doc_id").collect()}
    again = {r[0] for r in mixed(docs.repartition(7), 0.5).where("copies = 1").select("doc_id").collect()}
    other = {r[0] for r in mixed(docs, 0.5, seed=4).where("copies = 1").select("doc_id").collect()}
    assert chosen == again != other
    assert mixed(docs, 1.0).where("copies != 1").count() == 0
    assert mixed(docs, 2.0, 2).where("copies != 2").count() == 0


def test_documents_behind_one_that_does_not_fit(spark):
    # Texts made up for the test: every leaf has one document that exceeds its budget.
    rows = [(100 * leaf + i, "x" * (40_000 if i == 0 else 40 * i), "en", f"s{leaf}") for leaf in range(8) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for seed in (1, 2):
        got = mixed(docs, 0.3, seed=seed).where("copies = 1").groupBy("source").agg(F.sum(estimated_tokens(F.col("text")))).collect()
        budget = 0.3 * (10_000 + 10 * sum(range(60)))
        assert len(got) == 8 and all(budget - 50 <= r[1] <= budget + 100 for r in got), got
        assert sum(r[1] for r in got) <= 8 * budget + 8


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(1, "abcd" * 10, "en", None), (1, "abcd" * 10, "en", None), (2, None, None, "s"), (3, "", "en", "s"),
            (4, "x" * 2_000_000, "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("copies", F.lit("x"))
    got = mixed(docs, 1.0).collect()
    assert len(got) == 5 and {r["copies"] for r in got} == {1}
    assert mixed(docs.limit(0), 1.0).count() == 0
