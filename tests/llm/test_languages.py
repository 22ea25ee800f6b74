"""Language identification: held-out accuracy and defined results for odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobwatch.llm.language_id import fit_languages, predict_language
from jobwatch.llm.queries import document_languages


def test_held_out_documents_get_their_language(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (2, "der Hund und die Katze", "de"),
         (3, None, "en"), (4, "", None), (5, "12 !? 34", None), (6, "ß", None), (7, "und der die " * 50_000, None)],
        "doc_id long, text string, lang string").withColumn("score", F.lit("an extra column"))
    found = docs.select("doc_id", predict_language(spark, fit_languages(docs), F.col("text")).alias("p")).collect()
    by_id = {r["doc_id"]: (r["p"]["lang_pred"], r["p"]["score"]) for r in found}
    assert len(found) == 8
    assert by_id[1][0] == "en" and by_id[2][0] == "de" and by_id[7][0] == "de"
    assert by_id[3] == by_id[4] == by_id[5] == ("und", 0.0)
    assert by_id[6][0] in ("en", "de")


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = rows.select(predict_language(spark, fit_languages(rows), F.col("text")).alias("p")).collect()
        assert [tuple(r["p"]) for r in found] == [("und", 0.0)] * len(found)
