"""Turn raw documents into token ids for training a language model.

The stages run in order; each one's result is written as Parquet and read
again as the next one's input:

1. ``language``: drop texts whose language cannot be told (no letters).
2. ``lines``: remove lines that nearly repeat an earlier one.
3. ``near_duplicates``: keep one document of each group of near copies.
4. ``mixture``: choose documents to the training mixture's target weights.
5. ``tokens``: encode the texts, and check that the ids decode to them.

``run(spark, folder)`` applies them to ``documents`` of an export folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm import bpe
from jobwatch.llm.language_id import UNDETERMINED, fit_languages, predict_language
from jobwatch.llm.line_dedup import drop_repeated_lines
from jobwatch.llm.mixing import mix_documents
from jobwatch.llm.queries import MIX_WEIGHTS, SIMHASH_WORDS, documents, mixture_levels
from jobwatch.llm.simhash import drop_near_duplicates
from jobwatch.session import new_run_folder, shuffles_removed

# Part of the remaining tokens that the mixture takes, each document once at most.
MIXTURE_SHARE = 0.8


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the classifier can tell."""
    language = predict_language(spark, fit_languages(docs), F.col("text"))
    return docs.where(language["lang_pred"] != UNDETERMINED)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that nearly repeat earlier ones."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, SIMHASH_WORDS).select(docs.columns)


def choose_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the training mixture."""
    mixed = mix_documents(docs, mixture_levels(), MIX_WEIGHTS, MIXTURE_SHARE, max_epochs=1, seed=1)
    return mixed.where(F.col("copies") > 0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of every document, and whether they decode to its text."""
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encode_text(spark, ranks, F.col("text")).alias("ids"))
    decoded = encoded.select("*", bpe.decode_ids(spark, ranks, F.col("ids")).alias("decoded"))
    return decoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixture", choose_mixture),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = documents(spark, folder)
    out = new_run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, folder)
        with shuffles_removed(spark):
            result.write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
