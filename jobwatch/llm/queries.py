"""The operators with production settings over the tables of an export folder.

Every function takes ``(spark, folder)``, reads whole tables and returns
one row for each document, page or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm import bpe
from jobwatch.llm.language_id import fit_languages, predict_language
from jobwatch.llm.line_dedup import linked_lines
from jobwatch.llm.mixing import estimated_tokens, mix_documents
from jobwatch.llm.phrase_dedup import drop_repeated_phrases
from jobwatch.llm.quality import judge_documents
from jobwatch.llm.ranked_search import rank_documents
from jobwatch.llm.simhash import near_duplicate_groups
from jobwatch.llm.suffix_dedup import drop_repeated_bytes
from jobwatch.llm.top_k import top_k
from jobwatch.llm.url_filter import judge_urls, rule_table
from jobwatch.llm.vector_codes import books_digest, compress_vectors, with_label_errors

# Shingle length of the SimHash fingerprints.
SIMHASH_WORDS = 3

# Target weights of the training mixture among siblings; others weigh 1.
MIX_WEIGHTS = {"short": 1.0, "medium": 2.0, "long": 1.0,
               "short/en": 3.0, "medium/en": 3.0, "long/en": 3.0}

# Sites and sections that the crawl may or may not use: action, host, path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mixture_levels() -> dict[str, Column]:
    """Domain (by length: notes, articles, books), language and source."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return {"domain": F.when(length < 1000, "short").when(length < 10_000, "medium").otherwise("long"),
            "language": F.col("lang"), "source": F.col("source")}


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mixture holds each document.

    The mixture has as many tokens as the corpus; scarce leaves are
    repeated up to four times and plentiful ones cut.
    """
    mixed = mix_documents(documents(spark, folder), mixture_levels(), MIX_WEIGHTS, share=1.0, max_epochs=4, seed=1)
    return mixed.select("doc_id", F.col("mix_domain").alias("domain"), F.col("mix_language").alias("language"),
                        F.col("mix_source").alias("source"), estimated_tokens(F.col("text")).alias("n_tokens"), "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, folder), SIMHASH_WORDS)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    return (documents(spark, folder)
            .select("doc_id", bpe.encode_text(spark, ranks, F.col("text")).alias("ids"))
            .select("doc_id", "ids", bpe.decode_ids(spark, ranks, F.col("ids")).alias("decoded"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def held_out() -> Column:
    """True for the third of the documents that language models do not learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), predict_language(spark, model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl may use each page, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rule_table(spark, URL_RULES))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents: its class, how many other classes nearly equal it, and whether it repeats an earlier line."""
    return linked_lines(documents(spark, folder))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that stand earlier in the corpus."""
    return drop_repeated_bytes(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand anywhere else."""
    return drop_repeated_phrases(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), 20)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compressed code of every vector, its error, and a digest of the codebooks."""
    assigned, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return with_label_errors(assigned).select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                                              F.lit(books_digest(books)).alias("codebooks_sha256"))
