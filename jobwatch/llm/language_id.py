"""Language identification: naive Bayes over hashed character n-grams.

``fit_languages`` counts the character trigrams of all labelled texts,
hashed into a fixed number of buckets.  The model is one row of log
probabilities per language, so its size is languages x buckets x 4 bytes
whatever the size of the corpus; that matrix is broadcast, and tasks
score whole Arrow batches with numpy.

Letters are lower-cased and every other character counts as a space.
A text that is NULL, empty or has no letter gets language ``und`` and
score 0.  Repeated rows simply count again.  Without any labelled text
every prediction is ``und``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.words import text_chunks

BUCKETS = 1 << 16
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages, their log priors and a (language, bucket) log-probability matrix."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter, or a space if it is none."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, bucket of each trigram, row starts, row has letters).

    Bucket 0 is kept for trigrams without a letter and those that would
    cross into the next text.  Python strings are made for one chunk at a time.
    """
    for first, end, _, _ in text_chunks(texts):
        parts = [f" {text or ''} " for text in texts[first:end].to_pylist()]
        chars = _letters()[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        lengths = np.array([len(p) for p in parts])
        ends = np.cumsum(lengths)
        starts = ends - lengths
        letter = chars != 32
        gram = np.zeros(len(chars), dtype=np.uint32)
        a, b, c = chars[:-2], chars[1:-1], chars[2:]
        mixed = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        gram[:-2] = np.where(letter[1:-1] | (letter[:-2] & letter[2:]), 1 + (mixed >> np.uint32(8)) % (BUCKETS - 1), 0)
        gram[ends - 1] = gram[ends - 2] = 0
        yield first, gram, starts, np.logical_or.reduceat(letter, starts)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row whose ``lang`` is not NULL.

    Tasks add up counts per language before they send them, and the
    driver receives at most languages x buckets sums.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, gram, starts, _ in _grams(batch.column(0)):
                of = langs[first:first + len(starts)]
                lengths = np.diff(np.append(starts, len(gram)))
                for name in set(of):
                    own = gram[np.repeat(of == name, lengths)]
                    sums[name] = sums.get(name, 0) + np.bincount(own, minlength=BUCKETS)
                    rows[name] = rows.get(name, 0) + int((of == name).sum())
        for name, total in sums.items():
            total[0] = rows[name]  # bucket 0 carries the number of texts
            hit = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(hit), pa.string()), pa.array(hit, pa.int32()), pa.array(total[hit], pa.int64())],
                names=["lang", "bucket", "n"])

    rows = (docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"]] = rows["n"]
    texts, counts[:, 0] = counts[:, 0].copy(), 0
    weights = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    weights[:, 0] = 0
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), weights.astype(np.float32))


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct ``(lang_pred, score)``: the likeliest language and its probability."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            best, score = np.full(len(texts), len(m.languages)), np.zeros(len(texts))
            for first, gram, starts, known in _grams(texts) if m.languages else ():
                sums = np.stack([np.add.reduceat(w[gram], starts, dtype=np.float64) for w in m.weights], axis=1) + m.priors
                sums = np.exp(sums - sums.max(axis=1, keepdims=True))
                rows = slice(first, first + len(starts))
                best[rows] = np.where(known, sums.argmax(axis=1), len(m.languages))
                score[rows] = np.where(known, sums.max(axis=1) / sums.sum(axis=1), 0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], names=["lang_pred", "score"])

    return predict(text)
