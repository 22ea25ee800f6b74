"""Rank documents for text queries, exactly, with range-maximum posting lists.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased.  A document's score sums, over the query's terms (repeats
included), the term's rarity times its *impact*: how often it stands in the
document, damped by the document's length.

Each task turns the documents that it reads into indexes of bounded size: for
each term of the queries, the documents that hold it with their impacts, and a
sparse table that gives the greatest impact in any interval of documents.  The
sum of these maxima bounds every score in the interval.  The search takes the
intervals of the highest bounds first.  It scores the document of the greatest
single impact there in full and splits the interval at it, and ends when no
bound reaches the k-th best score so far.  Tasks keep that score from one index
to the next, so later ones are mostly settled by a few bounds.

The documents are read twice, once to count terms and once to search, and are
never shuffled; a task returns k rows for each query at most.  Queries are taken
in blocks of bounded size, which are broadcast.

Defined results: documents without an id are left out, and rows that repeat an
id are documents of their own.  NULL and empty texts have no terms.  A query
without terms finds nothing; rows of queries that are repeated in full count
once.  Equal scores go to the smaller id.  Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.words import find_words, text_chunks, word_hashes

# Text of the queries that are answered together.
BLOCK_CHARS = 4_000_000
# Entries of an index; its sparse table takes some 150 bytes for each.
INDEX_ENTRIES = 400_000
# Intervals that are split at a time.
WAVE = 128

_CODES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
NO_TERM = ~(((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128))


def find_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every term."""
    data = LOWER[data]
    starts, ends, row = find_words(data, offsets, NO_TERM)
    return row, word_hashes(data, starts, ends)


@dataclass
class Queries:
    """Terms of a block of queries: sorted hashes, and (slots, times) for each query."""

    ids: list
    terms: np.ndarray
    uses: list[tuple[np.ndarray, np.ndarray]]

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash among the terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)


def parse_queries(ids: list, texts: list[str | None]) -> Queries:
    nothing = np.zeros(0, dtype=np.uint64)
    found = [nothing for _ in texts]
    for first, end, data, offsets in text_chunks(pa.array(texts, pa.string())):
        row, hashes = find_terms(data, offsets)
        found[first:end] = np.split(hashes, np.searchsorted(row, np.arange(1, end - first)))
    terms = np.unique(np.concatenate([nothing, *found]))
    return Queries(ids, terms, [np.unique(np.searchsorted(terms, h), return_counts=True) for h in found])


def _entries(texts: pa.Array, queries: Queries):
    """For each chunk of texts: first row, terms of each row, and (row, slot, times) of query terms."""
    for first, end, data, offsets in text_chunks(texts):
        row, hashes = find_terms(data, offsets)
        slot = queries.slots(hashes)
        known = slot >= 0
        key, times = np.unique(row[known] * len(queries.terms) + slot[known], return_counts=True)
        yield first, np.bincount(row, minlength=end - first), key // len(queries.terms), key % len(queries.terms), times


@dataclass
class Corpus:
    """Documents with terms, all their terms, and the weight of every query term."""

    documents: int
    terms: int
    weights: np.ndarray


def count_terms(docs: DataFrame, queries) -> Corpus:
    """Corpus statistics; ``queries`` is broadcast."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(queries.value.terms)
        totals = np.zeros(n + 2, dtype=np.int64)
        for batch in batches:
            for _, lengths, _, slot, _ in _entries(batch.column(0), queries.value):
                totals[:n] += np.bincount(slot, minlength=n)
                totals[n:] += (lengths > 0).sum(), lengths.sum()
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals[slots])], names=["slot", "n"])

    found = np.zeros(len(queries.value.terms) + 2, dtype=np.int64)
    for slot, n in docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        found[slot] = n
    *holding, documents, terms = found.tolist()
    return Corpus(documents, terms, np.floor(1000 * np.log((2 * documents + 2) / (2 * np.array(holding) + 1))).astype(np.int64))


class Index:
    """Posting lists of query terms over documents in order of their ids."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, slot: np.ndarray, impact: np.ndarray, n_slots: int) -> None:
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        self.ids, doc = ids[order], place[doc]
        order = np.lexsort((doc, slot))
        doc, slot, impact = doc[order], slot[order], impact[order]
        self.key = slot * len(ids) + doc
        self.begins = np.searchsorted(slot, np.arange(n_slots + 1))
        # Impact, then place counted from the end: of equal impacts the first document wins.
        level = impact << 32 | (1 << 32) - 1 - doc
        longest = int(np.diff(self.begins).max(initial=1))
        self.table = [level]
        for width in (1 << i for i in range(longest.bit_length() - 1)):
            level = np.concatenate([np.maximum(level[:-width], level[width:]), level[-width:]])
            self.table.append(level)
        self.table = np.stack(self.table)
        self.log = np.frexp(np.arange(longest + 1))[1] - 1

    def greatest(self, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(impact, document) of the greatest entry of each range; impact 0 if it is empty."""
        sizes = ends - begins
        some = sizes > 0
        log = self.log[np.where(some, sizes, 1)]
        last = self.table.shape[1] - 1
        best = np.maximum(self.table[log, np.minimum(begins, last)], self.table[log, np.maximum(ends - (1 << log), 0)])
        best = np.where(some, best, 0)
        return best >> 32, (1 << 32) - 1 - (best & (1 << 32) - 1)

    def search(self, slots: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray):
        """The k best of the documents here and those in ``scores`` and ``ids`` (best first)."""
        rows, weights = slots[:, None] * len(self.ids), weights[:, None]

        def interval(low, begins, ends):
            impact, doc = self.greatest(begins, ends)
            gains = impact * weights
            return low, begins, ends, gains.sum(axis=0), np.take_along_axis(doc, gains.argmax(axis=0)[None], axis=0)[0]

        waiting = interval(np.zeros(1, dtype=np.int64), self.begins[slots][:, None], self.begins[slots + 1][:, None])
        while True:
            low, _, _, bound, _ = waiting
            open_ones = bound > 0
            if len(scores) == k:
                open_ones &= (bound > scores[-1]) | (bound == scores[-1]) & (self.ids[np.minimum(low, len(self.ids) - 1)] < ids[-1])
            if not open_ones.any():
                return scores, ids
            waiting = [x[..., open_ones] for x in waiting]
            order = np.argsort(-waiting[3], kind="stable")
            low, begins, ends, _, split = (x[..., order[:WAVE]] for x in waiting)
            middle = np.clip(np.searchsorted(self.key, rows + split), begins, ends)
            here = (middle < ends) & (self.key[np.minimum(middle, len(self.key) - 1)] == rows + split)
            found = ((self.table[0][np.minimum(middle, len(self.key) - 1)] >> 32) * here * weights).sum(axis=0)
            scores, ids = np.concatenate([scores, found]), np.concatenate([ids, self.ids[split]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            halves = interval(np.concatenate([low, split + 1]), np.concatenate([begins, middle + here], axis=1), np.concatenate([middle, ends], axis=1))
            waiting = [np.concatenate([x[..., order[WAVE:]], y], axis=-1) for x, y in zip(waiting, halves, strict=True)]


def _search(docs: DataFrame, queries, corpus, k: int) -> DataFrame:
    """``query, doc_id, score``: each task's k best documents for every query of the block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, facts = queries.value, corpus.value
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(block.ids)
        parts, size = [], 0

        def settle() -> None:
            counts = np.cumsum([0] + [len(p[0]) for p in parts])
            ids, _, slot, impact = (np.concatenate(x) for x in zip(*parts, strict=True))
            index = Index(ids, np.concatenate([p[1] + c for p, c in zip(parts, counts, strict=False)]), slot, impact, len(block.terms))
            for i, (slots, times) in enumerate(block.uses):
                if len(slots):
                    best[i] = index.search(slots, times * facts.weights[slots], k, *best[i])

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, lengths, row, slot, times in _entries(batch.column(1), block):
                length = 75 + 25 * lengths[row] * facts.documents // max(facts.terms, 1)
                parts.append((ids[first:first + len(lengths)], row, slot, 1_000_000_000 * times // (1000 * times + 12 * length)))
                size += len(slot)
                if size >= INDEX_ENTRIES:
                    settle()
                    parts, size = [], 0
        if size:
            settle()
        for i, (scores, found) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i)), pa.array(found), pa.array(scores)], names=["query", "doc_id", "score"])

    return docs.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best documents (``doc_id``, ``text``) for every item (``item_id``, ``text``)."""
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    items = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = spark.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = parse_queries([r["item_id"] for r in rows], [r["text"] for r in rows])
        if not len(queries.terms):
            continue
        shared = spark.sparkContext.broadcast(queries)
        corpus = spark.sparkContext.broadcast(count_terms(docs, shared))
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {dict(items.dtypes)['item_id']}")
        ranked = (_search(docs, shared, corpus, k).withColumn("rank", F.row_number().over(best))
                  .where((F.col("rank") <= k) & (F.col("score") > 0)))
        found = found.unionByName(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found
