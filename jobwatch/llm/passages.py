"""Find every run of ``length`` elements that occurs more than once in a corpus.

Elements are bytes or words.  Comparing all runs would send one row for
each element; instead runs are grouped by an anchor:

1. The anchor of a run is the phrase of ``gram`` elements in it with the
   smallest hash.  Equal runs have equal anchors, and neighbouring runs
   mostly share theirs.  Neighbours with one anchor form a *piece*, one for
   some forty elements.
2. ``repeated_pieces`` counts pieces by hash.  Copies are added up in each
   task first, so a text copied any number of times adds few rows.  Runs
   whose anchor occurs once cannot recur and are dropped here.
3. Where an anchor has several different pieces, their runs may agree in
   part.  ``compare`` (a function of the operator) gets the distinct pieces
   of each anchor together and marks what recurs.  Anchors with very many
   different pieces are spread over all tasks, and their runs are settled by
   one more grouping on the run's hash.
4. ``repeated_ranges`` takes the marks back to all documents.

Nothing is sampled or capped, and no task holds more than a chunk of pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.key_filter import build_filter, passes
from jobwatch.llm.words import BYTE_VALUES, binary_column, expand, find_words, range_hashes, text_chunks, window_hashes, word_hashes
from jobwatch.session import checkpointed

# Anchors with more different pieces than this are spread over all tasks.
SPREAD_VARIANTS = 1000
# Pieces are compared in chunks of about this many bytes.
COMPARE_BYTES = 1_000_000


def byte_elements(data: np.ndarray, offsets: np.ndarray):
    """Hash values, row offsets, and a function giving the text of ranges."""
    def text_of(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return binary_column(data[expand(starts, ends - starts)], ends - starts)

    return BYTE_VALUES[data], offsets, text_of


def word_elements(data: np.ndarray, offsets: np.ndarray):
    """The same for words; texts have one space after each word."""
    begins, stops, row = find_words(data, offsets)

    def text_of(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        words = expand(starts, ends - starts)
        sizes = stops[words] - begins[words] + 1
        after = np.cumsum(sizes)
        text = data[np.minimum(expand(begins[words], sizes), len(data) - 1)]
        text[after - 1] = 32
        edges = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(ends - starts)])]
        return binary_column(text, np.diff(edges))

    return word_hashes(data, begins, stops), np.searchsorted(row, np.arange(len(offsets))), text_of


@dataclass(frozen=True)
class Runs:
    """What counts as a repeated run."""

    length: int
    gram: int
    elements: Callable


def find_pieces(values: np.ndarray, offsets: np.ndarray, runs: Runs):
    """(row, first run, number of runs, anchor hash, content hash) of every piece."""
    n, span = len(values), runs.length - runs.gram + 1
    none = np.zeros(0, dtype=np.int64)
    if n < runs.length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    at = np.arange(n - runs.gram + 1)
    grams = window_hashes(values, runs.gram)
    # High half: hash; low half: place, so equal hashes give the leftmost.
    low = grams & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + runs.length <= offsets[row + 1]
    start = np.flatnonzero(inside)
    if not len(start):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[start[1:]] != anchor[start[:-1]]) | (row[start[1:]] != row[start[:-1]])
    first = start[new]
    count = np.diff(np.append(np.flatnonzero(new), len(start)))
    return row[first], first, count, grams[anchor[first]], range_hashes(values, first, first + count + runs.length - 1)


def _scan(docs: DataFrame, runs: Runs, emit: Callable, schema: str) -> DataFrame:
    """Apply ``emit`` to the pieces of every chunk of documents."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first_row, _, data, offsets in text_chunks(batch.column(1)):
                values, offsets, text_of = runs.elements(data, offsets)
                row, first, count, anchor, content = find_pieces(values, offsets, runs)
                if len(row):
                    yield from emit(ids[row + first_row], first - offsets[row], first, count, anchor.view(np.int64),
                                    content.view(np.int64), text_of)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def _earliest(doc: np.ndarray, start: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of every distinct piece's first occurrence, and how often it occurs."""
    order = np.lexsort((start, doc, content))
    new = np.ones(len(order), dtype=bool)
    new[1:] = content[order[1:]] != content[order[:-1]]
    return order[new], np.diff(np.append(np.flatnonzero(new), len(order)))


def repeated_pieces(docs: DataFrame, runs: Runs) -> DataFrame:
    """``(anchor, content, first_doc, n, variants)`` of pieces that may recur."""
    def emit(doc, start, first, count, anchor, content, text_of):
        one, n = _earliest(doc, start, content)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[one], content[one], doc[one], n)],
                                         names=["anchor", "content", "first_doc", "n"])

    pieces = (_scan(docs, runs, emit, "anchor long, content long, first_doc long, n long")
              .repartition("anchor").groupBy("anchor", "content")
              .agg(F.min("first_doc").alias("first_doc"), F.sum("n").alias("n"))
              .withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("anchor"))))
    return checkpointed(pieces.where((F.col("n") > 1) | (F.col("variants") > 1)))


def compared_pieces(docs: DataFrame, pieces: DataFrame, runs: Runs, compare: Callable, settled: Column) -> DataFrame:
    """``(content, ranges)``: recurring parts of pieces whose anchor has several.

    ``compare`` gets a table of pieces in order of place and yields
    ``(piece, from, to)`` arrays of recurring elements, and
    ``(piece, offset, hash, n)`` of the runs of spread pieces that are still
    open.  ``settled`` says over a window of equal open runs which recur.
    """
    mixed = pieces.where(F.col("variants") > 1)
    wanted = docs.sparkSession.sparkContext.broadcast(build_filter(mixed.select("content")))

    def emit(doc, start, first, count, anchor, content, text_of):
        one, _ = _earliest(doc, start, content)
        one = one[passes(wanted.value, content[one])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(content[one]), pa.array(doc[one]), pa.array(start[one]), text_of(first[one], first[one] + count[one] + runs.length - 1)],
            names=["content", "first_doc", "start", "text"])

    texts = _scan(docs, runs, emit, "content long, first_doc long, start long, text binary")
    spread = F.col("variants") > SPREAD_VARIANTS
    rows = (texts.join(mixed, ["content", "first_doc"])
            .withColumn("spread", spread).withColumn("group", F.when(spread, F.col("content")).otherwise(F.col("anchor")))
            .select("group", "content", "first_doc", "start", "text", "n", "spread")
            .repartition("group").sortWithinPartitions("group"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches):
            table = table.sort_by([("first_doc", "ascending"), ("start", "ascending")])
            # A document whose row is repeated sends its pieces from several chunks; one of each stays.
            table = table.take(np.sort(np.unique(table["content"].to_numpy(), return_index=True)[1]))
            content, doc, start = (table[c].to_numpy() for c in ("content", "first_doc", "start"))
            marked, open_runs = compare(table)
            for (piece, begin, end, run, n) in ((*marked, None, None), (open_runs[0], open_runs[1], None, *open_runs[2:])):
                if len(piece):
                    nothing = pa.nulls(len(piece), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(content[piece]), pa.array(begin), nothing if end is None else pa.array(end),
                         nothing if run is None else pa.array(run), nothing if n is None else pa.array(n),
                         pa.array(doc[piece]), pa.array(start[piece] + begin)],
                        names=["content", "begin", "end", "run", "n", "doc", "place"])

    found = checkpointed(rows.mapInArrow(work, "content long, begin long, end long, run long, n long, doc long, place long"))
    late = (found.where(F.col("run").isNotNull()).withColumn("recurs", settled)
            .where("recurs").withColumn("end", F.col("begin") + runs.length))
    return (found.where(F.col("run").isNull()).select("content", "begin", "end")
            .unionByName(late.select("content", "begin", "end"))
            .groupBy("content").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by ``group`` into tables of bounded size at group borders."""
    kept: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        group = batch.column(0).to_numpy()
        lengths = np.diff(np.frombuffer(batch.column(4).buffers()[1], dtype=np.int32)[batch.column(4).offset:][:len(group) + 1])
        begin = 0
        borders = np.flatnonzero(group[1:] != group[:-1]) + 1
        if kept and len(group) and kept[-1].column(0)[-1].as_py() != group[0]:
            borders = np.concatenate([[0], borders])
        total = np.concatenate([[0], np.cumsum(lengths)])
        for border in borders:
            if size + total[border] - total[begin] >= COMPARE_BYTES:
                kept.append(batch.slice(begin, border - begin))
                yield pa.Table.from_batches(kept)
                kept, size, begin = [], 0, border
        kept.append(batch.slice(begin))
        size += int(total[-1] - total[begin])
    if kept and sum(len(b) for b in kept):
        yield pa.Table.from_batches(kept)


def repeated_ranges(docs: DataFrame, runs: Runs, compare: Callable, settled: Column, whole: Column) -> DataFrame:
    """``(doc_id, ranges)``: the elements of each document that repeated runs cover.

    ``whole`` says whether all runs of an occurrence count, from the piece's
    ``first_doc`` and ``n`` and the occurrence's ``doc_id`` and ``again``
    (an equal piece starts further up in the document; one at the same start
    comes from a repeated row).
    """
    pieces = repeated_pieces(docs, runs)
    known = checkpointed(pieces.join(compared_pieces(docs, pieces, runs, compare, settled), "content", "left")
                         .where((F.col("n") > 1) | F.col("ranges").isNotNull()).select("content", "first_doc", "n", "ranges"))
    wanted = docs.sparkSession.sparkContext.broadcast(build_filter(known.select("content")))

    def emit(doc, start, first, count, anchor, content, text_of):
        one = np.flatnonzero(passes(wanted.value, content))
        order = one[np.lexsort((start[one], doc[one], content[one]))]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (content[order[1:]] != content[order[:-1]]) | (doc[order[1:]] != doc[order[:-1]])
        again = start[order] > start[order[new]][np.cumsum(new) - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (content[order], doc[order], start[order], start[order] + count[order] + runs.length - 1, again)],
            names=["content", "doc_id", "begin", "end", "again"])

    found = _scan(docs, runs, emit, "content long, doc_id long, begin long, end long, again boolean").join(known, "content")
    parts = F.transform("ranges", lambda r: F.struct((r["begin"] + F.col("begin")).alias("begin"), (r["end"] + F.col("begin")).alias("end")))
    return (found.select("doc_id", F.when(whole, F.array(F.struct("begin", "end"))).otherwise(parts).alias("ranges"))
            .where(F.col("ranges").isNotNull())
            .groupBy("doc_id").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def covered(ranges, size: int) -> np.ndarray:
    """Which of ``size`` elements the ranges cover."""
    change = np.zeros(size + 1, dtype=np.int64)
    if ranges is not None and len(ranges):
        ends = np.array([(r["begin"], r["end"]) for r in ranges])
        np.add.at(change, np.minimum(ends[:, 0], size), 1)
        np.add.at(change, np.minimum(ends[:, 1], size), -1)
    return np.cumsum(change[:-1]) > 0
