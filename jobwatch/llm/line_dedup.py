"""Link lines that are nearly the same, and remove those that repeat earlier ones.

A line's words form a set.  Two lines match if their sets' Jaccard
similarity is at least ``similarity``.  Lines with equal sets make up one
class, and every two classes that match are linked.  A line is repeated if
some earlier line matches it: one of a smaller document id, or one further up
in the same document.  Lines are judged on the input, not on what is left, so
the result does not depend on the order of the work.  Every line with a word
counts; a larger ``min_words`` leaves lines of fewer different words alone.

The join is exact and finds every link:

* Words are put in order of rarity, from a table of counts of all words
  hashed into a fixed number of buckets.  The order only has to be the
  same everywhere, so shared buckets cost time, never matches.
* Prefix filter: two similar lines share a word among their first few, so
  only those words are joined on, and even fewer of the shorter line.  A word
  that occurs once in the corpus is not even sent.
* Length and positional filters drop pairs that cannot reach the
  similarity given their sizes and the places of the shared word.  So does
  a 64-bit parity signature: two sets differ in at least as many words as
  their signatures differ in bits.  Long lines have one for each half of
  their words, since 64 bits of many words tell little.
* Lines that may match another one at the same word form a family.  Their word
  sets are sent there, compared in full and their links counted on the spot.
  No pair is written, so what is sent grows with the lines and not with
  their links, except that large families are sent once for each of their blocks.

A class costs about one row in the join for each task that reads it, with any
number of copies.  Classes are known by 64-bit hashes of their word sets.  Sets so small that one word more or
less is too great a difference match equal ones only, so they stay out of it.

Defined results: a document whose lines all go is dropped, since all of it
stands in earlier ones.  Documents with a NULL or empty text have no lines
to lose and stay as they are, as do all rows whose id is NULL.  Rows that
repeat a document's id count as one document, and what goes from one of
them goes from all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.key_filter import build_filter, passes
from jobwatch.llm.words import expand, find_words, mix, range_hashes, text_chunks, word_hashes
from jobwatch.session import new_run_folder, shuffles_removed

COUNT_BITS = 22
# Counts travel in blocks of this many bits of buckets.
BLOCK_BITS = 16
# Words that a task counts in 32 bits before it hands its counts over.
MOST_COUNTED = (1 << 32) - 1
MIN_WORDS = 1
SIMILARITY = 0.8
# The join compares this many leading bits of a word: its rarity and a part of its hash.
JOINED_BITS = 40
# Lines of this many different words have a signature for each half of them.
LONG_LINE = 64
# Classes that a task remembers having sent.
REMEMBERED = 1 << 18
# Classes in a block of a family; two blocks meet in one place.
BLOCK_CLASSES = 500
# Pairs, and words of pairs, that a task compares at a time.
PAIRS_AT_ONCE = 1 << 16
WORDS_AT_ONCE = 1 << 18


def count_words(docs: DataFrame) -> np.ndarray:
    """Rarity class (0 to 255, by the logarithm) of every bucket of word hashes.

    Class 1 means one occurrence in the whole corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, room = np.zeros(1 << COUNT_BITS, dtype=np.uint32), MOST_COUNTED
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                starts, ends, _ = find_words(data, offsets)
                if len(starts) > room:
                    yield from _count_blocks(counts)
                    counts[:], room = 0, MOST_COUNTED
                np.add.at(counts, word_hashes(data, starts, ends) >> np.uint64(64 - COUNT_BITS), np.uint32(1))
                room -= len(starts)
        yield from _count_blocks(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, slots, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault(block, np.zeros(1 << BLOCK_BITS, dtype=np.int64))
                total[np.frombuffer(slots, dtype=np.uint16)] += np.frombuffer(counts, dtype=np.uint32)
        for block, total in totals.items():
            rarity = np.minimum(255, np.floor(np.log2(np.maximum(total, 1)) * 8) + 1) * (total > 0)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([rarity.astype(np.uint8).tobytes()])],
                                             names=["block", "rarity"])

    with shuffles_removed(docs.sparkSession):
        found = (docs.select("text").mapInArrow(count, "block int, slots binary, counts binary")
                 .repartition("block").mapInArrow(add, "block int, rarity binary").collect())
    table = np.zeros((1 << COUNT_BITS - BLOCK_BITS, 1 << BLOCK_BITS), dtype=np.uint8)
    for block, rarity in found:
        table[block] = np.frombuffer(rarity, dtype=np.uint8)
    return table.ravel()


def _count_blocks(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counts above zero, packed into one row for each block of buckets."""
    for block, part in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)):
        slots = np.flatnonzero(part)
        if len(slots):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([slots.astype(np.uint16).tobytes()]), pa.array([part[slots].tobytes()])],
                names=["block", "slots", "counts"])


def line_words(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray, min_words: int):
    """Word sets of all lines of a chunk, rarest words first.

    Returns (row, line number, hash of the set) of each line of at least
    ``min_words`` different words, then all words and where each line's begin
    and end.
    A word is its rarity class followed by 56 bits of its hash.
    """
    starts, ends, row = find_words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    words = rarity[hashes >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(56) | hashes & np.uint64((1 << 56) - 1)
    breaks = np.flatnonzero(data == 10)
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[:-1])[row]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    line = np.cumsum(new) - 1
    order = np.lexsort((words, line))
    words, in_line = words[order], line[order]
    once = np.ones(len(words), dtype=bool)
    once[1:] = (words[1:] != words[:-1]) | (in_line[1:] != in_line[:-1])
    words, in_line = words[once], in_line[once]
    begins = np.searchsorted(in_line, np.arange(int(new.sum()) + 1))
    long_enough = np.diff(begins) >= min_words
    keys = range_hashes(mix(words), begins[:-1], begins[1:])
    return row[new][long_enough], number[new][long_enough], keys[long_enough], words, begins[:-1][long_enough], begins[1:][long_enough]


def _prefix_length(size: np.ndarray, similarity: float) -> np.ndarray:
    """Similar sets share a word among this many first ones of each."""
    return size - np.ceil(size * similarity - 1e-9).astype(np.int64) + 1


def _lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``values[start:start + length]`` for each pair, as one Arrow list column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[expand(starts, lengths)].view(np.int64)))


def find_lines(docs: DataFrame, rarity, min_words: int, similarity: float) -> DataFrame:
    """``(doc_id, line, key, size, signature, half, skip, words)`` of every line that is long enough.

    Each word flips one of the 64 bits of ``signature``; ``half`` has the flips of
    half the words of a long line.  ``words`` is the prefix to join on,
    without its first ``skip`` words that occur only once.  It is NULL for lines
    equal to one that the task has sent, as far as it remembers.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.arange(1, REMEMBERED + 1, dtype=np.uint64)  # no key of a slot equals its first value
        for batch in batches:
            ids = batch.column(0)
            for first, _, data, offsets in text_chunks(batch.column(1)):
                row, number, keys, words, begins, ends = line_words(data, offsets, rarity.value, min_words)
                if not len(row):
                    continue
                size = ends - begins
                mixed = mix(words)
                flip = np.uint64(1) << (mixed & np.uint64(63))
                flips, halves = (np.bitwise_xor.accumulate(np.append(np.uint64(0), x)) for x in (flip, flip * (mixed >> np.uint64(63))))
                slot = (keys & np.uint64(REMEMBERED - 1)).astype(np.int64)
                seen = np.ones(len(keys), dtype=bool)
                seen[np.unique(keys, return_index=True)[1]] = False
                seen |= sent[slot] == keys
                sent[slot] = keys
                single = np.concatenate([[0], np.cumsum(words >> np.uint64(56) == 1)])
                lengths = np.where(seen, 0, _prefix_length(size, similarity))
                skip = single[begins + lengths] - single[begins]
                lengths -= skip
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32(), mask=np.append(seen, False))
                prefix = words[expand(begins + skip, lengths)] >> np.uint64(64 - JOINED_BITS)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row + first)), pa.array(number, pa.int32()), pa.array(keys.view(np.int64)),
                     pa.array(size, pa.int32()), pa.array((flips[ends] ^ flips[begins]).view(np.int64)),
                     pa.array(np.where(size >= LONG_LINE, halves[ends] ^ halves[begins], 0).view(np.int64)), pa.array(skip, pa.int32()),
                     pa.ListArray.from_arrays(offsets, pa.array(prefix.view(np.int64)))],
                    names=["doc_id", "line", "key", "size", "signature", "half", "skip", "words"])

    return docs.select("doc_id", "text").mapInArrow(
        lines, "doc_id long, line int, key long, size int, signature long, half long, skip int, words array<long>")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` as a written table, whose known size lets Spark choose between broadcast and shuffle."""
    folder = new_run_folder(rows.sparkSession, "line_dedup")
    with shuffles_removed(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def find_families(lines: DataFrame, similarity: float) -> DataFrame:
    """``(key, families)`` of every class that may match another one; two that match have a family in common.

    All classes that may match another one at the same prefix word are of one
    family, named after the smallest key among them.  Near copies share most
    words, so many of their words lead to the same family.
    """
    # At best, a line matches one that has a word more.
    words = (lines.where(F.col("words").isNotNull() & (F.col("size") >= (F.col("size") + 1) * similarity - 1e-9))
             .select("key", "size", "signature", "half", "skip", F.posexplode("words").alias("place", "word")))
    # With the table's own columns in their order, both sides of the join share one shuffle.
    (size_a, place_a), (size_b, place_b) = ((F.col(f"{s}.size"), F.col(f"{s}.place") + F.col(f"{s}.skip")) for s in "ab")
    shared = F.ceil((size_a + size_b) * (similarity / (1 + similarity)) - 1e-9)
    differ, half = (F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")) for c in ("signature", "half"))
    flipped = (F.when((size_a >= LONG_LINE) & (size_b >= LONG_LINE), F.bit_count(half) + F.bit_count(differ.bitwiseXOR(half)))
               .otherwise(F.bit_count(differ)))
    met = _stored(words.alias("a").join(
        words.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("a.key") != F.col("b.key"))
        & (size_a >= size_b * similarity - 1e-9) & (size_b >= size_a * similarity - 1e-9)
        # From the first word that they share, both lines go on for at least as many words as they must share.
        & (place_a <= size_a - shared) & (place_b <= size_b - shared)
        & (flipped <= size_a + size_b - 2 * shared), "left_semi")
        .select("word", "key"))
    return _stored(met.join(met.groupBy("word").agg(F.min("key").alias("family")), "word")
                   .groupBy("key").agg(F.collect_set("family").alias("families")))


def count_links(docs: DataFrame, families: DataFrame, rarity, min_words: int, similarity: float) -> DataFrame:
    """``(key, n_links, linked)`` of every class that matches others: how many, and the first line of any of them.

    The members of a family are dealt into blocks, and each two blocks meet in
    one place.  Word sets are compared and links counted there, so that
    no pair of lines is ever written.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(build_filter(families.select("key")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in text_chunks(batch.column(1)):
                row, number, keys, words, begins, ends = line_words(data, offsets, rarity.value, min_words)
                found = np.flatnonzero(passes(wanted.value, keys))
                found = found[np.lexsort((number[found], ids[row[found] + first], keys[found]))]
                found = found[np.diff(keys[found], prepend=~keys[found[:1]]) != 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[found].view(np.int64)), pa.array(ids[row[found] + first]), pa.array(number[found], pa.int32()),
                     _lists(words, begins[found], (ends - begins)[found])], names=["key", "doc_id", "line", "words"])

    sets_of = (docs.select("doc_id", "text").mapInArrow(sets, "key long, doc_id long, line int, words array<long>")
               .groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("words").alias("words")))
    members = families.select("key", "families", F.explode("families").alias("family"))
    large = (members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES).alias("blocks")).where(F.col("blocks") > 1))
    blocks = F.coalesce("blocks", F.lit(1))
    members = (members.join(large, "family", "left")
               .select("key", "family", F.filter("families", lambda x: x < F.col("family")).alias("smaller"),
                       F.pmod(F.xxhash64("key"), blocks).alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
               .select("key", "family", "smaller", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            whole = int(_places(rows)[-1]) if len(rows) else 0
            yield from _links(rows.slice(0, whole), similarity)
            held = rows.slice(whole)
        if held is not None:
            yield from _links(held, similarity)

    place = ["family", "low", "high"]
    return (members.join(sets_of, "key").select(*place, "block", "smaller", "key", "first.doc_id", "first.line", "words")
            .repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(compare, "key long, n_links long, doc_id long, line int")
            .groupBy("key").agg(F.sum("n_links").alias("n_links"), F.min(F.struct("doc_id", "line")).alias("linked")))


def _places(rows: pa.Table) -> np.ndarray:
    """Where the rows of each meeting place begin."""
    new = np.zeros(len(rows), dtype=bool)
    new[:1] = True
    for name in ("family", "low", "high"):
        values = rows[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _slices(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of items whose lengths add up to ``most`` at most, or of one item."""
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] - lengths[first] + most, side="right")))
        yield slice(first, end)
        first = end


class _Sets:
    """A column of lists without repeats, for counting what two of them share."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        lists = column.combine_chunks()
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.values = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        self.different = max(len(values), 1)
        self.known = np.sort(np.repeat(np.arange(len(self.sizes)), self.sizes) * self.different + self.values, kind="stable")

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values the lists ``a`` and ``b`` of each pair have in common."""
        counts = np.zeros(len(a), dtype=np.int64)
        for part in _slices(self.sizes[a], WORDS_AT_ONCE):
            sizes = self.sizes[a[part]]
            sought = np.repeat(b[part] * self.different, sizes) + self.values[expand(self.starts[a[part]], sizes)]
            at = np.searchsorted(self.known, sought)
            hits = np.append(0, np.cumsum(self.known[np.minimum(at, len(self.known) - 1)] == sought)) if len(sought) else np.zeros(1, dtype=np.int64)
            ends = np.cumsum(sizes)
            counts[part] = hits[ends] - hits[ends - sizes]
        return counts


def _links(rows: pa.Table, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links of each row's class to the others of its meeting place, and the first line among those."""
    if len(rows) < 2:
        return
    words, smaller = _Sets(rows["words"]), _Sets(rows["smaller"])
    keys, docs, lines, block, low, high = (rows[c].to_numpy() for c in ("key", "doc_id", "line", "block", "low", "high"))
    flips = np.bitwise_xor.accumulate(np.append(np.uint64(0), np.uint64(1) << (mix(words.values.astype(np.uint64)) & np.uint64(63))))
    signature = flips[words.starts + words.sizes] ^ flips[words.starts]
    order = np.lexsort((lines, docs))
    rank = np.argsort(order)
    n_links, linked = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), len(rows))
    begins = _places(rows)
    following = np.repeat(np.append(begins[1:], len(rows)), np.diff(begins, append=len(rows))) - np.arange(len(rows)) - 1
    for part in _slices(following, PAIRS_AT_ONCE):
        first = np.arange(part.start, part.stop)
        a, b = np.repeat(first, following[part]), expand(first + 1, following[part])
        size_a, size_b = words.sizes[a], words.sizes[b]
        must_share = np.ceil((size_a + size_b) * (similarity / (1 + similarity)) - 1e-9)
        may = ((np.minimum(size_a, size_b) >= must_share) & ((low[a] == high[a]) | (block[a] != block[b]))
               & (np.bitwise_count(signature[a] ^ signature[b]) <= size_a + size_b - 2 * must_share))
        a, b = a[may], b[may]
        # Two classes that have several families in common are linked in the smallest one.
        here = smaller.shared(a, b) == 0
        a, b = a[here], b[here]
        common = words.shared(a, b)
        match = common >= similarity * (words.sizes[a] + words.sizes[b] - common) - 1e-9
        a, b = a[match], b[match]
        n_links += np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
        np.minimum.at(linked, a, rank[b])
        np.minimum.at(linked, b, rank[a])
    found = np.flatnonzero(n_links)
    of = order[linked[found]]
    yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(n_links[found]), pa.array(docs[of]), pa.array(lines[of], pa.int32())],
                                     names=["key", "n_links", "doc_id", "line"])


def linked_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, line, class_id, n_links, repeated)`` of every line with enough words; ``line`` counts from 0.

    ``class_id`` is the same for lines of equal word sets, ``n_links`` says how many
    other classes match the line, and ``repeated`` whether an earlier line does.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    rarity = docs.sparkSession.sparkContext.broadcast(count_words(docs))
    lines = find_lines(docs, rarity, min_words, similarity)
    links = count_links(docs, find_families(lines, similarity), rarity, min_words, similarity)
    # Finding the lines again costs less than keeping their prefixes on disk.
    lines = _stored(lines.select("doc_id", "line", "key"))
    place = F.struct("doc_id", "line")
    classes = lines.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    # Lines that stand alone need no row here.
    known = _stored(classes.join(links, "key", "left").where((F.col("n") > 1) | F.col("n_links").isNotNull())
                    .select("key", "n_links", F.least("first", "linked").alias("earliest")))
    return (lines.select("doc_id", "line", "key").join(known, "key", "left")
            .select("doc_id", "line", F.col("key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce(place > F.col("earliest"), F.lit(False)).alias("repeated")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, line)`` of every line that an earlier one matches; ``line`` counts from 0."""
    return linked_lines(docs, min_words, similarity).where("repeated").select("doc_id", "line").distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without repeated lines, and without documents that lose every line with words."""
    gone = (repeated_lines(docs, min_words, similarity).groupBy(F.col("doc_id").alias("__id"))
            .agg(F.collect_list("line").alias("__gone")))

    @F.pandas_udf("string")
    def rest(texts: pd.Series, lines: pd.Series) -> pd.Series:
        def without(text: str | None, out) -> str | None:
            if text is None or out is None:
                return text
            out = set(out)
            kept = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in out)
            return kept if kept.strip(" \t\n\v\f\r") else None
        return pd.Series([without(t, g) for t, g in zip(texts, lines, strict=True)], dtype=object)

    return (docs.join(gone, docs["doc_id"] == gone["__id"], "left")
            .withColumn("text", rest(F.col("text"), F.col("__gone")))
            .where(F.col("text").isNotNull() | F.col("__gone").isNull())
            .select(docs.columns))
