"""Near-duplicate groups from SimHash fingerprints and Golay-code keys.

A text's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it.  Two fingerprints are linked at ``MAX_BITS`` (3) or
fewer differing bits, and linked fingerprints form groups.

Finding links.  The 64 bits are cut into four 16-bit blocks.  Three errors
cannot touch all four, so some block agrees exactly.  The other 48 bits
hold two segments of 23 bits, of which one has at most one error.  The
perfect binary Golay code (23, 12) gives that segment its keys: every
23-bit word lies within 3 bits of exactly one codeword and within 4 bits
of up to six.  If two words differ in one bit, the first one's nearest
codeword is among the second one's codewords within 4 bits.  So one side
of the join carries its nearest codeword, the other side all near ones,
each together with the exact block; every candidate's distance is then
checked in full.

Copies share a fingerprint and are folded before the join, so a group of
copies of any size costs one row there.  Texts without words have
fingerprint zero and are linked like any other; a NULL text counts as
empty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.operators.components import smallest_reachable
from jobwatch.session import checkpointed

MAX_BITS = 3
HASH_SEED = 42
GOLAY_POLYNOMIAL = 0b101011100011
SEGMENT = (1 << 23) - 1


def shingle_hashes(text: str | None, shingle_words: int) -> list[int]:
    """XXH64 of every run of ``shingle_words`` words, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return []
    if len(words) <= shingle_words:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - shingle_words + 1]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED)
            for a, b in zip(starts.tolist(), (ends[shingle_words - 1:] - 1).tolist(), strict=True)]


def majority_bits(hashes: list[int]) -> int:
    """The number whose bits are set in over half of ``hashes``."""
    if not hashes:
        return 0
    values = np.array(hashes, dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(values), 1 << 16):
        bits = np.unpackbits(values[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(values), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = [majority_bits(shingle_hashes(t, shingle_words)) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return simhash(text)


@functools.cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of the 12 high bits, and the error patterns of every syndrome.

    Patterns come nearest first: one of at most 3 bits, then those of 4
    bits, if any; missing ones repeat the first.
    """
    def syndrome(x: int) -> int:
        for bit in range(22, 10, -1):
            if x >> bit & 1:
                x ^= GOLAY_POLYNOMIAL << bit - 11
        return x

    high = np.array([syndrome(x << 11) for x in range(1 << 12)])
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            found[high[pattern >> 11] ^ pattern & 2047].append(pattern)
    return high, np.array([p + p[:1] * (6 - len(p)) for p in found])


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """Indices of the Golay codewords near 23-bit words, one row for each word.

    Column 0 is the codeword within 3 bits; the others lie within 4 bits
    (column 0 again where there are fewer).
    """
    high, patterns = _golay_tables()
    errors = patterns[high[segments >> 11] ^ (segments & 2047)]
    return (segments[:, None] ^ errors) >> 11


def segment_keys(values: np.ndarray, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: exact block, segment and codeword index in one number."""
    rows, keys = [], []
    values = values.view(np.uint64)
    index = np.arange(len(values))
    for block in range(4):
        turned = values if not block else values << np.uint64(16 * block) | values >> np.uint64(64 - 16 * block)
        turned = turned.view(np.int64)
        exact = turned & 0xFFFF
        for half in range(2):
            words = near_codewords(turned >> (16 + 23 * half) & SEGMENT)
            for i in range(words.shape[1] if every else 1):
                new = np.ones(len(values), dtype=bool) if not i else words[:, i] != words[:, 0]
                rows.append(index[new])
                keys.append(((block * 2 + half) << 28 | exact << 12 | words[:, i])[new])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(distinct: DataFrame, every: bool, names: list[str]) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, firsts = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            rows, key = segment_keys(np.ascontiguousarray(prints), every)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[rows]), pa.array(firsts[rows])], names=names)

    return distinct.select("fingerprint", "first").mapInArrow(keys, ", ".join(f"{n} long" for n in names))


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of firsts whose fingerprints differ in 1 to ``max_bits`` bits.

    ``distinct`` has one row for each ``fingerprint`` with ``first``, the
    smallest id that has it.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")
    left = _keyed(distinct, False, ["key", "print_a", "a"])
    right = _keyed(distinct, True, ["key", "print_b", "b"])
    return (left.join(right, "key")
            .where((F.col("print_a") < F.col("print_b"))
                   & (F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS,
                          id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over links.  Rows that
    repeat an id are all returned.  Ids are whole numbers; a row without
    one gets the group's id and never names a group.
    """
    prints = checkpointed(docs.select(F.col(id_column).alias("doc_id"),
                                      fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = smallest_reachable(link_fingerprints(distinct.where(F.col("first").isNotNull()), max_bits))
    named = (distinct.join(groups, distinct["first"] == groups["node"], "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep exactly one row of every group, with all its columns: one of the smallest id.

    Rows without an id are grouped like all others, and give way to those with one.
    """
    rows = checkpointed(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows, shingle_words, max_bits, id_column="__row").select(F.col("doc_id").alias("__row"), "component_id")
    kept = (groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")).select("first.__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)
