"""Byte-level byte-pair encoding and decoding with given merge ranks.

Texts are cut by the vocabulary's split pattern, and each piece is merged
on its own.  A queue of buckets, one for each merge rank, holds the
positions of mergeable pairs in a linked list of tokens.  A two-level
bitmap over the ranks gives the lowest non-empty bucket by find-first-set;
entries whose pair has changed since are skipped when they come up.  A
piece of n bytes therefore costs about n steps, also when it is very long.

Token ids are kept as packed little-endian unsigned 32-bit integers, as
training shards store them.  A NULL text encodes like an empty one: no
tokens.  The ranks (some MB at most) are broadcast.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.words import text_chunks

# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pieces that a worker remembers in each of two halves; longer pieces are encoded anew each time.
REMEMBERED_PIECES = 250_000
REMEMBERED_CHARS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from a file of ``<base64 token> <rank>`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder(dict):
    """Maps a piece of text to its packed token ids, remembering short pieces.

    Once full, what is remembered becomes the older half.  Pieces that come up
    again move back, and the others go with the next change.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.token_ranks = ranks
        self.longest = max(map(len, ranks), default=0)
        self.pattern = regex.compile(pattern)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.pattern.findall(text))) if text else b""

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            tokens = self.merge(piece.encode("utf-8", "surrogatepass"))
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: merge the lowest-ranked pair until none is left.

        The queue's parts are local variables, as most pieces are short and
        calls would cost more than the merges.
        """
        rank_of, n, longest = self.token_ranks.get, len(piece), self.longest
        if (whole := rank_of(piece)) is not None:
            return [whole]
        after, before, ids = list(range(1, n + 2)), list(range(-1, n)), [None] * n
        # Rank of the token starting at each byte joined with the one after it.
        pair = [rank_of(piece[i:i + 2]) for i in range(n - 1)]
        pair.append(None)
        buckets: dict[int, list[int]] = {}  # rank -> heap of positions
        groups, members = 0, {}  # bits of groups of 256 ranks with entries; group -> bits of those ranks
        for i, rank in enumerate(pair):
            if rank in buckets:
                buckets[rank].append(i)
            elif rank is not None:
                buckets[rank] = [i]
                group = rank >> 8
                if group in members:
                    members[group] |= 1 << (rank & 255)
                else:
                    members[group] = 1 << (rank & 255)
                    groups |= 1 << group
        while groups:
            lowest = groups & -groups
            group = lowest.bit_length() - 1
            bits = members[group]
            bit = bits & -bits
            merged = group << 8 | bit.bit_length() - 1
            bucket = buckets[merged]
            i = heappop(bucket) if len(bucket) > 1 else bucket.pop()
            if not bucket:
                del buckets[merged]
                if bits == bit:
                    del members[group]
                    groups ^= lowest
                else:
                    members[group] = bits ^ bit
            if pair[i] != merged:
                continue
            # A token's id is the rank of the pair that it was merged from.
            ids[i] = merged
            gone = after[i]
            end = after[i] = after[gone]
            start = before[end] = i
            pair[gone] = pair[i] = None
            right = after[end] if end < n else 0
            while True:
                # First the new token with the next one, then the one before it with the new token.
                if start < right <= start + longest and (rank := rank_of(piece[start:right])) is not None:
                    pair[start] = rank
                    if rank in buckets:
                        heappush(buckets[rank], start)
                    else:
                        buckets[rank] = [start]
                        group = rank >> 8
                        if group in members:
                            members[group] |= 1 << (rank & 255)
                        else:
                            members[group] = 1 << (rank & 255)
                            groups |= 1 << group
                if start < i or not i:
                    break
                start, right = before[i], end
                pair[start] = None
        found, i = [], 0
        while i < n:
            found.append(rank_of(piece[i:i + 1]) if ids[i] is None else ids[i])
            i = after[i]
        return found


def encode_text(spark: SparkSession, ranks: dict[bytes, int], text: Column,
                pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of every text (binary, four bytes for each token).

    A worker process keeps its copy of the encoder, and what that has learned,
    from task to task and drops it with the first task of other work.
    """
    shared = spark.sparkContext.broadcast(Encoder(ranks, pattern))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return convert_in_chunks(shared.value.encode, batches)

    return encode(text)


def decode_ids(spark: SparkSession, ranks: dict[bytes, int], ids: Column) -> Column:
    """The bytes that packed token ids stand for; NULL decodes to nothing."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in shared.value.items()}

        def join(packed: bytes | None) -> bytes:
            return b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", dtype="<u4").tolist()))

        return convert_in_chunks(join, batches)

    return decode(ids)


def convert_in_chunks(convert: Callable[[Any], bytes], batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``convert`` every value, holding Python objects for one chunk of a batch at a time."""
    for values in batches:
        for first, end, _, _ in text_chunks(values):
            yield pa.array([convert(x) for x in values[first:end].to_pylist()], pa.binary())
