"""Remove bytes that repeat a passage of ``LENGTH`` bytes found earlier.

Every byte covered by a string of 100 bytes that also starts earlier goes:
in a document with a smaller id, or further up in the same document.
Overlapping strings count, strings never cross documents, and they are
judged on the input, not on what is left.  A NULL text counts as empty, and
texts shorter than a string stay as they are.  Rows that repeat a document's
id count as one document.  Rows without an id stay whole, and nothing is
removed because of them.

``passages`` brings together the pieces of text that may hold equal strings.
In each chunk of pieces, equal strings are found on the Burrows-Wheeler
transform by threshold-bounded interval expansion: starting from the empty
string, each interval of suffixes with a common prefix is extended by every
character in front of it, breadth first.  The first time that an interval's
end is reached gives the length of the common prefix there, so the lengths
come in increasing order, and the search stops at 100.  Neighbouring
suffixes whose border was never reached agree in 100 bytes or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.passages import Runs, byte_elements, covered, repeated_ranges
from jobwatch.llm.words import BYTE_VALUES, expand, range_hashes

LENGTH = 100
GRAM = 24


def _order(key: np.ndarray, bits: int) -> np.ndarray:
    """Indexes that sort ``key``, whose values have ``bits`` bits."""
    places = len(key).bit_length()
    if bits + places > 63:
        return np.argsort(key, kind="stable")
    # Plain numbers sort several times faster than indexes do.
    return np.sort(key << places | np.arange(len(key))) & (1 << places) - 1


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the rotations of ``text`` in order of their first ``depth`` symbols or more.

    Symbols are below 512.  Ranks of prefixes double in length each round.
    """
    n = len(text)
    key = np.zeros(n, dtype=np.int64)
    known, bits = 4, 36
    for i in range(known):
        key = key << 9 | np.roll(text, -i)
    while True:
        order = _order(key, bits)
        new = np.ones(n, dtype=bool)
        in_order = key[order]
        new[1:] = in_order[1:] != in_order[:-1]
        if known >= depth or new.all():
            return order
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new) - 1
        bits = 2 * n.bit_length()
        key = rank << n.bit_length() | np.roll(rank, -known)
        known *= 2


def prefix_borders(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where neighbours in ``order`` differ within ``length`` symbols.

    ``order`` comes from :func:`sort_suffixes` with at least that depth.
    """
    n = len(text)
    before = text[order - 1]  # the Burrows-Wheeler transform
    moved = np.empty(n, dtype=np.int64)  # where each suffix goes once extended to the left
    moved[np.argsort(before.astype(np.uint16), kind="stable")] = np.arange(n)  # 16 bits sort by digits
    first = text[order]
    new_symbol = np.ones(n + 1, dtype=bool)
    new_symbol[1:-1] = first[1:] != first[:-1]
    border = np.zeros(n + 1, dtype=bool)
    border[[0, n]] = True
    owner = np.full(n + 2, -1, dtype=np.int64)
    begins, ends, used = np.array([0]), np.array([n]), 0
    for _ in range(length):
        if not len(begins):
            break
        sizes = ends - begins
        at = moved[expand(begins, sizes)]
        interval = np.repeat(np.arange(used, used + len(begins)), sizes)
        used += len(begins)
        owner[at + 1] = interval
        begins = np.sort(at[(owner[at] != interval) | new_symbol[at]])
        ends = np.sort(at[(owner[at + 2] != interval) | new_symbol[at + 1]]) + 1
        reached = ~border[ends]
        begins, ends = begins[reached], ends[reached]
        border[ends] = True
    return border[:-1]


def compare_pieces(table: pa.Table):
    """Mark strings of ``LENGTH`` bytes that also start earlier among the pieces."""
    texts = table["text"].combine_chunks()
    data = [np.frombuffer(t.as_buffer(), dtype=np.uint8) for t in texts]
    sizes = np.array([len(d) for d in data])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    data = np.concatenate(data)
    text = np.zeros(len(data) + len(sizes), dtype=np.int64)  # 0 ends each piece
    text[expand(starts, sizes)] = data + np.int64(1)
    order = sort_suffixes(text, LENGTH)
    classes = np.flatnonzero(prefix_borders(text, order, LENGTH))
    counts = sizes - LENGTH + 1
    whole = np.zeros(len(text), dtype=bool)  # starts of strings that lie in their piece
    whole[expand(starts, counts)] = True
    # Pieces are in order of place, so the first of equal strings has the lowest start.
    lowest = np.minimum.reduceat(np.where(whole[order], order, len(text)), classes)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order] = order != np.repeat(lowest, np.diff(np.append(classes, len(text))))
    repeated &= whole
    edge = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    piece = np.searchsorted(starts, begin, side="right") - 1
    open_at = np.flatnonzero(whole & ~repeated)
    owner = np.searchsorted(starts, open_at, side="right") - 1
    spread = table["spread"].to_numpy()[owner]
    open_at, owner = open_at[spread], owner[spread]
    if len(open_at):
        values = np.where(text > 0, BYTE_VALUES[np.maximum(text - 1, 0)], 0)
        runs = range_hashes(values, open_at, open_at + LENGTH).view(np.int64)
    else:
        runs = open_at
    return ((piece, begin - starts[piece], end - starts[piece] + LENGTH - 1),
            (owner, open_at - starts[owner], runs, np.ones(len(runs), dtype=np.int64)))


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, ranges)`` of the bytes to remove; ranges may overlap."""
    place = F.struct("doc", "place")
    return repeated_ranges(
        docs, Runs(LENGTH, GRAM, byte_elements), compare_pieces,
        settled=place > F.min(place).over(Window.partitionBy("run")),
        whole=(F.col("doc_id") > F.col("first_doc")) | F.col("again"))


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, kept`` (bytes), ``n_bytes, n_removed, n_spans`` of every document."""
    docs = docs.select("doc_id", "text")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            rows = []
            for text, gone in zip(texts, ranges, strict=True):
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
                out = covered(gone, len(data))
                spans = int(out[:1].sum()) + int((out[1:] & ~out[:-1]).sum())
                rows.append((data[~out].tobytes(), len(data), int(out.sum()), spans))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.join(repeated_bytes(docs.where(F.col("doc_id").isNotNull())), "doc_id", "left")
            .select("doc_id", cut("text", "ranges").alias("cut")).select("doc_id", "cut.*"))
