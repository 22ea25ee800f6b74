"""Remove passages of ``LENGTH`` words that occur anywhere else.

A window is 35 consecutive words of one document.  Every word in a window
whose words also stand at another place goes, the first occurrence included;
windows are judged on the input, not on what is left.  Words are runs of
bytes other than ``\\x20`` and ``\\x09-\\x0D`` and compared as they are.  A
NULL text has no words.  Rows that repeat a document's id count as one
document each time that they occur.  Rows without an id stay whole, and nothing
is removed because of them.

``passages`` brings together the pieces of text that may hold equal windows,
in shards of bounded size.  Each shard confirms the windows that recur, by
count, and compiles the outermost ones of each stretch into an Aho-Corasick
automaton.  All its pieces then run through the automaton, which gives every
place where a confirmed passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.passages import Runs, covered, repeated_ranges, word_elements
from jobwatch.llm.words import expand, range_hashes, word_hashes

LENGTH = 35
GRAM = 8


def compare_pieces(table: pa.Table):
    """Mark the words of recurring windows among the pieces."""
    texts = table["text"].to_pylist()
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.flatnonzero(data == 32)
    begins = np.concatenate([[0], ends[:-1] + 1])
    edges = np.cumsum([0, *map(len, texts)])
    first = np.searchsorted(begins, edges)  # first word of each piece
    counts = np.diff(first) - LENGTH + 1
    at = expand(first[:-1], counts)
    piece = np.repeat(np.arange(len(texts)), counts)
    runs = range_hashes(word_hashes(data, begins, ends), at, at + LENGTH)
    _, same = np.unique(runs, return_inverse=True)
    total = np.bincount(same, weights=table["n"].to_numpy()[piece]).astype(np.int64)
    recurs = total[same] > 1

    # The first and last window of a stretch overlap, so they cover all of it.
    joined = (piece[1:] == piece[:-1]) & recurs[1:] & recurs[:-1]
    outer = np.flatnonzero(recurs & ~(np.append(False, joined) & np.append(joined, False)))
    automaton = ahocorasick.Automaton()
    for i in outer.tolist():
        passage = data[begins[at[i]]:ends[at[i] + LENGTH - 1] + 1].tobytes().decode()
        automaton.add_word(" " + passage, True)
    marked = []
    if len(automaton):
        automaton.make_automaton()
        for i in np.unique(piece[recurs]).tolist():
            text = " " + texts[i].decode()
            hits = [end for end, _ in automaton.iter(text)]
            if hits:
                spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) == 32)
                last = np.searchsorted(spaces, hits)
                marked += [(i, int(x) - LENGTH, int(x)) for x in last]
    marked = np.array(marked, dtype=np.int64).reshape(-1, 3)
    spread = table["spread"].to_numpy()[piece]
    owner = piece[spread]
    return ((marked[:, 0], marked[:, 1], marked[:, 2]),
            (owner, at[spread] - first[owner], runs[spread].view(np.int64), table["n"].to_numpy()[owner]))


def repeated_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, ranges)`` of the words to remove; ranges may overlap."""
    return repeated_ranges(
        docs, Runs(LENGTH, GRAM, word_elements), compare_pieces,
        settled=F.sum("n").over(Window.partitionBy("run")) > 1,
        whole=F.col("n") > 1)


def drop_repeated_phrases(docs: DataFrame) -> DataFrame:
    """``doc_id, kept`` (words joined by a space), ``n_words, n_removed`` of every document."""
    docs = docs.select("doc_id", "text")

    @F.pandas_udf("kept binary, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            rows = []
            for text, gone in zip(texts, ranges, strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                out = covered(gone, len(words))
                rows.append((b" ".join([w for w, o in zip(words, out.tolist(), strict=True) if not o]), len(words), int(out.sum())))
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    return (docs.join(repeated_words(docs.where(F.col("doc_id").isNotNull())), "doc_id", "left")
            .select("doc_id", cut("text", "ranges").alias("cut")).select("doc_id", "cut.*"))
