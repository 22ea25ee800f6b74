"""Compress vectors to one codebook index for each part (ball k-means).

Vectors become whole numbers, ``floor(scale * x)``, and are cut into equal
parts.  Each part position has its own codebook.  A codebook starts from the
first vectors by id and is refined in rounds: every part goes to its nearest
entry (ties to the lower index), then each entry moves to the mean of its
parts.

Only the first assignment compares a part with every entry.  Later ones start
from the entry that the part had:

* The parts of an entry lie in a ball around it.  An entry can only take
  parts from it if it is nearer than twice the ball's radius; those entries
  are its *neighbours*.
* The *stable core* of a ball, within half the distance to the nearest other
  entry, keeps its entry without any comparison.
* Around the core lie *rings*, one for each further neighbour.  A part in the
  i-th ring is compared with the first i neighbours only.

All of this is exact, as squared distances are whole numbers.

Tasks work on Arrow batches.  The driver sees codebooks and the sums behind
them: parts x entries rows, whatever the number of vectors.

Defined results: rows whose vector is NULL, empty, or holds a NULL or
non-finite component are dropped.  Shorter vectors count as padded with
zeros.  Repeated rows stay, and count again.  With fewer vectors than entries,
codebooks have one entry for each vector; an empty table gives no rows.
Components must be below 2**28 in size once scaled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.words import expand
from jobwatch.session import checkpointed

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Vectors that a task compares at a time.
CHUNK_ROWS = 4096


def whole_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``vec_id, label, v`` of usable rows; ``v`` has one length, a multiple of ``parts``."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = (vectors.where((F.size("embedding") > 0) & ~bad)
             .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))
    longest = whole.agg(F.max(F.size("v"))).first()[0] or 0
    width = -(-longest // parts) * parts
    return whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))


def nearest_entries(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Index of the nearest row of ``book`` for each row of ``x``."""
    return ((x[:, None, :] - book[None]) ** 2).sum(axis=2).argmin(axis=1)


def move_entries(x: np.ndarray, own: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The same as :func:`nearest_entries`, starting from the entries ``own``."""
    apart = ((book[:, None, :] - book[None]) ** 2).sum(axis=2)
    by_distance = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, by_distance, axis=1)
    reach = 4 * ((x - book[own]) ** 2).sum(axis=1)  # squares of twice the distance
    radius = np.zeros(len(book), dtype=np.int64)
    np.maximum.at(radius, own, reach)
    neighbours = int((apart <= radius[:, None]).sum(axis=1).max(initial=1))
    if neighbours < 2:
        return own
    outside = np.flatnonzero(reach >= apart[own, 1])  # not in a stable core
    ring = (apart[own[outside], :neighbours] <= reach[outside, None]).sum(axis=1)
    begins = np.cumsum(ring) - ring
    candidate = by_distance[np.repeat(own[outside], ring), expand(np.zeros_like(ring), ring)]
    distance = ((x[np.repeat(outside, ring)] - book[candidate]) ** 2).sum(axis=1)
    found = own.copy()
    if len(outside):
        least = np.repeat(np.minimum.reduceat(distance, begins), ring)
        found[outside] = np.minimum.reduceat(np.where(distance == least, candidate, len(book)), begins)
    return found


def _parts(column: pa.Array, n_parts: int) -> np.ndarray:
    """(row, part, component) of a column of equally long lists."""
    return column.flatten().to_numpy().reshape(len(column), n_parts, -1)


def assign(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, v, codes, error``: nearest entries, and squared distances summed over parts.

    ``books`` is (part, entry, component).  ``codes`` (a byte or more for each
    part) of an earlier round, if given, are where the search starts.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    code_type = np.min_scalar_type(max(books.shape[1] - 1, 0))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                rows = batch.slice(start, CHUNK_ROWS)
                x = _parts(rows.column(2), len(books))
                codes, error = np.empty(x.shape[:2], dtype=np.int64), np.zeros(len(x), dtype=np.int64)
                if rows.num_columns > 3:
                    codes[:] = np.frombuffer(b"".join(rows.column(3).to_pylist()), dtype=code_type).reshape(codes.shape)
                for i, book in enumerate(books):
                    codes[:, i] = move_entries(x[:, i], codes[:, i], book) if rows.num_columns > 3 else nearest_entries(x[:, i], book)
                    error += ((x[:, i] - book[codes[:, i]]) ** 2).sum(axis=1)
                packed = [row.tobytes() for row in codes.astype(code_type)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(packed, pa.binary()), pa.array(error)],
                                                 names=["vec_id", "label", "v", "codes", "error"])

    names = [c for c in ("vec_id", "label", "v", "codes") if c in vectors.columns]
    types = dict(vectors.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, v array<long>, codes binary, error long"
    return checkpointed(vectors.select(*names).mapInArrow(work, schema))


def moved_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of their parts, rounded down; unused ones stay."""
    n_parts, n_entries, width = books.shape
    code_type = np.min_scalar_type(max(n_entries - 1, 0))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width + 1), dtype=np.int64)
        for batch in batches:
            x = _parts(batch.column(0), n_parts)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=code_type).reshape(x.shape[:2])
            slot = (codes + np.arange(n_parts) * n_entries).ravel()
            order = np.argsort(slot, kind="stable")
            used, first = np.unique(slot[order], return_index=True)
            counted = np.concatenate([x.reshape(-1, width), np.ones((len(slot), 1), dtype=np.int64)], axis=1)
            if len(used):
                sums[used] += np.add.reduceat(counted[order], first, axis=0)
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["slot", "sums"])

    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)])
    moved = books.reshape(-1, width).copy()
    for slot, sums in (assigned.select("v", "codes").mapInArrow(add_up, "slot long, sums array<long>")
                       .groupBy("slot").agg(total).collect()):
        moved[slot] = [s // sums[-1] for s in sums[:-1]]
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, v, codes, error`` of every usable vector, and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are left behind.
    """
    whole = checkpointed(whole_vectors(vectors, parts, scale))
    first = whole.orderBy("vec_id", "v").limit(entries).collect()
    first.sort(key=lambda row: (row["vec_id"] is not None, row["vec_id"], row["v"]))
    width = len(first[0]["v"]) // parts if first else 0
    books = np.array([row["v"] for row in first], dtype=np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    if not first:
        return whole.select("*", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), books
    assigned = assign(whole, books)
    for _ in range(rounds):
        books = moved_books(assigned, books)
        assigned = assign(assigned, books)
    return assigned, books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(assigned: DataFrame, total: str = "label_error") -> DataFrame:
    """Add the error summed over all rows of the same label; NULL labels count as one."""
    sums = assigned.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias(total))
    same: Column = F.col("label").eqNullSafe(F.col("__label"))
    return assigned.join(sums, same).drop("__label")
