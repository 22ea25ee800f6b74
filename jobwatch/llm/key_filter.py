"""A bitmap of hashed keys, for dropping rows that no join could match.

Tasks test 64-bit keys against it before they send rows to a shuffle.  A
key that is in the set always passes; a few others pass too and are left
to the join, so results never depend on the bitmap.  Its size is fixed at
16 MB, whatever the number of keys, which bounds the broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 27
BLOCK_BITS = 20


def slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def build_filter(keys: DataFrame) -> np.ndarray:
    """Bitmap of the keys in the one ``long`` column of ``keys``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            slot = batch.column(0).to_numpy(zero_copy_only=False)
            for block in np.unique(slot >> BLOCK_BITS).tolist():
                bits = blocks.setdefault(block, np.zeros(1 << BLOCK_BITS, dtype=bool))
                bits[slot[slot >> BLOCK_BITS == block] & (1 << BLOCK_BITS) - 1] = True
        for block, bits in blocks.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])],
                                             names=["block", "bits"])

    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - SLOT_BITS).alias("slot")
    packed = (keys.select(slot).distinct()
              .repartition(F.shiftright("slot", BLOCK_BITS))
              .mapInArrow(pack, "block int, bits binary"))
    found = np.zeros(1 << SLOT_BITS - 3, dtype=np.uint8)
    size = 1 << BLOCK_BITS - 3
    for block, bits in packed.collect():
        found[block * size:(block + 1) * size] |= np.frombuffer(bits, dtype=np.uint8)
    return found


def passes(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be in the set."""
    slot = slots(keys)
    return (found[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
