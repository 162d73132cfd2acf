"""A set of 64-bit hashes as a bit table, to sort out rows inside tasks.

However many hashes there are, the table has 2 MB, or 16 MB at most where its size
follows their number, so it can always be sent to every executor. A fuller table
lets more rows through; a join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24
MOST_BITS = 27


def bits_for(rows: int) -> int:
    """The table size (as a power of two) at which few other hashes pass, within the limit."""
    return min(max(BITS, int(16 * rows).bit_length()), MOST_BITS)


def _spot(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def build(hashes: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """The bit table of a long column, made on the executors; the driver gets its non-empty words."""
    def spots(batches):
        import pyarrow as pa
        for b in batches:
            at = np.unique(_spot(b.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64), bits)).view(np.int64)
            yield pa.RecordBatch.from_pydict({"word": at >> 6, "bit": np.int64(1) << (at & 63)})

    rows = (hashes.select(column).mapInArrow(spots, "word long, bit long")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 6), np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table)


def maybe_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set; False is certain."""
    at = _spot(hashes, len(table).bit_length() + 5).view(np.int64)
    return (table[at >> 6] >> (at & 63)) & 1 == 1
