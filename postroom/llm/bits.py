"""A bit table of fixed size that keeps rows which cannot match out of a shuffle.

The table never grows with the data. More keys only mean more rows that pass without a match,
and the join that follows removes those, so results do not depend on the table's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**25 bits are 4 MB, the most that is ever gathered and sent to the tasks.
BITS = 1 << 25
BUCKET_BITS = 32768


def bit_table(keys: DataFrame, column: str) -> np.ndarray:
    """The positions that the 64-bit values of ``column`` take, one bit each."""
    place = F.expr(f"pmod({column}, {BITS}L) + 1")
    rows = keys.where(F.col(column).isNotNull()).select(place.alias("place")).groupBy(
        F.call_function("bitmap_bucket_number", "place").alias("bucket")
    ).agg(F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", "place")).alias("bits"))
    table = np.zeros((BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    # At most as many rows as the table has buckets: one job brings them all.
    for row in rows.collect():
        table[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys may be in the table; those in it always are."""
    place = keys.astype(np.int64, copy=False).view(np.uint64) & np.uint64(BITS - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
