"""Bit tables of fixed size that say which hashes may be wanted.

A table never misses a wanted hash; it only lets some others through.  So it can be
sent to every task whatever the size of the data, to drop most rows before an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24


def bit_table(rows: DataFrame, column: str) -> bytes:
    """``2 ** FILTER_BITS`` bits, set for the hashes in a bigint column; at most 513 rows reach the driver."""
    slot = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1) + 1  # Spark's bitmaps count from 1
    parts = (
        rows.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts:
        if row.part is not None:
            first = (row.part - 1) * len(row.bits)
            table[first : first + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return table.tobytes()


def may_contain(table: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have their bit set."""
    bits = np.frombuffer(table, np.uint8)
    slot = hashes.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
