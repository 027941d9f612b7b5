"""Sets of 64-bit ids as bitmaps of fixed size, small enough for every task whatever the size of the table.

A bit may belong to several ids, so a bitmap finds all members of a set and perhaps a few more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def marks(ids: DataFrame, column: str, bits: int) -> np.ndarray:
    """One bit for each value of ``column`` modulo ``bits``, a power of two: ``bits`` / 8 bytes."""
    place = F.pmod(column, F.lit(bits)) + 1
    marked = np.zeros(bits // 8, np.uint8)
    for part, found in ids.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        marked[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
    return marked


def is_marked(marked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id's bit is set."""
    place = ids & (8 * len(marked) - 1)
    return (marked[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
