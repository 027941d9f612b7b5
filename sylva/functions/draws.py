"""Repeatable random draws.

``rand(seed)`` depends on how rows are spread over partitions, so a split made
with it changes when the data is re-partitioned. A draw here is a pure function
of a seed, a purpose and the row's key: the first 13 hex digits of
``md5('<seed>:<purpose>:<key>')`` read as a 52-bit integer and divided by 2^52.
Each purpose (split, folds, baseline, ...) gets its own stream, so draws made
for different purposes are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def hash52(seed: int, purpose: str, *keys: Column | str) -> Column:
    """52-bit integer hash of the seed, purpose and key columns."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed, purpose and keys."""
    return hash52(seed, purpose, *keys) / F.lit(TWO_POW_52)


def uniform_sql(seed: int, purpose: str, key_sql: str) -> str:
    """The same draw written in DuckDB SQL, for checking results outside Spark."""
    return (
        f"(('0x' || substr(md5('{seed}:{purpose}:' || cast({key_sql} as varchar)), 1, 13))::bigint"
        f" / 4503599627370496.0)"
    )
