"""One-hot flag families: decoding to a code, packing to an array, validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_one(flags: list[str]) -> Column:
    """0-based position of the first flag equal to 1; null when no flag is 1.

    Written as a CASE chain over the columns, so it is evaluated in generated
    code without building an array per row.
    """
    expr = None
    for pos, name in reversed(list(enumerate(flags))):
        expr = F.when(F.col(name) == 1, F.lit(pos)).otherwise(expr if expr is not None else F.lit(None).cast("int"))
    return expr.cast("int")


def exactly_one_hot(flags: list[str]) -> Column:
    """True when the family holds exactly one 1 and every other flag is 0."""
    ones = sum((F.when(F.col(n) == 1, 1).otherwise(0) for n in flags), F.lit(0))
    zeros = sum((F.when(F.col(n) == 0, 1).otherwise(0) for n in flags), F.lit(0))
    return (ones == 1) & (zeros == len(flags) - 1)


def pack(flags: list[str]) -> Column:
    """The family as one array column, in flag order, values unchanged."""
    return F.array(*[F.col(n) for n in flags])


def flag_from_code(code: Column, position: int) -> Column:
    """The flag at ``position`` (0-based) rebuilt from a category code, as a double."""
    return F.when(code.isNull(), F.lit(None).cast("double")).otherwise((code == position).cast("double"))
