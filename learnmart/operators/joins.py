"""Join helpers: size-checked broadcasts and key lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this size are broadcast; larger ones take a shuffle join.
BROADCAST_MAX_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that its rows take at most ``max_bytes``.

    Spark's usual width of the column types gives the number of rows that fit.
    The check reads one row more than that; beyond the bound the DataFrame is
    returned unmarked and Spark picks a shuffle join.
    """
    max_rows = max_bytes // max(1, df._jdf.schema().defaultSize())
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unique_lookup(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key for a left lookup, so a repeated key cannot multiply the other side."""
    return df.select(*keys, *values).dropDuplicates(list(keys))


def matching_rows(df: DataFrame, other: DataFrame, keys: Sequence[str], *, found: bool = True) -> DataFrame:
    """Rows of ``df`` whose keys occur in ``other``, or those whose don't; NULL keys match each other.

    Without keys no row matches. ``other`` should be stored: Spark then knows
    its size, and broadcasts a small one without a count.
    """
    if not keys:
        return df.limit(0) if found else df
    side = other.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return df.join(side, same, "left_semi" if found else "left_anti")
