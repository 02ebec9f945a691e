"""Dense surrogate keys without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned on the full sort key (Spark samples the
key, so a hot leading value is split by the tie-breaking columns), sorted
inside each partition and tagged with their position. The tagged rows are
written once as Parquet in the shared checkpoint folder, so retries and the
second pass see identical partitions; a per-partition row count (reading only
the tag column; one row per partition, so its size is bounded by the
partition count) then gives each partition its offset.

Rows that are in order already are numbered by the same two steps,
``store_in_order`` and ``number_stored``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.session import materialize

POSITION = "_dk_id"
_POSITION_BITS = 33  # monotonically_increasing_id keeps the record number in its lower 33 bits


def asc_nulls_first(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def store_in_order(df: DataFrame, order_by: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Sort each partition, then write ``columns`` and every row's position once; other columns only decide the order."""
    tagged = df.sortWithinPartitions(*order_by).select(*columns, F.monotonically_increasing_id().alias(POSITION))
    return materialize(tagged, "dense-key")


def number_stored(stored: DataFrame, name: str, columns: Sequence[str], after: int = 0) -> DataFrame:
    """Number rows of ``store_in_order`` from ``after`` + 1 on, partition by partition.

    ``stored`` may be a part of the rows, if that part has no gaps inside a partition.
    """
    part = F.shiftright(F.col(POSITION), _POSITION_BITS)
    counts = stored.groupBy(part.alias("_dk_part")).agg(F.count(F.lit(1)).alias("_dk_rows"), F.min(POSITION).alias("_dk_first"))
    before = Window.orderBy("_dk_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_dk_rows").over(before), F.lit(0)) + F.lit(after + 1)
    offsets = counts.select("_dk_part", (offset - F.col("_dk_first")).alias("_dk_shift"))
    # One row per partition: the broadcast is bounded by the partition count.
    keyed = stored.withColumn("_dk_part", part).join(F.broadcast(offsets), "_dk_part")
    return keyed.select((F.col(POSITION) + F.col("_dk_shift")).cast("bigint").alias(name), *columns)


def dense_key(
    df: DataFrame, order_by: Sequence[Column], name: str, columns: Sequence[str] | None = None, after: int = 0
) -> DataFrame:
    """Add ``name`` = 1..N without gaps in the global order ``order_by``, or go on ``after`` the last key.

    Equal to ``row_number() OVER (ORDER BY order_by)``. Pass a total order (add
    tie-breaking columns) for a deterministic numbering. ``columns`` names those
    to keep, if others only decide the order.
    """
    order_by, columns = list(order_by), list(columns or df.columns)
    return number_stored(store_in_order(df.repartitionByRange(*order_by), order_by, columns), name, columns, after)
