"""Grouping operators: collapse repeated keys, correlate two values, flag rows whose group total misses a target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.operators.joins import matching_rows
from learnmart.session import materialize


def collapse_duplicates(df: DataFrame, keys: Sequence[str], sums: Sequence[str], flag: str) -> DataFrame:
    """One row per key: measures summed, ``flag`` TRUE when several rows were merged.

    NULL keys form their own group. Partial aggregation sums repeats map-side,
    so a large group of copies never reaches the shuffle as separate rows.
    """
    return df.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in sums], (F.count(F.lit(1)) > 1).alias(flag)
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that several rows share; the last column of a key must hold whole numbers, NULLs are equal.

    First 256 neighbouring numbers are kept as bits of one group, and a group
    with more rows than bits has repeats. Only its rows are then counted one by
    one. Where rows lie in the order of their keys, few groups are shuffled.
    """
    number, block = F.col(keys[-1]).cast("bigint"), [*keys[:-1], "_block"]
    rows = df.select(*keys, F.shiftright(number, 8).alias("_block"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(F.lit(63)).cast("int"))
    part = F.shiftright(number, 6).bitwiseAND(F.lit(3))
    bits = [F.bit_or(F.when(part == i, bit)).alias(f"_bits{i}") for i in range(4)]
    different = sum(F.coalesce(F.bit_count(f"_bits{i}"), F.lit(0)) for i in range(4))
    groups = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), *bits)
    crowded = materialize(groups.where(F.col("_n") > F.greatest(different, F.lit(1))).select(*block), "repeated-keys")
    return matching_rows(rows, crowded, block).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation of two double columns over a group; NULL where one of them does not vary.

    Spark's own ``corr`` divides by zero there. Both must be NULL in the same rows.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def flag_group_total(
    df: DataFrame, keys: Sequence[str], value: str, target: float, tolerance: float, flag: str
) -> DataFrame:
    """Add ``flag``: the group's total of ``value`` differs from ``target`` by more than ``tolerance``.

    A NULL total, or a row with a NULL grouping key, is not flagged. Meant for
    small dimension-like tables (the window sorts each group in one task).
    """
    total = F.sum(value).over(Window.partitionBy(*keys))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    off = F.coalesce(F.abs(total - F.lit(target)) > tolerance, F.lit(False))
    return df.withColumn(flag, F.when(null_key, F.lit(False)).otherwise(off))
