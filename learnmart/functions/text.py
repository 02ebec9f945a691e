"""Column expressions for raw text columns.

Raw extracts carry every value as text and write ``?`` for a missing value.
These helpers stay inside Catalyst (no Python UDFs) so they compile into
whole-stage code.
"""

from __future__ import annotations

from functools import reduce
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

# The missing-value marker of the source exports.
SENTINEL = "?"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: ColumnOrName) -> Column:
    """Text to INT: leading zeros and a sign parse; anything else is NULL."""
    return _col(c).try_cast("int")


def to_long(c: ColumnOrName) -> Column:
    """Text (or an integer column) to BIGINT, NULL when it does not parse."""
    return _col(c).try_cast("bigint")


def to_double(c: ColumnOrName) -> Column:
    """Text to DOUBLE, NULL when it does not parse."""
    return _col(c).try_cast("double")


def sentinel_to_null(c: ColumnOrName, dtype: str = "string") -> Column:
    """Exact ``?`` becomes NULL; other values are try-cast to ``dtype``."""
    c = _col(c)
    kept = F.when(c != SENTINEL, c)
    return kept if dtype == "string" else kept.try_cast(dtype)


def is_sentinel(c: ColumnOrName) -> Column:
    """TRUE when the value is exactly ``?``; never NULL."""
    return F.coalesce(_col(c) == SENTINEL, F.lit(False))


def any_sentinel(*cols: ColumnOrName) -> Column:
    """TRUE when any of the columns is exactly ``?``; never NULL."""
    return reduce(lambda a, b: a | b, [is_sentinel(c) for c in cols])


def is_missing(c: ColumnOrName) -> Column:
    """The looser missing test of raw checks: NULL, or blank or ``?`` after trimming."""
    c = _col(c)
    return c.isNull() | F.trim(c).isin("", SENTINEL)


def recode(c: ColumnOrName, mapping: dict[str, str]) -> Column:
    """Replace listed labels and keep every other value."""
    c = _col(c)
    out = None
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new))
    return c if out is None else out.otherwise(c)


def course_week(day: ColumnOrName) -> Column:
    """Course week of a day offset: 0 before the start, else floor(day / 7) + 1; NULL stays NULL."""
    d = _col(day)
    return F.when(d < 0, F.lit(0)).otherwise(F.floor(d / 7) + 1).cast("bigint")


def week_label(week: ColumnOrName) -> Column:
    """'Before course' for week 0, 'Week n' otherwise, NULL for a NULL week."""
    w = _col(week)
    return F.when(w == 0, F.lit("Before course")).when(
        w.isNotNull(), F.concat(F.lit("Week "), w.cast("string"))
    )
