"""Column expressions: sentinel handling, text-to-number parsing and course-week rules."""

from learnmart.functions.text import (
    SENTINEL,
    any_sentinel,
    course_week,
    is_missing,
    is_sentinel,
    recode,
    sentinel_to_null,
    to_double,
    to_int,
    to_long,
    week_label,
)

__all__ = [
    "SENTINEL",
    "any_sentinel",
    "course_week",
    "is_missing",
    "is_sentinel",
    "recode",
    "sentinel_to_null",
    "to_double",
    "to_int",
    "to_long",
    "week_label",
]
