"""Generic DataFrame operators; they know nothing about courses or students."""

from learnmart.operators.aggregates import collapse_duplicates, correlation, flag_group_total
from learnmart.operators.joins import bounded_broadcast, matching_rows, unique_lookup
from learnmart.operators.keys import asc_nulls_first, dense_key, number_stored, store_in_order
from learnmart.operators.latest import latest_per_group

__all__ = [
    "asc_nulls_first",
    "bounded_broadcast",
    "collapse_duplicates",
    "correlation",
    "dense_key",
    "number_stored",
    "store_in_order",
    "flag_group_total",
    "latest_per_group",
    "matching_rows",
    "unique_lookup",
]
