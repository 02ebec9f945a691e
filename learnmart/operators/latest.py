"""Latest rows per group, ties kept, without sorting a whole group inside one task.

Equivalent to keeping ``dense_rank() = 1`` over a window partitioned by the
group and ordered by time descending. Instead of that window (which sorts
every row of a group in one task, so a hot group becomes a hot task), each
group's greatest time is computed with a partial aggregate and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_group(df: DataFrame, group: Sequence[str], ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of their group (all tied rows are kept)."""
    group = list(group)
    newest = df.groupBy(*group).agg(F.max(ts).alias("_newest"))
    if not group:
        return df.crossJoin(newest).where(F.col(ts) == F.col("_newest")).select(*df.columns)
    # NULL group keys form a group too, so they are matched null-safely.
    renamed = newest.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_newest")
    cond = [df[g].eqNullSafe(renamed[f"_g{i}"]) for i, g in enumerate(group)]
    out = df.join(renamed, cond)
    return out.where(F.col(ts) == F.col("_newest")).select(*[df[c] for c in df.columns])
