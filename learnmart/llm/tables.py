"""Intermediate tables of jobs that shuffle about as much as they read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from learnmart.session import materialize

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query inside the block once it has run."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, like ``materialize``.

    The shuffle files behind it go once it is written. A long job then needs
    the disk of its largest step instead of that of all steps together. Long
    texts are written in the session's own format.
    """
    with without_old_shuffles(df.sparkSession):
        return materialize(df, name, {})
