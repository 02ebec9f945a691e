"""Table I/O: read a layer's tables by name, replace them, or replace one block.

A layer is a folder with one Parquet table per name. Writes go through the
DataFrame writer; a dynamic partition overwrite replaces only the partitions a
block touches, so other runs in a log survive a rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnmart.session import COMPACT

# The seven raw datasets of the warehouse, in load order.
RAW_TABLES = (
    "courses",
    "assessments",
    "vle",
    "student_info",
    "student_registration",
    "student_assessment",
    "student_vle",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan the table ``name`` of the layer folder ``root``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Rebuild a table from a query, replacing any earlier version in that folder.

    A failure leaves the table incomplete; ``next_build`` gives tables a folder
    that readers see only once all of it is written.
    """
    path = table_path(root, name)
    df.write.mode("overwrite").options(**COMPACT).parquet(path)
    return path


def replace_scope(df: DataFrame, root: str, name: str, scope: Sequence[str]) -> str:
    """Replace only the partitions (one per ``scope`` value combination) present in ``df``.

    Rerunning a block replaces itself; blocks of other runs are left intact.
    """
    path = table_path(root, name)
    (
        df.write.mode("overwrite")
        .options(**COMPACT)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*scope)
        .parquet(path)
    )
    return path


def conform(df: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select ``(name, type, comment)`` columns with explicit try-casts and column comments.

    A value that does not fit its type becomes NULL instead of failing the load.
    """
    return df.select(
        *[F.col(name).try_cast(dtype).alias(name, metadata={"comment": comment}) for name, dtype, comment in columns]
    )


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop the ``_``-prefixed lineage and bookkeeping columns of a raw table."""
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def replace_tables(tables: dict[str, DataFrame], root: str, parallelism: int = 4) -> None:
    """Replace several independent tables, submitting their write jobs concurrently.

    Spark schedules jobs from several threads side by side, so small tables do
    not wait for one another and a large one keeps the cluster busy meanwhile.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        for future in [pool.submit(replace_table, df, root, name) for name, df in tables.items()]:
            future.result()


def build_and_write(builders: dict[str, Callable[[], DataFrame]], root: str, parallelism: int = 4) -> None:
    """Build and replace several independent tables side by side, one thread per table.

    Use this when building a table runs jobs of its own (key assignment,
    size checks), so those jobs overlap as well as the writes.
    """

    def run(name: str) -> None:
        replace_table(builders[name](), root, name)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(builders)))) as pool:
        for future in [pool.submit(copy_context().run, run, name) for name in builders]:
            future.result()


class TableSource:
    """Reads the raw tables of a warehouse from one folder of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as a DataFrame; its file listing and schema are read once per source."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def append(self, name: str, rows: DataFrame) -> None:
        """Let readers of this source see further rows of a table; the stored table stays as it is."""
        self._tables[name] = self.raw(name).unionByName(rows, allowMissingColumns=True)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let readers of this source see these rows instead of a table's; the stored table stays as it is."""
        self._tables[name] = rows
