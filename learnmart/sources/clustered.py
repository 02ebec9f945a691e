"""Write a table laid out by a key, so reads filtered on the key skip other keys' files.

Rows are range-partitioned on the layout key plus tie-breaking columns, so a
hot key value is spread over several tasks and files instead of one, then
written with ``partitionBy`` on the key: a filter on the key prunes every
other folder. ``max_records_per_file`` bounds the size of any one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_clustered(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    *,
    partitions: int | None = None,
    max_records_per_file: int = 1_000_000,
) -> str:
    """Replace ``path`` with ``df`` partitioned by ``keys``; ``spread_by`` splits large key values."""
    order = [F.col(c).asc_nulls_first() for c in [*keys, *spread_by]]
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    (
        spread.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*keys)
        .parquet(path)
    )
    return path


def read_clustered(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a clustered table with its declared schema (key values are not type-inferred)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
