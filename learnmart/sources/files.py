"""Headered CSV files on storage: typed-as-text reads with lineage, load-once file streams, line counts.

Every column is read as text (no inference). Fields beyond the expected ones
are kept in ``_rescued_data``; short records are loaded with NULLs. Spark marks
both kinds as corrupt, but only while all columns are read, so audit the landed
table, not a pruned scan of the CSV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnmart.sources.landing import csv_fields, surplus_fields

RESCUED = "_rescued_data"


def text_schema(columns: Sequence[str], rescued: bool = True) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in columns]
    if rescued:
        fields.append(T.StructField(RESCUED, T.StringType()))
    return T.StructType(fields)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add source file, file time and load time from the hidden file metadata."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.file_modification_time").alias("_source_modified_at"),
        F.current_timestamp().alias("_ingested_at"),
    )


def rescue_surplus(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the surplus fields of the lines that Spark found to be corrupt."""
    return df.withColumn(RESCUED, surplus_fields(csv_fields(F.col(RESCUED)), len(columns)))


def _csv_options(reader):
    return (
        reader.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RESCUED)
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
    )


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headered CSV files with every column as text, malformed records kept, plus lineage."""
    return rescue_surplus(with_lineage(_csv_options(spark.read.schema(text_schema(columns))).csv(path)), columns)


def ingest_csv_once(
    spark: SparkSession, source: str, columns: Sequence[str], target: str, checkpoint: str
) -> DataFrame:
    """Append every CSV file in ``source`` not loaded before to the Parquet table ``target``.

    A file stream with ``availableNow`` remembers consumed paths in its
    checkpoint, and the Parquet file sink commits each micro-batch exactly once,
    so rerunning loads only new files. Returns the target table.
    """
    stream = rescue_surplus(with_lineage(_csv_options(spark.readStream.schema(text_schema(columns))).csv(source)), columns)
    query = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(target)


def count_source_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines per file minus its header line (a blank line counts as a line)."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(F.col("_metadata.file_path").alias("source_path"))
    return lines.groupBy("source_path").agg((F.count(F.lit(1)) - 1).alias("source_data_lines"))
