"""Session-level helpers: the shared checkpoint folder and work folders under it.

Lineage is cut with reliable checkpoints or written tables in the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; only a local-mode session without it gets a private
temporary folder.

Jobs keep their tables, logs and stream progress in the folder that
``spark.learnmart.warehouse`` names, so that later runs go on from there.
Without that setting each job gets a folder of its own.

Copies that were only needed on the way are deleted when the ``scratch`` block
around them ends, or else when the application does.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE = "spark.learnmart.warehouse"

#: How tables of keys, days and counts are written. Version 2 pages store the steps between
#: numbers that have too many values for a dictionary, so a column of running keys takes next to nothing.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up only where none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="learnmart-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store) "
        "so checkpoints and work tables survive executor loss"
    )


#: Work folders named by this process; only these may be deleted.
_work_dirs: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables written by one job, under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/learnmart/{name}-{uuid.uuid4().hex[:12]}"
    _work_dirs.add(path)
    return path


def warehouse_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a job's tables, or a fresh one if the session names no warehouse."""
    root = spark.conf.get(WAREHOUSE, None)
    return f"{root.rstrip('/')}/{name}" if root else work_dir(spark, name)


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The Hadoop file system of a path, and the path as that system takes it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``work_dir`` named in this process, once nothing reads it any more."""
    if path not in _work_dirs:
        raise ValueError(f"not a work folder of this process: {path}")
    fs, folder = file_system(spark, path)
    fs.delete(folder, True)
    _work_dirs.discard(path)


#: Copies made in the current ``scratch`` block.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the copies that ``materialize`` makes inside the block when it ends; results must be written by then.

    Threads belong to the block if they run in a copy of its context.
    """
    made: list[str] = []
    token = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(token)
        for path in made:
            discard(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str, options: Mapping[str, str] = COMPACT) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()``, but the copy is columnar and compressed,
    so later passes that need a few columns read only those.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    made = _copies.get()
    if made is None:
        fs, folder = file_system(spark, path)
        fs.deleteOnExit(folder)
    else:
        made.append(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """``df`` materialised for the time of a ``with`` block; the copy goes when the block ends."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    try:
        df.write.partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        discard(spark, path)
