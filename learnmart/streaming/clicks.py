"""Continuously maintained click totals over a stream of raw click rows.

Each micro-batch is summed by itself, and ``foreachBatch`` writes its sums to a
segment of a log, replacing that segment on a retry, so the sink is
idempotent. The current total of a key is the sum over the segments. A batch
thus costs what its own rows cost, however many keys there are already.

Segments are merged level by level: ten of one level become one of the next,
with one row for each key. Readers take the largest segments that cover all
micro-batches, so a key is read a few times at most, however long the stream
has run. Merged segments stay for readers that have begun with them.

Every row counts however late it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.functions import course_week, to_int, to_long
from learnmart.session import file_system
from learnmart.sources.tables import replace_scope, table_path

LEVEL, INDEX = "_level", "_index"
MERGED = 10
MEASURES = ["clicks", "rows"]
DAILY_KEYS = ["id_student", "code_module", "code_presentation", "id_site", "date"]


def typed_clicks(stream: DataFrame) -> DataFrame:
    return stream.select(
        to_long("id_student").alias("id_student"),
        "code_module",
        "code_presentation",
        to_long("id_site").alias("id_site"),
        to_int("date").alias("date"),
        to_int("sum_click").alias("sum_click"),
    )


def daily_totals(stream: DataFrame) -> DataFrame:
    """What each row adds to the clicks and row counts per enrollment, site and parsed day."""
    return typed_clicks(stream).select(*DAILY_KEYS, *_added())


def student_week_totals(stream: DataFrame) -> DataFrame:
    """What each row adds to the clicks and row counts per course, course week and student."""
    return typed_clicks(stream).select(
        "code_module", "code_presentation", course_week("date").alias("course_week_number"), "id_student", *_added()
    )


def _added() -> list[Column]:
    return [F.col("sum_click").cast("bigint").alias("clicks"), F.lit(1).cast("bigint").alias("rows")]


def run_to_changelog(updates: DataFrame, root: str, name: str, checkpoint: str) -> str:
    """Sum everything that a stream has available now by key into a log of segments."""

    def write(batch: DataFrame, epoch: int) -> None:
        def put(rows: DataFrame, level: int, index: int) -> None:
            replace_scope(rows.withColumns({LEVEL: F.lit(level), INDEX: F.lit(index)}), root, name, [LEVEL, INDEX])

        put(_summed(batch), 0, epoch)
        level, count = 1, epoch + 1
        while count % MERGED == 0:  # the last of ten segments is there
            count //= MERGED
            spark, path = batch.sparkSession, table_path(root, name)
            parts = [(level - 1, i) for i in range((count - 1) * MERGED, count * MERGED)]
            put(_summed(_read_segments(spark, path, parts)), level, count - 1)
            level += 1

    query = (
        updates.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table_path(root, name)


def _segments(spark: SparkSession, path: str) -> set[tuple[int, int]]:
    """Level and number of every segment of a log."""
    fs, folder = file_system(spark, path)
    numbers = lambda parent, column: [
        (int(f.getPath().getName().split("=")[1]), f.getPath()) for f in fs.listStatus(parent) if f.getPath().getName().startswith(f"{column}=")
    ]
    return {(level, index) for level, below in numbers(folder, LEVEL) for index, _ in numbers(below, INDEX)}


def covering_segments(there: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The fewest segments that hold every micro-batch; one without rows has no segment."""
    end, at, chosen = max((index + 1 for level, index in there if level == 0), default=0), 0, []
    top = max((level for level, _ in there), default=0)
    while at < end:
        fit = [k for k in range(top, -1, -1) if at % MERGED**k == 0 and at + MERGED**k <= end and (k, at // MERGED**k) in there]
        level = fit[0] if fit else 0
        chosen += [(level, at // MERGED**level)] if fit else []
        at += MERGED**level
    return chosen


def _read_segments(spark: SparkSession, path: str, segments: Sequence[tuple[int, int]]) -> DataFrame:
    wanted = F.struct(LEVEL, INDEX).isin([F.struct(F.lit(level), F.lit(index)) for level, index in segments])
    levels = F.col(LEVEL).isin([level for level, _ in segments]) & F.col(INDEX).isin([index for _, index in segments])
    return spark.read.parquet(path).where(levels & wanted).drop(LEVEL, INDEX)


def _summed(rows: DataFrame) -> DataFrame:
    """One row per key with its measures added up; NULL keys count as equal."""
    keys = [c for c in rows.columns if c not in MEASURES]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in MEASURES])


def current_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals of each key over all micro-batches."""
    segments = covering_segments(_segments(spark, path))
    rows = _read_segments(spark, path, segments)
    return rows if len(segments) == 1 else _summed(rows)  # a segment has one row per key


def collapse_daily(spark: SparkSession, path: str) -> DataFrame:
    """Current daily totals in the clean click layout."""
    cur = current_totals(spark, path)
    return cur.select(
        *DAILY_KEYS[:4],
        "date",
        F.col("clicks").cast("int").alias("sum_click"),
        (F.col("rows") > 1).alias("had_multiple_records"),
    )


def course_week_clicks(spark: SparkSession, path: str) -> DataFrame:
    """Current totals per course and course week from those per student."""
    cur = current_totals(spark, path)
    return cur.groupBy("code_module", "code_presentation", "course_week_number").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("students"),
    )


# Reference SQL (DuckDB): the final state of the per-course-week stream.
STREAM_COURSE_WEEK_CLICKS_SQL = """
WITH t AS (
  SELECT code_module, code_presentation, id_student,
         CASE WHEN regexp_full_match(trim(date), '[+-]?[0-9]+') THEN TRY_CAST(trim(date) AS INTEGER) END AS d,
         CASE WHEN regexp_full_match(trim(sum_click), '[+-]?[0-9]+') THEN TRY_CAST(trim(sum_click) AS INTEGER) END AS c
  FROM student_vle)
SELECT code_module, code_presentation,
       CAST(CASE WHEN d < 0 THEN 0 ELSE floor(d / 7) + 1 END AS BIGINT) AS course_week_number,
       CAST(sum(c) AS BIGINT) AS clicks, count(*) AS rows, count(DISTINCT id_student) AS students
FROM t GROUP BY 1, 2, 3
"""
