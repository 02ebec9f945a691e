"""How enrollments move through a course: activity by progress, breaks in activity, weekly retention.

Every report first reduces its rows to one per enrollment and day, or per
course and week. The windows that follow run over those few rows: an
enrollment has at most one row per day, a course one per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.functions import course_week
from learnmart.operators import bounded_broadcast
from learnmart.plans.mart import COURSE, DIM_COURSE_SQL, DIM_STUDENT_ENROLLMENT_SQL, FACT_ACTIVITY_SQL

ENROLLMENT_KEY = "student_enrollment_key"


def _course_lengths(dim_course: DataFrame) -> DataFrame:
    """One row per course with its length in days; of repeated courses the longest counts."""
    return dim_course.groupBy(*COURSE).agg(F.max("module_presentation_length").cast("bigint").alias("_length"))


def activity_by_course_progress(activity: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Clicks and active students per course and tenth of the course that has passed.

    ``activity`` holds resolved activity rows with their course and student;
    rows without an enrollment are left out. Tenth 0 is the time before the
    course, 11 the time after it, and NULL an unknown day or course length.
    """
    rows = activity.where(F.col(ENROLLMENT_KEY).isNotNull()).select(*COURSE, "id_student", "activity_date", "total_clicks")
    rows = rows.join(bounded_broadcast(_course_lengths(dim_course)), COURSE, "left")
    day, length = F.col("activity_date").cast("bigint"), F.col("_length")
    tenth = F.when(length > 0, F.when(day < 0, 0).when(day >= length, 11).otherwise(F.floor(day * 10 / length) + 1))
    out = rows.groupBy(*COURSE, tenth.cast("int").alias("progress_tenth")).agg(
        F.count_distinct("id_student").alias("active_students"),
        F.coalesce(F.sum("total_clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
    )
    course_total = F.sum("total_clicks").over(Window.partitionBy(*COURSE))
    return out.withColumn("click_share", F.try_divide(F.col("total_clicks").cast("double"), course_total))


def longest_activity_break(dim_enroll: DataFrame, activity: DataFrame) -> DataFrame:
    """Each enrollment's number of active days and its longest break between two of them.

    Of equally long breaks the earliest is reported. Enrollments without two
    active days have no break length.
    """
    days = activity.select(ENROLLMENT_KEY, F.col("activity_date").alias("_day")).where(
        F.col(ENROLLMENT_KEY).isNotNull() & F.col("_day").isNotNull()
    ).distinct()
    following = F.lead("_day").over(Window.partitionBy(ENROLLMENT_KEY).orderBy("_day"))
    gaps = days.withColumn("_gap", following - F.col("_day") - 1)
    longest = F.max(F.when(F.col("_gap").isNotNull(), F.struct("_gap", (-F.col("_day")).alias("_before"))))
    breaks = gaps.groupBy(ENROLLMENT_KEY).agg(F.count(F.lit(1)).alias("_days"), longest.alias("_break"))
    return dim_enroll.join(breaks, ENROLLMENT_KEY, "left").select(
        ENROLLMENT_KEY,
        "id_student",
        *COURSE,
        "final_result",
        F.coalesce("_days", F.lit(0)).cast("bigint").alias("active_days"),
        F.col("_break._gap").cast("int").alias("longest_break_days"),
        F.when(F.col("_break._gap") > 0, -F.col("_break._before")).cast("int").alias("last_day_before_break"),
    )


def weekly_retention(dim_enroll: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Enrollments that leave in each week of a course, and the share that remains.

    Only the unregistration day counts; leaving after the last week, or never,
    means that the enrollment remains. Courses of unknown length have no rows.
    """
    per_week = dim_enroll.groupBy(*COURSE, course_week("date_unregistration").alias("course_week_number")).agg(
        F.count(F.lit(1)).alias("_left")
    )
    sizes = per_week.groupBy(*COURSE).agg(F.sum("_left").alias("enrollments"))
    last_week = course_week(F.col("_length") - 1)
    weeks = sizes.join(_course_lengths(dim_course).where(F.col("_length") > 0), COURSE).select(
        *COURSE, "enrollments", F.explode(F.sequence(F.lit(0).cast("bigint"), last_week)).alias("course_week_number")
    )
    out = weeks.join(per_week, [*COURSE, "course_week_number"], "left").withColumn(
        "left_in_week", F.coalesce("_left", F.lit(0)).cast("bigint")
    )
    so_far = F.sum("left_in_week").over(Window.partitionBy(*COURSE).orderBy("course_week_number"))
    out = out.withColumn("remaining", F.col("enrollments") - so_far)
    return out.select(
        *COURSE,
        "course_week_number",
        "enrollments",
        "left_in_week",
        "remaining",
        (F.col("remaining").cast("double") / F.col("enrollments")).alias("retention"),
    )


# Reference SQL (DuckDB) for the reports of this module.
_LENGTHS = f"SELECT code_module, code_presentation, max(module_presentation_length) AS len FROM ({DIM_COURSE_SQL}) GROUP BY 1, 2"

ACTIVITY_BY_COURSE_PROGRESS_SQL = f"""
WITH f AS ({FACT_ACTIVITY_SQL}), e AS ({DIM_STUDENT_ENROLLMENT_SQL}), c AS ({_LENGTHS}),
g AS (
  SELECT e.code_module, e.code_presentation,
         CAST(CASE WHEN f.activity_date IS NULL OR c.len IS NULL OR c.len <= 0 THEN NULL WHEN f.activity_date < 0 THEN 0
                   WHEN f.activity_date >= c.len THEN 11 ELSE 10 * f.activity_date // c.len + 1 END AS INTEGER) AS progress_tenth,
         count(DISTINCT e.id_student) AS active_students, CAST(coalesce(sum(f.total_clicks), 0) AS BIGINT) AS total_clicks
  FROM f JOIN e ON f.student_enrollment_key = e.student_enrollment_key
         LEFT JOIN c ON e.code_module = c.code_module AND e.code_presentation = c.code_presentation
  GROUP BY 1, 2, 3)
SELECT *, CAST(total_clicks AS DOUBLE) / nullif(sum(total_clicks) OVER (PARTITION BY code_module, code_presentation), 0) AS click_share
FROM g
"""

LONGEST_ACTIVITY_BREAK_SQL = f"""
WITH e AS ({DIM_STUDENT_ENROLLMENT_SQL}),
d AS (SELECT DISTINCT student_enrollment_key AS k, activity_date AS day FROM ({FACT_ACTIVITY_SQL}) WHERE activity_date IS NOT NULL),
n AS (SELECT k, day, lead(day) OVER (PARTITION BY k ORDER BY day) - day - 1 AS gap FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY gap DESC NULLS LAST, day) AS place, count(*) OVER (PARTITION BY k) AS days FROM n)
SELECT e.student_enrollment_key, e.id_student, e.code_module, e.code_presentation, e.final_result,
       coalesce(r.days, 0) AS active_days, CAST(r.gap AS INTEGER) AS longest_break_days,
       CAST(CASE WHEN r.gap > 0 THEN r.day END AS INTEGER) AS last_day_before_break
FROM e LEFT JOIN r ON e.student_enrollment_key = r.k AND r.place = 1
"""

WEEKLY_RETENTION_SQL = f"""
WITH e AS ({DIM_STUDENT_ENROLLMENT_SQL}), c AS ({_LENGTHS}),
w AS (SELECT c.*, unnest(range(0, CAST((len - 1) // 7 + 2 AS BIGINT))) AS week FROM c WHERE len > 0),
n AS (SELECT code_module, code_presentation, count(*) AS enrollments FROM e GROUP BY 1, 2),
g AS (
  SELECT w.code_module, w.code_presentation, w.week AS course_week_number, n.enrollments,
         (SELECT count(*) FROM e WHERE e.code_module = w.code_module AND e.code_presentation = w.code_presentation
             AND CASE WHEN date_unregistration < 0 THEN 0 ELSE floor(date_unregistration / 7) + 1 END = w.week) AS left_in_week
  FROM w JOIN n ON w.code_module = n.code_module AND w.code_presentation = n.code_presentation),
r AS (SELECT *, CAST(enrollments - sum(left_in_week) OVER (PARTITION BY code_module, code_presentation ORDER BY course_week_number) AS BIGINT)
                AS remaining FROM g)
SELECT *, CAST(remaining AS DOUBLE) / enrollments AS retention FROM r
"""
