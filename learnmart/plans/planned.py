"""What students did against what was planned: the week before a deadline, the weeks a resource was meant for.

Both reports look up the few rows of a dimension in the activity facts and
reduce those to one row per student before anything else is joined. Students
without activity are never listed one by one: their number follows from the
size of the course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.functions import course_week
from learnmart.operators import bounded_broadcast, correlation
from learnmart.plans.mart import (
    COURSE,
    DIM_ASSESSMENT_SQL,
    DIM_SITE_SQL,
    DIM_STUDENT_ENROLLMENT_SQL,
    FACT_ACTIVITY_SQL,
    FACT_ASSESSMENT_SQL,
)

ENROLLMENT_KEY = "student_enrollment_key"
PAIR = ["assessment_key", ENROLLMENT_KEY]


def _number(c):
    return F.coalesce(c, F.lit(0)).cast("bigint")


def activity_before_deadlines(activity: DataFrame, submissions: DataFrame, dim_enroll: DataFrame, dim_assess: DataFrame) -> DataFrame:
    """Mean clicks in the seven days up to each due day, of students who submitted and of those who did not.

    Counted are the enrollments of the course that had not ended by the due
    day, without those whose result was carried over from an earlier course.
    The correlation relates clicks to scores; it is NULL where one of them
    does not vary. ``activity`` holds resolved rows with their course.
    """
    due = dim_assess.where(F.col("due_day_offset").isNotNull())
    still_there = F.col("date_unregistration").isNull() | (F.col("date_unregistration") > F.col("due_day_offset"))
    ends = dim_enroll.groupBy(*COURSE, "date_unregistration").agg(F.count(F.lit(1)).alias("_n"))
    sizes = due.join(ends, COURSE).where(still_there).groupBy("assessment_key").agg(F.sum("_n").alias("_enrolled"))

    week = F.sequence(F.col("due_day_offset") - 6, F.col("due_day_offset"))
    days = due.select("assessment_key", *COURSE, F.explode(week).alias("activity_date"))
    clicks = activity.where(F.col(ENROLLMENT_KEY).isNotNull()).join(bounded_broadcast(days), [*COURSE, "activity_date"])
    clicks = clicks.groupBy(*PAIR).agg(F.sum("total_clicks").alias("_clicks"))
    handed_in = submissions.where(F.col(ENROLLMENT_KEY).isNotNull()).groupBy(*PAIR).agg(
        F.max("score").cast("double").alias("_score"), F.coalesce(F.bool_or(F.col("is_banked") == 1), F.lit(False)).alias("_banked")
    )
    pairs = handed_in.join(clicks, PAIR, "full").join(dim_enroll.select(ENROLLMENT_KEY, "date_unregistration"), ENROLLMENT_KEY)
    pairs = pairs.join(bounded_broadcast(due.select("assessment_key", "due_day_offset")), "assessment_key").where(still_there)

    own, week_clicks = ~F.col("_banked"), F.coalesce("_clicks", F.lit(0)).cast("double")
    scored = own & F.col("_score").isNotNull()
    x, y = F.when(scored, week_clicks), F.when(scored, F.col("_score"))
    found = pairs.groupBy("assessment_key").agg(
        F.count_if("_banked").alias("_carried_over"),
        F.count_if(own).alias("_submitted"),
        F.sum(F.when(own, week_clicks)).alias("_with"),
        F.sum(F.when(F.col("_banked").isNull(), week_clicks)).alias("_without"),
        correlation(x, y).alias("score_correlation"),
    )
    out = due.join(sizes, "assessment_key", "left").join(found, "assessment_key", "left")
    students, submitted = _number(F.col("_enrolled")) - _number(F.col("_carried_over")), _number(F.col("_submitted"))
    return out.select(
        "id_assessment",
        *COURSE,
        "assessment_type",
        students.alias("students"),
        submitted.alias("submitted"),
        F.try_divide("_with", submitted).alias("clicks_if_submitted"),
        F.try_divide(F.coalesce("_without", F.lit(0.0)), students - submitted).alias("clicks_if_not"),
        "score_correlation",
    )


def with_planned_weeks(dim_sites: DataFrame) -> DataFrame:
    """Resources whose weeks are both known and in order."""
    return dim_sites.where(F.col("week_from") <= F.col("week_to"))


def planned_week_use(activity: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """Clicks on each resource before, in and after the weeks it was planned for, and the students who came.

    Resources without a known, ordered week range are left out; those that
    nobody used stay. Days before the course count as week 0. ``activity`` may
    leave out the rows of other resources.
    """
    sites = with_planned_weeks(dim_sites)
    week = F.col("_week")
    in_time = week.between(F.col("week_from"), F.col("week_to"))
    periods = {
        "early_clicks": week < F.col("week_from"),
        "planned_clicks": in_time,
        "late_clicks": week > F.col("week_to"),
        "undated_clicks": week.isNull(),
    }
    rows = activity.select("site_key", ENROLLMENT_KEY, course_week("activity_date").alias("_week"), "total_clicks")
    rows = rows.join(bounded_broadcast(sites.select("site_key", "week_from", "week_to")), "site_key")
    per_student = rows.groupBy("site_key", ENROLLMENT_KEY).agg(
        *[F.sum(F.when(c, F.col("total_clicks"))).alias(name) for name, c in periods.items()], F.bool_or(in_time).alias("_in_time")
    )
    use = per_student.groupBy("site_key").agg(
        *[F.sum(name).alias(name) for name in periods],
        F.count(ENROLLMENT_KEY).alias("students"),
        F.count_if(F.col("_in_time") & F.col(ENROLLMENT_KEY).isNotNull()).alias("planned_students"),
    )
    counts = [*periods, "students", "planned_students"]
    return sites.join(use, "site_key", "left").select(
        "id_site", *COURSE, "activity_type", "week_from", "week_to", *[_number(F.col(c)).alias(c) for c in counts]
    )


# Reference SQL (DuckDB) for the reports of this module.
ACTIVITY_BEFORE_DEADLINES_SQL = f"""
WITH e AS ({DIM_STUDENT_ENROLLMENT_SQL}), a AS ({DIM_ASSESSMENT_SQL}), f AS ({FACT_ACTIVITY_SQL}), s AS ({FACT_ASSESSMENT_SQL}),
h AS (SELECT assessment_key, student_enrollment_key, max(score) AS score, coalesce(bool_or(is_banked = 1), false) AS banked FROM s GROUP BY 1, 2),
d AS (SELECT student_enrollment_key, activity_date, sum(total_clicks) AS clicks FROM f GROUP BY 1, 2),
m AS (
  SELECT a.assessment_key, e.student_enrollment_key, any_value(h.score) AS score, any_value(h.student_enrollment_key) IS NOT NULL AS submitted,
         CAST(coalesce(sum(d.clicks), 0) AS DOUBLE) AS clicks
  FROM a JOIN e ON a.code_module = e.code_module AND a.code_presentation = e.code_presentation
       LEFT JOIN h ON h.assessment_key = a.assessment_key AND h.student_enrollment_key = e.student_enrollment_key
       LEFT JOIN d ON d.student_enrollment_key = e.student_enrollment_key AND d.activity_date BETWEEN a.due_day_offset - 6 AND a.due_day_offset
  WHERE (e.date_unregistration IS NULL OR e.date_unregistration > a.due_day_offset) AND NOT coalesce(h.banked, false)
  GROUP BY 1, 2),
g AS (
  SELECT assessment_key, count(*) AS students, count(*) FILTER (submitted) AS submitted,
         avg(clicks) FILTER (submitted) AS clicks_if_submitted, avg(clicks) FILTER (NOT submitted) AS clicks_if_not,
         CASE WHEN count(DISTINCT clicks) FILTER (score IS NOT NULL) > 1 AND count(DISTINCT score) > 1
              THEN corr(clicks, CAST(score AS DOUBLE)) FILTER (score IS NOT NULL) END AS score_correlation
  FROM m GROUP BY 1)
SELECT a.id_assessment, a.code_module, a.code_presentation, a.assessment_type, coalesce(students, 0) AS students,
       coalesce(submitted, 0) AS submitted, clicks_if_submitted, clicks_if_not, score_correlation
FROM a LEFT JOIN g ON a.assessment_key = g.assessment_key WHERE a.due_day_offset IS NOT NULL
"""

PLANNED_WEEK_USE_SQL = f"""
WITH v AS ({DIM_SITE_SQL}), f AS ({FACT_ACTIVITY_SQL}),
r AS (SELECT site_key, student_enrollment_key AS student, total_clicks AS clicks,
             CASE WHEN activity_date < 0 THEN 0 ELSE floor(activity_date / 7) + 1 END AS week FROM f)
SELECT v.id_site, v.code_module, v.code_presentation, v.activity_type, v.week_from, v.week_to,
       CAST(coalesce(sum(clicks) FILTER (week < week_from), 0) AS BIGINT) AS early_clicks,
       CAST(coalesce(sum(clicks) FILTER (week BETWEEN week_from AND week_to), 0) AS BIGINT) AS planned_clicks,
       CAST(coalesce(sum(clicks) FILTER (week > week_to), 0) AS BIGINT) AS late_clicks,
       CAST(coalesce(sum(clicks) FILTER (week IS NULL), 0) AS BIGINT) AS undated_clicks,
       count(DISTINCT student) AS students, count(DISTINCT student) FILTER (week BETWEEN week_from AND week_to) AS planned_students
FROM v LEFT JOIN r ON v.site_key = r.site_key WHERE v.week_from <= v.week_to GROUP BY v.site_key, 1, 2, 3, 4, 5, 6
"""
