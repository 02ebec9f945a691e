"""Mart layer: a star schema of three (plus one) dimensions and two facts.

Surrogate keys are dense 1..N in a declared order (see ``dense_key``). Facts
resolve natural keys to surrogate keys with left lookups, so no fact row is
dropped; an unmatched lookup leaves a NULL key. Small dimensions are broadcast
only after a row-count check; the enrollment dimension, which grows with the
data, is joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.plans.clean import (
    CLEAN_ASSESSMENTS_SQL,
    CLEAN_COURSES_SQL,
    CLEAN_STUDENT_ASSESSMENT_SQL,
    CLEAN_STUDENT_INFO_SQL,
    CLEAN_STUDENT_REGISTRATION_SQL,
    CLEAN_STUDENT_VLE_SQL,
    CLEAN_VLE_SQL,
)
from learnmart.operators import asc_nulls_first, bounded_broadcast, dense_key, number_stored, store_in_order, unique_lookup

COURSE = ["code_module", "code_presentation"]
ENROLLMENT = ["id_student", "code_module", "code_presentation"]

ENROLLMENT_COLUMNS = [
    "id_student",
    "code_module",
    "code_presentation",
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "num_of_prev_attempts",
    "studied_credits",
    "disability",
    "final_result",
]


def dim_student_enrollment(info_clean: DataFrame, registration_clean: DataFrame) -> DataFrame:
    """Demographics, outcome and registration days, keyed by student then course."""
    reg = unique_lookup(registration_clean, ENROLLMENT, ["date_registration", "date_unregistration"])
    rows = info_clean.select(*ENROLLMENT_COLUMNS).join(reg, ENROLLMENT, "left")
    rows = rows.select(*ENROLLMENT_COLUMNS, "date_registration", "date_unregistration")
    return dense_key(rows, asc_nulls_first(*ENROLLMENT), "student_enrollment_key")


def dim_assessment(assessments_clean: DataFrame) -> DataFrame:
    """Clean assessments without their flags, keyed by assessment id."""
    rows = assessments_clean.select(
        "id_assessment", "code_module", "code_presentation", "assessment_type", "due_day_offset", "weight"
    )
    return dense_key(rows, asc_nulls_first("id_assessment", *COURSE, "assessment_type"), "assessment_key")


def dim_site(vle_clean: DataFrame) -> DataFrame:
    """Clean online resources without their flag, keyed by site id."""
    rows = vle_clean.select(
        "id_site", "code_module", "code_presentation", "activity_type", "week_from", "week_to"
    )
    return dense_key(rows, asc_nulls_first("id_site", *COURSE, "activity_type"), "site_key")


def dim_course(courses_clean: DataFrame) -> DataFrame:
    """Clean courses keyed by module then presentation."""
    return dense_key(courses_clean, asc_nulls_first(*COURSE), "course_key")


def resolve_submissions(submissions_clean: DataFrame, dim_assess: DataFrame, dim_enroll: DataFrame) -> DataFrame:
    """Submissions with their assessment key and the enrollment key in that assessment's course."""
    assess = bounded_broadcast(unique_lookup(dim_assess, ["id_assessment"], ["assessment_key", *COURSE]))
    enroll = unique_lookup(dim_enroll, ENROLLMENT, ["student_enrollment_key"])
    rows = submissions_clean.select(
        "id_assessment", "id_student", "date_submitted", "is_banked", "score"
    ).join(assess, "id_assessment", "left")
    rows = rows.join(enroll, ENROLLMENT, "left")
    return rows.select(
        "student_enrollment_key", "assessment_key", "id_student", "id_assessment", "date_submitted", "is_banked", "score"
    )


def fact_assessment(submissions_clean: DataFrame, dim_assess: DataFrame, dim_enroll: DataFrame, after: int = 0) -> DataFrame:
    """Resolve each submission to its assessment, then to the enrollment in that assessment's course.

    Keys start from 1, or go on ``after`` the last key of stored facts.
    """
    rows = resolve_submissions(submissions_clean, dim_assess, dim_enroll)
    order = asc_nulls_first("student_enrollment_key", "assessment_key", "id_student", "id_assessment")
    columns = ["student_enrollment_key", "assessment_key", "date_submitted", "is_banked", "score"]
    return dense_key(rows, order, "fact_assessment_key", columns, after)


def _with_site_key(clicks_clean: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """Daily click rows with the key of the site in the same course (NULL when unresolved)."""
    site = bounded_broadcast(unique_lookup(dim_sites, ["id_site", *COURSE], ["site_key"]))
    rows = clicks_clean.select("id_student", *COURSE, "id_site", "date", "sum_click")
    return rows.join(site, ["id_site", *COURSE], "left")


def resolve_activity(clicks_clean: DataFrame, dim_enroll: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """Daily click rows with their enrollment and site surrogate keys (NULL when unresolved).

    The site lookup (a small, size-checked dimension) is broadcast; the
    enrollment lookup is a shuffle join on the natural enrollment key.
    """
    enroll = unique_lookup(dim_enroll, ENROLLMENT, ["student_enrollment_key"])
    rows = _with_site_key(clicks_clean, dim_sites).join(enroll, ENROLLMENT, "left")
    return rows.select(
        "student_enrollment_key",
        "site_key",
        F.col("date").alias("activity_date"),
        "id_student",
        "id_site",
        *COURSE,
        F.col("sum_click").alias("total_clicks"),
    )


def fact_activity(clicks_clean: DataFrame, dim_enroll: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """Resolve each daily click row to its enrollment and to a site of the same course, under a dense key.

    Enrollment keys follow the order of the natural keys. So one shuffle, by
    ranges of the natural key, brings clicks to their enrollment and into the
    order of the fact key too. A range takes whole enrollments, whose rows are
    bounded by the sites and days of a course. Clicks without an enrollment come
    first in the fact, in an order of their own, and are numbered apart.
    """
    columns = ["student_enrollment_key", "site_key", "activity_date", "total_clicks"]
    clicks = _with_site_key(clicks_clean, dim_sites).select(
        *ENROLLMENT, "site_key", F.when(F.col("site_key").isNull(), F.col("id_site")).alias("unknown_site"),
        F.col("date").alias("activity_date"), F.col("sum_click").alias("total_clicks"),
    )
    enroll = unique_lookup(dim_enroll, ENROLLMENT, ["student_enrollment_key"]).dropna(subset=ENROLLMENT)
    enroll = enroll.withColumnRenamed("student_enrollment_key", "_enrollment")
    rows = clicks.unionByName(enroll, allowMissingColumns=True).repartitionByRange(*asc_nulls_first(*ENROLLMENT))
    found = F.max("_enrollment").over(Window.partitionBy(*ENROLLMENT))
    rows = rows.withColumn("student_enrollment_key", found).where(F.col("_enrollment").isNull())
    # The keys tell the source's ids, except where one is missing.
    ids = F.when(F.col("student_enrollment_key").isNull(), F.struct("id_student", "unknown_site", *COURSE))
    order = asc_nulls_first("student_enrollment_key", "site_key", "activity_date", "unknown_site")
    stored = store_in_order(rows.withColumn("_ids", ids), order, [*columns, "_ids"])
    unknown = stored.where(F.col("student_enrollment_key").isNull())
    n = unknown.count()
    keyed = number_stored(stored.where(F.col("student_enrollment_key").isNotNull()), "fact_activity_key", columns, after=n)
    if n == 0:
        return keyed
    first = dense_key(unknown.select(*columns, "_ids"), asc_nulls_first("site_key", "activity_date", "_ids"), "fact_activity_key", columns)
    return first.unionByName(keyed)


_DIM_STUDENT_ENROLLMENT_SQL_TEMPLATE = """
WITH i AS ({clean_student_info}),
r AS (SELECT DISTINCT ON (id_student, code_module, code_presentation) * FROM ({clean_student_registration}))
SELECT CAST(row_number() OVER (ORDER BY i.id_student NULLS FIRST, i.code_module NULLS FIRST,
                                         i.code_presentation NULLS FIRST) AS BIGINT) AS student_enrollment_key,
       i.id_student, i.code_module, i.code_presentation, i.gender, i.region, i.highest_education, i.imd_band,
       i.age_band, i.num_of_prev_attempts, i.studied_credits, i.disability, i.final_result,
       r.date_registration, r.date_unregistration
FROM i LEFT JOIN r ON i.id_student = r.id_student AND i.code_module = r.code_module
                   AND i.code_presentation = r.code_presentation
"""

_DIM_ASSESSMENT_SQL_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY id_assessment NULLS FIRST, code_module NULLS FIRST,
                                         code_presentation NULLS FIRST, assessment_type NULLS FIRST) AS BIGINT)
         AS assessment_key,
       id_assessment, code_module, code_presentation, assessment_type, due_day_offset, weight
FROM ({clean_assessments})
"""

_DIM_SITE_SQL_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY id_site NULLS FIRST, code_module NULLS FIRST,
                                         code_presentation NULLS FIRST, activity_type NULLS FIRST) AS BIGINT)
         AS site_key,
       id_site, code_module, code_presentation, activity_type, week_from, week_to
FROM ({clean_vle})
"""

_DIM_COURSE_SQL_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY code_module NULLS FIRST, code_presentation NULLS FIRST) AS BIGINT)
         AS course_key, *
FROM ({clean_courses})
"""

_FACT_ASSESSMENT_SQL_TEMPLATE = """
WITH s AS ({clean_student_assessment}),
a AS ({dim_assessment}),
e AS ({dim_student_enrollment}),
j AS (
  SELECT e.student_enrollment_key, a.assessment_key, s.id_student, s.id_assessment,
         s.date_submitted, s.is_banked, s.score
  FROM s LEFT JOIN a ON s.id_assessment = a.id_assessment
         LEFT JOIN e ON s.id_student = e.id_student AND a.code_module = e.code_module
                    AND a.code_presentation = e.code_presentation)
SELECT CAST(row_number() OVER (ORDER BY student_enrollment_key NULLS FIRST, assessment_key NULLS FIRST,
                                         id_student NULLS FIRST, id_assessment NULLS FIRST) AS BIGINT)
         AS fact_assessment_key,
       student_enrollment_key, assessment_key, date_submitted, is_banked, score
FROM j
"""

_FACT_ACTIVITY_SQL_TEMPLATE = """
WITH c AS ({clean_student_vle}),
st AS ({dim_site}),
e AS ({dim_student_enrollment}),
j AS (
  SELECT e.student_enrollment_key, st.site_key, c.date AS activity_date, c.id_student, c.id_site,
         c.code_module, c.code_presentation, c.sum_click AS total_clicks
  FROM c LEFT JOIN st ON c.id_site = st.id_site AND c.code_module = st.code_module
                     AND c.code_presentation = st.code_presentation
         LEFT JOIN e ON c.id_student = e.id_student AND c.code_module = e.code_module
                    AND c.code_presentation = e.code_presentation)
SELECT CAST(row_number() OVER (ORDER BY student_enrollment_key NULLS FIRST, site_key NULLS FIRST,
                                         activity_date NULLS FIRST, id_student NULLS FIRST, id_site NULLS FIRST,
                                         code_module NULLS FIRST, code_presentation NULLS FIRST) AS BIGINT)
         AS fact_activity_key,
       student_enrollment_key, site_key, activity_date, total_clicks
FROM j
"""

# Reference SQL (DuckDB) for the mart builders, composed from the clean-layer SQL.
DIM_STUDENT_ENROLLMENT_SQL = _DIM_STUDENT_ENROLLMENT_SQL_TEMPLATE.format(
    clean_student_info=CLEAN_STUDENT_INFO_SQL, clean_student_registration=CLEAN_STUDENT_REGISTRATION_SQL
)
DIM_ASSESSMENT_SQL = _DIM_ASSESSMENT_SQL_TEMPLATE.format(clean_assessments=CLEAN_ASSESSMENTS_SQL)
DIM_SITE_SQL = _DIM_SITE_SQL_TEMPLATE.format(clean_vle=CLEAN_VLE_SQL)
DIM_COURSE_SQL = _DIM_COURSE_SQL_TEMPLATE.format(clean_courses=CLEAN_COURSES_SQL)
FACT_ASSESSMENT_SQL = _FACT_ASSESSMENT_SQL_TEMPLATE.format(
    clean_student_assessment=CLEAN_STUDENT_ASSESSMENT_SQL,
    dim_assessment=DIM_ASSESSMENT_SQL,
    dim_student_enrollment=DIM_STUDENT_ENROLLMENT_SQL,
)
FACT_ACTIVITY_SQL = _FACT_ACTIVITY_SQL_TEMPLATE.format(
    clean_student_vle=CLEAN_STUDENT_VLE_SQL, dim_site=DIM_SITE_SQL, dim_student_enrollment=DIM_STUDENT_ENROLLMENT_SQL
)
