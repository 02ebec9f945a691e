"""Clean layer: type the raw text tables, turn sentinels into NULLs and flag every repair.

Each builder is a pure ``DataFrame -> DataFrame`` function over raw tables.
Raw ids may arrive as integers or as text (from CSV ingest); both are cast.
Columns carry a ``comment`` in their metadata, which Parquet keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.functions import any_sentinel, is_sentinel, recode, sentinel_to_null, to_double, to_int, to_long
from learnmart.operators import collapse_duplicates, flag_group_total, unique_lookup

WITHDRAWN = "Withdrawn"

# Band label the source writes without its percent sign, and its repair.
IMD_BAND_REPAIRS = {"10-20": "10-20%"}


def _c(expr: Column, name: str, comment: str) -> Column:
    return expr.alias(name, metadata={"comment": comment})


def clean_courses(courses: DataFrame) -> DataFrame:
    """Type the course length and split the presentation code into year and season."""
    cp = F.col("code_presentation")
    return courses.select(
        _c(F.col("code_module"), "code_module", "module code"),
        _c(cp, "code_presentation", "presentation code: year followed by B or J"),
        _c(to_int("module_presentation_length"), "module_presentation_length", "course length in days"),
        _c(to_int(F.substring(cp, 1, 4)), "presentation_year", "year of the presentation"),
        _c(F.substring(cp, 5, 1), "presentation_season", "B (February) or J (October) start"),
    )


def clean_assessments(assessments: DataFrame) -> DataFrame:
    """Type assessments, null the missing due day and flag weight totals that miss 100.

    The weight total is taken per course **and** assessment type; a total that is
    NULL, or a row with a NULL grouping key, is not flagged.
    """
    keys = ["code_module", "code_presentation", "assessment_type"]
    typed = assessments.select(
        to_long("id_assessment").alias("id_assessment"),
        "code_module",
        "code_presentation",
        "assessment_type",
        sentinel_to_null("date", "int").alias("due_day_offset"),
        to_double("weight").alias("weight"),
        is_sentinel("date").alias("has_missing_due_date"),
    )
    typed = flag_group_total(typed, keys, "weight", 100.0, 0.01, "_invalid")
    invalid = F.col("_invalid")
    return typed.select(
        _c(F.col("id_assessment"), "id_assessment", "assessment id"),
        _c(F.col("code_module"), "code_module", "module code"),
        _c(F.col("code_presentation"), "code_presentation", "presentation code"),
        _c(F.col("assessment_type"), "assessment_type", "TMA, CMA or Exam"),
        _c(F.col("due_day_offset"), "due_day_offset", "due day relative to course start; NULL when unknown"),
        _c(F.col("weight"), "weight", "weight in percent"),
        _c(F.col("has_missing_due_date"), "has_missing_due_date", "raw due day was the missing-value marker"),
        _c(invalid, "has_invalid_weight_sum", "weights of this course and type do not add up to 100"),
    )


def clean_student_assessment(submissions: DataFrame, assessments_clean: DataFrame) -> DataFrame:
    """Type submissions, null missing scores and flag submissions after the due day."""
    due = unique_lookup(assessments_clean, ["id_assessment"], ["due_day_offset"])
    typed = submissions.select(
        to_long("id_assessment").alias("id_assessment"),
        to_long("id_student").alias("id_student"),
        to_int("date_submitted").alias("date_submitted"),
        to_int("is_banked").alias("is_banked"),
        sentinel_to_null("score", "double").alias("score"),
    )
    joined = typed.join(due, "id_assessment", "left")
    late = F.coalesce(F.col("date_submitted") > F.col("due_day_offset"), F.lit(False))
    return joined.select(
        _c(F.col("id_assessment"), "id_assessment", "assessment id"),
        _c(F.col("id_student"), "id_student", "student id"),
        _c(F.col("date_submitted"), "date_submitted", "submission day relative to course start"),
        _c(F.col("is_banked"), "is_banked", "1 when the score was carried over from an earlier presentation"),
        _c(F.col("score"), "score", "score 0-100; NULL when missing"),
        _c(F.lit(True), "is_submitted", "always TRUE: a row is a submission"),
        _c(late, "is_late_submission", "submitted after a known due day"),
    )


def clean_student_info(info: DataFrame, registration: DataFrame) -> DataFrame:
    """Standardise demographics, repair bands and align the result with unregistration."""
    keys = ["code_module", "code_presentation", "id_student"]
    reg = unique_lookup(
        registration.withColumn("id_student", to_long("id_student")), keys, ["date_unregistration"]
    )
    typed = info.withColumn("id_student", to_long("id_student"))
    joined = typed.join(reg, keys, "left")
    unreg = F.col("date_unregistration")
    raw_result = F.col("final_result")
    present = unreg.isNotNull() & (unreg != "?")
    corrected = F.coalesce(
        (present & (raw_result != WITHDRAWN)) | ((unreg == "?") & (raw_result == WITHDRAWN)), F.lit(False)
    )
    result = F.when(present, F.lit(WITHDRAWN)).otherwise(F.initcap(raw_result))
    band = recode(sentinel_to_null("imd_band"), IMD_BAND_REPAIRS)
    return joined.select(
        _c(F.col("id_student"), "id_student", "student id"),
        _c(F.col("code_module"), "code_module", "module code"),
        _c(F.col("code_presentation"), "code_presentation", "presentation code"),
        _c(F.upper("gender"), "gender", "M or F"),
        _c(F.col("region"), "region", "home region"),
        _c(F.col("highest_education"), "highest_education", "highest prior education"),
        _c(band, "imd_band", "deprivation band; NULL when missing"),
        _c(F.col("age_band"), "age_band", "age band"),
        _c(to_int("num_of_prev_attempts"), "num_of_prev_attempts", "earlier attempts at the module"),
        _c(to_int("studied_credits"), "studied_credits", "credits studied"),
        _c(F.upper("disability"), "disability", "Y or N"),
        _c(result, "final_result", "Withdrawn whenever an unregistration day exists"),
        _c(is_sentinel("imd_band"), "has_missing_imd_band", "raw band was the missing-value marker"),
        _c(corrected, "had_withdrawal_corrected", "result and unregistration day disagreed"),
    )


def clean_student_registration(registration: DataFrame) -> DataFrame:
    """Type registration days, compute the enrollment duration, mark never-unregistered rows."""
    reg = sentinel_to_null("date_registration", "int")
    unreg = sentinel_to_null("date_unregistration", "int")
    return registration.select(
        _c(to_long("id_student"), "id_student", "student id"),
        _c(F.col("code_module"), "code_module", "module code"),
        _c(F.col("code_presentation"), "code_presentation", "presentation code"),
        _c(reg, "date_registration", "registration day relative to course start"),
        _c(unreg, "date_unregistration", "unregistration day; NULL when never unregistered"),
        _c(unreg - reg, "enrollment_duration_days", "days from registration to unregistration"),
        _c(is_sentinel("date_unregistration"), "completed_course", "never unregistered (includes failures)"),
    )


def clean_student_vle(clicks: DataFrame) -> DataFrame:
    """Collapse click rows to one row per enrollment, site and day.

    The day is parsed before grouping so that ``07`` and ``7`` are one day.
    The map-side partial sum collapses repeated rows before the shuffle, and
    the shuffle hashes all five keys, so a hot enrollment or site, or a large
    group of copied rows, is spread over many tasks.
    """
    keys = ["id_student", "code_module", "code_presentation", "id_site", "date"]
    typed = clicks.select(
        to_long("id_student").alias("id_student"),
        "code_module",
        "code_presentation",
        to_long("id_site").alias("id_site"),
        to_int("date").alias("date"),
        to_int("sum_click").alias("sum_click"),
    )
    grouped = collapse_duplicates(typed, keys, ["sum_click"], "_merged").withColumnRenamed("sum_click", "_clicks")
    return grouped.select(
        _c(F.col("id_student"), "id_student", "student id"),
        _c(F.col("code_module"), "code_module", "module code"),
        _c(F.col("code_presentation"), "code_presentation", "presentation code"),
        _c(F.col("id_site"), "id_site", "online resource id"),
        _c(F.col("date"), "date", "day relative to course start"),
        _c(F.col("_clicks").cast("int"), "sum_click", "clicks that day"),
        _c(F.col("_merged"), "had_multiple_records", "several raw rows were summed"),
    )


def clean_vle(vle: DataFrame) -> DataFrame:
    """Type the planned week range and flag a missing boundary."""
    return vle.select(
        _c(to_long("id_site"), "id_site", "online resource id"),
        _c(F.col("code_module"), "code_module", "module code"),
        _c(F.col("code_presentation"), "code_presentation", "presentation code"),
        _c(F.col("activity_type"), "activity_type", "resource type as exported"),
        _c(sentinel_to_null("week_from", "int"), "week_from", "first planned week"),
        _c(sentinel_to_null("week_to", "int"), "week_to", "last planned week"),
        _c(any_sentinel("week_from", "week_to"), "has_missing_week_boundaries", "a week boundary was missing"),
    )


# Quality flag counted by the clean summary for each table; None where a table has none.
SUMMARY_FLAGS = {
    "assessments": "has_missing_due_date",
    "courses": None,
    "student_assessment": None,
    "student_info": "has_missing_imd_band",
    "student_registration": "completed_course",
    "student_vle": "had_multiple_records",
    "vle": "has_missing_week_boundaries",
}


def clean_summary(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """One row per table: clean and raw row counts and the count of flagged clean rows."""
    parts = []
    for name, flag in SUMMARY_FLAGS.items():
        flagged = F.count_if(F.col(flag)) if flag else F.lit(None).cast("bigint")
        c = clean[name].agg(F.count(F.lit(1)).alias("clean_count"), flagged.alias("quality_flag_count"))
        r = raw[name].agg(F.count(F.lit(1)).alias("raw_count"))
        parts.append(
            c.crossJoin(r).select(
                F.lit(name).alias("table_name"), "clean_count", "raw_count", "quality_flag_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the clean builders. Integer text is parsed only when it
# is an optionally signed digit string, which is what Spark's try_cast accepts.
CLEAN_COURSES_SQL = """
SELECT code_module, code_presentation,
       CASE WHEN regexp_full_match(trim(module_presentation_length), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(module_presentation_length) AS INTEGER) END AS module_presentation_length,
       CASE WHEN regexp_full_match(substr(code_presentation, 1, 4), '[+-]?[0-9]+')
            THEN TRY_CAST(substr(code_presentation, 1, 4) AS INTEGER) END AS presentation_year,
       substr(code_presentation, 5, 1) AS presentation_season
FROM courses
"""

CLEAN_ASSESSMENTS_SQL = """
WITH t AS (
  SELECT CAST(id_assessment AS BIGINT) AS id_assessment, code_module, code_presentation, assessment_type,
         CASE WHEN regexp_full_match(trim(date), '[+-]?[0-9]+') THEN TRY_CAST(trim(date) AS INTEGER) END
           AS due_day_offset,
         TRY_CAST(weight AS DOUBLE) AS weight,
         coalesce(date = '?', false) AS has_missing_due_date
  FROM assessments),
s AS (
  SELECT code_module, code_presentation, assessment_type, sum(weight) AS total
  FROM t GROUP BY ALL)
SELECT t.*, coalesce(abs(s.total - 100) > 0.01, false) AS has_invalid_weight_sum
FROM t LEFT JOIN s USING (code_module, code_presentation, assessment_type)
"""

CLEAN_STUDENT_ASSESSMENT_SQL = """
WITH a AS (
  SELECT DISTINCT CAST(id_assessment AS BIGINT) AS id_assessment,
         CASE WHEN regexp_full_match(trim(date), '[+-]?[0-9]+') THEN TRY_CAST(trim(date) AS INTEGER) END AS due
  FROM assessments)
SELECT CAST(s.id_assessment AS BIGINT) AS id_assessment, CAST(s.id_student AS BIGINT) AS id_student,
       CASE WHEN regexp_full_match(trim(s.date_submitted), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(s.date_submitted) AS INTEGER) END AS date_submitted,
       CASE WHEN regexp_full_match(trim(s.is_banked), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(s.is_banked) AS INTEGER) END AS is_banked,
       TRY_CAST(s.score AS DOUBLE) AS score,
       true AS is_submitted,
       coalesce(CASE WHEN regexp_full_match(trim(s.date_submitted), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(s.date_submitted) AS INTEGER) END > a.due, false) AS is_late_submission
FROM student_assessment s LEFT JOIN a ON CAST(s.id_assessment AS BIGINT) = a.id_assessment
"""

CLEAN_STUDENT_INFO_SQL = """
WITH r AS (
  SELECT DISTINCT code_module, code_presentation, CAST(id_student AS BIGINT) AS id_student, date_unregistration
  FROM student_registration)
SELECT CAST(i.id_student AS BIGINT) AS id_student, i.code_module, i.code_presentation,
       upper(i.gender) AS gender, i.region, i.highest_education,
       CASE WHEN i.imd_band = '?' THEN NULL WHEN i.imd_band = '10-20' THEN '10-20%' ELSE i.imd_band END AS imd_band,
       i.age_band,
       CASE WHEN regexp_full_match(trim(i.num_of_prev_attempts), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(i.num_of_prev_attempts) AS INTEGER) END AS num_of_prev_attempts,
       CASE WHEN regexp_full_match(trim(i.studied_credits), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(i.studied_credits) AS INTEGER) END AS studied_credits,
       upper(i.disability) AS disability,
       CASE WHEN r.date_unregistration IS NOT NULL AND r.date_unregistration <> '?' THEN 'Withdrawn'
            ELSE (SELECT string_agg(upper(substr(w, 1, 1)) || lower(substr(w, 2)), ' ')
                  FROM unnest(string_split(i.final_result, ' ')) AS u(w)) END AS final_result,
       coalesce(i.imd_band = '?', false) AS has_missing_imd_band,
       coalesce((r.date_unregistration IS NOT NULL AND r.date_unregistration <> '?' AND i.final_result <> 'Withdrawn')
                OR (r.date_unregistration = '?' AND i.final_result = 'Withdrawn'), false) AS had_withdrawal_corrected
FROM student_info i
LEFT JOIN r ON i.code_module = r.code_module AND i.code_presentation = r.code_presentation
           AND CAST(i.id_student AS BIGINT) = r.id_student
"""

CLEAN_STUDENT_REGISTRATION_SQL = """
WITH t AS (
  SELECT CAST(id_student AS BIGINT) AS id_student, code_module, code_presentation,
         CASE WHEN regexp_full_match(trim(date_registration), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(date_registration) AS INTEGER) END AS date_registration,
         CASE WHEN regexp_full_match(trim(date_unregistration), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(date_unregistration) AS INTEGER) END AS date_unregistration,
         coalesce(date_unregistration = '?', false) AS completed_course
  FROM student_registration)
SELECT id_student, code_module, code_presentation, date_registration, date_unregistration,
       date_unregistration - date_registration AS enrollment_duration_days, completed_course
FROM t
"""

CLEAN_STUDENT_VLE_SQL = """
SELECT CAST(id_student AS BIGINT) AS id_student, code_module, code_presentation, CAST(id_site AS BIGINT) AS id_site,
       CASE WHEN regexp_full_match(trim(date), '[+-]?[0-9]+') THEN TRY_CAST(trim(date) AS INTEGER) END AS date,
       CAST(sum(CASE WHEN regexp_full_match(trim(sum_click), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(sum_click) AS INTEGER) END) AS INTEGER) AS sum_click,
       count(*) > 1 AS had_multiple_records
FROM student_vle
GROUP BY 1, 2, 3, 4, 5
"""

CLEAN_VLE_SQL = """
SELECT CAST(id_site AS BIGINT) AS id_site, code_module, code_presentation, activity_type,
       CASE WHEN regexp_full_match(trim(week_from), '[+-]?[0-9]+') THEN TRY_CAST(trim(week_from) AS INTEGER) END
         AS week_from,
       CASE WHEN regexp_full_match(trim(week_to), '[+-]?[0-9]+') THEN TRY_CAST(trim(week_to) AS INTEGER) END
         AS week_to,
       coalesce(week_from = '?', false) OR coalesce(week_to = '?', false) AS has_missing_week_boundaries
FROM vle
"""

CLEAN_SUMMARY_SQL = """
SELECT 'assessments' AS table_name, (SELECT count(*) FROM assessments) AS clean_count,
       (SELECT count(*) FROM assessments) AS raw_count,
       (SELECT count(*) FILTER (WHERE date = '?') FROM assessments) AS quality_flag_count
UNION ALL SELECT 'courses', (SELECT count(*) FROM courses), (SELECT count(*) FROM courses), NULL
UNION ALL SELECT 'student_assessment', (SELECT count(*) FROM student_assessment),
       (SELECT count(*) FROM student_assessment), NULL
UNION ALL SELECT 'student_info', (SELECT count(*) FROM student_info), (SELECT count(*) FROM student_info),
       (SELECT count(*) FILTER (WHERE imd_band = '?') FROM student_info)
UNION ALL SELECT 'student_registration', (SELECT count(*) FROM student_registration),
       (SELECT count(*) FROM student_registration),
       (SELECT count(*) FILTER (WHERE date_unregistration = '?') FROM student_registration)
UNION ALL SELECT 'student_vle',
       (SELECT count(*) FROM (SELECT DISTINCT code_module, code_presentation, id_student, id_site,
               CASE WHEN regexp_full_match(trim(date), '[+-]?[0-9]+') THEN TRY_CAST(trim(date) AS INTEGER) END
               FROM student_vle)),
       (SELECT count(*) FROM student_vle),
       (SELECT count(*) FROM (SELECT 1 FROM student_vle GROUP BY code_module, code_presentation, id_student, id_site,
               CASE WHEN regexp_full_match(trim(date), '[+-]?[0-9]+') THEN TRY_CAST(trim(date) AS INTEGER) END
               HAVING count(*) > 1))
UNION ALL SELECT 'vle', (SELECT count(*) FROM vle), (SELECT count(*) FROM vle),
       (SELECT count(*) FILTER (WHERE week_from = '?' OR week_to = '?') FROM vle)
"""
