"""Analytics over the star schema and the clean layer.

Facts are aggregated before they are joined to a dimension (drill-across), so
a fact-to-fact fan-out cannot occur and only one row per key is shuffled to
the join. Grouped sums use Spark's partial aggregation, which absorbs hot keys
(the hot course, the hot homepage) on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.functions import course_week, to_int, to_long, week_label
from learnmart.operators import bounded_broadcast, correlation, unique_lookup
from learnmart.plans.clean import CLEAN_ASSESSMENTS_SQL, CLEAN_STUDENT_ASSESSMENT_SQL
from learnmart.plans.mart import (
    COURSE,
    DIM_ASSESSMENT_SQL,
    DIM_SITE_SQL,
    DIM_STUDENT_ENROLLMENT_SQL,
    FACT_ACTIVITY_SQL,
    FACT_ASSESSMENT_SQL,
)

ENROLLMENT_KEY = "student_enrollment_key"
ACTIVITY_FACT = ["student_enrollment_key", "site_key", "activity_date", "total_clicks"]


def _exact(c):
    """Decimal view of a measure, so sums and ratios are exact before half-up rounding."""
    return F.col(c).cast("decimal(20,6)") if isinstance(c, str) else c.cast("decimal(20,6)")


def _round2(c):
    """Round half-up to 2 places; decimal inputs round on their exact value."""
    return F.round(c, 2).cast("double")


def per_enrollment(activity: DataFrame) -> list[str]:
    """Columns that group activity facts by enrollment.

    Facts that were resolved just now lie together by the natural key, so
    grouping by that too spares another shuffle. Stored facts have only the key.
    """
    return [ENROLLMENT_KEY, *[c for c in ("id_student", *COURSE) if c in activity.columns]]


def engagement_performance(
    dim_enroll: DataFrame, dim_assess: DataFrame, activity: DataFrame, submissions: DataFrame
) -> DataFrame:
    """One row per enrollment relating clicks and active days to scores.

    Inactive or unscored enrollments keep zero counts and NULL averages.
    Scores count only when the assessment resolves in the dimension; banked
    and exam scores are included.
    """
    clicks = activity.where(F.col(ENROLLMENT_KEY).isNotNull()).groupBy(*per_enrollment(activity)).agg(
        F.sum("total_clicks").alias("_clicks"), F.count_distinct("activity_date").alias("_days")
    ).select(ENROLLMENT_KEY, "_clicks", "_days")
    weights = bounded_broadcast(unique_lookup(dim_assess, ["assessment_key"], ["weight"]))
    scored = submissions.where(F.col("score").isNotNull()).join(weights, "assessment_key")
    scores = scored.groupBy(ENROLLMENT_KEY).agg(
        F.count(F.lit(1)).alias("_submitted"),
        F.avg(_exact("score")).alias("_avg"),
        F.try_divide(F.sum(_exact("score") * _exact("weight")), F.sum(_exact("weight"))).alias("_weighted"),
    )
    base = dim_enroll.select(ENROLLMENT_KEY, "id_student", *COURSE, "final_result")
    joined = base.join(clicks, ENROLLMENT_KEY, "left").join(scores, ENROLLMENT_KEY, "left")
    total = F.coalesce(F.col("_clicks"), F.lit(0)).cast("bigint")
    days = F.coalesce(F.col("_days"), F.lit(0)).cast("bigint")
    return joined.select(
        ENROLLMENT_KEY,
        "id_student",
        *COURSE,
        "final_result",
        total.alias("total_clicks"),
        days.alias("active_days"),
        _round2(F.try_divide(total.cast("decimal(38,0)"), F.when(days > 0, days).cast("decimal(38,0)"))).alias(
            "avg_clicks_per_active_day"
        ),
        F.coalesce(F.col("_submitted"), F.lit(0)).cast("bigint").alias("assessments_submitted"),
        _round2(F.col("_avg")).alias("avg_score_simple"),
        _round2(F.col("_weighted")).alias("avg_score_weighted"),
    )


def _resolved_activity(activity: DataFrame, dim_enroll: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """Activity facts whose enrollment and site both resolve, with the enrollment's course and site type."""
    sites = bounded_broadcast(dim_sites.select("site_key", "activity_type"))
    return _in_course(activity, dim_enroll, COURSE).join(sites, "site_key")


def _in_course(activity: DataFrame, dim_enroll: DataFrame, columns: list[str]) -> DataFrame:
    """Activity facts whose enrollment resolves, with columns of the enrollment.

    Facts that were resolved just now still have them; only stored ones look them up.
    """
    if all(c in activity.columns for c in columns):
        return activity.where(F.col(ENROLLMENT_KEY).isNotNull()).select(*ACTIVITY_FACT, *columns)
    return activity.select(*ACTIVITY_FACT).join(dim_enroll.select(ENROLLMENT_KEY, *columns), ENROLLMENT_KEY)


def activity_over_time(activity: DataFrame, dim_enroll: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """Clicks per course, activity type and course week; weeks without clicks have no row."""
    rows = _resolved_activity(activity, dim_enroll, dim_sites).withColumn(
        "course_week_number", course_week("activity_date")
    )
    out = rows.groupBy(*COURSE, "activity_type", "course_week_number").agg(
        F.sum("total_clicks").cast("bigint").alias("total_clicks")
    )
    return out.select(
        *COURSE,
        "activity_type",
        "course_week_number",
        week_label("course_week_number").alias("course_week"),
        "total_clicks",
    )


def activity_type_share(activity: DataFrame, dim_enroll: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """Each activity type's share of its course's clicks."""
    per_type = (
        _resolved_activity(activity, dim_enroll, dim_sites)
        .groupBy(*COURSE, "activity_type")
        .agg(F.sum("total_clicks").cast("bigint").alias("clicks"))
    )
    course_total = F.sum("clicks").over(Window.partitionBy(*COURSE))
    return per_type.select(*COURSE, "activity_type", "clicks", F.try_divide(F.col("clicks"), course_total).alias("share"))


def weekly_active_students(activity: DataFrame, dim_enroll: DataFrame) -> DataFrame:
    """Distinct active students and clicks per course and course week."""
    rows = _in_course(activity, dim_enroll, ["id_student", *COURSE]).withColumn("course_week_number", course_week("activity_date"))
    return rows.groupBy(*COURSE, "course_week_number").agg(
        F.count_distinct("id_student").alias("active_students"),
        F.sum("total_clicks").cast("bigint").alias("total_clicks"),
    )


DEMOGRAPHIC_ATTRIBUTES = [
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "disability",
    "num_of_prev_attempts",
]


def withdrawal_patterns(dim_enroll: DataFrame) -> DataFrame:
    """Withdrawal counts, rate and mean unregistration day for each value of each attribute.

    The attributes are unpivoted into (attribute, value) pairs and aggregated
    in one pass; the partial aggregation keeps the shuffle to one row per pair
    and map task.
    """
    long = dim_enroll.select(
        F.col("final_result"),
        F.col("date_unregistration"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                    for a in DEMOGRAPHIC_ATTRIBUTES
                ]
            )
        ).alias("pair"),
    ).select("pair.attribute", "pair.value", "final_result", "date_unregistration")
    withdrawn = F.col("final_result") == "Withdrawn"
    out = long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_if(withdrawn).alias("withdrawals"),
        F.avg(F.when(withdrawn, F.col("date_unregistration"))).alias("avg_unregistration_day"),
    )
    return out.select(
        "attribute",
        "value",
        "enrollments",
        "withdrawals",
        (F.col("withdrawals") / F.col("enrollments")).alias("withdrawal_rate"),
        "avg_unregistration_day",
    )


def assessment_failure_rates(
    submissions_clean: DataFrame, assessments_clean: DataFrame, pass_mark: float = 40.0
) -> DataFrame:
    """Share of scores below ``pass_mark`` per module and assessment type; unscored rows counted apart."""
    assess = bounded_broadcast(
        unique_lookup(assessments_clean, ["id_assessment"], ["code_module", "assessment_type"])
    )
    rows = submissions_clean.select("id_assessment", "score").join(assess, "id_assessment")
    score = F.col("score")
    out = rows.groupBy("code_module", "assessment_type").agg(
        F.count(score).alias("scored"),
        F.count_if(score < pass_mark).alias("failed"),
        F.count_if(score.isNull()).alias("unscored"),
    )
    return out.select(
        "code_module",
        "assessment_type",
        "scored",
        "failed",
        F.try_divide(F.col("failed").cast("double"), F.when(F.col("scored") > 0, F.col("scored"))).alias(
            "failure_rate"
        ),
        "unscored",
    )


def engagement_score_correlation(engagement: DataFrame) -> DataFrame:
    """Per course, the Pearson correlation of total clicks with the weighted score."""
    rows = engagement.where(F.col("avg_score_weighted").isNotNull())
    x = F.col("total_clicks").cast("double")
    y = F.col("avg_score_weighted")
    out = rows.groupBy(*COURSE).agg(
        F.count(F.lit(1)).alias("n"),
        correlation(x, y).alias("pearson_r"),
        F.avg(x).alias("mean_clicks"),
        F.avg(y).alias("mean_score"),
    )
    return out.select(*COURSE, "n", "pearson_r", "mean_clicks", "mean_score")


def late_submission_rates(assessments_clean: DataFrame, submissions_clean: DataFrame) -> DataFrame:
    """Per assessment: submissions, late submissions, late rate and mean days late."""
    due = bounded_broadcast(unique_lookup(assessments_clean, ["id_assessment"], ["due_day_offset"]))
    late = F.col("is_late_submission")
    per = (
        submissions_clean.join(due, "id_assessment", "left")
        .groupBy("id_assessment")
        .agg(
            F.count(F.lit(1)).alias("_subs"),
            F.count_if(late).alias("_late"),
            F.avg(F.when(late, F.col("date_submitted") - F.col("due_day_offset"))).alias("avg_days_late"),
        )
    )
    base = assessments_clean.select("id_assessment", "assessment_type")
    joined = base.join(per, "id_assessment", "left")
    subs = F.coalesce(F.col("_subs"), F.lit(0)).cast("bigint")
    n_late = F.coalesce(F.col("_late"), F.lit(0)).cast("bigint")
    return joined.select(
        "id_assessment",
        "assessment_type",
        subs.alias("submissions"),
        n_late.alias("late"),
        F.try_divide(n_late.cast("double"), F.when(subs > 0, subs)).alias("late_rate"),
        "avg_days_late",
    )


def last_activity_before_withdrawal(dim_enroll: DataFrame, activity: DataFrame) -> DataFrame:
    """For withdrawn enrollments: last active day, active days up to unregistration, and the gap."""
    withdrawn = dim_enroll.where(F.col("final_result") == "Withdrawn").select(
        ENROLLMENT_KEY, "id_student", *COURSE, "date_unregistration"
    )
    days = activity.select(ENROLLMENT_KEY, "activity_date").where(F.col("activity_date").isNotNull())
    unreg = withdrawn.select(ENROLLMENT_KEY, F.col("date_unregistration").alias("_unreg"))
    per = (
        days.join(unreg, ENROLLMENT_KEY)
        .groupBy(ENROLLMENT_KEY)
        .agg(
            F.max("activity_date").alias("last_active_day"),
            F.count_distinct(F.when(F.col("activity_date") <= F.col("_unreg"), F.col("activity_date"))).alias(
                "_before"
            ),
        )
    )
    joined = withdrawn.join(per, ENROLLMENT_KEY, "left")
    return joined.select(
        ENROLLMENT_KEY,
        "id_student",
        *COURSE,
        "date_unregistration",
        "last_active_day",
        F.coalesce(F.col("_before"), F.lit(0)).cast("bigint").alias("active_days_before"),
        (F.col("date_unregistration") - F.col("last_active_day")).alias("gap_days"),
    )


def score_by_result(submissions: DataFrame, dim_enroll: DataFrame, dim_assess: DataFrame) -> DataFrame:
    """Mean score and banked share per final result and assessment type."""
    assess = bounded_broadcast(dim_assess.select("assessment_key", "assessment_type"))
    enroll = dim_enroll.select(ENROLLMENT_KEY, "final_result")
    rows = submissions.join(assess, "assessment_key").join(enroll, ENROLLMENT_KEY)
    out = rows.groupBy("final_result", "assessment_type").agg(
        F.count("score").alias("scored"),
        F.avg(_exact("score")).alias("_avg"),
        F.count_if(F.col("is_banked") == 1).alias("_banked"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return out.select(
        "final_result",
        "assessment_type",
        "scored",
        _round2(F.col("_avg")).alias("avg_score"),
        (F.col("_banked") / F.col("_rows")).alias("banked_share"),
    )


def top_sites_by_clicks(clicks_raw: DataFrame, vle_raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` sites with the most raw clicks, ties to the smaller id, with course and type."""
    per_site = clicks_raw.select(to_long("id_site").alias("id_site"), to_int("sum_click").alias("c")).groupBy(
        "id_site"
    ).agg(F.sum("c").cast("bigint").alias("clicks"))
    ranked = per_site.orderBy(F.desc_nulls_last("clicks"), F.asc_nulls_last("id_site")).limit(top)
    sites = unique_lookup(
        vle_raw.withColumn("id_site", to_long("id_site")), ["id_site"], ["code_module", "code_presentation", "activity_type"]
    )
    top_rows = ranked.join(sites, "id_site", "left")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("clicks"), F.asc_nulls_last("id_site")))
    return top_rows.select(
        rank.cast("int").alias("rank"), "id_site", *COURSE, "activity_type", "clicks"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Reference SQL (DuckDB) for the analytics, composed from the mart SQL. Rounding is
# done on exact scaled integers, so half-up ties are decided on the exact value.
_ENGAGEMENT_PERFORMANCE_SQL_TEMPLATE = """
WITH e AS ({dim_student_enrollment}),
a AS ({dim_assessment}),
fa AS ({fact_activity}),
fs AS ({fact_assessment}),
act AS (SELECT student_enrollment_key, sum(total_clicks) AS clicks, count(DISTINCT activity_date) AS days
        FROM fa GROUP BY 1),
sc AS (SELECT fs.student_enrollment_key, count(*) AS n,
              sum(CAST(round(fs.score * 100) AS HUGEINT)) AS s100,
              sum(CAST(round(fs.score * 100) AS HUGEINT) * CAST(round(a.weight * 10) AS HUGEINT)) AS p,
              sum(CAST(round(a.weight * 10) AS HUGEINT)) AS q
       FROM fs JOIN a ON fs.assessment_key = a.assessment_key
       WHERE fs.score IS NOT NULL GROUP BY 1)
SELECT e.student_enrollment_key, e.id_student, e.code_module, e.code_presentation, e.final_result,
       CAST(coalesce(act.clicks, 0) AS BIGINT) AS total_clicks,
       CAST(coalesce(act.days, 0) AS BIGINT) AS active_days,
       CAST((200 * CAST(act.clicks AS HUGEINT) + act.days) // nullif(2 * act.days, 0) AS DOUBLE) / 100
         AS avg_clicks_per_active_day,
       CAST(coalesce(sc.n, 0) AS BIGINT) AS assessments_submitted,
       CAST((2 * sc.s100 + sc.n) // (2 * sc.n) AS DOUBLE) / 100 AS avg_score_simple,
       CAST((2 * sc.p + sc.q) // nullif(2 * sc.q, 0) AS DOUBLE) / 100 AS avg_score_weighted
FROM e LEFT JOIN act USING (student_enrollment_key) LEFT JOIN sc USING (student_enrollment_key)
"""

_ACTIVITY_OVER_TIME_SQL_TEMPLATE = """
WITH e AS ({dim_student_enrollment}),
st AS ({dim_site}),
fa AS ({fact_activity}),
r AS (
  SELECT e.code_module, e.code_presentation, st.activity_type,
         CAST(CASE WHEN fa.activity_date < 0 THEN 0 ELSE floor(fa.activity_date / 7) + 1 END AS BIGINT) AS wk,
         fa.total_clicks
  FROM fa JOIN e ON fa.student_enrollment_key = e.student_enrollment_key
          JOIN st ON fa.site_key = st.site_key)
SELECT code_module, code_presentation, activity_type, wk AS course_week_number,
       CASE WHEN wk = 0 THEN 'Before course' WHEN wk IS NOT NULL THEN 'Week ' || CAST(wk AS VARCHAR) END
         AS course_week,
       CAST(sum(total_clicks) AS BIGINT) AS total_clicks
FROM r GROUP BY code_module, code_presentation, activity_type, wk
"""

_ACTIVITY_TYPE_SHARE_SQL_TEMPLATE = """
WITH e AS ({dim_student_enrollment}),
st AS ({dim_site}),
fa AS ({fact_activity}),
g AS (
  SELECT e.code_module, e.code_presentation, st.activity_type, CAST(sum(fa.total_clicks) AS BIGINT) AS clicks
  FROM fa JOIN e ON fa.student_enrollment_key = e.student_enrollment_key
          JOIN st ON fa.site_key = st.site_key
  GROUP BY 1, 2, 3)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY code_module, code_presentation) AS share FROM g
"""

_WEEKLY_ACTIVE_STUDENTS_SQL_TEMPLATE = """
WITH e AS ({dim_student_enrollment}),
fa AS ({fact_activity})
SELECT e.code_module, e.code_presentation,
       CAST(CASE WHEN fa.activity_date < 0 THEN 0 ELSE floor(fa.activity_date / 7) + 1 END AS BIGINT)
         AS course_week_number,
       count(DISTINCT e.id_student) AS active_students,
       CAST(sum(fa.total_clicks) AS BIGINT) AS total_clicks
FROM fa JOIN e ON fa.student_enrollment_key = e.student_enrollment_key
GROUP BY 1, 2, 3
"""

_WITHDRAWAL_PATTERNS_SQL_TEMPLATE = """
WITH e AS ({dim_student_enrollment}),
l AS (
  SELECT 'gender' AS attribute, gender AS value, final_result, date_unregistration FROM e
  UNION ALL SELECT 'region', region, final_result, date_unregistration FROM e
  UNION ALL SELECT 'highest_education', highest_education, final_result, date_unregistration FROM e
  UNION ALL SELECT 'imd_band', imd_band, final_result, date_unregistration FROM e
  UNION ALL SELECT 'age_band', age_band, final_result, date_unregistration FROM e
  UNION ALL SELECT 'disability', disability, final_result, date_unregistration FROM e
  UNION ALL SELECT 'num_of_prev_attempts', CAST(num_of_prev_attempts AS VARCHAR), final_result, date_unregistration
  FROM e)
SELECT attribute, value, count(*) AS enrollments,
       count(*) FILTER (WHERE final_result = 'Withdrawn') AS withdrawals,
       count(*) FILTER (WHERE final_result = 'Withdrawn') / count(*) AS withdrawal_rate,
       avg(date_unregistration) FILTER (WHERE final_result = 'Withdrawn') AS avg_unregistration_day
FROM l GROUP BY attribute, value
"""

_ASSESSMENT_FAILURE_RATES_SQL_TEMPLATE = """
WITH s AS ({clean_student_assessment}),
a AS (SELECT DISTINCT ON (id_assessment) * FROM ({clean_assessments}))
SELECT a.code_module, a.assessment_type, count(s.score) AS scored,
       count(*) FILTER (WHERE s.score < 40) AS failed,
       count(*) FILTER (WHERE s.score < 40) / nullif(count(s.score), 0) AS failure_rate,
       count(*) FILTER (WHERE s.score IS NULL) AS unscored
FROM s JOIN a ON s.id_assessment = a.id_assessment
GROUP BY 1, 2
"""

_ENGAGEMENT_SCORE_CORRELATION_SQL_TEMPLATE = """
WITH ep AS ({engagement_performance}),
g AS (
  SELECT code_module, code_presentation, count(*) AS n, corr(total_clicks, avg_score_weighted) AS r,
         stddev_pop(total_clicks) AS sx, stddev_pop(avg_score_weighted) AS sy,
         avg(total_clicks) AS mean_clicks, avg(avg_score_weighted) AS mean_score
  FROM ep WHERE avg_score_weighted IS NOT NULL GROUP BY 1, 2)
SELECT code_module, code_presentation, n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN r END AS pearson_r,
       mean_clicks, mean_score
FROM g
"""

_LATE_SUBMISSION_RATES_SQL_TEMPLATE = """
WITH a AS ({clean_assessments}),
ad AS (SELECT DISTINCT ON (id_assessment) id_assessment, due_day_offset FROM a),
s AS ({clean_student_assessment}),
p AS (SELECT s.id_assessment, count(*) AS subs, count(*) FILTER (WHERE s.is_late_submission) AS late,
             avg(s.date_submitted - ad.due_day_offset) FILTER (WHERE s.is_late_submission) AS avg_days_late
      FROM s LEFT JOIN ad ON s.id_assessment = ad.id_assessment GROUP BY 1)
SELECT a.id_assessment, a.assessment_type, coalesce(p.subs, 0) AS submissions, coalesce(p.late, 0) AS late,
       p.late / nullif(p.subs, 0) AS late_rate, p.avg_days_late
FROM a LEFT JOIN p ON a.id_assessment = p.id_assessment
"""

_LAST_ACTIVITY_BEFORE_WITHDRAWAL_SQL_TEMPLATE = """
WITH e AS ({dim_student_enrollment}),
fa AS ({fact_activity}),
w AS (SELECT * FROM e WHERE final_result = 'Withdrawn'),
p AS (SELECT w.student_enrollment_key, max(fa.activity_date) AS last_active_day,
             count(DISTINCT fa.activity_date) FILTER (WHERE fa.activity_date <= w.date_unregistration) AS before
      FROM w JOIN fa ON fa.student_enrollment_key = w.student_enrollment_key
      WHERE fa.activity_date IS NOT NULL GROUP BY 1)
SELECT w.student_enrollment_key, w.id_student, w.code_module, w.code_presentation, w.date_unregistration,
       p.last_active_day, coalesce(p.before, 0) AS active_days_before,
       w.date_unregistration - p.last_active_day AS gap_days
FROM w LEFT JOIN p USING (student_enrollment_key)
"""

_SCORE_BY_RESULT_SQL_TEMPLATE = """
WITH e AS ({dim_student_enrollment}),
a AS ({dim_assessment}),
fs AS ({fact_assessment})
SELECT e.final_result, a.assessment_type, count(fs.score) AS scored,
       CAST((2 * sum(CAST(round(fs.score * 100) AS HUGEINT)) + count(fs.score)) // nullif(2 * count(fs.score), 0)
            AS DOUBLE) / 100 AS avg_score,
       count(*) FILTER (WHERE fs.is_banked = 1) / count(*) AS banked_share
FROM fs JOIN e ON fs.student_enrollment_key = e.student_enrollment_key
        JOIN a ON fs.assessment_key = a.assessment_key
GROUP BY 1, 2
"""

TOP_SITES_BY_CLICKS_SQL = """
WITH c AS (
  SELECT CAST(id_site AS BIGINT) AS id_site,
         CAST(sum(CASE WHEN regexp_full_match(trim(sum_click), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(sum_click) AS INTEGER) END) AS BIGINT) AS clicks
  FROM student_vle GROUP BY 1),
t AS (SELECT *, row_number() OVER (ORDER BY clicks DESC NULLS LAST, id_site ASC NULLS LAST) AS rk FROM c),
v AS (SELECT DISTINCT ON (id_site) CAST(id_site AS BIGINT) AS id_site, code_module, code_presentation, activity_type
      FROM vle)
SELECT CAST(t.rk AS INTEGER) AS rank, t.id_site, v.code_module, v.code_presentation, v.activity_type, t.clicks
FROM t LEFT JOIN v ON t.id_site = v.id_site
WHERE t.rk <= 20
"""

_MART = dict(
    dim_student_enrollment=DIM_STUDENT_ENROLLMENT_SQL,
    dim_assessment=DIM_ASSESSMENT_SQL,
    dim_site=DIM_SITE_SQL,
    fact_activity=FACT_ACTIVITY_SQL,
    fact_assessment=FACT_ASSESSMENT_SQL,
    clean_assessments=CLEAN_ASSESSMENTS_SQL,
    clean_student_assessment=CLEAN_STUDENT_ASSESSMENT_SQL,
)
ENGAGEMENT_PERFORMANCE_SQL = _ENGAGEMENT_PERFORMANCE_SQL_TEMPLATE.format(**_MART)
ACTIVITY_OVER_TIME_SQL = _ACTIVITY_OVER_TIME_SQL_TEMPLATE.format(**_MART)
ACTIVITY_TYPE_SHARE_SQL = _ACTIVITY_TYPE_SHARE_SQL_TEMPLATE.format(**_MART)
WEEKLY_ACTIVE_STUDENTS_SQL = _WEEKLY_ACTIVE_STUDENTS_SQL_TEMPLATE.format(**_MART)
WITHDRAWAL_PATTERNS_SQL = _WITHDRAWAL_PATTERNS_SQL_TEMPLATE.format(**_MART)
ASSESSMENT_FAILURE_RATES_SQL = _ASSESSMENT_FAILURE_RATES_SQL_TEMPLATE.format(**_MART)
ENGAGEMENT_SCORE_CORRELATION_SQL = _ENGAGEMENT_SCORE_CORRELATION_SQL_TEMPLATE.format(
    engagement_performance=ENGAGEMENT_PERFORMANCE_SQL
)
LATE_SUBMISSION_RATES_SQL = _LATE_SUBMISSION_RATES_SQL_TEMPLATE.format(**_MART)
LAST_ACTIVITY_BEFORE_WITHDRAWAL_SQL = _LAST_ACTIVITY_BEFORE_WITHDRAWAL_SQL_TEMPLATE.format(**_MART)
SCORE_BY_RESULT_SQL = _SCORE_BY_RESULT_SQL_TEMPLATE.format(**_MART)


def approx_distinct_students_per_course(clicks_raw: DataFrame) -> DataFrame:
    """Distinct active students per course, with exact row counts.

    The count is exact: distinct (course, student) pairs are de-duplicated
    map-side and shuffled once, which scales with the number of enrollments.
    A HyperLogLog sketch (``approx_count_distinct``) would skip that shuffle,
    but Spark's sketch has no sparse mode and can miss a student on a small
    course, which is already more than a 5% error.
    """
    return clicks_raw.groupBy(*COURSE).agg(
        F.count_distinct("id_student").cast("bigint").alias("students_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_click_quantiles(clicks_raw: DataFrame, vle_raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile clicks per row for each activity type.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large type
    is summarised map-side; its rank error is at most n / ``accuracy``.
    """
    types = bounded_broadcast(
        unique_lookup(vle_raw.withColumn("id_site", to_long("id_site")), ["id_site"], ["activity_type"])
    )
    rows = clicks_raw.select(to_long("id_site").alias("id_site"), to_int("sum_click").alias("c")).where(
        F.col("c").isNotNull()
    )
    joined = rows.join(types, "id_site", "left")
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("activity_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "activity_type",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def frequent_sites(clicks_raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sites holding at least ``min_share`` of all click rows, with their share.

    Rows are counted per site with a partial (map-side) aggregation, which
    holds one counter per site per task however hot a site is; the shares
    are therefore exact.
    """
    per_site = clicks_raw.groupBy(to_long("id_site").alias("id_site")).agg(F.count(F.lit(1)).alias("_n"))
    total = clicks_raw.agg(F.count(F.lit(1)).alias("_t"))
    shares = per_site.crossJoin(F.broadcast(total)).select(
        "id_site", (F.col("_n") / F.col("_t")).alias("share_estimate")
    )
    return shares.where(F.col("share_estimate") >= min_share)

DISTINCT_STUDENTS_PER_COURSE_SQL = """
SELECT code_module, code_presentation, count(DISTINCT id_student) AS students_estimate, count(*) AS rows
FROM student_vle GROUP BY 1, 2
"""


def course_summary(engagement: DataFrame) -> DataFrame:
    """Per course: enrollments, share active online, clicks, pass and withdrawal rates, mean score.

    Built on the engagement table (one row per enrollment), so it is one
    grouped aggregate with a partial (map-side) phase; the hot course is
    summed across tasks before the shuffle.
    """
    result = F.col("final_result")
    out = engagement.groupBy(*COURSE).agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_if(F.col("active_days") > 0).alias("active_enrollments"),
        F.sum("total_clicks").cast("bigint").alias("total_clicks"),
        F.count_if(result.isin("Pass", "Distinction")).alias("_passed"),
        F.count_if(result == "Withdrawn").alias("_withdrawn"),
        F.avg("avg_score_weighted").alias("mean_weighted_score"),
    )
    n = F.col("enrollments").cast("double")
    return out.select(
        *COURSE,
        "enrollments",
        "active_enrollments",
        "total_clicks",
        (F.col("total_clicks") / n).alias("clicks_per_enrollment"),
        (F.col("_passed") / n).alias("pass_rate"),
        (F.col("_withdrawn") / n).alias("withdrawal_rate"),
        "mean_weighted_score",
    )


COURSE_SUMMARY_SQL = f"""
WITH ep AS ({ENGAGEMENT_PERFORMANCE_SQL})
SELECT code_module, code_presentation, count(*) AS enrollments,
       count(*) FILTER (WHERE active_days > 0) AS active_enrollments,
       CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
       sum(total_clicks) / count(*) AS clicks_per_enrollment,
       count(*) FILTER (WHERE final_result IN ('Pass', 'Distinction')) / count(*) AS pass_rate,
       count(*) FILTER (WHERE final_result = 'Withdrawn') / count(*) AS withdrawal_rate,
       avg(avg_score_weighted) AS mean_weighted_score
FROM ep GROUP BY 1, 2
"""
