"""Each query against its reference SQL in DuckDB, on the smallest tables and on the odd ones."""

import pytest

import support
from learnmart import jobs
from learnmart.plans import analytics, clean, mart
from learnmart.streaming import clicks

CASES = {
    "clean_courses": clean.CLEAN_COURSES_SQL,
    "clean_assessments": clean.CLEAN_ASSESSMENTS_SQL,
    "clean_student_assessment": clean.CLEAN_STUDENT_ASSESSMENT_SQL,
    "clean_student_info": clean.CLEAN_STUDENT_INFO_SQL,
    "clean_student_registration": clean.CLEAN_STUDENT_REGISTRATION_SQL,
    "clean_student_vle": clean.CLEAN_STUDENT_VLE_SQL,
    "clean_vle": clean.CLEAN_VLE_SQL,
    "clean_summary": clean.CLEAN_SUMMARY_SQL,
    "dim_student_enrollment": mart.DIM_STUDENT_ENROLLMENT_SQL,
    "dim_assessment": mart.DIM_ASSESSMENT_SQL,
    "dim_site": mart.DIM_SITE_SQL,
    "dim_course": mart.DIM_COURSE_SQL,
    "fact_assessment": mart.FACT_ASSESSMENT_SQL,
    "fact_activity": mart.FACT_ACTIVITY_SQL,
    "engagement_performance": analytics.ENGAGEMENT_PERFORMANCE_SQL,
    "activity_over_time": analytics.ACTIVITY_OVER_TIME_SQL,
    "activity_type_share": analytics.ACTIVITY_TYPE_SHARE_SQL,
    "course_summary": analytics.COURSE_SUMMARY_SQL,
    "weekly_active_students": analytics.WEEKLY_ACTIVE_STUDENTS_SQL,
    "withdrawal_patterns": analytics.WITHDRAWAL_PATTERNS_SQL,
    "assessment_failure_rates": analytics.ASSESSMENT_FAILURE_RATES_SQL,
    "engagement_score_correlation": analytics.ENGAGEMENT_SCORE_CORRELATION_SQL,
    "late_submission_rates": analytics.LATE_SUBMISSION_RATES_SQL,
    "last_activity_before_withdrawal": analytics.LAST_ACTIVITY_BEFORE_WITHDRAWAL_SQL,
    "score_by_result": analytics.SCORE_BY_RESULT_SQL,
    "top_sites_by_clicks": analytics.TOP_SITES_BY_CLICKS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    folder = support.data_dir(scale)
    actual = support.rows_of_spark(getattr(jobs, name)(spark, folder))
    expected = support.rows_of_duck(support.duck(folder), CASES[name])
    support.assert_same_rows(actual, expected)
