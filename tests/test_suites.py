"""The raw and clean checks on small made-up tables in which every violation is known."""

import pytest
import support
from learnmart import jobs

# Made-up rows; the comments name what is wrong with them.
ROWS = {
    "courses": [
        dict(code_module="AAA", code_presentation="2013J", module_presentation_length="268"),
        dict(code_module="BBB", code_presentation="2014B", module_presentation_length="0"),  # no length
    ],
    "assessments": [
        dict(code_module="AAA", code_presentation="2013J", id_assessment=1, assessment_type="TMA", date="19", weight="100"),
        dict(code_module="AAA", code_presentation="2013J", id_assessment=2, assessment_type="Exam", date="?", weight="100"),
        dict(code_module="BBB", code_presentation="2014B", id_assessment=3, assessment_type="TMA", date="?", weight="50"),  # no day, half the weight
        dict(code_module="BBB", code_presentation="2014B", id_assessment=4, assessment_type="Quiz", date="20", weight="120"),  # type, weight
        dict(code_module="CCC", code_presentation="2014B", id_assessment=5, assessment_type="Exam", date="x", weight="100"),  # course, day, no coursework
    ],
    "vle": [
        dict(id_site=10, code_module="AAA", code_presentation="2013J", activity_type="quiz", week_from="1", week_to="2"),
        dict(id_site=11, code_module="AAA", code_presentation="2013J", activity_type="game", week_from="?", week_to="?"),  # type
        dict(id_site=12, code_module="AAA", code_presentation="2013J", activity_type="url", week_from="5", week_to="3"),  # reversed
    ],
    "student_info": [
        dict(id_student=1, gender="M", region="Scotland", imd_band="10-20", studied_credits="60", final_result="Pass"),  # band without its sign
        dict(id_student=2, gender="F", region="?", imd_band="?", studied_credits="0", final_result="Withdrawn"),  # region, credits, no day of leaving
        dict(id_student=3, gender="F", region="Wales", imd_band="0-10%", studied_credits="60", final_result="Pass"),  # never registered
    ],
    "student_registration": [
        dict(id_student=1, date_registration="-10", date_unregistration="?"),
        dict(id_student=2, date_registration="5", date_unregistration="?"),
        dict(id_student=4, date_registration="10", date_unregistration="2"),  # unknown student, reversed
    ],
    "student_assessment": [
        dict(id_assessment=1, id_student=1, date_submitted="18", is_banked="0", score="80"),
        dict(id_assessment=1, id_student=2, date_submitted="18", is_banked="2", score="101"),  # flag, score
        dict(id_assessment=99, id_student=9, date_submitted="1", is_banked="0", score="?"),  # assessment, student
    ],
    "student_vle": [
        dict(id_student=1, id_site=10, date="0", sum_click="5"),
        dict(id_student=1, id_site=10, date="0", sum_click="0"),  # no click
        dict(id_student=7, id_site=77, date="3", sum_click="1"),  # student, site
    ],
    "check_history": [],
}
IN_COURSE = dict(code_module="AAA", code_presentation="2013J")
ORDINARY = dict(highest_education="HE Qualification", age_band="0-35", num_of_prev_attempts="0", disability="N")

RAW = {
    ("courses", "range_length_positive"): ("FAIL", 1),
    ("assessments", "fk_to_courses"): ("FAIL", 1),
    ("assessments", "domain_assessment_type"): ("FAIL", 1),
    ("assessments", "range_weight_0_100"): ("FAIL", 1),
    ("assessments", "format_date_numeric"): ("FAIL", 1),
    ("assessments", "missing_date_only_on_exams"): ("FAIL", 1),
    ("assessments", "weight_sums_per_presentation"): ("WARN", 2),
    ("vle", "domain_activity_type"): ("WARN", 1),
    ("vle", "consistency_week_from_le_week_to"): ("FAIL", 1),
    ("student_info", "domain_imd_band_format"): ("WARN", 1),
    ("student_info", "range_attempts_credits"): ("FAIL", 1),
    ("student_info", "sentinel_in_required_categoricals"): ("FAIL", 1),
    ("student_registration", "fk_to_student_info"): ("FAIL", 1),
    ("student_registration", "consistency_unreg_after_reg"): ("FAIL", 1),
    ("student_assessment", "fk_to_assessments"): ("FAIL", 1),
    ("student_assessment", "fk_to_student"): ("FAIL", 1),
    ("student_assessment", "domain_is_banked"): ("FAIL", 1),
    ("student_assessment", "format_range_score"): ("FAIL", 1),
    ("student_vle", "range_sum_click_positive"): ("FAIL", 1),
    ("student_vle", "fk_to_vle"): ("FAIL", 1),
    ("student_vle", "fk_to_student_info"): ("FAIL", 1),
    ("cross_table", "withdrawal_flag_agrees_with_date"): ("WARN", 1),
    ("cross_table", "enrollment_keys_match_registration"): ("FAIL", 1),
}
CLEAN = {
    ("courses", "range_module_presentation_length"): ("FAIL", 1),
    ("assessments", "domain_assessment_type"): ("FAIL", 1),
    ("assessments", "range_weight"): ("WARN", 1),
    ("assessments", "flag_has_missing_due_date"): ("FAIL", 1),
    ("assessments", "referential_to_courses"): ("FAIL", 1),
    ("student_info", "range_studied_credits"): ("WARN", 1),
    ("student_registration", "range_date_unregistration"): ("WARN", 1),
    ("student_registration", "referential_to_student_info"): ("FAIL", 1),
    ("student_assessment", "range_score"): ("WARN", 1),
    ("student_assessment", "referential_to_assessments"): ("FAIL", 1),
    ("student_vle", "referential_to_vle"): ("FAIL", 1),
    ("student_vle", "referential_to_student_info"): ("FAIL", 1),
    ("cross_table", "withdrawal_flag_agrees_with_date"): ("WARN", 1),
}


@pytest.fixture(scope="module")
def faulty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("faulty"))
    for name, rows in ROWS.items():
        schema = spark.read.parquet(f"{support.data_dir('sf0.001')}/{name}.parquet").schema
        rows = [{**IN_COURSE, **ORDINARY, **r} for r in rows]
        spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, size, expected", [("raw_suite_results", 73, RAW), ("clean_suite_results", 78, CLEAN)])
def test_every_known_violation_is_counted(spark, faulty_dir, job, size, expected):
    rows = getattr(jobs, job)(spark, faulty_dir).collect()
    assert len({(r.dataset, r.check_name) for r in rows}) == len(rows) == size
    assert {(r.dataset, r.check_name): (r.status, r.fail_count) for r in rows if r.fail_count or r.status in ("FAIL", "WARN")} == expected
