from pyspark.sql import functions as F

from learnmart.plans import clean


def _assessments(spark, rows):
    return spark.createDataFrame(
        rows, "code_module string, code_presentation string, id_assessment bigint, assessment_type string, date string, weight string"
    )


def test_due_day_sentinel_and_junk(spark):
    raw = _assessments(
        spark,
        [("AAA", "2020J", 1, "Exam", "?", "100"), ("AAA", "2020J", 2, "TMA", "abc", "50"),
         ("AAA", "2020J", 3, "TMA", "-5", "50")],
    )
    rows = {r.id_assessment: r for r in clean.clean_assessments(raw).collect()}
    assert (rows[1].due_day_offset, rows[1].has_missing_due_date) == (None, True)
    assert (rows[2].due_day_offset, rows[2].has_missing_due_date) == (None, False)
    assert (rows[3].due_day_offset, rows[3].has_missing_due_date) == (-5, False)


def test_weight_sum_flag_is_per_type(spark):
    raw = _assessments(
        spark,
        [("AAA", "2020J", 1, "TMA", "1", "80"), ("AAA", "2020J", 2, "CMA", "2", "20"),
         ("AAA", "2020J", 3, "Exam", "3", "100"), ("BBB", "2020J", 4, "TMA", "1", "0")],
    )
    rows = {r.id_assessment: r.has_invalid_weight_sum for r in clean.clean_assessments(raw).collect()}
    assert rows == {1: True, 2: True, 3: False, 4: True}


def test_late_submission(spark):
    assessments = clean.clean_assessments(
        _assessments(spark, [("AAA", "2020J", 1, "TMA", "10", "100"), ("AAA", "2020J", 2, "Exam", "?", "100")])
    )
    subs = spark.createDataFrame(
        [(1, 100, "10", "0", "50"), (1, 101, "11", "0", "?"), (2, 100, "300", "0", "101"), (9, 100, "5", "1", "x")],
        "id_assessment bigint, id_student bigint, date_submitted string, is_banked string, score string",
    )
    rows = {(r.id_assessment, r.id_student): r for r in clean.clean_student_assessment(subs, assessments).collect()}
    assert rows[(1, 100)].is_late_submission is False
    assert rows[(1, 101)].is_late_submission is True and rows[(1, 101)].score is None
    assert rows[(2, 100)].is_late_submission is False and rows[(2, 100)].score == 101.0
    assert rows[(9, 100)].is_late_submission is False and rows[(9, 100)].score is None
    assert all(r.is_submitted for r in rows.values())


def test_student_info_withdrawal_repairs(spark):
    info = spark.createDataFrame(
        [("AAA", "2020J", 1, "m", "R", "HE Qualification", "10-20", "0-35", "0", "60", "n", "Fail"),
         ("AAA", "2020J", 2, "F", "R", "HE Qualification", "?", "0-35", "0", "60", "N", "Withdrawn"),
         ("AAA", "2020J", 3, "F", "R", "HE Qualification", "20-30%", "0-35", "x", "60", "N", "Withdrawn"),
         ("AAA", "2020J", 4, "F", "R", "HE Qualification", "20-30%", "0-35", "1", "60", "N", "PASS")],
        "code_module string, code_presentation string, id_student bigint, gender string, region string, "
        "highest_education string, imd_band string, age_band string, num_of_prev_attempts string, "
        "studied_credits string, disability string, final_result string",
    )
    reg = spark.createDataFrame(
        [("AAA", "2020J", 1, "-10", "12"), ("AAA", "2020J", 2, "-10", "?"), ("AAA", "2020J", 4, "-3", "?")],
        "code_module string, code_presentation string, id_student bigint, date_registration string, date_unregistration string",
    )
    rows = {r.id_student: r for r in clean.clean_student_info(info, reg).collect()}
    assert (rows[1].final_result, rows[1].had_withdrawal_corrected, rows[1].imd_band) == ("Withdrawn", True, "10-20%")
    assert (rows[1].gender, rows[1].disability) == ("M", "N")
    assert (rows[2].final_result, rows[2].had_withdrawal_corrected) == ("Withdrawn", True)
    assert (rows[2].imd_band, rows[2].has_missing_imd_band) == (None, True)
    assert (rows[3].final_result, rows[3].had_withdrawal_corrected, rows[3].num_of_prev_attempts) == ("Withdrawn", False, None)
    assert (rows[4].final_result, rows[4].had_withdrawal_corrected) == ("Pass", False)


def test_registration_durations(spark):
    reg = spark.createDataFrame(
        [("A", "P", 1, "-30", "12"), ("A", "P", 2, "-30", "?"), ("A", "P", 3, "-30", None)],
        "code_module string, code_presentation string, id_student bigint, date_registration string, date_unregistration string",
    )
    rows = {r.id_student: r for r in clean.clean_student_registration(reg).collect()}
    assert [rows[i].enrollment_duration_days for i in (1, 2, 3)] == [42, None, None]
    assert [rows[i].completed_course for i in (1, 2, 3)] == [False, True, False]


def test_click_collapse_sums_repeats(spark):
    # Exact repeats are summed, and '07' and '7' are the same day.
    clicks = spark.createDataFrame(
        [("A", "P", 1, 10, "7", "3"), ("A", "P", 1, 10, "07", "3"), ("A", "P", 1, 10, "7", "4"),
         ("A", "P", 1, 10, "?", "2"), ("A", "P", 1, 10, None, "1"), ("A", "P", 1, 11, "8", "x")],
        "code_module string, code_presentation string, id_student bigint, id_site bigint, date string, sum_click string",
    )
    rows = {(r.id_site, r.date): r for r in clean.clean_student_vle(clicks).collect()}
    assert (rows[(10, 7)].sum_click, rows[(10, 7)].had_multiple_records) == (10, True)
    assert (rows[(10, None)].sum_click, rows[(10, None)].had_multiple_records) == (3, True)
    assert (rows[(11, 8)].sum_click, rows[(11, 8)].had_multiple_records) == (None, False)
    total = clean.clean_student_vle(clicks).agg(F.sum("sum_click")).first()[0]
    assert total == 13
