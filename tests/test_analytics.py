from learnmart.plans import analytics


def test_weighted_and_simple_scores(spark):
    dim = spark.createDataFrame(
        [(1, 100, "A", "P", "Pass"), (2, 101, "A", "P", "Fail")],
        "student_enrollment_key bigint, id_student bigint, code_module string, code_presentation string, final_result string",
    )
    assess = spark.createDataFrame(
        [(1, 10.0), (2, 30.0), (3, 60.0), (4, 0.0)], "assessment_key bigint, weight double"
    )
    activity = spark.createDataFrame(
        [(1, 5, 3, 10), (1, None, 3, 4), (1, 5, 4, 1), (None, 5, 1, 99)],
        "student_enrollment_key bigint, site_key bigint, activity_date int, total_clicks int",
    )
    subs = spark.createDataFrame(
        [(1, 1, 80.0), (1, 2, 60.0), (1, 3, None), (2, 4, 50.0), (2, 99, 70.0)],
        "student_enrollment_key bigint, assessment_key bigint, score double",
    )
    rows = {r.student_enrollment_key: r for r in analytics.engagement_performance(dim, assess, activity, subs).collect()}
    one = rows[1]
    assert (one.total_clicks, one.active_days, one.avg_clicks_per_active_day) == (15, 2, 7.5)
    assert (one.assessments_submitted, one.avg_score_simple, one.avg_score_weighted) == (2, 70.0, 65.0)
    two = rows[2]
    # All weights 0 gives a NULL weighted score; an unresolved assessment is not counted.
    assert (two.total_clicks, two.active_days, two.avg_clicks_per_active_day) == (0, 0, None)
    assert (two.assessments_submitted, two.avg_score_simple, two.avg_score_weighted) == (1, 50.0, None)


def test_half_up_rounding_on_exact_values(spark):
    dim = spark.createDataFrame([(1, 1, "A", "P", "Pass")],
                                "student_enrollment_key bigint, id_student bigint, code_module string, code_presentation string, final_result string")
    assess = spark.createDataFrame([(1, 1.0)], "assessment_key bigint, weight double")
    activity = spark.createDataFrame([(1, 1, d, c) for d, c in [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0)]],
                                     "student_enrollment_key bigint, site_key bigint, activity_date int, total_clicks int")
    subs = spark.createDataFrame([(1, 1, 64.975)], "student_enrollment_key bigint, assessment_key bigint, score double")
    r = analytics.engagement_performance(dim, assess, activity, subs).first()
    assert r.avg_clicks_per_active_day == 0.13  # 1 / 8 = 0.125 rounds half-up
    assert r.avg_score_simple == 64.98


def test_activity_weeks_drop_unresolved(spark):
    dim = spark.createDataFrame([(1, 100, "A", "P")],
                                "student_enrollment_key bigint, id_student bigint, code_module string, code_presentation string")
    sites = spark.createDataFrame([(5, "quiz")], "site_key bigint, activity_type string")
    activity = spark.createDataFrame(
        [(1, 5, -8, 1), (1, 5, -1, 1), (1, 5, 0, 1), (1, 5, 6, 1), (1, 5, 7, 1), (1, None, 7, 50), (None, 5, 7, 50)],
        "student_enrollment_key bigint, site_key bigint, activity_date int, total_clicks int",
    )
    rows = {r.course_week_number: (r.course_week, r.total_clicks) for r in analytics.activity_over_time(activity, dim, sites).collect()}
    assert rows == {0: ("Before course", 2), 1: ("Week 1", 2), 2: ("Week 2", 1)}


def test_correlation_is_null_where_scores_do_not_vary(spark):
    rows = [("A", 1, 50.0), ("A", 2, 50.0), ("B", 1, 40.0), ("B", 3, 80.0), ("C", 5, 60.0)]
    engagement = spark.createDataFrame(
        [(m, "P", c, s) for m, c, s in rows], "code_module string, code_presentation string, total_clicks long, avg_score_weighted double"
    )
    found = {r.code_module: r.pearson_r for r in analytics.engagement_score_correlation(engagement).collect()}
    assert found["A"] is None and found["C"] is None and abs(found["B"] - 1) < 1e-12
