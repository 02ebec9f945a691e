from learnmart.plans import models


def test_a_stray_late_day_adds_one_place(spark):
    rows = [(k, d, 3 + k % 4) for k in range(40) for d in range(-7, 60, 7 * (1 + k % 3))]
    activity = spark.createDataFrame([*rows, (1, 7_000_000, 5), (2, None, 9), (None, 3, 9)], "student_enrollment_key long, activity_date int, total_clicks int")
    enroll = spark.createDataFrame([(k, k, "AAA", "2020J") for k in range(42)], "student_enrollment_key long, id_student long, code_module string, code_presentation string")
    profiles = {r["id_student"]: r for r in models.weekly_profiles(activity, enroll).collect()}
    assert {len(r["features"]) for r in profiles.values()} == {11}
    assert profiles[1]["active_weeks"] == len(range(-7, 60, 14)) + 1 and profiles[41]["active_weeks"] == 0
    assert profiles[2]["total_clicks"] == 9 + sum(c for k, _, c in rows if k == 2)
    assert models.engagement_clusters(activity, enroll).count() == 42
