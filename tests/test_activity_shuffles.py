"""Reports on enrollments resolve and shuffle the activity no more often than needed."""

import re

from pyspark.sql import functions as F

from learnmart.plans import analytics, models
from learnmart.plans.layers import Layers
from learnmart.sources import TableSource


def _activity(spark):
    return spark.range(12).select(
        (F.col("id") % 3 + 1).alias("student_enrollment_key"), (F.col("id") % 3).alias("id_student"),
        F.concat(F.lit("A"), F.col("id") % 1).alias("code_module"), F.concat(F.lit("P"), F.col("id") % 1).alias("code_presentation"), F.lit(1).alias("site_key"),
        F.col("id").cast("int").alias("activity_date"), F.lit(2).alias("total_clicks"),
    )


def _enrollments(spark):
    rows = [(k, k - 1, "A0", "P0", "Pass") for k in (1, 2, 3, 4)]
    return spark.createDataFrame(rows, "student_enrollment_key long, id_student long, code_module string, code_presentation string, final_result string")


def test_clicks_per_enrollment_use_the_partitions_of_the_lookup(spark):
    activity = _activity(spark).repartition(8, "id_student", "code_module", "code_presentation")
    assess = spark.createDataFrame([], "assessment_key long, weight double")
    submissions = spark.createDataFrame([], "student_enrollment_key long, assessment_key long, score double")
    out = analytics.engagement_performance(_enrollments(spark), assess, activity, submissions)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", out._jdf.queryExecution().executedPlan().toString())
    assert not [s for s in shuffles if "activity_date" in s]
    assert {r.student_enrollment_key: (r.total_clicks, r.active_days) for r in out.collect()} == {1: (8, 4), 2: (8, 4), 3: (8, 4), 4: (0, 0)}


def test_weekly_profiles_resolve_activity_once(spark):
    out = models.weekly_profiles(_activity(spark), _enrollments(spark))
    assert "Range (" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r.student_enrollment_key: (r.total_clicks, r.active_weeks) for r in out.collect()} == {1: (8, 2), 2: (8, 2), 3: (8, 2), 4: (0, 0)}


def test_clicks_on_other_sites_are_dropped_before_they_are_shuffled(spark):
    source = TableSource(spark, "")
    course = "code_module string, code_presentation string"
    tables = {
        "student_vle": ([("A", "P", 1, s, "3", "2") for s in (10, 11, 11, 12)] + [("B", "P", 1, 11, "3", "9")],
                        f"{course}, id_student long, id_site long, date string, sum_click string"),
        "vle": ([(s, "A", "P", "quiz", "1", "2") for s in (10, 11, 12)],
                f"id_site long, {course}, activity_type string, week_from string, week_to string"),
        "student_info": ([("A", "P", 1, *["x"] * 9)], f"{course}, id_student long, " + ", ".join(
            f"{c} string" for c in ("gender", "region", "highest_education", "imd_band", "age_band", "num_of_prev_attempts",
                                    "studied_credits", "disability", "final_result"))),
        "student_registration": ([("A", "P", 1, "0", "?")], f"{course}, id_student long, date_registration string, date_unregistration string"),
    }
    for name, (rows, schema) in tables.items():
        source.replace(name, spark.createDataFrame(rows, schema))
    layers = Layers(spark, source)
    out = layers.activity_on(layers.dim_site.where("id_site = 11"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_sum") < plan.index("LeftSemi")  # plans list the last step first
    assert [(r.student_enrollment_key, r.site_key, r.total_clicks) for r in out.collect()] == [(1, 2, 4)]
