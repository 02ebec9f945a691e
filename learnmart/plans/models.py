"""Learning models over the warehouse, trained with Spark ML.

Features are built with DataFrame aggregations (one row per enrollment) and
the models are Spark ML estimators, so training and scoring run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.functions import course_week, to_double, to_int, to_long
from learnmart.operators import bounded_broadcast, unique_lookup
from learnmart.plans.analytics import per_enrollment
from learnmart.plans.suites import ACTIVITY_TYPES
from learnmart.session import materialize

ENROLLMENT = ["code_module", "code_presentation", "id_student"]


def weekly_profiles(activity: DataFrame, dim_enroll: DataFrame) -> DataFrame:
    """One row per enrollment with log-scaled clicks per course week (zeros for inactive enrollments)."""
    rows = activity.where(F.col("student_enrollment_key").isNotNull())
    per_week = rows.groupBy(*per_enrollment(activity), course_week("activity_date").alias("wk")).agg(F.sum("total_clicks").alias("c"))
    # Read twice, for the weeks that occur and for the profiles, so the activity is resolved only once.
    per_week = materialize(per_week.select("student_enrollment_key", "wk", "c"), "clicks-per-week")
    # Every week with clicks has a place, so a stray late day adds one place. Clicks without a day count in the total only.
    weeks = sorted(r["wk"] for r in per_week.where("wk IS NOT NULL").select("wk").distinct().collect()) or [0]
    by_week = F.map_from_entries(F.collect_list(F.when(F.col("wk").isNotNull(), F.struct("wk", F.coalesce("c", F.lit(0)).alias("c")))))
    profiles = per_week.groupBy("student_enrollment_key").agg(F.sum("c").alias("_total"), by_week.alias("_weeks"))
    base = dim_enroll.select("student_enrollment_key", "id_student", "code_module", "code_presentation")
    rows = base.join(profiles, "student_enrollment_key", "left")
    clicks = F.transform(F.lit(weeks).cast("array<bigint>"), lambda w: F.coalesce(F.element_at("_weeks", w), F.lit(0)).cast("double"))
    return rows.withColumn("_clicks", clicks).select(
        "student_enrollment_key",
        "id_student",
        "code_module",
        "code_presentation",
        F.coalesce("_total", F.lit(0)).cast("bigint").alias("total_clicks"),
        F.size(F.filter("_clicks", lambda c: c > 0)).alias("active_weeks"),
        array_to_vector(F.transform("_clicks", F.log1p)).alias("features"),
    )


def engagement_clusters(activity: DataFrame, dim_enroll: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster enrollments by weekly click pattern with k-means, iterating until centres settle.

    Clusters are renumbered by mean total clicks (0 = least engaged) so labels
    are stable across runs.
    """
    profiles = materialize(weekly_profiles(activity, dim_enroll), "profiles")
    # Without a tolerance, training ends when no centre moves any more.
    model = KMeans(k=k, seed=seed, maxIter=10_000, tol=0.0, featuresCol="features", predictionCol="_c").fit(profiles)
    scored = model.transform(profiles)
    order = scored.groupBy("_c").agg(F.avg("total_clicks").alias("_m"))
    ranks = order.select("_c", F.row_number().over(_rank_window()).alias("_r"))
    out = scored.join(F.broadcast(ranks), "_c")
    return out.select(
        "student_enrollment_key",
        "id_student",
        "code_module",
        "code_presentation",
        (F.col("_r") - 1).cast("int").alias("cluster"),
        "total_clicks",
        F.col("active_weeks").cast("int").alias("active_weeks"),
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy("_m", "_c")


# Features of the early-withdrawal model may use only the first four weeks.
EARLY_DAYS = 28
DEMOGRAPHICS = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]


def early_features(
    info_clean: DataFrame, clicks_raw: DataFrame, vle_raw: DataFrame, submissions_raw: DataFrame, assessments_raw: DataFrame
) -> DataFrame:
    """Per enrollment: demographics, clicks by activity type up to day 28, and early submissions.

    Unregistration days and anything after day 28 are not used.
    """
    sites = bounded_broadcast(
        unique_lookup(vle_raw.withColumn("id_site", to_long("id_site")), ["id_site"], ["activity_type"])
    )
    day = to_int("date")
    clicks = clicks_raw.select(
        "code_module",
        "code_presentation",
        to_long("id_student").alias("id_student"),
        to_long("id_site").alias("id_site"),
        day.alias("day"),
        to_int("sum_click").alias("c"),
    ).where(F.col("day") <= EARLY_DAYS)
    clicks = clicks.join(sites, "id_site", "left").withColumn(
        "activity_type", F.lower(F.trim(F.coalesce(F.col("activity_type"), F.lit("unknown"))))
    )
    # Clicks on types beyond the accepted ones share a feature.
    types = [*ACTIVITY_TYPES, "unknown", "other"]
    clicks = clicks.withColumn("activity_type", F.when(F.col("activity_type").isin(types), F.col("activity_type")).otherwise("other"))
    by_type = clicks.groupBy(*ENROLLMENT).pivot("activity_type", types).agg(F.sum("c"))
    totals = clicks.groupBy(*ENROLLMENT).agg(
        F.sum("c").alias("early_clicks"),
        F.count_distinct("day").alias("early_days"),
        F.sum(F.when(F.col("day") < 0, F.col("c"))).alias("pre_course_clicks"),
        F.max("day").alias("last_early_day"),
    )
    courses = bounded_broadcast(
        unique_lookup(assessments_raw.withColumn("id_assessment", to_long("id_assessment")), ["id_assessment"],
                      ["code_module", "code_presentation"])
    )
    subs = submissions_raw.select(
        to_long("id_assessment").alias("id_assessment"),
        to_long("id_student").alias("id_student"),
        to_int("date_submitted").alias("submitted"),
        to_double("score").alias("score"),
    ).where(F.col("submitted") <= EARLY_DAYS).join(courses, "id_assessment")
    sub_feats = subs.groupBy(*ENROLLMENT).agg(
        F.count(F.lit(1)).alias("early_submissions"),
        F.avg("score").alias("early_mean_score"),
        F.min("score").alias("early_min_score"),
    )
    base = info_clean.select(
        *ENROLLMENT,
        *DEMOGRAPHICS,
        F.coalesce(F.col("num_of_prev_attempts"), F.lit(0)).cast("double").alias("attempts"),
        F.coalesce(F.col("studied_credits"), F.lit(0)).cast("double").alias("credits"),
        (F.col("final_result") == "Withdrawn").cast("double").alias("label"),
    )
    feats = base.join(totals, ENROLLMENT, "left").join(by_type, ENROLLMENT, "left").join(sub_feats, ENROLLMENT, "left")
    numeric = ["early_clicks", "early_days", "pre_course_clicks", "early_submissions"] + types
    for c in numeric:
        feats = feats.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("double"))
    feats = (
        feats.withColumn("last_early_day", F.coalesce(F.col("last_early_day"), F.lit(-30)).cast("double"))
        .withColumn("early_mean_score", F.coalesce(F.col("early_mean_score"), F.lit(-1.0)))
        .withColumn("early_min_score", F.coalesce(F.col("early_min_score"), F.lit(-1.0)))
    )
    for c in DEMOGRAPHICS:
        feats = feats.withColumn(c, F.coalesce(F.col(c), F.lit("missing")))
    return feats


def withdrawal_risk(features: DataFrame, seed: int = 11) -> DataFrame:
    """Train on even student ids, score odd ones; risk is the predicted withdrawal probability."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in DEMOGRAPHICS]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in DEMOGRAPHICS], outputCols=[f"{c}_oh" for c in DEMOGRAPHICS])
    numeric = [
        c for c in features.columns
        if c not in (*ENROLLMENT, *DEMOGRAPHICS, "label")
    ]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_oh" for c in DEMOGRAPHICS], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    train = features.where(F.col("id_student") % 2 == 0)
    test = features.where(F.col("id_student") % 2 == 1)
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(train)
    scored = model.transform(test)
    return scored.select(
        *ENROLLMENT, vector_to_array(F.col("probability")).getItem(1).alias("risk")
    )
