"""The check catalogues of the raw, clean and mart layers.

Each suite is a list of ``Block``s (one per dataset) built from the layer's
tables; ``run_suite`` fuses the row-level checks of a block into one scan and
adds not-empty and volume-drift rows per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.functions import is_missing, to_double, to_int
from learnmart.operators import checks as ck
from learnmart.operators.checks import Block

COURSE = ["code_module", "code_presentation"]
ENROLLMENT = ["code_module", "code_presentation", "id_student"]

# Accepted values of the categorical columns, as exported by the source system.
ASSESSMENT_TYPES = ["TMA", "CMA", "Exam"]
ACTIVITY_TYPES = [
    "dataplus", "dualpane", "externalquiz", "folder", "forumng", "glossary", "homepage",
    "htmlactivity", "oucollaborate", "oucontent", "ouelluminate", "ouwiki", "page",
    "questionnaire", "quiz", "repeatactivity", "resource", "sharedsubpage", "subpage", "url",
]
GENDERS = ["M", "F"]
DISABILITY = ["Y", "N"]
FINAL_RESULTS = ["Withdrawn", "Fail", "Pass", "Distinction"]
AGE_BANDS = ["0-35", "35-55", "55<="]
EDUCATION_LEVELS = [
    "A Level or Equivalent", "HE Qualification", "Lower Than A Level", "No Formal quals",
    "Post Graduate Qualification",
]
IMD_BANDS = ["0-10%", "10-20%", "20-30%", "30-40%", "40-50%", "50-60%", "60-70%", "70-80%", "80-90%", "90-100%"]
# The raw export also writes the second band without its sign, and ? when missing.
RAW_IMD_BANDS = IMD_BANDS + ["10-20", "?"]
BANKED = ["0", "1"]

REGISTRATION_DAY_RANGE = (-322, 167)


def _int(c: str):
    return to_int(c)


def raw_blocks(raw: dict[str, DataFrame]) -> list[Block]:
    """57 named checks over the seven raw tables and the cross-table block."""
    courses, assessments, vle = raw["courses"], raw["assessments"], raw["vle"]
    info, reg, subs, clicks = raw["student_info"], raw["student_registration"], raw["student_assessment"], raw["student_vle"]

    length = _int("module_presentation_length")
    weight = to_double("weight")
    score = to_double("score")
    return [
        Block("courses", courses, [
            ck.unique("unique_module_presentation", COURSE),
            ck.not_null("not_null_all_columns", ["code_module", "code_presentation", "module_presentation_length"]),
            ck.in_range("range_length_positive", length, 0, None, null_fails=True, lo_inclusive=False),
        ]),
        Block("assessments", assessments, [
            ck.unique("unique_id_assessment", ["id_assessment"]),
            ck.not_null("not_null_structural", ["id_assessment", *COURSE, "assessment_type", "weight"]),
            ck.foreign_key("fk_to_courses", courses, COURSE),
            ck.in_domain("domain_assessment_type", "assessment_type", ASSESSMENT_TYPES, null_fails=True),
            ck.in_range("range_weight_0_100", weight, 0, 100, null_fails=True),
            ck.parses("format_date_numeric", ["date"]),
            ck.rule("missing_date_only_on_exams", is_missing("date") & (F.col("assessment_type") != "Exam")),
            ck.group_total(
                "weight_sums_per_presentation",
                COURSE,
                {
                    "cont": F.coalesce(F.sum(F.when(F.col("assessment_type").isin("TMA", "CMA"), weight)), F.lit(0.0)),
                    "exam": F.coalesce(F.sum(F.when(F.col("assessment_type") == "Exam", weight)), F.lit(0.0)),
                },
                (F.col("cont") != 100) | (F.col("exam") != 100),
                severity="WARN",
            ),
            ck.measure("measure_missing_due_date", F.count_if(is_missing("date"))),
        ]),
        Block("vle", vle, [
            ck.unique("unique_id_site", ["id_site"]),
            ck.not_null("not_null_structural", ["id_site", *COURSE, "activity_type"]),
            ck.foreign_key("fk_to_courses", courses, COURSE),
            ck.in_domain("domain_activity_type", "activity_type", ACTIVITY_TYPES, severity="WARN"),
            ck.parses("format_week_range_numeric", ["week_from", "week_to"]),
            ck.ordered("consistency_week_from_le_week_to", _int("week_from"), _int("week_to")),
            ck.measure("measure_no_week_range", F.count_if(is_missing("week_from"))),
        ]),
        Block("student_info", info, [
            ck.unique("unique_enrollment_grain", ENROLLMENT),
            ck.not_null("not_null_structural", [*ENROLLMENT, "gender", "final_result"]),
            ck.foreign_key("fk_to_courses", courses, COURSE),
            ck.in_domain("domain_gender", "gender", GENDERS),
            ck.in_domain("domain_final_result", "final_result", FINAL_RESULTS),
            ck.in_domain("domain_disability", "disability", DISABILITY),
            ck.in_domain("domain_age_band", "age_band", AGE_BANDS),
            ck.in_domain("domain_highest_education", "highest_education", EDUCATION_LEVELS),
            ck.in_domain("domain_imd_band_format", "imd_band", [*IMD_BANDS, "?"], severity="WARN"),
            ck.rule(
                "range_attempts_credits",
                _int("num_of_prev_attempts").isNull() | _int("studied_credits").isNull()
                | (_int("num_of_prev_attempts") < 0) | (_int("studied_credits") <= 0),
                check_type="RANGE",
            ),
            ck.no_sentinel(
                "sentinel_in_required_categoricals",
                ["gender", "region", "age_band", "highest_education", "disability", "final_result"],
            ),
            ck.measure("measure_missing_imd_band", F.count_if(is_missing("imd_band"))),
            ck.measure("measure_distinct_students", F.count_distinct("id_student")),
        ]),
        Block("student_registration", reg, [
            ck.unique("unique_enrollment_grain", ENROLLMENT),
            ck.not_null("not_null_keys", ENROLLMENT),
            ck.foreign_key("fk_to_student_info", info, ENROLLMENT),
            ck.parses("format_dates_numeric", ["date_registration", "date_unregistration"]),
            ck.ordered("consistency_unreg_after_reg", _int("date_registration"), _int("date_unregistration")),
            ck.completeness("completeness_date_registration", ["date_registration"], 0.005),
            ck.completeness("completeness_both_dates_missing", ["date_registration", "date_unregistration"], 0.001),
            ck.measure("measure_never_unregistered", F.count_if(is_missing("date_unregistration"))),
        ]),
        Block("student_assessment", subs, [
            ck.unique("unique_submission_grain", ["id_assessment", "id_student"]),
            ck.not_null("not_null_structural", ["id_assessment", "id_student", "date_submitted"]),
            ck.foreign_key("fk_to_assessments", assessments, ["id_assessment"]),
            ck.foreign_key("fk_to_student", info, ["id_student"], distinct=True),
            ck.in_domain("domain_is_banked", "is_banked", BANKED),
            ck.rule(
                "format_range_score",
                ~is_missing("score") & (score.isNull() | (score < 0) | (score > 100)),
                check_type="FORMAT",
            ),
            ck.measure("measure_missing_score", F.count_if(is_missing("score"))),
            ck.measure("measure_banked_scores", F.count_if(F.col("is_banked") == "1")),
        ]),
        Block("student_vle", clicks, [
            ck.not_null("aggregation_key_complete", [*ENROLLMENT, "id_site", "date", "sum_click"]),
            ck.in_range("range_sum_click_positive", _int("sum_click"), 0, None, null_fails=True, lo_inclusive=False),
            ck.parses("format_date_numeric", ["date"]),
            ck.measure("reconciliation_total_clicks", F.sum(_int("sum_click")), check_type="RECONCILIATION"),
            ck.fanout("fanout_ratio_stable", [*ENROLLMENT, "id_site", "date"], 1.0, 2.0, severity="WARN"),
            ck.foreign_key("fk_to_vle", vle, ["id_site"]),
            ck.foreign_key("fk_to_student_info", info, ENROLLMENT),
        ]),
        Block("cross_table", info, [
            ck.cross_table(
                "withdrawal_flag_agrees_with_date",
                reg.select(*ENROLLMENT, "date_unregistration"),
                ENROLLMENT,
                F.coalesce(F.col("final_result") == "Withdrawn", F.lit(False))
                != (F.col("date_unregistration").isNotNull() & ~F.trim(F.col("date_unregistration")).isin("", "?")),
                severity="WARN",
                threshold=0.01,
            ),
            ck.foreign_key("enrollment_keys_match_registration", reg, ENROLLMENT),
        ]),
    ]


def clean_blocks(clean: dict[str, DataFrame], raw: dict[str, DataFrame]) -> list[Block]:
    """53 named checks over the clean tables, plus nine cross-table and reconciliation rows."""
    courses, assessments, vle = clean["courses"], clean["assessments"], clean["vle"]
    info, reg, subs, clicks = (
        clean["student_info"], clean["student_registration"], clean["student_assessment"], clean["student_vle"]
    )

    def submission_enrollment(df: DataFrame) -> DataFrame:
        # Submissions reach their course through the assessment, then look for the enrollment.
        via = df.select("id_student", "id_assessment").join(
            assessments.select("id_assessment", *COURSE).dropDuplicates(["id_assessment"]), "id_assessment", "left"
        )
        keys = info.select(*ENROLLMENT).distinct().withColumn("_found", F.lit(True))
        # Only submissions whose assessment is known can be checked this way.
        reached = F.col("code_module").isNotNull() | F.col("code_presentation").isNotNull()
        return via.join(keys, ENROLLMENT, "left").agg(
            F.count_if(reached & F.col("_found").isNull()).cast("bigint").alias("fail_count"),
            F.count(F.lit(1)).cast("bigint").alias("total_count"),
            F.lit(None).cast("double").alias("metric_value"),
        )

    blocks = [
        Block("courses", courses, [
            ck.unique("unique_module_presentation", COURSE),
            ck.not_null("not_null_code_module", ["code_module"]),
            ck.not_null("not_null_code_presentation", ["code_presentation"]),
            ck.not_null("not_null_module_presentation_length", ["module_presentation_length"]),
            ck.in_range("range_module_presentation_length", F.col("module_presentation_length"), 0, None,
                        lo_inclusive=False),
        ]),
        Block("assessments", assessments, [
            ck.unique("unique_id_assessment", ["id_assessment"]),
            ck.not_null("not_null_id_assessment", ["id_assessment"]),
            ck.not_null("not_null_assessment_type", ["assessment_type"]),
            ck.in_domain("domain_assessment_type", "assessment_type", ASSESSMENT_TYPES),
            ck.not_null("not_null_weight", ["weight"]),
            ck.in_range("range_weight", F.col("weight"), 0, 100, severity="WARN", threshold=0.01),
            ck.flag_agrees("flag_has_missing_due_date", "has_missing_due_date", F.col("due_day_offset").isNull()),
            ck.measure("measure_missing_due_date", F.count_if(F.col("has_missing_due_date"))),
            ck.foreign_key("referential_to_courses", courses, COURSE),
        ]),
        Block("vle", vle, [
            ck.unique("unique_id_site", ["id_site"]),
            ck.not_null("not_null_id_site", ["id_site"]),
            ck.not_null("not_null_activity_type", ["activity_type"]),
            ck.flag_agrees(
                "flag_has_missing_week_boundaries", "has_missing_week_boundaries",
                F.col("week_from").isNull() | F.col("week_to").isNull(),
            ),
            ck.measure("measure_no_week_range", F.count_if(F.col("has_missing_week_boundaries"))),
            ck.foreign_key("referential_to_courses", courses, COURSE),
        ]),
        Block("student_info", info, [
            ck.unique("unique_student_enrollment", ENROLLMENT),
            ck.not_null("not_null_id_student", ["id_student"]),
            ck.not_null("not_null_final_result", ["final_result"]),
            ck.in_domain("domain_final_result", "final_result", FINAL_RESULTS),
            ck.flag_agrees("flag_has_missing_imd_band", "has_missing_imd_band", F.col("imd_band").isNull()),
            ck.measure("measure_missing_imd_band", F.count_if(F.col("has_missing_imd_band"))),
            ck.in_range("range_num_of_prev_attempts", F.col("num_of_prev_attempts"), 0, None, severity="WARN",
                        threshold=0.01),
            ck.in_range("range_studied_credits", F.col("studied_credits"), 0, None, severity="WARN", threshold=0.01,
                        lo_inclusive=False),
            ck.measure("measure_distinct_students", F.count_distinct("id_student")),
            ck.foreign_key("referential_to_courses", courses, COURSE),
        ]),
        Block("student_registration", reg, [
            ck.unique("unique_student_enrollment", ENROLLMENT),
            ck.not_null("not_null_id_student", ["id_student"]),
            ck.not_null("not_null_date_registration", ["date_registration"], threshold=0.005),
            ck.flag_agrees("flag_completed_course", "completed_course", F.col("date_unregistration").isNull()),
            ck.measure("measure_completed_course", F.count_if(F.col("completed_course"))),
            ck.in_range("range_date_registration", F.col("date_registration"), *REGISTRATION_DAY_RANGE,
                        severity="WARN", threshold=0.01),
            ck.ordered("range_date_unregistration", F.col("date_registration"), F.col("date_unregistration"),
                       check_type="RANGE", severity="WARN", threshold=0.01),
            ck.foreign_key("referential_to_student_info", info, ENROLLMENT),
        ]),
        Block("student_assessment", subs, [
            ck.unique("unique_submission", ["id_assessment", "id_student"]),
            ck.not_null("not_null_id_assessment", ["id_assessment"]),
            ck.not_null("not_null_id_student", ["id_student"]),
            ck.in_range("range_score", F.col("score"), 0, 100, severity="WARN", threshold=0.01),
            ck.measure("measure_missing_score", F.count_if(F.col("score").isNull())),
            ck.measure("measure_banked_scores", F.count_if(F.col("is_banked") == 1)),
            ck.foreign_key("referential_to_assessments", assessments, ["id_assessment"]),
            ck.dataset_check("referential_to_student_info", "REFERENTIAL", submission_enrollment),
        ]),
        Block("student_vle", clicks, [
            ck.unique("unique_student_site_date", ["id_student", *COURSE, "id_site", "date"]),
            ck.not_null("not_null_pk_components", ["id_student", *COURSE, "id_site", "date"]),
            ck.not_null("not_null_sum_click", ["sum_click"]),
            ck.in_range("range_sum_click", F.col("sum_click"), 0, None),
            ck.measure("measure_multiple_records", F.count_if(F.col("had_multiple_records"))),
            ck.foreign_key("referential_to_vle", vle, ["id_site"]),
            ck.foreign_key("referential_to_student_info", info, ENROLLMENT),
        ]),
    ]
    # Row counts must match raw, except clicks, which may only shrink when rows are merged.
    for b in blocks:
        mode = "shrink" if b.dataset == "student_vle" else "equal"
        b.checks.append(ck.reconcile_count("reconcile_row_count_vs_raw", raw[b.dataset], mode))
    blocks[-1].checks.append(
        ck.reconcile_sum(
            "reconciliation_total_clicks", F.col("sum_click"), raw["student_vle"], to_int("sum_click")
        )
    )
    blocks.append(
        Block("cross_table", info, [
            ck.cross_table(
                "withdrawal_flag_agrees_with_date",
                reg.select(*ENROLLMENT, "completed_course"),
                ENROLLMENT,
                (F.col("final_result") == "Withdrawn") == F.col("completed_course"),
                how="inner",
                severity="WARN",
            ),
        ])
    )
    return blocks


def mart_blocks(
    mart: dict[str, DataFrame], clean: dict[str, DataFrame], raw: dict[str, DataFrame], tables: set[str]
) -> list[Block]:
    """48 named checks over the five mart tables and the cross-layer block.

    ``tables`` names the mart tables that exist, for the table-existence check.
    """
    enroll, assess, site = mart["dim_student_enrollment"], mart["dim_assessment"], mart["dim_site"]
    fa, fact = mart["fact_assessment"], mart["fact_activity"]

    def resolves(dim: DataFrame, key: str, name: str) -> ck.Check:
        # A NULL key counts as unresolved.
        return ck.foreign_key(name, dim, [key])

    def layer_count(name: str, table: DataFrame, raw_table: DataFrame) -> ck.Check:
        # Row delta between a raw table and the mart table built from it.
        delta = ck.reconcile_count(name, raw_table, "delta")
        return ck.Check(name, "RECONCILIATION", details=delta.details, evaluate=lambda _df: delta.evaluate(table))

    raw_clicks = to_int("sum_click")
    return [
        Block("dim_student_enrollment", enroll, [
            ck.unique("unique_surrogate_key", ["student_enrollment_key"]),
            ck.unique("unique_natural_key", ENROLLMENT),
            ck.not_null("not_null_keys", ["student_enrollment_key", *ENROLLMENT]),
            ck.reconcile_count("rowcount_matches_clean", clean["student_info"], "delta"),
            ck.in_domain("domain_final_result", "final_result", FINAL_RESULTS),
            ck.in_domain("domain_imd_band_format", "imd_band", IMD_BANDS, severity="WARN"),
            ck.measure("measure_distinct_students", F.count_distinct("id_student")),
            ck.unreferenced("measure_enrollments_with_zero_activity", fact, "student_enrollment_key"),
        ]),
        Block("dim_assessment", assess, [
            ck.unique("unique_surrogate_key", ["assessment_key"]),
            ck.unique("unique_natural_key", ["id_assessment"]),
            ck.not_null("not_null_keys", ["assessment_key", "id_assessment", *COURSE]),
            ck.reconcile_count("rowcount_matches_clean", clean["assessments"], "delta"),
            ck.in_domain("domain_assessment_type", "assessment_type", ASSESSMENT_TYPES),
            ck.unreferenced("measure_assessments_with_no_submissions", fa, "assessment_key"),
        ]),
        Block("dim_site", site, [
            ck.unique("unique_surrogate_key", ["site_key"]),
            ck.unique("unique_natural_key", ["id_site"]),
            ck.not_null("not_null_keys", ["site_key", "id_site"]),
            ck.reconcile_count("rowcount_matches_clean", clean["vle"], "delta"),
            ck.in_domain("domain_activity_type", "activity_type", ACTIVITY_TYPES, severity="WARN"),
            ck.unreferenced("measure_sites_with_no_activity", fact, "site_key"),
        ]),
        Block("fact_assessment", fa, [
            ck.unique("unique_surrogate_key", ["fact_assessment_key"]),
            ck.unique("unique_declared_grain", ["student_enrollment_key", "assessment_key"]),
            ck.not_null("fk_enrollment_not_null", ["student_enrollment_key"]),
            ck.not_null("fk_assessment_not_null", ["assessment_key"]),
            resolves(enroll, "student_enrollment_key", "fk_enrollment_resolves"),
            resolves(assess, "assessment_key", "fk_assessment_resolves"),
            ck.reconcile_count("rowcount_matches_clean", clean["student_assessment"], "delta"),
            ck.reconcile_sum("reconcile_score_total", F.round(F.col("score"), 2), clean["student_assessment"],
                             F.round(F.col("score"), 2), metric="self"),
            ck.measure("measure_banked_scores", F.count_if(F.col("is_banked") == 1)),
            ck.measure("measure_null_scores", F.count_if(F.col("score").isNull())),
            ck.two_paths("conformance_module_agrees_both_paths", enroll, "student_enrollment_key", assess,
                         "assessment_key", COURSE),
        ]),
        Block("fact_activity", fact, [
            ck.unique("unique_surrogate_key", ["fact_activity_key"], in_order=True),
            ck.unique("unique_declared_grain", ["student_enrollment_key", "site_key", "activity_date"], in_order=True),
            ck.not_null("fk_enrollment_not_null", ["student_enrollment_key"]),
            ck.not_null("fk_site_not_null", ["site_key"]),
            resolves(enroll, "student_enrollment_key", "fk_enrollment_resolves"),
            resolves(site, "site_key", "fk_site_resolves"),
            ck.reconcile_count("rowcount_matches_clean", clean["student_vle"], "delta"),
            ck.in_range("range_total_clicks_positive", F.col("total_clicks"), 0, None, null_fails=True,
                        lo_inclusive=False),
            ck.reconcile_sum("reconcile_clicks_vs_clean", F.col("total_clicks"), clean["student_vle"],
                             F.col("sum_click"), mode="delta", metric="self"),
            ck.two_paths("conformance_module_agrees_both_paths", enroll, "student_enrollment_key", site, "site_key",
                         COURSE),
        ]),
        Block("cross_layer", fact, [
            ck.reconcile_sum("clicks_raw_to_mart", F.col("total_clicks"), raw["student_vle"], raw_clicks,
                             mode="delta"),
            layer_count("enrollments_raw_to_mart", enroll, raw["student_info"]),
            layer_count("submissions_raw_to_mart", fa, raw["student_assessment"]),
            layer_count("assessments_raw_to_mart", assess, raw["assessments"]),
            layer_count("sites_raw_to_mart", site, raw["vle"]),
            ck.measure("measure_activity_day_range", F.min("activity_date")),
            ck.table_exists("dim_course_exists", "dim_course", tables, severity="WARN"),
        ]),
    ]
