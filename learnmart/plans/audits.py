"""Focused quality audits: each answers one question about a layer as a small table.

They reuse the check vocabulary (missing values, parse failures, orphans,
reconciliations) but report counts per table or column instead of scored
result rows. Per-column audits unpivot the columns with ``explode`` so one
scan serves every column of a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.functions import is_missing, to_double, to_int
from learnmart.operators import checks as ck
from learnmart.operators.aggregates import repeated_keys
from learnmart.operators.checks import status_expr
from learnmart.plans.suites import (
    ACTIVITY_TYPES,
    AGE_BANDS,
    ASSESSMENT_TYPES,
    BANKED,
    DISABILITY,
    EDUCATION_LEVELS,
    ENROLLMENT,
    FINAL_RESULTS,
    GENDERS,
    RAW_IMD_BANDS,
)
from learnmart.sources import RAW_TABLES

COURSE = ["code_module", "code_presentation"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_all() -> Column:
    return F.count(F.lit(1))


# Accepted sets of the raw categorical columns: (table, column, values).
DOMAINS = [
    ("assessments", "assessment_type", ASSESSMENT_TYPES),
    ("vle", "activity_type", ACTIVITY_TYPES),
    ("student_info", "gender", GENDERS),
    ("student_info", "disability", DISABILITY),
    ("student_info", "final_result", FINAL_RESULTS),
    ("student_info", "age_band", AGE_BANDS),
    ("student_info", "highest_education", EDUCATION_LEVELS),
    ("student_info", "imd_band", RAW_IMD_BANDS),
    ("student_assessment", "is_banked", BANKED),
]


def domain_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw categorical values outside their accepted set (exact text; NULL passes)."""
    frames = []
    by_table: dict[str, list[tuple[str, list[str]]]] = {}
    for table, col, values in DOMAINS:
        by_table.setdefault(table, []).append((col, values))
    for table, cols in by_table.items():
        aggs = [_count_all().alias("total")] + [
            F.count_if(~F.col(c).isin(*v)).alias(f"_v_{c}") for c, v in cols
        ]
        wide = raw[table].agg(*aggs)
        structs = [
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_v_{c}").alias("violations"), F.col("total"))
            for c, _ in cols
        ]
        frames.append(wide.select(F.inline(F.array(*structs))))
    return _union(frames)


# Numeric text columns: (table, column, type, lower bound, upper bound, lower bound inclusive).
NUMERIC_COLUMNS = [
    ("courses", "module_presentation_length", "int", 0, None, False),
    ("assessments", "date", "int", None, None, True),
    ("assessments", "weight", "double", 0, 100, True),
    ("vle", "week_from", "int", None, None, True),
    ("vle", "week_to", "int", None, None, True),
    ("student_info", "num_of_prev_attempts", "int", 0, None, True),
    ("student_info", "studied_credits", "int", 0, None, False),
    ("student_registration", "date_registration", "int", None, None, True),
    ("student_registration", "date_unregistration", "int", None, None, True),
    ("student_assessment", "date_submitted", "int", None, None, True),
    ("student_assessment", "score", "double", 0, 100, True),
    ("student_vle", "date", "int", None, None, True),
    ("student_vle", "sum_click", "int", 1, None, True),
]


def format_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Present numeric text that does not parse, or parses outside its documented range."""
    frames = []
    tables: dict[str, list] = {}
    for spec in NUMERIC_COLUMNS:
        tables.setdefault(spec[0], []).append(spec)
    for table, specs in tables.items():
        aggs = []
        for _, col, dtype, lo, hi, lo_inc in specs:
            present = ~is_missing(col)
            parsed = F.col(col).try_cast(dtype)
            out = F.lit(False)
            if lo is not None:
                out = out | ((parsed < lo) if lo_inc else (parsed <= lo))
            if hi is not None:
                out = out | (parsed > hi)
            aggs += [
                F.count_if(present).alias(f"_p_{col}"),
                F.count_if(present & parsed.isNull()).alias(f"_u_{col}"),
                F.count_if(present & parsed.isNotNull() & out).alias(f"_o_{col}"),
            ]
        wide = raw[table].agg(*aggs)
        structs = [
            F.struct(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.col(f"_p_{col}").alias("present"), F.col(f"_u_{col}").alias("unparseable"),
                F.col(f"_o_{col}").alias("out_of_range"),
            )
            for _, col, *_rest in specs
        ]
        frames.append(wide.select(F.inline(F.array(*structs))))
    return _union(frames)


def reversed_ranges(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows whose start exceeds their end: site week ranges and registration periods."""

    def one(table: str, start: str, end: str) -> DataFrame:
        s, e = to_int(start), to_int(end)
        both = s.isNotNull() & e.isNotNull()
        return raw[table].agg(
            F.lit(table).alias("table_name"),
            F.count_if(both & (s > e)).alias("violations"),
            F.count_if(both).alias("both_present"),
        )

    return one("vle", "week_from", "week_to").unionByName(
        one("student_registration", "date_registration", "date_unregistration")
    )


def registration_completeness(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing registration days scored against their tolerances (0.5% one day, 0.1% both)."""
    reg = raw["student_registration"]
    one = is_missing("date_registration")
    both = one & is_missing("date_unregistration")
    wide = reg.agg(_count_all().alias("t"), F.count_if(one).alias("a"), F.count_if(both).alias("b"))
    rows = wide.select(
        F.inline(
            F.array(
                F.struct(F.lit("completeness_date_registration").alias("check_name"), F.col("a").alias("fail_count"),
                         F.col("t").alias("total_count"), F.lit(0.005).alias("threshold_pct")),
                F.struct(F.lit("completeness_both_dates_missing").alias("check_name"), F.col("b").alias("fail_count"),
                         F.col("t").alias("total_count"), F.lit(0.001).alias("threshold_pct")),
            )
        )
    )
    rows = rows.withColumn(
        "fail_pct", F.try_divide(F.col("fail_count").cast("double"), F.col("total_count").cast("double"))
    ).withColumn("severity", F.lit("FAIL"))
    return rows.select(
        "check_name", "fail_count", "total_count", "fail_pct", "threshold_pct", status_expr("raw").alias("status")
    )


def flag_agreement(clean: dict[str, DataFrame]) -> DataFrame:
    """Clean quality flags that disagree with the column they describe."""
    specs = [
        ("assessments", "has_missing_due_date", F.col("due_day_offset").isNull()),
        ("vle", "has_missing_week_boundaries", F.col("week_from").isNull() | F.col("week_to").isNull()),
        ("student_info", "has_missing_imd_band", F.col("imd_band").isNull()),
        ("student_registration", "completed_course", F.col("date_unregistration").isNull()),
    ]
    return _union(
        [
            clean[t].agg(
                F.lit(t).alias("table_name"),
                F.lit(flag).alias("flag"),
                F.count_if(~F.col(flag).eqNullSafe(cond)).alias("disagreements"),
                _count_all().alias("total"),
            )
            for t, flag, cond in specs
        ]
    )


def _key_resolution(fact: DataFrame, fact_name: str, key: str, dim: DataFrame) -> DataFrame:
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_found", F.lit(True))
    j = fact.groupBy(key).agg(_count_all().alias("_n")).join(keys, key, "left")
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
    return j.agg(
        F.lit(fact_name).alias("fact"),
        F.lit(key).alias("key_column"),
        rows(F.col(key).isNull()).alias("null_keys"),
        rows(F.col("_found").isNull()).alias("unresolved"),
        rows(F.lit(True)).alias("total"),
    )


def fact_key_resolution(mart: dict[str, DataFrame]) -> DataFrame:
    """Fact foreign keys that are NULL or point at no dimension row."""
    return _union(
        [
            _key_resolution(mart["fact_assessment"], "fact_assessment", "student_enrollment_key",
                            mart["dim_student_enrollment"]),
            _key_resolution(mart["fact_assessment"], "fact_assessment", "assessment_key", mart["dim_assessment"]),
            _key_resolution(mart["fact_activity"], "fact_activity", "student_enrollment_key",
                            mart["dim_student_enrollment"]),
            _key_resolution(mart["fact_activity"], "fact_activity", "site_key", mart["dim_site"]),
        ]
    )


# Declared column tests on mart keys: (table, column, test).
MART_KEY_TESTS = [
    ("dim_student_enrollment", "student_enrollment_key", "not_null"),
    ("dim_student_enrollment", "id_student", "not_null"),
    ("dim_student_enrollment", "code_module", "not_null"),
    ("dim_student_enrollment", "code_presentation", "not_null"),
    ("dim_assessment", "assessment_key", "not_null"),
    ("dim_assessment", "id_assessment", "not_null"),
    ("dim_site", "site_key", "not_null"),
    ("fact_assessment", "fact_assessment_key", "not_null"),
    ("fact_activity", "fact_activity_key", "not_null"),
    ("dim_student_enrollment", "student_enrollment_key", "unique"),
    ("dim_assessment", "assessment_key", "unique"),
    ("dim_assessment", "id_assessment", "unique"),
    ("dim_site", "site_key", "unique"),
    ("fact_assessment", "fact_assessment_key", "unique"),
    ("fact_activity", "fact_activity_key", "unique"),
]


# Keys that number the rows of a fact in the order in which they are stored.
RUNNING_KEYS = ("fact_assessment_key", "fact_activity_key")


def mart_key_tests(mart: dict[str, DataFrame]) -> DataFrame:
    """The declared not-null and unique tests on the mart's key columns."""
    return column_tests(mart, MART_KEY_TESTS)


def column_tests(tables: dict[str, DataFrame], spec: list[tuple[str, str, str]]) -> DataFrame:
    """Declarative column tests, one row per (table, column, test).

    ``not_null`` counts NULL rows; ``unique`` counts non-NULL values that occur
    more than once (NULLs are ignored, as in the usual warehouse test). Keys
    that number the rows are not shuffled one by one for that.
    """
    frames = []
    for table, col, test in spec:
        df = tables[table]
        if test == "not_null":
            failures = df.agg(F.count_if(F.col(col).isNull()).alias("failures"))
        elif col in RUNNING_KEYS:
            failures = repeated_keys(df.where(F.col(col).isNotNull()), [col]).agg(_count_all().alias("failures"))
        else:
            groups = df.where(F.col(col).isNotNull()).groupBy(col).agg(_count_all().alias("_n"))
            failures = groups.agg(F.count_if(F.col("_n") > 1).alias("failures"))
        frames.append(
            failures.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                            F.lit(test).alias("test"), F.col("failures").cast("bigint").alias("failures"))
        )
    return _union(frames)


def unreferenced_dimension_rows(mart: dict[str, DataFrame]) -> DataFrame:
    """Dimension rows that no fact row points to."""

    def one(name: str, dim: DataFrame, fact: DataFrame, key: str) -> DataFrame:
        used = fact.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_used", F.lit(True))
        return dim.select(key).join(used, key, "left").agg(
            F.lit(name).alias("dataset"),
            F.count_if(F.col("_used").isNull()).alias("unreferenced"),
            _count_all().alias("dimension_rows"),
        )

    return _union(
        [
            one("dim_student_enrollment", mart["dim_student_enrollment"], mart["fact_activity"],
                "student_enrollment_key"),
            one("dim_assessment", mart["dim_assessment"], mart["fact_assessment"], "assessment_key"),
            one("dim_site", mart["dim_site"], mart["fact_activity"], "site_key"),
        ]
    )


def weight_sum_violations(assessments_raw: DataFrame) -> DataFrame:
    """Courses whose continuous-assessment or exam weights do not add up to exactly 100."""
    w = to_double("weight")
    t = F.col("assessment_type")
    groups = assessments_raw.groupBy(*COURSE).agg(
        F.coalesce(F.sum(F.when(t.isin("TMA", "CMA"), w)), F.lit(0.0)).alias("continuous_weight"),
        F.coalesce(F.sum(F.when(t == "Exam", w)), F.lit(0.0)).alias("exam_weight"),
    )
    return groups.where((F.col("continuous_weight") != 100) | (F.col("exam_weight") != 100))


def withdrawal_disagreements(info_raw: DataFrame, registration_raw: DataFrame) -> DataFrame:
    """Raw enrollments whose final result and unregistration day disagree about withdrawal."""
    reg = registration_raw.select(*ENROLLMENT, "date_unregistration").dropDuplicates(ENROLLMENT)
    j = info_raw.select(*ENROLLMENT, "final_result").join(reg, ENROLLMENT, "left")
    day = F.col("date_unregistration")
    present = day.isNotNull() & ~F.trim(day).isin("", "?")
    withdrawn = F.coalesce(F.col("final_result") == "Withdrawn", F.lit(False))
    return j.where(withdrawn != present).select(
        "code_module", "code_presentation", "id_student", "final_result", "date_unregistration"
    )


def course_conformance_two_paths(mart: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose course differs between the two dimensions they reference."""
    enroll = mart["dim_student_enrollment"].select(
        "student_enrollment_key", F.col("code_module").alias("_em"), F.col("code_presentation").alias("_ep")
    )

    def one(name: str, fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
        other = dim.select(key, F.col("code_module").alias("_om"), F.col("code_presentation").alias("_op"))
        pairs = fact.groupBy("student_enrollment_key", key).agg(_count_all().alias("_n"))
        j = pairs.join(enroll, "student_enrollment_key").join(other, key)
        rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
        bad = ~F.col("_em").eqNullSafe(F.col("_om")) | ~F.col("_ep").eqNullSafe(F.col("_op"))
        return j.agg(F.lit(name).alias("dataset"), rows(bad).alias("mismatches"), rows(F.lit(True)).alias("checked"))

    return one("fact_assessment", mart["fact_assessment"], mart["dim_assessment"], "assessment_key").unionByName(
        one("fact_activity", mart["fact_activity"], mart["dim_site"], "site_key")
    )


# Raw sentinel column and the clean column it becomes: (table, raw column, clean column).
SENTINEL_COLUMNS = [
    ("assessments", "date", "due_day_offset"),
    ("vle", "week_from", "week_from"),
    ("vle", "week_to", "week_to"),
    ("student_info", "imd_band", "imd_band"),
    ("student_registration", "date_registration", "date_registration"),
    ("student_registration", "date_unregistration", "date_unregistration"),
    ("student_assessment", "score", "score"),
]


def null_conservation(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Every raw ``?`` should become exactly one clean NULL, column by column."""
    frames = []
    for table, raw_col, clean_col in SENTINEL_COLUMNS:
        r = raw[table].agg(F.count_if(F.col(raw_col) == "?").alias("raw_sentinels"))
        c = clean[table].agg(F.count_if(F.col(clean_col).isNull()).alias("clean_nulls"))
        frames.append(
            r.crossJoin(c).select(
                F.lit(table).alias("table_name"),
                F.lit(raw_col).alias("column_name"),
                "raw_sentinels",
                "clean_nulls",
                (F.col("raw_sentinels") == F.col("clean_nulls")).alias("conserved"),
            )
        )
    return _union(frames)


def click_total_reconciliation(clicks_raw: DataFrame, clicks_clean: DataFrame, activity: DataFrame) -> DataFrame:
    """Total clicks in raw, clean and mart, with null-safe PASS/FAIL comparisons."""
    r = clicks_raw.agg(F.sum(to_int("sum_click")).cast("bigint").alias("raw_total"))
    c = clicks_clean.agg(F.sum("sum_click").cast("bigint").alias("clean_total"))
    m = activity.agg(F.sum("total_clicks").cast("bigint").alias("mart_total"))
    j = r.crossJoin(c).crossJoin(m)
    clean_ok = F.col("clean_total").eqNullSafe(F.col("raw_total"))
    mart_ok = F.col("mart_total").eqNullSafe(F.col("clean_total")) & F.col("mart_total").eqNullSafe(F.col("raw_total"))
    return j.select(
        "raw_total",
        "clean_total",
        "mart_total",
        F.when(clean_ok, "PASS").otherwise("FAIL").alias("clean_status"),
        F.when(mart_ok, "PASS").otherwise("FAIL").alias("mart_status"),
    )


# Mart table built from each raw table, where there is one.
MART_OF = {
    "student_info": "dim_student_enrollment",
    "assessments": "dim_assessment",
    "vle": "dim_site",
    "student_assessment": "fact_assessment",
    "student_vle": "fact_activity",
}


def row_count_reconciliation(
    raw: dict[str, DataFrame], clean: dict[str, DataFrame], mart: dict[str, DataFrame]
) -> DataFrame:
    frames = []
    for name in RAW_TABLES:
        r = raw[name].agg(_count_all().alias("raw_rows"))
        c = clean[name].agg(_count_all().alias("clean_rows"))
        if name in MART_OF:
            m = mart[MART_OF[name]].agg(_count_all().cast("bigint").alias("mart_rows"))
        else:
            m = r.select(F.lit(None).cast("bigint").alias("mart_rows"))
        j = r.crossJoin(c).crossJoin(m)
        clean_bad = (F.col("clean_rows") > F.col("raw_rows")) if name == "student_vle" else (
            F.col("clean_rows") != F.col("raw_rows")
        )
        mart_bad = F.col("mart_rows").isNotNull() & (F.col("mart_rows") != F.col("clean_rows"))
        frames.append(
            j.select(
                F.lit(name).alias("dataset"), "raw_rows", "clean_rows", "mart_rows",
                F.when(clean_bad | mart_bad, "FAIL").otherwise("PASS").alias("status"),
            )
        )
    return _union(frames)


def raw_counts(raw: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [table.agg(_count_all().alias("n")).select(F.lit(name).alias("dataset"), "n") for name, table in raw.items()]
    )


def dataset_not_empty(raw: dict[str, DataFrame]) -> DataFrame:
    counts = raw_counts(raw)
    empty = F.col("n") == 0
    return counts.select(
        "dataset", "n", F.when(empty, "FAIL").otherwise("PASS").alias("status"),
        F.when(empty, 1).otherwise(0).cast("bigint").alias("fail_count"),
    )


def volume_drift(raw: dict[str, DataFrame], history: DataFrame, layer: str = "raw", tolerance: float = 0.10) -> DataFrame:
    """Each dataset's row count against the previous run's count (greatest total of its latest run)."""
    from learnmart.operators.checks import previous_counts

    counts = raw_counts(raw)
    prev = previous_counts(history, layer)
    j = counts.join(prev, "dataset", "left")
    delta = F.abs(F.col("n") - F.col("prev"))
    drift = F.try_divide(delta.cast("double"), F.when(F.col("prev") != 0, F.col("prev")).cast("double"))
    ok = (F.col("prev") > 0) & (drift <= tolerance)
    status = F.when(F.col("prev").isNull(), "INFO").when(ok, "PASS").otherwise("WARN")
    return j.select(
        "dataset",
        "n",
        status.alias("status"),
        F.when(status == "WARN", delta).otherwise(0).cast("bigint").alias("fail_count"),
        drift.alias("drift"),
        F.col("prev").cast("double").alias("metric_value"),
    )


def probe_check(courses_raw: DataFrame) -> DataFrame:
    """Prove the course-length check fires: add three known-bad copies of the first row."""
    length = to_int("module_presentation_length")
    check = ck.in_range("range_length_positive", length, 0, None, null_fails=True, lo_inclusive=False)
    first = courses_raw.limit(1)
    # Probe values: zero, the missing-value marker and text that is not a number.
    probes = [("ZZ1", "0"), ("ZZ2", "?"), ("ZZ3", "abc")]
    probe_rows = _union(
        [
            first.withColumn("code_module", F.lit(m)).withColumn("module_presentation_length", F.lit(v))
            for m, v in probes
        ]
    )
    return ck.probe(check, courses_raw, probe_rows)


# Declared grain of each raw table.
RAW_GRAINS = {
    "courses": COURSE,
    "assessments": ["id_assessment"],
    "vle": ["id_site"],
    "student_info": ENROLLMENT,
    "student_registration": ENROLLMENT,
    "student_assessment": ["id_assessment", "id_student"],
    "student_vle": [*ENROLLMENT, "id_site", "date"],
}


def duplicate_key_groups(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: distinct grain keys, keys occurring more than once, and surplus rows."""
    frames = []
    for name, keys in RAW_GRAINS.items():
        groups = raw[name].groupBy(*keys).agg(_count_all().alias("_n"))
        frames.append(
            groups.agg(
                F.lit(name).alias("table_name"),
                _count_all().alias("key_groups"),
                F.count_if(F.col("_n") > 1).alias("duplicated_groups"),
                F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
            ).select(
                "table_name", "key_groups", "duplicated_groups",
                (F.col("_rows") - F.col("key_groups")).cast("bigint").alias("surplus_rows"),
            )
        )
    return _union(frames)


def _orphan_count(name: str, child: DataFrame, parent: DataFrame, keys: list[str], distinct: bool = False) -> DataFrame:
    # Distinct child keys with their row counts: only keys are shuffled to the anti-join.
    c = child.groupBy(*keys).agg(_count_all().alias("_rows"))
    weight = F.lit(1) if distinct else F.col("_rows")
    p = parent.select(*keys).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).distinct()
    joined = c.join(p.withColumn("_found", F.lit(True)), keys, "left")
    return joined.agg(
        F.lit(name).alias("check_name"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), weight)), F.lit(0)).cast("bigint").alias("fail_count"),
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("total_count"),
    )


def raw_orphan_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose references find no parent; a NULL key is an orphan."""
    return _union(
        [
            _orphan_count("clicks_without_site", raw["student_vle"], raw["vle"], ["id_site"]),
            _orphan_count("clicks_without_enrollment", raw["student_vle"], raw["student_info"], ENROLLMENT),
            _orphan_count("submissions_without_assessment", raw["student_assessment"], raw["assessments"],
                          ["id_assessment"]),
            _orphan_count("students_without_enrollment", raw["student_assessment"], raw["student_info"],
                          ["id_student"], distinct=True),
            _orphan_count("sites_without_course", raw["vle"], raw["courses"], COURSE),
            _orphan_count("assessments_without_course", raw["assessments"], raw["courses"], COURSE),
            _orphan_count("registrations_without_enrollment", raw["student_registration"], raw["student_info"],
                          ENROLLMENT),
        ]
    )


def click_fanout_ratio(clicks_raw: DataFrame) -> DataFrame:
    """Raw click rows per daily key (date as text, NULLs equal), PASS inside [1.0, 2.0]."""
    keys = [*ENROLLMENT, "id_site", "date"]
    per_key = clicks_raw.groupBy(*keys).agg(_count_all().alias("_n"))
    stats = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows"),
                        _count_all().alias("daily_keys"))
    ratio = F.try_divide(F.col("raw_rows").cast("double"), F.when(F.col("daily_keys") > 0, F.col("daily_keys")))
    return stats.select(
        "raw_rows", "daily_keys", ratio.alias("ratio"),
        F.when(ratio.between(1.0, 2.0), "PASS").otherwise("WARN").alias("status"),
    )


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per column of every raw table: rows, NULLs, sentinels, distinct values and numeric range.

    Columns are unpivoted to (column, value) text pairs so each table is
    scanned once; the distinct count is exact.
    """
    frames = []
    for name in RAW_TABLES:
        df = raw[name]
        cols = df.columns
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])
            ).alias("p")
        ).select("p.column_name", "p.v")
        num = F.col("v").try_cast("double")
        prof = long.groupBy("column_name").agg(
            _count_all().alias("row_count"),
            F.count_if(F.col("v").isNull()).alias("null_count"),
            F.count_if(F.trim(F.col("v")).isin("", "?")).alias("sentinel_count"),
            F.count_distinct("v").alias("distinct_count"),
            F.min(num).alias("min_number"),
            F.max(num).alias("max_number"),
        )
        frames.append(prof.select(F.lit(name).alias("table_name"), "*"))
    return _union(frames)


# Reference SQL (DuckDB) for the audits over raw tables. Integer text parses only
# when it is an optionally signed digit string (Spark's try_cast rule).
def _sql_int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) IN ('', '?'))"


def _sql_in(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} NOT IN ({_sql_in(v)})) AS violations, "
    f"count(*) AS total FROM {t}"
    for t, c, v in DOMAINS
)


def _format_row(t: str, c: str, dtype: str, lo, hi, lo_inc) -> str:
    parsed = _sql_int(c) if dtype == "int" else f"TRY_CAST(trim({c}) AS DOUBLE)"
    out = ["false"]
    if lo is not None:
        out.append(f"{parsed} {'<' if lo_inc else '<='} {lo}")
    if hi is not None:
        out.append(f"{parsed} > {hi}")
    present = f"NOT {_sql_missing(c)}"
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {present}) AS present, "
        f"count(*) FILTER (WHERE {present} AND {parsed} IS NULL) AS unparseable, "
        f"count(*) FILTER (WHERE {present} AND {parsed} IS NOT NULL AND ({' OR '.join(out)})) AS out_of_range FROM {t}"
    )


FORMAT_VIOLATIONS_SQL = "\nUNION ALL\n".join(_format_row(*spec) for spec in NUMERIC_COLUMNS)

REVERSED_RANGES_SQL = f"""
SELECT 'vle' AS table_name,
       count(*) FILTER (WHERE {_sql_int('week_from')} > {_sql_int('week_to')}) AS violations,
       count(*) FILTER (WHERE {_sql_int('week_from')} IS NOT NULL AND {_sql_int('week_to')} IS NOT NULL) AS both_present
FROM vle
UNION ALL
SELECT 'student_registration',
       count(*) FILTER (WHERE {_sql_int('date_unregistration')} < {_sql_int('date_registration')}),
       count(*) FILTER (WHERE {_sql_int('date_registration')} IS NOT NULL AND {_sql_int('date_unregistration')} IS NOT NULL)
FROM student_registration
"""

REGISTRATION_COMPLETENESS_SQL = f"""
WITH c AS (
  SELECT 'completeness_date_registration' AS check_name,
         count(*) FILTER (WHERE {_sql_missing('date_registration')}) AS fail_count, count(*) AS total_count,
         0.005 AS threshold_pct FROM student_registration
  UNION ALL
  SELECT 'completeness_both_dates_missing',
         count(*) FILTER (WHERE {_sql_missing('date_registration')} AND {_sql_missing('date_unregistration')}),
         count(*), 0.001 FROM student_registration)
SELECT check_name, fail_count, total_count, fail_count / nullif(total_count, 0) AS fail_pct,
       CAST(threshold_pct AS DOUBLE) AS threshold_pct,
       CASE WHEN fail_count = 0 THEN 'PASS' WHEN fail_count / nullif(total_count, 0) <= threshold_pct THEN 'WARN'
            ELSE 'FAIL' END AS status
FROM c
"""

WEIGHT_SUM_VIOLATIONS_SQL = """
WITH g AS (
  SELECT code_module, code_presentation,
         coalesce(sum(TRY_CAST(trim(weight) AS DOUBLE)) FILTER (WHERE assessment_type IN ('TMA', 'CMA')), 0.0)
           AS continuous_weight,
         coalesce(sum(TRY_CAST(trim(weight) AS DOUBLE)) FILTER (WHERE assessment_type = 'Exam'), 0.0) AS exam_weight
  FROM assessments GROUP BY 1, 2)
SELECT * FROM g WHERE continuous_weight <> 100 OR exam_weight <> 100
"""

WITHDRAWAL_DISAGREEMENTS_SQL = """
WITH r AS (SELECT DISTINCT ON (code_module, code_presentation, id_student) code_module, code_presentation, id_student,
                  date_unregistration FROM student_registration)
SELECT i.code_module, i.code_presentation, i.id_student, i.final_result, r.date_unregistration
FROM student_info i LEFT JOIN r ON i.code_module = r.code_module AND i.code_presentation = r.code_presentation
                               AND i.id_student = r.id_student
WHERE coalesce(i.final_result = 'Withdrawn', false)
      <> (r.date_unregistration IS NOT NULL AND trim(r.date_unregistration) NOT IN ('', '?'))
"""

CLICK_FANOUT_RATIO_SQL = """
WITH k AS (SELECT count(*) AS n FROM student_vle GROUP BY code_module, code_presentation, id_student, id_site, date)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS raw_rows, count(*) AS daily_keys,
       sum(n) / nullif(count(*), 0) AS ratio,
       CASE WHEN sum(n) / nullif(count(*), 0) BETWEEN 1.0 AND 2.0 THEN 'PASS' ELSE 'WARN' END AS status
FROM k
"""

_GRAIN_SQL = {
    "courses": "code_module, code_presentation",
    "assessments": "id_assessment",
    "vle": "id_site",
    "student_info": "code_module, code_presentation, id_student",
    "student_registration": "code_module, code_presentation, id_student",
    "student_assessment": "id_assessment, id_student",
    "student_vle": "code_module, code_presentation, id_student, id_site, date",
}

DUPLICATE_KEY_GROUPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS key_groups, count(*) FILTER (WHERE n > 1) AS duplicated_groups, "
    f"CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {k})"
    for t, k in _GRAIN_SQL.items()
)


def _orphan_sql(name: str, child: str, parent: str, keys: list[str], distinct: bool = False) -> str:
    cols = ", ".join(keys)
    child_rows = f"SELECT {'DISTINCT ' if distinct else ''}{cols} FROM {child}"
    match = " AND ".join(f"c.{k} = p.{k}" for k in keys)
    return (
        f"SELECT '{name}' AS check_name, "
        f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})) AS fail_count, "
        f"count(*) AS total_count FROM ({child_rows}) c"
    )


RAW_ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        _orphan_sql("clicks_without_site", "student_vle", "vle", ["id_site"]),
        _orphan_sql("clicks_without_enrollment", "student_vle", "student_info", ENROLLMENT),
        _orphan_sql("submissions_without_assessment", "student_assessment", "assessments", ["id_assessment"]),
        _orphan_sql("students_without_enrollment", "student_assessment", "student_info", ["id_student"], True),
        _orphan_sql("sites_without_course", "vle", "courses", COURSE),
        _orphan_sql("assessments_without_course", "assessments", "courses", COURSE),
        _orphan_sql("registrations_without_enrollment", "student_registration", "student_info", ENROLLMENT),
    ]
)

DATASET_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, count(*) AS n, CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END AS status, "
    f"CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS fail_count FROM {t}"
    for t in RAW_TABLES
)

VOLUME_DRIFT_SQL = (
    "WITH counts AS ("
    + " UNION ALL ".join(f"SELECT '{t}' AS dataset, count(*) AS n FROM {t}" for t in RAW_TABLES)
    + """),
h AS (SELECT * FROM check_history WHERE layer = 'raw' AND check_type <> 'VOLUME'),
latest AS (SELECT dataset, max(executed_at) AS t FROM h GROUP BY 1),
prev AS (SELECT h.dataset, max(h.total_count) AS prev FROM h JOIN latest ON h.dataset = latest.dataset
         AND h.executed_at = latest.t GROUP BY 1),
j AS (SELECT counts.dataset, n, prev, abs(n - prev) AS delta,
             abs(n - prev) / CAST(nullif(prev, 0) AS DOUBLE) AS drift
      FROM counts LEFT JOIN prev ON counts.dataset = prev.dataset)
SELECT dataset, n,
       CASE WHEN prev IS NULL THEN 'INFO' WHEN prev > 0 AND drift <= 0.10 THEN 'PASS' ELSE 'WARN' END AS status,
       CAST(CASE WHEN prev IS NOT NULL AND NOT (prev > 0 AND drift <= 0.10) THEN delta ELSE 0 END AS BIGINT)
         AS fail_count,
       drift, CAST(prev AS DOUBLE) AS metric_value
FROM j"""
)

PROBE_CHECK_SQL = f"""
WITH bad AS (SELECT count(*) FILTER (WHERE {_sql_int('module_presentation_length')} IS NULL
                                     OR {_sql_int('module_presentation_length')} <= 0) AS n FROM courses)
SELECT n AS fail_before, n + 3 AS fail_after, true AS fired FROM bad
"""

SOURCE_LINE_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT ON (file_path, line_number) file_path, line_number, line FROM landing_lines)
SELECT file_path, count(*) AS physical_lines, count(*) - 1 AS data_lines,
       count(*) FILTER (WHERE line = '') AS empty_lines, CAST(max(length(line)) AS BIGINT) AS longest_line
FROM p GROUP BY 1
"""

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count, "
    f"count(*) FILTER (WHERE trim(CAST({c} AS VARCHAR)) IN ('', '?')) AS sentinel_count, "
    f"count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_count, "
    f"min(TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DOUBLE)) AS min_number, "
    f"max(TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DOUBLE)) AS max_number FROM {t}"
    for t, cols in {
        "courses": ["code_module", "code_presentation", "module_presentation_length"],
        "assessments": ["code_module", "code_presentation", "id_assessment", "assessment_type", "date", "weight"],
        "vle": ["id_site", "code_module", "code_presentation", "activity_type", "week_from", "week_to"],
        "student_info": [
            "code_module", "code_presentation", "id_student", "gender", "region", "highest_education", "imd_band",
            "age_band", "num_of_prev_attempts", "studied_credits", "disability", "final_result",
        ],
        "student_registration": [
            "code_module", "code_presentation", "id_student", "date_registration", "date_unregistration",
        ],
        "student_assessment": ["id_assessment", "id_student", "date_submitted", "is_banked", "score"],
        "student_vle": ["code_module", "code_presentation", "id_student", "id_site", "date", "sum_click"],
    }.items()
    for c in cols
)


# Reference SQL (DuckDB) for the audits over the clean layer and the mart,
# composed from the clean and mart SQL.
def _clean_mart_sql():
    from learnmart.plans import clean as c
    from learnmart.plans import mart as m

    return dict(
        ca=c.CLEAN_ASSESSMENTS_SQL, cv=c.CLEAN_VLE_SQL, ci=c.CLEAN_STUDENT_INFO_SQL,
        cr=c.CLEAN_STUDENT_REGISTRATION_SQL, cs=c.CLEAN_STUDENT_ASSESSMENT_SQL, cc=c.CLEAN_STUDENT_VLE_SQL,
        ccourses=c.CLEAN_COURSES_SQL,
        de=m.DIM_STUDENT_ENROLLMENT_SQL, da=m.DIM_ASSESSMENT_SQL, ds=m.DIM_SITE_SQL,
        fs=m.FACT_ASSESSMENT_SQL, fa=m.FACT_ACTIVITY_SQL,
    )


_S = _clean_mart_sql()

FLAG_AGREEMENT_SQL = """
SELECT 'assessments' AS table_name, 'has_missing_due_date' AS flag,
       count(*) FILTER (WHERE has_missing_due_date <> (due_day_offset IS NULL)) AS disagreements, count(*) AS total
FROM ({ca})
UNION ALL SELECT 'vle', 'has_missing_week_boundaries',
       count(*) FILTER (WHERE has_missing_week_boundaries <> (week_from IS NULL OR week_to IS NULL)), count(*)
FROM ({cv})
UNION ALL SELECT 'student_info', 'has_missing_imd_band',
       count(*) FILTER (WHERE has_missing_imd_band <> (imd_band IS NULL)), count(*) FROM ({ci})
UNION ALL SELECT 'student_registration', 'completed_course',
       count(*) FILTER (WHERE completed_course <> (date_unregistration IS NULL)), count(*) FROM ({cr})
""".format(**_S)

NULL_CONSERVATION_SQL = """
WITH r AS (
  SELECT 'assessments' AS t, 'date' AS c, (SELECT count(*) FILTER (WHERE date = '?') FROM assessments) AS s,
         (SELECT count(*) FILTER (WHERE due_day_offset IS NULL) FROM ({ca})) AS n
  UNION ALL SELECT 'vle', 'week_from', (SELECT count(*) FILTER (WHERE week_from = '?') FROM vle),
         (SELECT count(*) FILTER (WHERE week_from IS NULL) FROM ({cv}))
  UNION ALL SELECT 'vle', 'week_to', (SELECT count(*) FILTER (WHERE week_to = '?') FROM vle),
         (SELECT count(*) FILTER (WHERE week_to IS NULL) FROM ({cv}))
  UNION ALL SELECT 'student_info', 'imd_band', (SELECT count(*) FILTER (WHERE imd_band = '?') FROM student_info),
         (SELECT count(*) FILTER (WHERE imd_band IS NULL) FROM ({ci}))
  UNION ALL SELECT 'student_registration', 'date_registration',
         (SELECT count(*) FILTER (WHERE date_registration = '?') FROM student_registration),
         (SELECT count(*) FILTER (WHERE date_registration IS NULL) FROM ({cr}))
  UNION ALL SELECT 'student_registration', 'date_unregistration',
         (SELECT count(*) FILTER (WHERE date_unregistration = '?') FROM student_registration),
         (SELECT count(*) FILTER (WHERE date_unregistration IS NULL) FROM ({cr}))
  UNION ALL SELECT 'student_assessment', 'score',
         (SELECT count(*) FILTER (WHERE score = '?') FROM student_assessment),
         (SELECT count(*) FILTER (WHERE score IS NULL) FROM ({cs})))
SELECT t AS table_name, c AS column_name, s AS raw_sentinels, n AS clean_nulls, s = n AS conserved FROM r
""".format(**_S)

CLICK_TOTAL_RECONCILIATION_SQL = """
WITH t AS (
  SELECT (SELECT CAST(sum(CASE WHEN regexp_full_match(trim(sum_click), '[+-]?[0-9]+')
                          THEN TRY_CAST(trim(sum_click) AS BIGINT) END) AS BIGINT) FROM student_vle) AS raw_total,
         (SELECT CAST(sum(sum_click) AS BIGINT) FROM ({cc})) AS clean_total,
         (SELECT CAST(sum(total_clicks) AS BIGINT) FROM ({fa})) AS mart_total)
SELECT raw_total, clean_total, mart_total,
       CASE WHEN clean_total IS NOT DISTINCT FROM raw_total THEN 'PASS' ELSE 'FAIL' END AS clean_status,
       CASE WHEN mart_total IS NOT DISTINCT FROM clean_total AND mart_total IS NOT DISTINCT FROM raw_total
            THEN 'PASS' ELSE 'FAIL' END AS mart_status
FROM t
""".format(**_S)

REFRESH_MART_SQL = """
SELECT 'dim_student_enrollment' AS table_name, (SELECT count(*) FROM student_info) AS row_count
UNION ALL SELECT 'dim_assessment', (SELECT count(*) FROM assessments)
UNION ALL SELECT 'dim_site', (SELECT count(*) FROM vle)
UNION ALL SELECT 'fact_assessment', (SELECT count(*) FROM student_assessment)
UNION ALL SELECT 'fact_activity', (SELECT count(*) FROM ({cc}))
""".format(**_S)

ROW_COUNT_RECONCILIATION_SQL = """
WITH c AS (
  SELECT 'courses' AS dataset, (SELECT count(*) FROM courses) AS raw_rows, (SELECT count(*) FROM courses) AS clean_rows,
         CAST(NULL AS BIGINT) AS mart_rows
  UNION ALL SELECT 'assessments', (SELECT count(*) FROM assessments), (SELECT count(*) FROM assessments),
         (SELECT count(*) FROM assessments)
  UNION ALL SELECT 'vle', (SELECT count(*) FROM vle), (SELECT count(*) FROM vle), (SELECT count(*) FROM vle)
  UNION ALL SELECT 'student_info', (SELECT count(*) FROM student_info), (SELECT count(*) FROM student_info),
         (SELECT count(*) FROM student_info)
  UNION ALL SELECT 'student_registration', (SELECT count(*) FROM student_registration),
         (SELECT count(*) FROM student_registration), NULL
  UNION ALL SELECT 'student_assessment', (SELECT count(*) FROM student_assessment),
         (SELECT count(*) FROM student_assessment), (SELECT count(*) FROM student_assessment)
  UNION ALL SELECT 'student_vle', (SELECT count(*) FROM student_vle), (SELECT count(*) FROM ({cc})),
         (SELECT count(*) FROM ({cc})))
SELECT dataset, raw_rows, clean_rows, mart_rows,
       CASE WHEN (CASE WHEN dataset = 'student_vle' THEN clean_rows > raw_rows ELSE clean_rows <> raw_rows END)
              OR (mart_rows IS NOT NULL AND mart_rows <> clean_rows) THEN 'FAIL' ELSE 'PASS' END AS status
FROM c
""".format(**_S)

FACT_KEY_RESOLUTION_SQL = """
WITH e AS ({de}), a AS ({da}), s AS ({ds}), fs AS ({fs}), fa AS ({fa})
SELECT 'fact_assessment' AS fact, 'student_enrollment_key' AS key_column,
       count(*) FILTER (WHERE student_enrollment_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE student_enrollment_key IS NULL OR student_enrollment_key NOT IN
                        (SELECT student_enrollment_key FROM e WHERE student_enrollment_key IS NOT NULL)) AS unresolved,
       count(*) AS total FROM fs
UNION ALL SELECT 'fact_assessment', 'assessment_key', count(*) FILTER (WHERE assessment_key IS NULL),
       count(*) FILTER (WHERE assessment_key IS NULL OR assessment_key NOT IN
                        (SELECT assessment_key FROM a WHERE assessment_key IS NOT NULL)), count(*) FROM fs
UNION ALL SELECT 'fact_activity', 'student_enrollment_key', count(*) FILTER (WHERE student_enrollment_key IS NULL),
       count(*) FILTER (WHERE student_enrollment_key IS NULL OR student_enrollment_key NOT IN
                        (SELECT student_enrollment_key FROM e WHERE student_enrollment_key IS NOT NULL)), count(*) FROM fa
UNION ALL SELECT 'fact_activity', 'site_key', count(*) FILTER (WHERE site_key IS NULL),
       count(*) FILTER (WHERE site_key IS NULL OR site_key NOT IN (SELECT site_key FROM s WHERE site_key IS NOT NULL)),
       count(*) FROM fa
""".format(**_S)

_KEY_TEST_TABLES = {
    "dim_student_enrollment": "de", "dim_assessment": "da", "dim_site": "ds",
    "fact_assessment": "fs", "fact_activity": "fa",
}

MART_KEY_TESTS_SQL = "WITH " + ", ".join(
    f"{alias} AS ({_S[alias]})" for alias in ("de", "da", "ds", "fs", "fa")
) + "\n" + "\nUNION ALL\n".join(
    (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS test, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {_KEY_TEST_TABLES[t]}"
        if test == "not_null"
        else f"SELECT '{t}', '{c}', 'unique', CAST(count(*) AS BIGINT) FROM "
        f"(SELECT {c} FROM {_KEY_TEST_TABLES[t]} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    )
    for t, c, test in MART_KEY_TESTS
)

UNREFERENCED_DIMENSION_ROWS_SQL = """
WITH e AS ({de}), a AS ({da}), s AS ({ds}), fs AS ({fs}), fa AS ({fa})
SELECT 'dim_student_enrollment' AS dataset,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fa WHERE fa.student_enrollment_key = e.student_enrollment_key))
         AS unreferenced,
       count(*) AS dimension_rows FROM e
UNION ALL SELECT 'dim_assessment',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fs WHERE fs.assessment_key = a.assessment_key)), count(*) FROM a
UNION ALL SELECT 'dim_site',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fa WHERE fa.site_key = s.site_key)), count(*) FROM s
""".format(**_S)

COURSE_CONFORMANCE_TWO_PATHS_SQL = """
WITH e AS ({de}), a AS ({da}), s AS ({ds}), fs AS ({fs}), fa AS ({fa})
SELECT 'fact_assessment' AS dataset,
       count(*) FILTER (WHERE e.code_module IS DISTINCT FROM a.code_module
                           OR e.code_presentation IS DISTINCT FROM a.code_presentation) AS mismatches,
       count(*) AS checked
FROM fs JOIN e ON fs.student_enrollment_key = e.student_enrollment_key JOIN a ON fs.assessment_key = a.assessment_key
UNION ALL
SELECT 'fact_activity',
       count(*) FILTER (WHERE e.code_module IS DISTINCT FROM s.code_module
                           OR e.code_presentation IS DISTINCT FROM s.code_presentation),
       count(*)
FROM fa JOIN e ON fa.student_enrollment_key = e.student_enrollment_key JOIN s ON fa.site_key = s.site_key
""".format(**_S)

FREQUENT_SITES_SQL = """
WITH s AS (SELECT CAST(id_site AS BIGINT) AS id_site, count(*) / (SELECT count(*) FROM student_vle) AS share_estimate
           FROM student_vle GROUP BY 1)
SELECT * FROM s WHERE share_estimate >= 0.01
"""
