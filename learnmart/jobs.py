"""Runnable jobs: one function per warehouse query, each taking ``(spark, source_dir)``.

``source_dir`` is a folder with the raw tables as Parquet (``courses.parquet``,
``student_vle.parquet``, ...). Jobs that write tables put them in the folder
that ``spark.learnmart.warehouse`` names and replace or continue what is there;
without that setting they use a fresh folder for each call.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.operators.checks import run_suite
from learnmart.plans import analytics, audits, landed, models, pipeline, planned, progress, quarantine, reports, suites
from learnmart.plans.layers import MART_TABLES, Layers, StoredLayers
from learnmart.session import checkpoint, warehouse_dir
from learnmart.sources import RAW_TABLES, TableSource, read_table, replace_table
from learnmart.sources import landing
from learnmart.sources.builds import current_build, next_build
from learnmart.sources.clustered import read_clustered, write_clustered
from learnmart.sources.ingest import load_all, load_batch, loaded_totals, standing_audit
from learnmart.sources.results import read_results, store_results
from learnmart.streaming import BYTES_PER_TRIGGER, clicks
from learnmart.streaming.ingest import ingest_stream


def _layers(spark: SparkSession, source_dir: str) -> Layers:
    return Layers.from_folder(spark, source_dir)


def _stored(spark: SparkSession, source_dir: str) -> StoredLayers:
    return StoredLayers(spark, TableSource(spark, source_dir), warehouse_dir(spark, "layers"))


def _refreshed_mart(spark: SparkSession, source_dir: str) -> StoredLayers:
    layers = _stored(spark, source_dir)
    layers.refresh_clean()
    layers.refresh_mart()
    return layers


# -- clean layer ---------------------------------------------------------------
def clean_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses with the length typed and the presentation split into year and season."""
    return _layers(spark, source_dir).clean_courses


def clean_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed assessments: missing due day as NULL, flags for the gap and for weight totals that miss 100."""
    return _layers(spark, source_dir).clean_assessments


def clean_student_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed submissions with NULL for missing scores and a flag for submissions after the due day."""
    return _layers(spark, source_dir).clean_student_assessment


def clean_student_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised demographics, repaired bands and results aligned with unregistration, each repair flagged."""
    return _layers(spark, source_dir).clean_student_info


def clean_student_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed registration days, enrollment duration, and a mark for enrollments never unregistered."""
    return _layers(spark, source_dir).clean_student_registration


def clean_student_vle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw click rows collapsed to one row per enrollment, site and day, merged rows flagged."""
    return _layers(spark, source_dir).clean_student_vle


def clean_vle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online resources with typed week ranges and a flag for a missing boundary."""
    return _layers(spark, source_dir).clean_vle


def clean_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and clean row counts per table with the number of quality-flagged clean rows."""
    return _layers(spark, source_dir).clean_summary()


def refresh_clean_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the seven clean tables and report their counts; a rerun replaces them."""
    return _stored(spark, source_dir).refresh_clean()


# -- mart layer ----------------------------------------------------------------
def dim_student_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrollment dimension under a dense key ordered by student and course."""
    return _layers(spark, source_dir).dim_student_enrollment


def dim_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The assessment dimension under a dense key ordered by assessment id."""
    return _layers(spark, source_dir).dim_assessment


def dim_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """The online-resource dimension under a dense key ordered by site id."""
    return _layers(spark, source_dir).dim_site


def dim_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """The course dimension under a dense key ordered by module and presentation."""
    return _layers(spark, source_dir).dim_course


def fact_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The submission fact: each clean submission resolved to assessment and enrollment keys."""
    return _layers(spark, source_dir).fact_assessment


def fact_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily activity fact: each collapsed click row resolved to enrollment and site keys."""
    return _layers(spark, source_dir).fact_activity


def refresh_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild clean then mart tables, dimensions before facts; report mart row counts."""
    layers = _stored(spark, source_dir)
    layers.refresh_clean()
    return layers.refresh_mart()


def dim_course_in_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild clean then mart tables with the course dimension among them; report their row counts."""
    layers = _stored(spark, source_dir)
    layers.refresh_clean()
    return layers.refresh_mart(with_courses=True)


# -- analytics -----------------------------------------------------------------
def _write_analytics(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    root = warehouse_dir(spark, name)
    with next_build(spark, root) as build:
        replace_table(df, build, name)
    return read_table(spark, current_build(spark, root), name)


def engagement_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement against performance per enrollment, written as an analytics table."""
    return _write_analytics(spark, "engagement_performance", _layers(spark, source_dir).engagement_performance)


def activity_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks per course, activity type and course week, written as an analytics table."""
    return _write_analytics(spark, "activity_over_time", _layers(spark, source_dir).activity_over_time)


def course_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course: enrollments, active share, clicks, pass and withdrawal rates and mean weighted score."""
    return analytics.course_summary(_layers(spark, source_dir).engagement_performance)


def activity_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each activity type's share of its course's clicks."""
    layers = _layers(spark, source_dir)
    return analytics.activity_type_share(layers.activity_rows, layers.dim_student_enrollment, layers.dim_site)


def weekly_active_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active students and clicks per course and course week."""
    layers = _layers(spark, source_dir)
    return analytics.weekly_active_students(layers.activity_rows, layers.dim_student_enrollment)


def activity_by_course_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity per tenth of the course that has passed, to compare courses of different length."""
    layers = _layers(spark, source_dir)
    return progress.activity_by_course_progress(layers.activity_rows, layers.dim_course)


def longest_activity_break(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each enrollment's longest break in online activity and the day before it."""
    layers = _layers(spark, source_dir)
    return progress.longest_activity_break(layers.dim_student_enrollment, layers.activity_rows)


def weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course and week, how many enrollments leave and what share remains."""
    layers = _layers(spark, source_dir)
    return progress.weekly_retention(layers.dim_student_enrollment, layers.dim_course)


def activity_before_deadlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per assessment, online activity in the week before the due day against submitting and scoring."""
    layers = _layers(spark, source_dir)
    return planned.activity_before_deadlines(
        layers.activity_rows, layers.submission_rows, layers.dim_student_enrollment, layers.dim_assessment
    )


def planned_week_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks on each resource before, in and after the weeks for which it was planned."""
    layers = _layers(spark, source_dir)
    return planned.planned_week_use(layers.activity_on(planned.with_planned_weeks(layers.dim_site)), layers.dim_site)


def withdrawal_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdrawal counts, rates and mean unregistration day per value of each demographic attribute."""
    return analytics.withdrawal_patterns(_layers(spark, source_dir).dim_student_enrollment)


def assessment_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of scores below the pass mark per module and assessment type."""
    layers = _layers(spark, source_dir)
    return analytics.assessment_failure_rates(layers.clean_student_assessment, layers.clean_assessments)


def engagement_score_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course, the correlation between total clicks and weighted assessment score."""
    return analytics.engagement_score_correlation(_layers(spark, source_dir).engagement_performance)


def late_submission_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per assessment: submissions, late submissions, late rate and mean days late."""
    layers = _layers(spark, source_dir)
    return analytics.late_submission_rates(layers.clean_assessments, layers.clean_student_assessment)


def last_activity_before_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """For withdrawn enrollments, when online activity stopped relative to unregistration."""
    layers = _layers(spark, source_dir)
    return analytics.last_activity_before_withdrawal(layers.dim_student_enrollment, layers.activity_rows)


def score_by_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score and banked share per final result and assessment type."""
    layers = _layers(spark, source_dir)
    return analytics.score_by_result(layers.submission_rows, layers.dim_student_enrollment, layers.dim_assessment)


def top_sites_by_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 online resources with the most raw clicks, with course and activity type."""
    layers = _layers(spark, source_dir)
    return analytics.top_sites_by_clicks(layers.raw("student_vle"), layers.raw("vle"))


# -- data quality --------------------------------------------------------------
def _new_run() -> tuple[str, datetime.datetime]:
    return str(uuid.uuid4()), datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)


def _store_block(spark: SparkSession, results: DataFrame, run_id: str) -> DataFrame:
    log = warehouse_dir(spark, "quality")
    store_results(results, log)
    return read_results(spark, log).where(F.col("run_id") == run_id)


def raw_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the raw checks, score them, and store the block in a result log."""
    layers = _layers(spark, source_dir)
    run_id, at = _new_run()
    results = run_suite(
        suites.raw_blocks(layers.raw_tables()),
        layer="raw", run_id=run_id, executed_at=at, policy="raw", history=layers.raw("check_history"),
    )
    return _store_block(spark, results, run_id)


def clean_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean layer, run its checks against itself and raw, and store the block."""
    layers = _stored(spark, source_dir)
    layers.refresh_clean()
    clean_tables = layers.stored_tables("clean", RAW_TABLES)
    run_id, at = _new_run()
    results = run_suite(
        suites.clean_blocks(clean_tables, layers.raw_tables()),
        layer="clean", run_id=run_id, executed_at=at, policy="clean", history=layers.raw("check_history"),
    )
    return _store_block(spark, results, run_id)


def _stored_mart_tables(layers: StoredLayers) -> dict[str, DataFrame]:
    return layers.stored_tables("mart", MART_TABLES)


def mart_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild clean and mart layers, run the mart checks, and store the block."""
    layers = _refreshed_mart(spark, source_dir)
    clean_tables = layers.stored_tables("clean", RAW_TABLES)
    run_id, at = _new_run()
    results = run_suite(
        suites.mart_blocks(_stored_mart_tables(layers), clean_tables, layers.raw_tables(), set(MART_TABLES)),
        layer="mart", run_id=run_id, executed_at=at, policy="raw", history=layers.raw("check_history"),
    )
    return _store_block(spark, results, run_id)


def raw_suite_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and number of violations of every raw check."""
    return raw_quality_suite(spark, source_dir).select("dataset", "check_name", "status", "fail_count")


def clean_suite_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and number of violations of every clean check on freshly built tables."""
    return clean_quality_suite(spark, source_dir).select("dataset", "check_name", "status", "fail_count")


def mart_suite_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every mart check on a freshly built mart, with what a violation means."""
    return mart_quality_suite(spark, source_dir).select("dataset", "check_name", "status", "details")


def successive_check_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the raw checks twice into one log, each run judged against the one stored before it."""
    layers = _layers(spark, source_dir)
    raw = layers.raw_tables()
    log = warehouse_dir(spark, "quality")
    store_results(layers.raw("check_history"), log)
    runs = []
    for run in (1, 2):
        history = read_results(spark, log)
        run_id, at = _new_run()
        last = history.agg(F.max("executed_at").cast("double")).first()[0] or 0
        at = datetime.datetime.fromtimestamp(max(int(at.timestamp()), int(last) + 1), datetime.timezone.utc)
        # Judged before this run's results join the log.
        volumes = checkpoint(audits.volume_drift(raw | {"cross_table": raw["student_info"]}, history))
        store_results(
            run_suite(suites.raw_blocks(raw), layer="raw", run_id=run_id, executed_at=at, policy="raw", history=history), log
        )
        runs.append(volumes.select(
            F.lit(run).alias("run"), "dataset", F.col("n").alias("row_count"),
            F.col("metric_value").cast("bigint").alias("previous_count"), "status",
        ))
    return runs[0].unionByName(runs[1])


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableSource(spark, source_dir).raw("check_history")


def latest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer, every result row of its most recent check run (tied runs kept)."""
    return reports.latest_results(_history(spark, source_dir))


def health_by_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layer's latest run: status counts, pass rate, verdict and last check time."""
    return reports.health_by_layer(reports.latest_results(_history(spark, source_dir)))


def status_by_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed, warned and passed checks per layer and dataset in the latest runs."""
    return reports.status_by_dataset(reports.latest_results(_history(spark, source_dir)))


def status_by_check_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed and warned checks per check type in the latest runs."""
    return reports.status_by_check_type(reports.latest_results(_history(spark, source_dir)))


def open_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing and warning checks of the latest runs, worst first, rates as percentages."""
    return reports.open_issues(reports.latest_results(_history(spark, source_dir)))


def measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded measurements and reconciliation figures of the latest runs."""
    return reports.measurements(reports.latest_results(_history(spark, source_dir)))


def quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every stored run: start time, scored checks, pass rate, warnings and failures."""
    return reports.quality_trend(_history(spark, source_dir))


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status counts, measurement count, pass rate and verdict of every stored run."""
    return reports.run_summary(_history(spark, source_dir))


def run_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures, warnings and measurements of the most recent run, worst first."""
    return reports.run_findings(_history(spark, source_dir))


def layer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks run, passed, warned, failed and last run time per layer (latest runs)."""
    return reports.layer_totals(reports.latest_results(_history(spark, source_dir)))


def dashboard_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monitoring dashboard's eight named measures per layer and dataset."""
    return reports.dashboard_metrics(reports.latest_results(_history(spark, source_dir)))


def pass_rate_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's pass rate (severity INFO excluded) for every stored run."""
    return reports.pass_rate_by_run(_history(spark, source_dir))


def issue_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open issues (failures and warnings) per dataset in the latest runs."""
    return reports.issue_counts(reports.latest_results(_history(spark, source_dir)))


def pass_rate_by_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's pass rate (severity INFO excluded) of each layer's latest run."""
    return reports.pass_rate_by_layer(reports.latest_results(_history(spark, source_dir)))


def issue_counts_by_check_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open issues (failures and warnings) per check type in the latest runs."""
    return reports.issue_counts_by_check_type(reports.latest_results(_history(spark, source_dir)))


def freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each layer was last checked."""
    return reports.freshness(_history(spark, source_dir))


def reconciliation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The click-total reconciliation results of each layer's latest run."""
    return reports.reconciliation_report(reports.latest_results(_history(spark, source_dir)))


def exit_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """FAIL rows of each layer's latest run; ``learnmart.operators.checks.exit_gate`` raises on them."""
    return reports.exit_gate_rows(_history(spark, source_dir))


def restate_check_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored status recomputed under both scoring policies, tallied against the stored one."""
    return reports.restate_check_status(_history(spark, source_dir))


def store_check_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the history as a log, then store the smallest run's block twice; report rows and runs per layer."""
    history = _history(spark, source_dir)
    log = warehouse_dir(spark, "quality")
    store_results(history, log)
    first_run = history.agg(F.min("run_id").alias("r"))
    block = history.join(first_run, F.col("run_id") == F.col("r"), "left_semi")
    block = checkpoint(block)
    store_results(block, log)
    store_results(block, log)
    stored = read_results(spark, log)
    return stored.groupBy("layer").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("run_id").alias("runs"))


# -- audits --------------------------------------------------------------------
def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw categorical values outside their accepted sets, per table and column."""
    return audits.domain_violations(_layers(spark, source_dir).raw_tables())


def format_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw numeric text that is present but unparseable or out of range, per column."""
    return audits.format_violations(_layers(spark, source_dir).raw_tables())


def reversed_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose start exceeds their end: site week ranges and registration periods."""
    return audits.reversed_ranges(_layers(spark, source_dir).raw_tables())


def registration_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing registration days scored against their tolerances."""
    return audits.registration_completeness(_layers(spark, source_dir).raw_tables())


def flag_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean quality flags that disagree with the columns they describe."""
    return audits.flag_agreement(_layers(spark, source_dir).clean_tables())


def _mart_tables(layers: Layers) -> dict[str, DataFrame]:
    return {name: layers.mart(name) for name in MART_TABLES}


def fact_key_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact foreign keys that are NULL or point at no dimension row."""
    return audits.fact_key_resolution(_mart_tables(_layers(spark, source_dir)))


def mart_key_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared not-null and unique tests on mart key columns."""
    return audits.mart_key_tests(_mart_tables(_layers(spark, source_dir)))


def unreferenced_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows no fact points to: inactive enrollments, unsubmitted assessments, unused sites."""
    return audits.unreferenced_dimension_rows(_mart_tables(_layers(spark, source_dir)))


def course_conformance_two_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose course differs between the two dimensions they reference."""
    return audits.course_conformance_two_paths(_mart_tables(_layers(spark, source_dir)))


def weight_sum_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses whose continuous-assessment or exam weights do not add up to 100."""
    return audits.weight_sum_violations(_layers(spark, source_dir).raw("assessments"))


def withdrawal_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw enrollments whose final result and unregistration day disagree about withdrawal."""
    layers = _layers(spark, source_dir)
    return audits.withdrawal_disagreements(layers.raw("student_info"), layers.raw("student_registration"))


def null_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every raw missing-value marker became exactly one clean NULL, per column."""
    layers = _layers(spark, source_dir)
    return audits.null_conservation(layers.raw_tables(), layers.clean_tables())


def click_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total clicks in raw, clean and mart with PASS/FAIL comparisons."""
    layers = _layers(spark, source_dir)
    return audits.click_total_reconciliation(layers.raw("student_vle"), layers.clean_student_vle, layers.activity_rows)


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of each dataset across raw, clean and mart, with a status."""
    layers = _layers(spark, source_dir)
    marts = {
        "dim_student_enrollment": layers.dim_student_enrollment,
        "dim_assessment": layers.dim_assessment,
        "dim_site": layers.dim_site,
        "fact_assessment": layers.submission_rows,
        "fact_activity": layers.activity_rows,
    }
    return audits.row_count_reconciliation(layers.raw_tables(), layers.clean_tables(), marts)


def volume_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table's row count against the previous raw check run, warning above 10% change."""
    layers = _layers(spark, source_dir)
    return audits.volume_drift(layers.raw_tables(), layers.raw("check_history"))


def dataset_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """FAIL for any raw table without rows, since other checks pass vacuously on it."""
    return audits.dataset_not_empty(_layers(spark, source_dir).raw_tables())


def probe_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proof that the course-length check fires: known-bad probe rows add exactly three failures."""
    return audits.probe_check(_layers(spark, source_dir).raw("courses"))


def duplicate_key_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: grain keys, keys occurring more than once, and surplus rows."""
    return audits.duplicate_key_groups(_layers(spark, source_dir).raw_tables())


def set_aside_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw rows that would fail a later gate apart from the others; count both per table."""
    raw = _layers(spark, source_dir).raw_tables()
    return quarantine.summarize(quarantine.store_judged(spark, quarantine.judge_rows(raw), warehouse_dir(spark, "judged")))


def raw_orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose references find no parent row."""
    return audits.raw_orphan_counts(_layers(spark, source_dir).raw_tables())


def click_fanout_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw click rows per daily key, with PASS inside the accepted 1.0-2.0 band."""
    return audits.click_fanout_ratio(_layers(spark, source_dir).raw("student_vle"))


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, sentinels, distinct values and numeric range."""
    return audits.raw_column_profile(_layers(spark, source_dir).raw_tables())


# -- landing ingest ------------------------------------------------------------
def _stream_path(source_dir: str, name: str) -> str:
    """A file-stream path for a table: its folder, or a glob matching its single file."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def _landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableSource(spark, source_dir).raw("landing_lines")


AUDIT_COLUMNS = [
    "ingest_batch_id", "audited_at", "dataset", "source_path", "source_data_lines",
    "rows_loaded", "rows_rescued", "row_delta", "status",
]


def ingest_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed file once into raw tables and return the audit row that holds for each.

    The rows are returned for inspection; ``load_batch`` with its default gate
    raises instead when a file FAILs, which is how the pipeline stops.
    """
    raw_root = warehouse_dir(spark, "landing")
    load_batch(_landing_lines(spark, source_dir), raw_root, gate=False)
    return standing_audit(spark, raw_root).select(*AUDIT_COLUMNS)


def ingest_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of one batch over all landed lines, worst first, with the batch verdict."""
    run_id, at = _new_run()
    return landing.gate_view(landing.audit_files(_landing_lines(spark, source_dir), run_id, at))


def source_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical, data and empty lines and the longest line per landed file."""
    return landing.source_line_counts(_landing_lines(spark, source_dir))


def resent_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files that repeat another file under a new path, whose records would count twice."""
    return landing.resent_files(_landing_lines(spark, source_dir))


def landing_to_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed clicks carried through raw, clean and mart into weekly activity, beside the stored ones."""
    return landed.landing_to_activity(_stored(spark, source_dir), _landing_lines(spark, source_dir))


def daily_landing_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing drops arriving one after the other in one warehouse, with what it holds after each."""
    warehouse = warehouse_dir(spark, "daily")
    return landed.refresh_by_drop(
        lambda: StoredLayers(spark, TableSource(spark, source_dir), warehouse), _landing_lines(spark, source_dir)
    )


def parse_click_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw click rows parsed from the landed click extracts, with lineage and surplus fields."""
    lines = _landing_lines(spark, source_dir)
    clicks = landing.physical_lines(lines.where(landing.dataset_of(F.col("file_path")) == "studentVle"))
    _table, columns = landing.LANDING_DATASETS["studentVle"]
    parsed = landing.parse_records(clicks, columns)
    return parsed.select("_source_file", "line_number", *columns, "_rescued_data", "_source_modified_at")


def ingest_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a load midway, resume it, run it again; report files and rows per dataset."""
    lines = _landing_lines(spark, source_dir)
    raw_root = warehouse_dir(spark, "landing")
    load_batch(lines, raw_root, max_files=2, commit=False, gate=False)  # interrupted before its commit record
    load_all(lines, raw_root, batch_files=2, max_batches=1)  # stopped after one committed batch
    load_all(lines, raw_root)  # resumed to the end, with all files that are left in one batch
    load_all(lines, raw_root)  # a rerun adds nothing
    totals = loaded_totals(spark, raw_root)
    return totals.select("dataset", F.col("files").alias("files_loaded"), F.col("records").alias("rows_in_raw"))


def stream_landing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the landed line drops as a file stream into raw tables; per-dataset totals."""
    work = warehouse_dir(spark, "stream-ingest")
    return ingest_stream(spark, _stream_path(source_dir, "landing_lines"), f"{work}/raw", f"{work}/checkpoint")


def write_clustered_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw click table partitioned by course, the hot course spread over several files."""
    clicks_raw = TableSource(spark, source_dir).raw("student_vle")
    path = f"{warehouse_dir(spark, 'clustered')}/student_vle"
    write_clustered(
        clicks_raw, path, ["code_module", "code_presentation"], ["id_student", "id_site", "date", "sum_click"]
    )
    return read_clustered(spark, path, clicks_raw.schema)


# -- streaming aggregates ------------------------------------------------------
def _click_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    path = _stream_path(source_dir, "student_vle")
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(path)


def stream_daily_click_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily enrollment-site click totals, kept current by a stream."""
    work = warehouse_dir(spark, "stream-daily")
    log = clicks.run_to_changelog(
        clicks.daily_totals(_click_stream(spark, source_dir)), work, "daily_click_sums", f"{work}/sums-checkpoint"
    )
    return clicks.collapse_daily(spark, log)


def stream_course_week_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running clicks, rows and active students per course week, maintained by a stream."""
    work = warehouse_dir(spark, "stream-weeks")
    log = clicks.run_to_changelog(
        clicks.student_week_totals(_click_stream(spark, source_dir)), work, "student_week_sums", f"{work}/sums-checkpoint"
    )
    return clicks.course_week_clicks(spark, log)


# -- approximate statistics, models and the gated pipeline -----------------------
def approx_distinct_students_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active students and click rows per course."""
    return analytics.approx_distinct_students_per_course(_layers(spark, source_dir).raw("student_vle"))


def approx_click_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile clicks per click row for each activity type."""
    layers = _layers(spark, source_dir)
    return analytics.approx_click_quantiles(layers.raw("student_vle"), layers.raw("vle"))


def frequent_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online resources holding at least 1% of all click rows, with their shares."""
    return analytics.frequent_sites(_layers(spark, source_dir).raw("student_vle"))


def engagement_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollments grouped into engagement profiles by k-means over weekly click patterns."""
    layers = _layers(spark, source_dir)
    return models.engagement_clusters(layers.activity_rows, layers.dim_student_enrollment)


def withdrawal_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdrawal risk for odd student ids from a model trained on even ones, using days 0-28 only."""
    layers = _layers(spark, source_dir)
    feats = models.early_features(
        layers.clean_student_info,
        layers.raw("student_vle"),
        layers.raw("vle"),
        layers.raw("student_assessment"),
        layers.raw("assessments"),
    )
    return models.withdrawal_risk(checkpoint(feats))


def end_to_end_gated_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, check, build and check every layer in order; the step log shows where a gate stopped it."""
    layers = _stored(spark, source_dir)
    return pipeline.gated_refresh(
        spark,
        layers,
        landing_lines=_landing_lines(spark, source_dir),
        history=layers.raw("check_history"),
    )
