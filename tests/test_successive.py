"""Jobs over several layers: landed rows up to activity, repeated check runs, the mart with courses, check texts."""

import duckdb
import support
from learnmart import jobs
from learnmart.plans import analytics, clean

WEEK = ["code_module", "code_presentation", "activity_type", "course_week_number"]


def test_landed_clicks_reach_activity(spark):
    folder = support.data_dir("sf0.001")
    found = {tuple(r[c] for c in WEEK): (r.total_clicks, r.landed_clicks) for r in jobs.landing_to_activity(spark, folder).collect()}
    con = support.duck(folder)

    def totals():
        rows = con.execute(f"SELECT {', '.join(WEEK)}, coalesce(total_clicks, 0) FROM ({analytics.ACTIVITY_OVER_TIME_SQL})").fetchall()
        return {r[:4]: int(r[4]) for r in rows}

    before = totals()
    landed = jobs.parse_click_extracts(spark, folder).selectExpr(
        "code_module", "code_presentation", "try_cast(id_student AS bigint) id_student", "try_cast(id_site AS bigint) id_site", "date", "sum_click"
    ).toPandas()
    con.register("landed_clicks", landed)
    con.execute(f"CREATE OR REPLACE VIEW student_vle AS SELECT * FROM '{folder}/student_vle.parquet' UNION ALL BY NAME SELECT * FROM landed_clicks")
    after = totals()
    assert {k: v[0] for k, v in found.items()} == after
    assert {k: v[0] - v[1] for k, v in found.items()} == {k: before.get(k, 0) for k in after}
    assert sum(v[1] for v in found.values()) > 0


def test_second_check_run_is_judged_against_the_first(spark):
    for scale in ("sf0.001", "odd"):
        folder = support.data_dir(scale)
        rows = jobs.successive_check_runs(spark, folder).collect()
        drift = {r.dataset: (r.n, r.metric_value, r.status) for r in jobs.volume_drift(spark, folder).collect()}
        first = {r.dataset: (r.row_count, r.previous_count, r.status) for r in rows if r.run == 1}
        assert len(rows) == 16 and {d: first[d] for d in drift} == drift
        for r in rows:
            if r.run == 2:
                assert r.previous_count == r.row_count and r.status == ("PASS" if r.row_count else "WARN"), r


def test_mart_with_courses_has_six_tables(spark):
    folder = support.data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.dim_course_in_refresh(spark, folder).collect()}
    assert len(counts) == 6
    assert counts["dim_course"] == duckdb.sql(f"SELECT count(*) FROM '{folder}/courses.parquet'").fetchall()[0][0]


def test_every_mart_check_explains_itself(spark):
    rows = jobs.mart_suite_results(spark, support.data_dir("sf0.001")).collect()
    assert len(rows) == 60 and len({(r.dataset, r.check_name) for r in rows}) == 60
    assert all(r.details.strip() for r in rows)
    assert {r.status for r in rows if r.check_name.startswith("measure_")} == {"INFO"}
    assert [r.status for r in rows if r.check_name == "dim_course_exists"] == ["WARN"]


def test_drops_one_by_one_leave_what_all_at_once_would(spark, tmp_path):
    folder = support.data_dir("sf0.001")
    spark.conf.set("spark.learnmart.warehouse", str(tmp_path))
    try:
        first, again = (sorted(jobs.daily_landing_refresh(spark, folder).collect()) for _ in range(2))
    finally:
        spark.conf.unset("spark.learnmart.warehouse")
    assert len(first) == 3 and all(r.files == 1 for r in first)
    con = support.duck(folder)
    before = con.execute(f"SELECT count(*) FROM ({clean.CLEAN_STUDENT_VLE_SQL})").fetchall()[0][0]
    assert first[0].daily_rows - first[0].new_daily_rows == before
    landed = jobs.parse_click_extracts(spark, folder).selectExpr(
        "code_module", "code_presentation", "try_cast(id_student AS bigint) id_student", "try_cast(id_site AS bigint) id_site", "date", "sum_click"
    ).toPandas()
    con.register("landed_clicks", landed)
    con.execute(f"CREATE OR REPLACE VIEW student_vle AS SELECT * FROM '{folder}/student_vle.parquet' UNION ALL BY NAME SELECT * FROM landed_clicks")
    rows, clicks = con.execute(f"SELECT count(*), sum(sum_click) FROM ({clean.CLEAN_STUDENT_VLE_SQL})").fetchall()[0]
    assert (first[-1].daily_rows, first[-1].total_clicks) == (rows, clicks)
    assert {(r.daily_rows, r.new_daily_rows, r.total_clicks) for r in again} == {(rows, 0, clicks)}
