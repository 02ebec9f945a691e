import datetime as dt

from learnmart import jobs
from learnmart.plans import clean
from learnmart.streaming import clicks

SCHEMA = "code_module string, code_presentation string, id_student bigint, id_site bigint, date string, sum_click string"


def _drops(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/drop={i:03d}")


def test_daily_collapse_stream_equals_batch(spark, tmp_path):
    batches = [
        [("A", "P", 1, 10, "7", "3"), ("A", "P", 1, 10, "07", "3")],
        [("A", "P", 1, 10, "7", "4"), ("A", "P", 2, 10, "?", "1")],
        [("A", "P", 2, 10, None, "2"), ("A", "P", 1, 11, "8", "5")],
    ]
    src = str(tmp_path / "clicks")
    _drops(spark, src, batches)
    work = str(tmp_path / "work")

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        return clicks.run_to_changelog(clicks.daily_totals(stream), work, "daily", f"{work}/ckpt")

    log = run()
    run()  # a restart with the same checkpoint neither loses nor repeats rows
    got = sorted(tuple(r) for r in clicks.collapse_daily(spark, log).collect())
    flat = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    want = sorted(tuple(r) for r in clean.clean_student_vle(flat).collect())
    assert got == want


def test_course_week_stream(spark, tmp_path):
    batches = [[("A", "P", 1, 10, "-3", "3"), ("A", "P", 2, 10, "0", "1")], [("A", "P", 1, 10, "6", "2"), ("A", "P", 1, 11, "x", "1")]]
    src = str(tmp_path / "clicks")
    _drops(spark, src, batches)
    work = str(tmp_path / "work")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    log = clicks.run_to_changelog(clicks.student_week_totals(stream), work, "weeks", f"{work}/ckpt")
    got = {r.course_week_number: (r.clicks, r.rows, r.students) for r in clicks.course_week_clicks(spark, log).collect()}
    assert got == {0: (3, 1, 1), 1: (3, 2, 2), None: (1, 1, 1)}


def test_segments_are_merged_level_by_level(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clicks, "MERGED", 3)
    batches = [[("A", "P", 1, 10, "7", str(i + 1)), ("A", "P", i, 11, None, "1")] for i in range(10)]
    src, work = str(tmp_path / "clicks"), str(tmp_path / "work")
    _drops(spark, src, batches)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    log = clicks.run_to_changelog(clicks.daily_totals(stream), work, "daily", f"{work}/ckpt")
    assert clicks.covering_segments(clicks._segments(spark, log)) == [(2, 0), (0, 9)]
    want = clean.clean_student_vle(spark.createDataFrame([r for b in batches for r in b], SCHEMA))
    assert sorted(map(str, clicks.collapse_daily(spark, log).collect())) == sorted(map(str, want.collect()))


def test_a_missing_merge_is_read_in_parts():
    there = {(0, i) for i in range(25) if i != 4} | {(1, 0)}
    assert clicks.covering_segments(there) == [(1, 0), *[(0, i) for i in range(10, 25)]]
    assert clicks.covering_segments(there - {(1, 0)})[:5] == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 5)]
    assert clicks.covering_segments(set()) == []


def _twice_in_one_warehouse(spark, folder, job):
    """A job over 12 small click files, run twice; the second run finds nothing new."""
    rows = [("A", "P", i, 10, str(i % 3), "1") for i in range(12)]
    spark.createDataFrame(rows, SCHEMA).repartition(12).write.parquet(f"{folder}/student_vle.parquet")
    spark.conf.set("spark.learnmart.warehouse", f"{folder}/warehouse")
    try:
        first, again = (sorted(job(spark, folder).collect()) for _ in range(2))
    finally:
        spark.conf.unset("spark.learnmart.warehouse")
    assert first == again
    return first


def test_many_small_files_are_collapsed_in_one_batch(spark, tmp_path):
    rows = _twice_in_one_warehouse(spark, str(tmp_path), jobs.stream_daily_click_collapse)
    assert [(r.id_student, r.sum_click, r.had_multiple_records) for r in rows] == [(i, 1, False) for i in range(12)]
    assert clicks._segments(spark, f"{tmp_path}/warehouse/stream-daily/daily_click_sums.parquet") == {(0, 0)}


def test_many_small_files_reach_the_weekly_totals_in_one_batch(spark, tmp_path):
    rows = _twice_in_one_warehouse(spark, str(tmp_path), jobs.stream_course_week_clicks)
    assert [(r.clicks, r.rows, r.students) for r in rows] == [(12, 12, 12)]
    assert clicks._segments(spark, f"{tmp_path}/warehouse/stream-weeks/student_week_sums.parquet") == {(0, 0)}
