import os

from pyspark.sql import functions as F

from learnmart import jobs
from learnmart.sources.clustered import read_clustered, write_clustered
from learnmart.sources.files import count_source_lines, ingest_csv_once, read_raw_csv

COLS = ["code_module", "code_presentation", "id_student", "id_site", "date", "sum_click"]
HEADER = ",".join(COLS)


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_read_raw_csv_keeps_everything_as_text(spark, tmp_path):
    src = str(tmp_path / "drop")
    _write(src, "a.csv", [HEADER, "AAA,2020J,1,2,07,3", "AAA,2020J,1,2,8,3,extra", "AAA,2020J,1"])
    rows = read_raw_csv(spark, src, COLS).orderBy("sum_click").collect()
    assert len(rows) == 3
    assert {r.date for r in rows} >= {"07"}
    assert all(isinstance(r._source_file, str) and r._source_file.endswith("a.csv") for r in rows)
    assert sum(r._rescued_data is not None for r in rows) >= 1


def test_csv_stream_loads_each_file_once(spark, tmp_path):
    src, target, ckpt = str(tmp_path / "in"), str(tmp_path / "raw"), str(tmp_path / "ckpt")
    _write(src, "a.csv", [HEADER, "AAA,2020J,1,2,7,3"])
    assert ingest_csv_once(spark, src, COLS, target, ckpt).count() == 1
    _write(src, "b.csv", [HEADER, "AAA,2020J,1,2,8,3", "AAA,2020J,1,2,9,3"])
    assert ingest_csv_once(spark, src, COLS, target, ckpt).count() == 3
    assert ingest_csv_once(spark, src, COLS, target, ckpt).count() == 3


def test_source_line_counts_include_blank_lines(spark, tmp_path):
    src = str(tmp_path / "in")
    _write(src, "a.csv", [HEADER, "AAA,2020J,1,2,7,3", "", "AAA,2020J,1,2,8,3"])
    got = {os.path.basename(r.source_path): r.source_data_lines for r in count_source_lines(spark, src).collect()}
    assert got == {"a.csv": 3}


def test_clustered_write_round_trip_and_pruning(spark, tmp_path):
    rows = [("HOT", "2020J", i, i % 7, str(i % 30), "1") for i in range(2000)] + [("AAA", "2020B", 1, 2, "07", "3")] * 2
    df = spark.createDataFrame(rows, "code_module string, code_presentation string, id_student bigint, id_site bigint, date string, sum_click string")
    path = str(tmp_path / "clicks")
    write_clustered(df, path, ["code_module", "code_presentation"], ["id_student"], partitions=4, max_records_per_file=500)
    back = read_clustered(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    hot_files = [f for f in os.listdir(os.path.join(path, "code_module=HOT", "code_presentation=2020J")) if f.endswith(".parquet")]
    assert len(hot_files) >= 4
    one = back.where((F.col("code_module") == "AAA") & (F.col("code_presentation") == "2020B"))
    assert one.count() == 2
    assert "PartitionFilters: [isnotnull(code_module" in one._jdf.queryExecution().executedPlan().toString()


def test_clustered_clicks_job_returns_the_table(spark, small_dir):
    out = jobs.write_clustered_clicks(spark, small_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "student_vle.parquet"))
    assert out.columns == raw.columns
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0


def test_conform_and_drop_lineage(spark):
    from learnmart.sources import conform, drop_lineage

    df = spark.createDataFrame([("7", "x", "f.csv")], "n string, s string, _source_file string")
    typed = conform(drop_lineage(df), [("n", "int", "a number"), ("s", "int", "not a number")])
    assert typed.columns == ["n", "s"]
    assert tuple(typed.first()) == (7, None)
    assert typed.schema["n"].metadata["comment"] == "a number"


def test_short_records_are_not_rescued(spark, tmp_path):
    _write(str(tmp_path / "drop"), "a.csv", [HEADER, "AAA,2020J,1", 'AAA,2020J,1,2,8,3,"x,y",z'])
    rows = sorted((r["id_site"] or "", r["_rescued_data"]) for r in read_raw_csv(spark, str(tmp_path / "drop"), COLS).collect())
    assert rows == [("", None), ("2", "x,y,z")]
