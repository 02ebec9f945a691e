from pyspark.sql import functions as F

from learnmart.functions import any_sentinel, course_week, is_missing, recode, sentinel_to_null, to_int, week_label


def test_text_parsing(spark):
    df = spark.createDataFrame([("07",), ("7",), ("-5",), ("?",), ("abc",), (None,), ("1.5",), (" 3",)], "v string")
    got = [r[0] for r in df.select(to_int("v")).collect()]
    assert got == [7, 7, -5, None, None, None, None, 3]


def test_sentinels(spark):
    df = spark.createDataFrame([("?",), ("",), (" ? ",), ("x",), (None,)], "v string")
    rows = df.select(
        sentinel_to_null("v").alias("s"), any_sentinel("v").alias("flag"), is_missing("v").alias("missing")
    ).collect()
    assert [r.s for r in rows] == [None, "", " ? ", "x", None]
    assert [r.flag for r in rows] == [True, False, False, False, False]
    assert [r.missing for r in rows] == [True, True, True, False, True]


def test_recode_keeps_other_values(spark):
    df = spark.createDataFrame([("10-20",), ("20-30%",), (None,)], "v string")
    got = [r[0] for r in df.select(recode("v", {"10-20": "10-20%"})).collect()]
    assert got == ["10-20%", "20-30%", None]


def test_course_weeks(spark):
    df = spark.createDataFrame([(-8,), (-1,), (0,), (6,), (7,), (None,)], "d int")
    rows = df.select(course_week("d").alias("w")).select("w", week_label("w").alias("label")).collect()
    assert [r.w for r in rows] == [0, 0, 1, 1, 2, None]
    assert [r.label for r in rows] == ["Before course", "Before course", "Week 1", "Week 1", "Week 2", None]
    assert df.select(course_week(F.col("d"))).schema[0].dataType.simpleString() == "bigint"
