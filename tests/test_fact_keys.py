"""How the activity fact is numbered: the order of its keys and the shuffles it takes."""

from pyspark.sql import functions as F

from learnmart.operators import keys
from learnmart.plans import mart

CLICKS = "id_student long, code_module string, code_presentation string, id_site long, date int, sum_click int"


def _fact(spark, clicks):
    enroll = spark.createDataFrame(
        [(1, 5, "A", "P"), (2, 7, "A", "P"), (3, 7, "B", "P"), (4, None, "A", "P")],
        "student_enrollment_key long, id_student long, code_module string, code_presentation string",
    )
    sites = spark.createDataFrame(
        [(1, 10, "A", "P"), (2, 11, "A", "P"), (3, 12, "B", "P")],
        "site_key long, id_site long, code_module string, code_presentation string",
    )
    return mart.fact_activity(spark.createDataFrame(clicks, CLICKS), enroll, sites)


def test_rows_without_enrollment_come_first_and_ids_break_ties(spark):
    in_order = [
        (8, "A", "P", 99, 1, 100),  # neither key
        (9, "A", "P", 98, 1, 101),
        (None, "A", "P", 10, None, 102),  # a missing student id matches no enrollment
        (6, "A", "P", 10, 3, 103),
        (9, "A", "P", 10, 3, 104),
        (5, "A", "P", 12, 2, 105),  # site of another course
        (5, "A", "P", 90, 2, 106),
        (5, "A", "P", 10, None, 107),
        (5, "A", "P", 10, -4, 108),
        (7, "A", "P", 11, 0, 109),
        (7, "B", "P", 12, 0, 110),
    ]
    rows = _fact(spark, in_order[::-1]).orderBy("fact_activity_key").collect()
    assert [r.fact_activity_key for r in rows] == list(range(1, len(in_order) + 1))
    assert [r.total_clicks for r in rows] == [c[-1] for c in in_order]
    assert [r.student_enrollment_key for r in rows] == [None] * 5 + [1] * 4 + [2, 3]
    assert [r.site_key for r in rows] == [None, None, 1, 1, 1, None, None, 1, 1, 2, 3]


def test_clicks_are_shuffled_once_for_enrollment_and_order(spark, monkeypatch):
    plans, write = [], keys.materialize

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(keys, "materialize", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more enrollments than fit a broadcast
    try:
        total = _fact(spark, [(5, "A", "P", 10, 1, 2), (7, "B", "P", 12, 1, 3)]).agg(F.sum("total_clicks")).first()[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert total == 5
    assert "SortMergeJoin" not in plans[0] and plans[0].count("Exchange rangepartitioning") == 1
