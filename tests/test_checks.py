import datetime as dt

from pyspark.sql import functions as F

from learnmart.operators import checks as ck
from learnmart.plans import audits, reports, suites
from learnmart.plans.layers import MART_TABLES, Layers
from learnmart.sources import RAW_TABLES

AT = dt.datetime(2026, 1, 1, 12, 0, 0)


def _one(spark, block, policy="raw", history=None):
    res = ck.run_suite([block], layer="raw", run_id="r1", executed_at=AT, policy=policy, history=history)
    return {r.check_name: r for r in res.collect()}


def test_unique_counts_groups_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "k string")
    r = _one(spark, ck.Block("t", df, [ck.unique("u", ["k"])]))["u"]
    assert (r.fail_count, r.status) == (1, "FAIL")


def test_domain_lets_null_pass(spark):
    df = spark.createDataFrame([("M",), ("X",), (None,)], "g string")
    r = _one(spark, ck.Block("t", df, [ck.in_domain("d", "g", ["M", "F"])]))["d"]
    assert r.fail_count == 1


def test_each_check_kind_passes_and_fires(spark):
    good = spark.createDataFrame([("1", "a", 1, 2)], "n string, c string, lo int, hi int")
    bad = spark.createDataFrame([("0", "?", 3, 2), ("abc", "", 1, 2)], "n string, c string, lo int, hi int")
    parent = spark.createDataFrame([("a",)], "c string")
    kinds = [
        ck.not_null("nn", ["n"]),
        ck.in_range("rg", F.col("n").try_cast("int"), 0, None, null_fails=True, lo_inclusive=False),
        ck.parses("fmt", ["n"]),
        ck.no_sentinel("sent", ["c"]),
        ck.ordered("ord", F.col("lo"), F.col("hi")),
        ck.foreign_key("fk", parent, ["c"]),
        ck.rule("rule", F.col("n") == "0"),
    ]
    on_good = _one(spark, ck.Block("t", good, kinds))
    on_bad = _one(spark, ck.Block("t", bad, kinds))
    for c in ["rg", "fmt", "sent", "ord", "fk", "rule"]:
        assert on_good[c].fail_count == 0, c
        assert on_bad[c].fail_count > 0, c
    nulls = spark.createDataFrame([(None, "a", 1, 2)], "n string, c string, lo int, hi int")
    assert _one(spark, ck.Block("t", nulls, kinds))["nn"].fail_count == 1


def test_status_policies(spark):
    rows = [(0, 1000), (5, 1000), (6, 1000)]
    df = spark.createDataFrame(
        [(f, t, "FAIL", 0.005) for f, t in rows], "fail_count bigint, total_count bigint, severity string, threshold_pct double"
    ).withColumn("fail_pct", F.col("fail_count") / F.col("total_count"))
    raw = [r[0] for r in df.select(ck.status_expr("raw")).collect()]
    clean = [r[0] for r in df.select(ck.status_expr("clean")).collect()]
    assert raw == ["PASS", "WARN", "FAIL"]
    assert clean == ["PASS", "PASS", "FAIL"]


def test_volume_drift_cases(spark):
    counts = spark.createDataFrame([("a", 110), ("b", 111), ("c", 5), ("d", 7)], "dataset string, n bigint")
    history = spark.createDataFrame(
        [("a", 100, "UNIQUE", AT), ("b", 100, "UNIQUE", AT), ("c", 0, "UNIQUE", AT), ("b", 999, "VOLUME", AT)],
        "dataset string, total_count bigint, check_type string, executed_at timestamp",
    ).withColumn("layer", F.lit("raw"))
    rows = ck.volume_rows(counts, history, "raw").where(F.col("check_name") == "volume_stable_vs_previous_run")
    scored = ck.score(rows, run_id="r", executed_at=AT, layer="raw", policy="raw")
    got = {r.dataset: (r.status, r.fail_count) for r in scored.collect()}
    assert got == {"a": ("PASS", 0), "b": ("WARN", 11), "c": ("WARN", 5), "d": ("INFO", 0)}


def test_gate_raises_on_failures(spark):
    df = spark.createDataFrame([("0",)], "n string")
    res = ck.run_suite([ck.Block("t", df, [ck.rule("bad", F.col("n") == "0")])],
                       layer="raw", run_id="r", executed_at=AT)
    try:
        ck.exit_gate(res)
    except ck.GateError as err:
        assert "raw" in str(err)
    else:
        raise AssertionError("gate did not stop")


def test_suites_have_expected_sizes(spark, small_dir):
    layers = Layers.from_folder(spark, small_dir)
    raw = ck.run_suite(suites.raw_blocks(layers.raw_tables()), layer="raw", run_id="r", executed_at=AT)
    assert raw.count() == 73
    clean = ck.run_suite(suites.clean_blocks(layers.clean_tables(), layers.raw_tables()), layer="clean",
                         run_id="r", executed_at=AT, policy="clean")
    assert clean.count() == 78
    marts = {n: layers.mart(n) for n in MART_TABLES}
    mart = ck.run_suite(suites.mart_blocks(marts, layers.clean_tables(), layers.raw_tables(), set(MART_TABLES)),
                        layer="mart", run_id="r", executed_at=AT)
    assert mart.count() == 60
    statuses = {r.check_name: r.status for r in mart.where(F.col("dataset") == "cross_layer").collect()}
    assert statuses["clicks_raw_to_mart"] == "PASS"
    assert statuses["dim_course_exists"] == "WARN"


def test_probe_fires(spark, small_dir):
    r = audits.probe_check(Layers.from_folder(spark, small_dir).raw("courses")).first()
    assert r.fail_after - r.fail_before == 3 and r.fired


def test_health_verdict_and_rate(spark):
    rows = [("PASS",)] * 60 + [("WARN",)] * 5 + [("INFO",)] * 8
    df = spark.createDataFrame(rows, "status string").select(
        F.lit("raw").alias("layer"), "status", F.lit(AT).cast("timestamp").alias("executed_at")
    )
    r = reports.health_by_layer(df).first()
    assert (r.pass_rate_pct, r.overall_health, r.checks_run) == (92.3, "REVIEW", 73)


def test_latest_results_keeps_tied_runs(spark):
    later = AT + dt.timedelta(days=1)
    df = spark.createDataFrame(
        [("r1", AT, "raw"), ("r2", later, "raw"), ("r3", later, "raw"), ("r3", later, "raw"), ("r4", AT, "clean")],
        "run_id string, executed_at timestamp, layer string",
    )
    got = sorted(r.run_id for r in reports.latest_results(df).collect())
    assert got == ["r2", "r3", "r3", "r4"]


def test_counts_cover_raw_tables(spark, small_dir):
    layers = Layers.from_folder(spark, small_dir)
    names = {r.dataset for r in audits.dataset_not_empty(layers.raw_tables()).collect()}
    assert names == set(RAW_TABLES)


def test_latest_per_group_keeps_ties(spark):
    from learnmart.operators import latest_per_group

    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", 2, "w"), ("b", None, "v")], "g string, t int, v string"
    )
    got = sorted((r.g, r.v) for r in latest_per_group(df, ["g"], "t").collect())
    assert got == [("a", "y"), ("a", "z"), ("b", "w")]


def test_column_tests_ignore_nulls_for_unique(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k int")
    got = {r.test: r.failures for r in audits.column_tests({"t": df}, [("t", "k", "not_null"), ("t", "k", "unique")]).collect()}
    assert got == {"not_null": 2, "unique": 1}


def test_running_keys_are_not_shuffled_one_by_one(spark):
    keys = spark.range(0, 60_000, numPartitions=4).select(F.when(F.col("id") % 10_000 > 0, F.col("id")).alias("fact_activity_key"))
    test = [("fact", "fact_activity_key", "unique")]
    repeated = keys.unionByName(keys.where("fact_activity_key IN (7, 300, 59999)"))
    assert [audits.column_tests({"fact": t}, test).first().failures for t in (keys, repeated)] == [0, 3]
    plan = audits.column_tests({"fact": keys}, test)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan  # only rows of crowded blocks are counted



def test_generic_dataset_checks(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (None, 10)], "a_key bigint, b_key bigint")
    dim_a = spark.createDataFrame([(1, "X"), (2, "Y"), (3, "Z")], "a_key bigint, course string")
    dim_b = spark.createDataFrame([(10, "X"), (20, "Q")], "b_key bigint, course string")
    checks = [
        ck.two_paths("paths", dim_a, "a_key", dim_b, "b_key", ["course"]),
        ck.unreferenced("unused", facts, "a_key"),
        ck.table_exists("exists", "dim_c", {"dim_a"}),
        ck.group_total("totals", ["course"], {"n": F.count(F.lit(1))}, F.col("n") > 1),
        ck.cross_table("cross", dim_b.withColumn("other", F.col("b_key")), ["course"], F.col("other").isNull()),
    ]
    got = _one(spark, ck.Block("t", facts, checks[:1]))["paths"]
    assert (got.fail_count, got.total_count) == (1, 2)
    unused = _one(spark, ck.Block("t", dim_a, checks[1:2]))["unused"]
    assert (unused.metric_value, unused.status) == (1.0, "INFO")
    assert _one(spark, ck.Block("t", dim_a, checks[2:3]))["exists"].fail_count == 1
    assert _one(spark, ck.Block("t", dim_b, checks[3:4]))["totals"].fail_count == 0
    cross = _one(spark, ck.Block("t", dim_a, checks[4:]))["cross"]
    assert (cross.fail_count, cross.total_count) == (2, 3)


def test_collapse_and_group_flags(spark):
    from learnmart.operators import collapse_duplicates, flag_group_total

    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5), (None, 1)], "k string, v int")
    got = {r.k: (r.v, r.merged) for r in collapse_duplicates(df, ["k"], ["v"], "merged").collect()}
    assert got == {"a": (3, True), "b": (5, False), None: (1, False)}
    flagged = {(r.k, r.v): r.off for r in flag_group_total(df, ["k"], "v", 3.0, 0.01, "off").collect()}
    assert flagged == {("a", 1): False, ("a", 2): False, ("b", 5): True, (None, 1): False}


def test_latest_per_group_keeps_null_groups(spark):
    from learnmart.operators import latest_per_group

    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("x", 5, "c")], "g string, t int, v string")
    assert sorted(r.v for r in latest_per_group(df, ["g"], "t").collect()) == ["b", "c"]


def test_probe_on_any_row_check(spark):
    good = spark.createDataFrame([("a", "M"), ("b", "F")], "id string, g string")
    bad = spark.createDataFrame([("x", "X"), ("y", "?")], "id string, g string")
    r = ck.probe(ck.in_domain("domain_gender", "g", ["M", "F"]), good, bad).first()
    assert (r.fail_before, r.fail_after, r.fired) == (0, 2, True)


def test_unique_of_rows_in_order_counts_the_same_groups(spark):
    sound = [(1, d) for d in range(-70, 70)] + [(2, 5), (None, 5), (2, None)]
    for extra, repeated in (([], 0), ([(1, -64), (1, -64), (2, 5)], 2), ([(2, None)], 1), ([(None, 5)], 1)):
        df = spark.createDataFrame(sound + extra, "k bigint, day int")
        checks = [ck.unique("plain", ["k", "day"]), ck.unique("in_order", ["k", "day"], in_order=True)]
        found = _one(spark, ck.Block("t", df, checks))
        assert [(found[c].fail_count, found[c].total_count) for c in ("plain", "in_order")] == [(repeated, df.count())] * 2
