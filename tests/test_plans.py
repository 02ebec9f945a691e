"""Physical-plan properties the warehouse relies on for scale."""

import datetime as dt
import re

from learnmart.operators import checks as ck
from learnmart.plans import suites
from learnmart.plans.layers import Layers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_layer_plans(spark, small_dir):
    layers = Layers.from_folder(spark, small_dir)
    for df in [layers.clean_student_vle, layers.engagement_performance, layers.activity_over_time, layers.fact_activity]:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_click_collapse_is_one_exchange(spark, small_dir):
    plan = _plan(Layers.from_folder(spark, small_dir).clean_student_vle)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_sum" in plan  # repeats are summed before the shuffle


def test_row_level_checks_share_one_scan(spark, small_dir):
    layers = Layers.from_folder(spark, small_dir)
    clicks = [b for b in suites.raw_blocks(layers.raw_tables()) if b.dataset == "student_vle"][0]
    fused = ck.Block("student_vle", clicks.data, [c for c in clicks.checks if c.row_level])
    plan = _plan(ck.evaluate_block(fused))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_suite_plan_has_no_python(spark, small_dir):
    layers = Layers.from_folder(spark, small_dir)
    res = ck.run_suite(suites.raw_blocks(layers.raw_tables()), layer="raw", run_id="r",
                       executed_at=dt.datetime(2026, 1, 1))
    plan = _plan(res)
    assert not any(node in plan for node in PYTHON_NODES)
