"""Reports over the check-result history.

Every report takes the result DataFrame (the stored log, or one run's rows)
and returns a DataFrame. "Latest" means, per layer, the run(s) whose time is
the layer's greatest: runs are first reduced to one row each, so the choice
of the latest run never sorts a whole layer inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.operators.checks import status_expr
from learnmart.operators.latest import latest_per_group

STATUS_RANK = {"FAIL": 0, "WARN": 1, "PASS": 2, "INFO": 3}


def _status_rank() -> Column:
    s = F.col("status")
    out = None
    for name, rank in STATUS_RANK.items():
        out = F.when(s == name, rank) if out is None else out.when(s == name, rank)
    return out.otherwise(len(STATUS_RANK))


def _count(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def _pct(num: Column, den: Column, places: int | None = 1) -> Column:
    rate = F.try_divide(num.cast("double") * 100, F.when(den > 0, den).cast("double"))
    if places is None:
        return rate
    # Half-up on the exact ratio: scale in decimals before rounding.
    exact = F.try_divide(num.cast("decimal(38,0)") * 100, F.when(den > 0, den).cast("decimal(38,0)"))
    return F.round(exact, places).cast("double")


def _verdict(failed: Column, warnings: Column) -> Column:
    return F.when(failed > 0, "STOP").when(warnings > 0, "REVIEW").otherwise("HEALTHY")


def latest_results(history: DataFrame) -> DataFrame:
    """Per layer, every row of the run(s) whose greatest executed_at is the layer's greatest."""
    runs = history.groupBy("layer", "run_id").agg(F.max("executed_at").alias("_run_at"))
    latest = latest_per_group(runs, ["layer"], "_run_at")
    return history.join(latest.select("layer", "run_id"), ["layer", "run_id"], "left_semi").select(*history.columns)


def health_by_layer(latest: DataFrame) -> DataFrame:
    out = latest.groupBy("layer").agg(
        F.count(F.lit(1)).alias("checks_run"),
        _count("PASS").alias("passed"),
        _count("WARN").alias("warnings"),
        _count("FAIL").alias("failed"),
        F.count_if(F.col("status") != "INFO").alias("_scored"),
        F.max("executed_at").alias("last_checked"),
    )
    return out.select(
        "layer",
        "checks_run",
        "passed",
        "warnings",
        "failed",
        _pct(F.col("passed"), F.col("_scored")).alias("pass_rate_pct"),
        _verdict(F.col("failed"), F.col("warnings")).alias("overall_health"),
        "last_checked",
    )


def status_by_dataset(latest: DataFrame) -> DataFrame:
    out = (
        latest.where(F.col("status") != "INFO")
        .groupBy("layer", "dataset")
        .agg(_count("FAIL").alias("failed"), _count("WARN").alias("warnings"), _count("PASS").alias("passed"))
    )
    return out.orderBy(F.desc("failed"), F.desc("warnings"), F.asc("dataset"))


def status_by_check_type(latest: DataFrame) -> DataFrame:
    return (
        latest.where(F.col("status") != "INFO")
        .groupBy("check_type")
        .agg(_count("FAIL").alias("failed"), _count("WARN").alias("warnings"), F.count(F.lit(1)).alias("total_checks"))
    )


def _pct4(c: str) -> Column:
    return F.round(F.col(c).cast("decimal(38,18)") * 100, 4).cast("double")


def open_issues(latest: DataFrame) -> DataFrame:
    """FAIL and WARN rows, worst first, with rates as percentages to 4 places."""
    rows = latest.where(F.col("status").isin("FAIL", "WARN"))
    return rows.orderBy(_status_rank(), F.desc_nulls_last("fail_pct")).select(
        "layer",
        "dataset",
        "check_name",
        "check_type",
        "status",
        "fail_count",
        "total_count",
        _pct4("fail_pct").alias("fail_pct_pct"),
        _pct4("threshold_pct").alias("threshold_pct_pct"),
        "owner",
        "details",
    )


def measurements(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("check_type").isin("MEASURE", "RECONCILIATION")).select(
        "layer", "dataset", "check_name", "metric_value", "details"
    )


def quality_trend(history: DataFrame) -> DataFrame:
    out = history.groupBy("run_id", "layer").agg(
        F.min("executed_at").alias("run_at"),
        F.count_if(F.col("status") != "INFO").alias("checks_scored"),
        _count("PASS").alias("_passed"),
        _count("WARN").alias("warnings"),
        _count("FAIL").alias("failed"),
    )
    return out.select(
        "run_id",
        "layer",
        "run_at",
        "checks_scored",
        _pct(F.col("_passed"), F.col("checks_scored")).alias("pass_rate_pct"),
        "warnings",
        "failed",
    )


def run_summary(history: DataFrame) -> DataFrame:
    out = history.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checks_run"),
        _count("PASS").alias("passed"),
        _count("WARN").alias("warnings"),
        _count("FAIL").alias("failed"),
        _count("INFO").alias("measurements"),
        F.count_if(F.col("status") != "INFO").alias("_scored"),
    )
    return out.select(
        "run_id",
        "checks_run",
        "passed",
        "warnings",
        "failed",
        "measurements",
        _pct(F.col("passed"), F.col("_scored")).alias("pass_rate_pct"),
        _verdict(F.col("failed"), F.col("warnings")).alias("overall"),
    )


def run_findings(history: DataFrame) -> DataFrame:
    """FAIL, WARN and INFO rows of the most recent run(s), worst first."""
    newest = history.agg(F.max("executed_at").alias("_t"))
    runs = history.join(newest, F.col("executed_at") == F.col("_t")).select("run_id").distinct()
    rows = history.join(runs, "run_id", "left_semi").where(F.col("status").isin("FAIL", "WARN", "INFO"))
    return rows.orderBy(_status_rank(), F.desc_nulls_last("fail_pct"), "dataset", "check_name").select(
        "run_id",
        "dataset",
        "check_name",
        "check_type",
        "status",
        "fail_count",
        "total_count",
        _pct4("fail_pct").alias("fail_pct_pct"),
        "metric_value",
        "details",
    )


def layer_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("layer").agg(
        F.count(F.lit(1)).alias("checks_run"),
        _count("PASS").alias("passed"),
        _count("WARN").alias("warnings"),
        _count("FAIL").alias("failed"),
        F.max("executed_at").alias("last_run"),
    )


# The dashboard's named measures; any grouping can evaluate them with groupBy().agg().
def dashboard_measures() -> dict[str, Column]:
    scored = F.col("severity") != "INFO"
    return {
        "count": F.count(F.lit(1)),
        "checks_run": F.count(F.lit(1)),
        "pass_count": _count("PASS"),
        "warn_count": _count("WARN"),
        "fail_count_total": _count("FAIL"),
        "pass_rate_pct": F.try_divide(
            F.count_if((F.col("status") == "PASS") & scored).cast("double") * 100,
            F.when(F.count_if(scored) > 0, F.count_if(scored)).cast("double"),
        ),
        "total_failures": F.sum("fail_count"),
        "latest_check_time": F.max("executed_at"),
    }


def metrics(results: DataFrame, by: list[str], names: list[str] | None = None) -> DataFrame:
    measures = dashboard_measures()
    names = names or list(measures)
    return results.groupBy(*by).agg(*[measures[n].alias(n) for n in names])


def dashboard_metrics(latest: DataFrame) -> DataFrame:
    return metrics(latest, ["layer", "dataset"])


def pass_rate_by_run(history: DataFrame) -> DataFrame:
    scored = F.col("severity") != "INFO"
    out = history.groupBy("layer", "run_id").agg(
        F.max("executed_at").alias("run_at"),
        F.count_if(scored).alias("scored"),
        F.count_if(scored & (F.col("status") == "PASS")).alias("_passed"),
    )
    return out.select(
        "layer", "run_id", "run_at", "scored", _pct(F.col("_passed"), F.col("scored"), None).alias("pass_rate_pct")
    )


def issue_counts(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("status").isin("FAIL", "WARN")).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("issues")
    )


def pass_rate_by_layer(latest: DataFrame) -> DataFrame:
    """The dashboard's pass rate (severity INFO excluded) per layer."""
    scored = latest.where(F.col("severity") != "INFO")
    out = scored.groupBy("layer").agg(F.count(F.lit(1)).alias("scored"), _count("PASS").alias("_passed"))
    return out.select("layer", "scored", _pct(F.col("_passed"), F.col("scored"), None).alias("pass_rate_pct"))


def issue_counts_by_check_type(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("status").isin("FAIL", "WARN")).groupBy("check_type").agg(
        F.count(F.lit(1)).alias("issues")
    )


def freshness(history: DataFrame) -> DataFrame:
    return history.groupBy("layer").agg(F.max("executed_at").alias("latest_check_time"))


def reconciliation_report(latest: DataFrame) -> DataFrame:
    rows = latest.where((F.col("check_type") == "RECONCILIATION") & F.col("check_name").contains("clicks"))
    return rows.select("layer", "dataset", "check_name", "status", "fail_count", "metric_value")


def exit_gate_rows(history: DataFrame) -> DataFrame:
    """FAIL rows of each layer's latest run, rate as a percentage to 4 places."""
    return latest_results(history).where(F.col("status") == "FAIL").select(
        "layer", "run_id", "dataset", "check_name", "fail_count", "total_count", _pct4("fail_pct").alias("fail_rate_pct")
    )


def restate_check_status(history: DataFrame) -> DataFrame:
    """Recompute every stored status under both policies and tally agreement."""
    rows = history.select(
        "layer",
        "status",
        status_expr("raw").alias("raw_policy"),
        status_expr("clean").alias("clean_policy"),
    )
    return rows.groupBy("layer", "status", "raw_policy", "clean_policy").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB) for the reports over ``check_history``. Half-up rounding
# is done on exact integers, or on the decimal text of a stored double.
_LATEST = """
WITH runs AS (SELECT layer, run_id, max(executed_at) AS t FROM check_history GROUP BY 1, 2),
top AS (SELECT layer, max(t) AS t FROM runs GROUP BY 1),
keep AS (SELECT runs.layer, runs.run_id FROM runs JOIN top ON runs.layer = top.layer AND runs.t = top.t)
SELECT h.* FROM check_history h JOIN keep ON h.layer = keep.layer AND h.run_id = keep.run_id
"""

LATEST_RESULTS_SQL = _LATEST

PASS_RATE_BY_LAYER_SQL = f"""
SELECT layer, count(*) AS scored, 100.0 * count(*) FILTER (WHERE status = 'PASS') / count(*) AS pass_rate_pct
FROM ({_LATEST}) WHERE severity <> 'INFO' GROUP BY 1
"""

ISSUE_COUNTS_BY_CHECK_TYPE_SQL = f"""
SELECT check_type, count(*) AS issues FROM ({_LATEST}) WHERE status IN ('FAIL', 'WARN') GROUP BY 1
"""

HEALTH_BY_LAYER_SQL = f"""
WITH l AS ({_LATEST}),
g AS (SELECT layer, count(*) AS checks_run, count(*) FILTER (WHERE status = 'PASS') AS passed,
             count(*) FILTER (WHERE status = 'WARN') AS warnings, count(*) FILTER (WHERE status = 'FAIL') AS failed,
             count(*) FILTER (WHERE status <> 'INFO') AS scored, max(executed_at) AS last_checked
      FROM l GROUP BY 1)
SELECT layer, checks_run, passed, warnings, failed,
       CAST((2000 * passed + scored) // nullif(2 * scored, 0) AS DOUBLE) / 10 AS pass_rate_pct,
       CASE WHEN failed > 0 THEN 'STOP' WHEN warnings > 0 THEN 'REVIEW' ELSE 'HEALTHY' END AS overall_health,
       last_checked
FROM g
"""

STATUS_BY_DATASET_SQL = f"""
WITH l AS ({_LATEST})
SELECT layer, dataset, count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE status = 'WARN') AS warnings, count(*) FILTER (WHERE status = 'PASS') AS passed
FROM l WHERE status <> 'INFO' GROUP BY 1, 2
"""

STATUS_BY_CHECK_TYPE_SQL = f"""
WITH l AS ({_LATEST})
SELECT check_type, count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE status = 'WARN') AS warnings, count(*) AS total_checks
FROM l WHERE status <> 'INFO' GROUP BY 1
"""

OPEN_ISSUES_SQL = f"""
WITH l AS ({_LATEST})
SELECT layer, dataset, check_name, check_type, status, fail_count, total_count,
       CAST(round(CAST(CAST(fail_pct AS VARCHAR) AS DECIMAL(38, 18)) * 100, 4) AS DOUBLE) AS fail_pct_pct,
       CAST(round(CAST(CAST(threshold_pct AS VARCHAR) AS DECIMAL(38, 18)) * 100, 4) AS DOUBLE) AS threshold_pct_pct,
       owner, details
FROM l WHERE status IN ('FAIL', 'WARN')
"""

MEASUREMENTS_SQL = f"""
WITH l AS ({_LATEST})
SELECT layer, dataset, check_name, metric_value, details FROM l WHERE check_type IN ('MEASURE', 'RECONCILIATION')
"""

QUALITY_TREND_SQL = """
WITH g AS (SELECT run_id, layer, min(executed_at) AS run_at, count(*) FILTER (WHERE status <> 'INFO') AS checks_scored,
                  count(*) FILTER (WHERE status = 'PASS') AS passed, count(*) FILTER (WHERE status = 'WARN') AS warnings,
                  count(*) FILTER (WHERE status = 'FAIL') AS failed
           FROM check_history GROUP BY 1, 2)
SELECT run_id, layer, run_at, checks_scored,
       CAST((2000 * passed + checks_scored) // nullif(2 * checks_scored, 0) AS DOUBLE) / 10 AS pass_rate_pct,
       warnings, failed
FROM g
"""

RUN_SUMMARY_SQL = """
WITH g AS (SELECT run_id, count(*) AS checks_run, count(*) FILTER (WHERE status = 'PASS') AS passed,
                  count(*) FILTER (WHERE status = 'WARN') AS warnings, count(*) FILTER (WHERE status = 'FAIL') AS failed,
                  count(*) FILTER (WHERE status = 'INFO') AS measurements,
                  count(*) FILTER (WHERE status <> 'INFO') AS scored
           FROM check_history GROUP BY 1)
SELECT run_id, checks_run, passed, warnings, failed, measurements,
       CAST((2000 * passed + scored) // nullif(2 * scored, 0) AS DOUBLE) / 10 AS pass_rate_pct,
       CASE WHEN failed > 0 THEN 'STOP' WHEN warnings > 0 THEN 'REVIEW' ELSE 'HEALTHY' END AS overall
FROM g
"""

RUN_FINDINGS_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM check_history WHERE executed_at = (SELECT max(executed_at) FROM check_history))
SELECT h.run_id, dataset, check_name, check_type, status, fail_count, total_count,
       CAST(round(CAST(CAST(fail_pct AS VARCHAR) AS DECIMAL(38, 18)) * 100, 4) AS DOUBLE) AS fail_pct_pct,
       metric_value, details
FROM check_history h JOIN runs ON h.run_id = runs.run_id
WHERE status IN ('FAIL', 'WARN', 'INFO')
"""

LAYER_TOTALS_SQL = f"""
WITH l AS ({_LATEST})
SELECT layer, count(*) AS checks_run, count(*) FILTER (WHERE status = 'PASS') AS passed,
       count(*) FILTER (WHERE status = 'WARN') AS warnings, count(*) FILTER (WHERE status = 'FAIL') AS failed,
       max(executed_at) AS last_run
FROM l GROUP BY 1
"""

DASHBOARD_METRICS_SQL = f"""
WITH l AS ({_LATEST})
SELECT layer, dataset, count(*) AS count, count(*) AS checks_run,
       count(*) FILTER (WHERE status = 'PASS') AS pass_count, count(*) FILTER (WHERE status = 'WARN') AS warn_count,
       count(*) FILTER (WHERE status = 'FAIL') AS fail_count_total,
       100.0 * count(*) FILTER (WHERE status = 'PASS' AND severity <> 'INFO')
         / nullif(count(*) FILTER (WHERE severity <> 'INFO'), 0) AS pass_rate_pct,
       sum(fail_count) AS total_failures, max(executed_at) AS latest_check_time
FROM l GROUP BY 1, 2
"""

PASS_RATE_BY_RUN_SQL = """
SELECT layer, run_id, max(executed_at) AS run_at, count(*) FILTER (WHERE severity <> 'INFO') AS scored,
       100.0 * count(*) FILTER (WHERE status = 'PASS' AND severity <> 'INFO')
         / nullif(count(*) FILTER (WHERE severity <> 'INFO'), 0) AS pass_rate_pct
FROM check_history GROUP BY 1, 2
"""

ISSUE_COUNTS_SQL = f"""
WITH l AS ({_LATEST})
SELECT dataset, count(*) AS issues FROM l WHERE status IN ('FAIL', 'WARN') GROUP BY 1
"""

FRESHNESS_SQL = "SELECT layer, max(executed_at) AS latest_check_time FROM check_history GROUP BY 1"

RECONCILIATION_REPORT_SQL = f"""
WITH l AS ({_LATEST})
SELECT layer, dataset, check_name, status, fail_count, metric_value
FROM l WHERE check_type = 'RECONCILIATION' AND contains(check_name, 'clicks')
"""

EXIT_GATE_SQL = f"""
WITH l AS ({_LATEST})
SELECT layer, run_id, dataset, check_name, fail_count, total_count,
       CAST(round(CAST(CAST(fail_pct AS VARCHAR) AS DECIMAL(38, 18)) * 100, 4) AS DOUBLE) AS fail_rate_pct
FROM l WHERE status = 'FAIL'
"""

RESTATE_CHECK_STATUS_SQL = """
SELECT layer, status,
       CASE WHEN severity = 'INFO' THEN 'INFO' WHEN fail_count = 0 THEN 'PASS'
            WHEN fail_pct IS NOT NULL AND fail_pct <= threshold_pct THEN 'WARN' ELSE severity END AS raw_policy,
       CASE WHEN severity = 'INFO' THEN 'INFO' WHEN fail_count = 0 THEN 'PASS'
            WHEN coalesce(fail_pct, 0.0) <= threshold_pct THEN 'PASS' ELSE severity END AS clean_policy,
       count(*) AS rows
FROM check_history GROUP BY 1, 2, 3, 4
"""
