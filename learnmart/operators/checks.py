"""Declarative data-quality checks evaluated as Spark aggregates.

A ``Check`` is a small immutable spec. Row-level checks hold a failing-row
predicate (and optionally a metric aggregate); all row-level checks of one
dataset are fused into a single aggregate over one scan. Dataset-level checks
(uniqueness, references, reconciliations) hold a function that returns a
one-row DataFrame of ``fail_count``, ``total_count`` and ``metric_value``.

Evaluated checks become rows of the 15-column result schema, scored by one of
two status policies, and can be stored in a result log partitioned by layer,
run and dataset so a rerun of a block replaces only that block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnmart.functions import is_missing
from learnmart.operators.aggregates import repeated_keys
from learnmart.operators.latest import latest_per_group

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("executed_at", T.TimestampType()),
        T.StructField("layer", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("fail_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("fail_pct", T.DoubleType()),
        T.StructField("threshold_pct", T.DoubleType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("owner", T.StringType()),
        T.StructField("details", T.StringType()),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

Evaluator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Check:
    """One named check of a dataset.

    Exactly one of ``failing`` (row predicate) or ``evaluate`` (dataset-level
    function) is set, except for pure measurements, which set only ``metric``.
    """

    name: str
    check_type: str
    severity: str = "FAIL"
    threshold: float = 0.0
    details: str = ""
    owner: str = "data-platform"
    failing: Column | None = field(default=None, compare=False)
    metric: Column | None = field(default=None, compare=False)
    evaluate: Evaluator | None = field(default=None, compare=False)

    @property
    def row_level(self) -> bool:
        return self.evaluate is None


# What a violation means, for reports; a check may bring its own text.
def _any(cols: Sequence[str]) -> str:
    return " or ".join(cols)


def _words(name: str) -> str:
    return name.removeprefix("measure_").replace("_", " ")


def _bounds(lo: float | None, hi: float | None, lo_inclusive: bool) -> str:
    low = None if lo is None else f"{'at least' if lo_inclusive else 'more than'} {lo}"
    return " and ".join(x for x in (low, None if hi is None else f"at most {hi}") if x)


# -- row-level constructors -------------------------------------------------------
def not_null(name: str, cols: Sequence[str], **kw) -> Check:
    pred = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    kw.setdefault("details", f"these rows cannot be identified or used: no value in {_any(cols)}")
    return Check(name, "NOT_NULL", failing=pred, **kw)


def completeness(name: str, cols: Sequence[str], threshold: float, **kw) -> Check:
    """Rows where every listed column is missing (NULL, blank or ``?``)."""
    pred = reduce(lambda a, b: a & b, [is_missing(c) for c in cols])
    kw.setdefault("details", f"more rows than tolerated have nothing in {_any(cols)}")
    return Check(name, "NOT_NULL", threshold=threshold, failing=pred, **kw)


def in_range(
    name: str,
    value: Column,
    lo: float | None = None,
    hi: float | None = None,
    *,
    null_fails: bool = False,
    lo_inclusive: bool = True,
    **kw,
) -> Check:
    """Values outside [lo, hi]; with ``null_fails`` an unparseable/NULL value fails too."""
    out = F.lit(False)
    if lo is not None:
        out = out | ((value < lo) if lo_inclusive else (value <= lo))
    if hi is not None:
        out = out | (value > hi)
    pred = (value.isNull() | out) if null_fails else out
    kw.setdefault("details", f"impossible values: {_bounds(lo, hi, lo_inclusive)} is expected" + (", and a missing value counts as impossible" if null_fails else ""))
    return Check(name, kw.pop("check_type", "RANGE"), failing=pred, **kw)


def in_domain(name: str, col: str, values: Sequence[str], *, null_fails: bool = False, **kw) -> Check:
    c = F.col(col)
    outside = ~c.isin(*values)
    pred = (c.isNull() | outside) if null_fails else outside
    kw.setdefault("details", f"{col} holds values outside its {len(values)} accepted ones, so groups by it split or miss rows")
    return Check(name, kw.pop("check_type", "DOMAIN"), failing=pred, **kw)


def parses(name: str, cols: Sequence[str], dtype: str = "int", **kw) -> Check:
    """Present (not missing) values that do not parse as ``dtype``."""
    pred = reduce(
        lambda a, b: a | b, [(~is_missing(c)) & F.col(c).try_cast(dtype).isNull() for c in cols]
    )
    kw.setdefault("details", f"text in {_any(cols)} is no number and would become NULL")
    return Check(name, "FORMAT", failing=pred, **kw)


def no_sentinel(name: str, cols: Sequence[str], **kw) -> Check:
    pred = reduce(lambda a, b: a | b, [F.trim(F.col(c)).isin("", "?") for c in cols])
    kw.setdefault("details", f"blank or placeholder text stands in {_any(cols)}, where a value is required")
    return Check(name, "DOMAIN", failing=pred, **kw)


def ordered(name: str, lo: Column, hi: Column, **kw) -> Check:
    """Both bounds present and ``lo > hi``."""
    pred = lo.isNotNull() & hi.isNotNull() & (lo > hi)
    kw.setdefault("details", "the start lies after the end")
    return Check(name, kw.pop("check_type", "CONSISTENCY"), failing=pred, **kw)


def flag_agrees(name: str, flag: str, condition: Column, **kw) -> Check:
    pred = ~F.col(flag).eqNullSafe(condition)
    kw.setdefault("details", f"{flag} contradicts the column that it describes")
    return Check(name, "CONSISTENCY", failing=pred, **kw)


def rule(name: str, violation: Column, check_type: str = "CONSISTENCY", **kw) -> Check:
    kw.setdefault("details", f"rows break the rule {_words(name)}")
    return Check(name, check_type, failing=F.coalesce(violation, F.lit(False)), **kw)


def measure(name: str, metric: Column, check_type: str = "MEASURE", **kw) -> Check:
    """Records an aggregate in ``metric_value``; always INFO with no failures."""
    kw.setdefault("severity", "INFO")
    kw.setdefault("details", f"recorded to compare runs, without a pass mark: {_words(name)}")
    return Check(name, check_type, metric=metric, **kw)


# -- dataset-level constructors -------------------------------------------------------
def _one_row(df: DataFrame, fail: Column, total: Column, metric: Column | None = None) -> DataFrame:
    return df.agg(
        fail.cast("bigint").alias("fail_count"),
        total.cast("bigint").alias("total_count"),
        (metric if metric is not None else F.lit(None)).cast("double").alias("metric_value"),
    )


def unique(name: str, keys: Sequence[str], *, in_order: bool = False, **kw) -> Check:
    """Counts key groups occurring more than once (not surplus rows); NULL keys group together.

    ``in_order`` says that the rows are stored in the order of their keys, whose
    last column holds whole numbers; then far less is shuffled.
    """

    def run(df: DataFrame) -> DataFrame:
        if in_order:
            repeated = repeated_keys(df, keys).agg(F.count(F.lit(1)).alias("_repeated"))
            total = df.agg(F.count(F.lit(1)).alias("_total")).crossJoin(repeated)
            return _one_row(total, F.sum("_repeated"), F.sum("_total"))
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return _one_row(groups, F.count_if(F.col("_n") > 1), F.coalesce(F.sum("_n"), F.lit(0)))

    kw.setdefault("details", f"several rows share one key ({', '.join(keys)}), so joins on it multiply rows")
    return Check(name, "UNIQUE", evaluate=run, **kw)


def unique_non_null(name: str, col: str, **kw) -> Check:
    """Non-NULL values occurring more than once (NULLs are ignored)."""

    def run(df: DataFrame) -> DataFrame:
        # NULLs form one group that is counted in the total but never as a repeat.
        groups = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        repeated = F.count_if(F.col(col).isNotNull() & (F.col("_n") > 1))
        return _one_row(groups, repeated, F.coalesce(F.sum("_n"), F.lit(0)))

    kw.setdefault("details", f"a value of {col} occurs in several rows")
    return Check(name, "UNIQUE", evaluate=run, **kw)


def foreign_key(
    name: str,
    parent: DataFrame,
    keys: Sequence[str],
    *,
    parent_keys: Sequence[str] | None = None,
    distinct: bool = False,
    **kw,
) -> Check:
    """Child rows (or distinct child keys) with no parent row; a NULL key is an orphan."""
    keys = list(keys)
    pkeys = list(parent_keys or keys)

    def run(df: DataFrame) -> DataFrame:
        # Child rows are first reduced to (key, rows) with a map-side partial count, so
        # only distinct keys reach the anti-join's shuffle however many rows share one.
        child = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        weight = F.lit(1) if distinct else F.col("_rows")
        par = parent.select(*[F.col(p).alias(k) for p, k in zip(pkeys, keys)]).where(
            reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        ).distinct()
        joined = child.join(par.withColumn("_found", F.lit(True)), keys, "left")
        return joined.agg(
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), weight)), F.lit(0)).cast("bigint").alias("fail_count"),
            F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("total_count"),
            F.lit(None).cast("double").alias("metric_value"),
        )

    kw.setdefault("details", f"rows point at no existing row by {', '.join(keys)}, so joins lose them")
    return Check(name, kw.pop("check_type", "REFERENTIAL"), evaluate=run, **kw)


def dataset_check(name: str, check_type: str, run: Evaluator, **kw) -> Check:
    """A check whose evaluation is an arbitrary one-row aggregate of the dataset."""
    kw.setdefault("details", f"rows break the rule {_words(name)}")
    return Check(name, check_type, evaluate=run, **kw)


def fanout(name: str, keys: Sequence[str], lo: float, hi: float, **kw) -> Check:
    """Rows per distinct key; fails (count 1 of 1) when the ratio leaves [lo, hi] or is undefined."""

    def run(df: DataFrame) -> DataFrame:
        ratio = F.try_divide(F.count(F.lit(1)).cast("double"), F.count_distinct(F.struct(*keys)))
        stats = df.agg(ratio.alias("r"))
        outside = F.coalesce(~F.col("r").between(lo, hi), F.lit(True))
        return stats.select(
            F.when(outside, 1).otherwise(0).cast("bigint").alias("fail_count"),
            F.lit(1).cast("bigint").alias("total_count"),
            F.col("r").alias("metric_value"),
        )

    kw.setdefault("details", f"rows per key ({', '.join(keys)}) leave the usual {lo} to {hi}: rows were repeated or lost")
    return Check(name, "RANGE", evaluate=run, **kw)


def reconcile_count(name: str, other: DataFrame, mode: str = "equal", **kw) -> Check:
    """Row counts of two layers: ``equal``, ``shrink`` (may not grow) or ``delta`` (absolute difference).

    ``equal``/``shrink`` give 0/1 out of 1 with the other count as metric;
    ``delta`` gives the absolute difference out of the other count.
    """

    def run(df: DataFrame) -> DataFrame:
        a = df.agg(F.count(F.lit(1)).alias("n"))
        b = other.agg(F.count(F.lit(1)).alias("m"))
        j = a.crossJoin(b)
        if mode == "delta":
            return j.select(
                F.abs(F.col("n") - F.col("m")).cast("bigint").alias("fail_count"),
                F.col("m").cast("bigint").alias("total_count"),
                F.col("m").cast("double").alias("metric_value"),
            )
        bad = (F.col("n") > F.col("m")) if mode == "shrink" else (F.col("n") != F.col("m"))
        return j.select(
            F.when(bad, 1).otherwise(0).cast("bigint").alias("fail_count"),
            F.lit(1).cast("bigint").alias("total_count"),
            F.col("m").cast("double").alias("metric_value"),
        )

    kw.setdefault("details", "rows were lost or added between two layers")
    return Check(name, "RECONCILIATION", evaluate=run, **kw)


def reconcile_sum(
    name: str, value: Column, other: DataFrame, other_value: Column, *, mode: str = "equal", metric: str = "other", **kw
) -> Check:
    """A total survives a layer change; two NULL totals are equal.

    ``equal`` gives 0 or 1, ``delta`` the absolute difference, out of the dataset's rows.
    ``metric`` selects which total is recorded (``self`` or ``other``).
    """

    def run(df: DataFrame) -> DataFrame:
        # Sums of doubles depend on the order of rows; decimals add up exactly.
        a = df.agg(F.sum(value.cast("decimal(28,8)")).alias("s"), F.count(F.lit(1)).alias("n"))
        b = other.agg(F.sum(other_value.cast("decimal(28,8)")).alias("o"))
        j = a.crossJoin(b)
        if mode == "delta":
            fail = F.coalesce(F.abs(F.col("s") - F.col("o")), F.when(F.col("s").eqNullSafe(F.col("o")), 0).otherwise(1))
        else:
            fail = F.when(F.col("s").eqNullSafe(F.col("o")), 0).otherwise(1)
        return j.select(
            fail.cast("bigint").alias("fail_count"),
            F.col("n").alias("total_count"),
            F.col("s" if metric == "self" else "o").cast("double").alias("metric_value"),
        )

    kw.setdefault("details", "a total changed between two layers: rows were lost, repeated or altered")
    return Check(name, "RECONCILIATION", evaluate=run, **kw)


def group_total(name: str, keys: Sequence[str], totals: dict[str, Column], violation: Column, **kw) -> Check:
    """Groups whose aggregated ``totals`` meet ``violation``; the total is the number of groups."""

    def run(df: DataFrame) -> DataFrame:
        groups = df.groupBy(*keys).agg(*[expr.alias(alias) for alias, expr in totals.items()])
        return _one_row(groups, F.count_if(violation), F.count(F.lit(1)))

    kw.setdefault("details", f"totals per {', '.join(keys)} do not add up as they must")
    return Check(name, kw.pop("check_type", "CONSISTENCY"), evaluate=run, **kw)


def cross_table(
    name: str, other: DataFrame, keys: Sequence[str], violation: Column, *, how: str = "left", **kw
) -> Check:
    """Rows where two tables disagree on one fact, joined on ``keys`` (``other`` is de-duplicated)."""
    keys = list(keys)

    def run(df: DataFrame) -> DataFrame:
        side = other.dropDuplicates(keys)
        return _one_row(df.join(side, keys, how), F.count_if(F.coalesce(violation, F.lit(False))), F.count(F.lit(1)))

    kw.setdefault("details", f"two tables contradict each other about the same {', '.join(keys)}")
    return Check(name, kw.pop("check_type", "CONSISTENCY"), evaluate=run, **kw)


def two_paths(
    name: str, first: DataFrame, first_key: str, second: DataFrame, second_key: str, attrs: Sequence[str], **kw
) -> Check:
    """Fact rows reaching two dimensions whose ``attrs`` differ; only rows resolving both keys count."""

    def run(df: DataFrame) -> DataFrame:
        a = first.select(first_key, *[F.col(c).alias(f"_a_{c}") for c in attrs])
        b = second.select(second_key, *[F.col(c).alias(f"_b_{c}") for c in attrs])
        # Rows are counted per pair of keys first, so a hot key joins few rows.
        j = df.groupBy(first_key, second_key).agg(F.count(F.lit(1)).alias("_n")).join(a, first_key).join(b, second_key)
        differs = reduce(lambda x, y: x | y, [~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in attrs])
        total = lambda n: F.coalesce(F.sum(n), F.lit(0))
        return _one_row(j, total(F.when(differs, F.col("_n"))), total("_n"))

    kw.setdefault("details", f"a fact row reaches different {', '.join(attrs)} by its two dimensions, so reports disagree")
    return Check(name, kw.pop("check_type", "CONSISTENCY"), evaluate=run, **kw)


def unreferenced(name: str, fact: DataFrame, key: str, **kw) -> Check:
    """Measures dimension rows whose ``key`` no fact row points to (metric), out of all rows."""

    def run(df: DataFrame) -> DataFrame:
        used = fact.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_used", F.lit(True))
        j = df.select(key).join(used, key, "left")
        return _one_row(j, F.lit(0), F.count(F.lit(1)), F.count_if(F.col("_used").isNull()))

    kw.setdefault("severity", "INFO")
    kw.setdefault("details", f"rows that no fact refers to by {key}; recorded to compare runs")
    return Check(name, kw.pop("check_type", "MEASURE"), evaluate=run, **kw)


def table_exists(name: str, table: str, present: set[str], **kw) -> Check:
    """Fails (1 of 1) when ``table`` is not among the ``present`` table names."""
    missing = 0 if table in present else 1

    def run(df: DataFrame) -> DataFrame:
        return df.sparkSession.range(1).select(
            F.lit(missing).cast("bigint").alias("fail_count"),
            F.lit(1).cast("bigint").alias("total_count"),
            F.lit(None).cast("double").alias("metric_value"),
        )

    kw.setdefault("details", f"the table {table} is missing, so queries that need it cannot run")
    return Check(name, kw.pop("check_type", "REFERENTIAL"), evaluate=run, **kw)


def probe(check: Check, df: DataFrame, bad_rows: DataFrame) -> DataFrame:
    """Prove a row-level check fires: its failures on ``df`` and on ``df`` plus known-bad rows.

    Returns one row: ``fail_before``, ``fail_after`` and ``fired`` (there are probe rows, and every one failed).
    """
    if check.failing is None:
        raise ValueError(f"check {check.name} has no row predicate to probe")
    before = df.agg(F.count_if(check.failing).alias("fail_before"))
    after = df.unionByName(bad_rows).agg(F.count_if(check.failing).alias("fail_after"))
    probes = bad_rows.agg(F.count(F.lit(1)).alias("_probes"))
    return (
        before.crossJoin(after)
        .crossJoin(probes)
        .select(
            "fail_before",
            "fail_after",
            ((F.col("_probes") > 0) & ((F.col("fail_after") - F.col("fail_before")) == F.col("_probes"))).alias("fired"),
        )
    )


# -- evaluation ---------------------------------------------------------------------
@dataclass(frozen=True)
class Block:
    """The checks of one dataset, evaluated over ``data``; ``rows`` counts the dataset for volume checks."""

    dataset: str
    data: DataFrame
    checks: Sequence[Check]
    rows: DataFrame | None = None


_RAW_COLUMNS = [
    "dataset",
    "check_name",
    "check_type",
    "severity",
    "threshold_pct",
    "owner",
    "details",
    "fail_count",
    "total_count",
    "metric_value",
]

_META_SCHEMA = T.StructType(
    [
        T.StructField("_cid", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("threshold_pct", T.DoubleType()),
        T.StructField("owner", T.StringType()),
        T.StructField("details", T.StringType()),
    ]
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name, folded as a balanced tree so each step analyses a small plan."""
    frames = list(frames)
    while len(frames) > 1:
        frames = [
            frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
            for i in range(0, len(frames), 2)
        ]
    return frames[0]


def _measurements(block: Block, ids: Sequence[int]) -> list[DataFrame]:
    """(check id, fail_count, total_count, metric_value) rows for the checks of a block."""
    parts: list[DataFrame] = []
    fused = [(cid, c) for cid, c in zip(ids, block.checks) if c.row_level]
    if fused:
        aggs = [F.count(F.lit(1)).alias("_total")]
        for cid, c in fused:
            fail = F.count_if(c.failing) if c.failing is not None else F.lit(0).cast("bigint")
            aggs.append(fail.alias(f"_f{cid}"))
            if c.metric is not None:
                aggs.append(c.metric.cast("double").alias(f"_m{cid}"))
        wide = block.data.agg(*aggs)
        structs = [
            F.struct(
                F.lit(cid).alias("_cid"),
                F.col(f"_f{cid}").cast("bigint").alias("fail_count"),
                F.col("_total").cast("bigint").alias("total_count"),
                (F.col(f"_m{cid}") if c.metric is not None else F.lit(None).cast("double")).alias("metric_value"),
            )
            for cid, c in fused
        ]
        parts.append(wide.select(F.inline(F.array(*structs))))
    for cid, c in zip(ids, block.checks):
        if not c.row_level:
            parts.append(
                c.evaluate(block.data).select(F.lit(cid).alias("_cid"), "fail_count", "total_count", "metric_value")
            )
    return parts


def _evaluate(blocks: Sequence[Block]) -> DataFrame:
    """Unscored result rows of every block; check metadata is joined once by check id."""
    spark = blocks[0].data.sparkSession
    meta, parts, next_id = [], [], 0
    for block in blocks:
        ids = list(range(next_id, next_id + len(block.checks)))
        next_id += len(block.checks)
        for cid, c in zip(ids, block.checks):
            meta.append((cid, block.dataset, c.name, c.check_type, c.severity, float(c.threshold), c.owner, c.details))
        parts.extend(_measurements(block, ids))
    if not parts:
        empty = T.StructType([f for f in RESULT_SCHEMA.fields if f.name in _RAW_COLUMNS])
        return spark.createDataFrame([], empty).select(*_RAW_COLUMNS)
    # One metadata row per declared check: the broadcast is bounded by the suite's size.
    metadata = F.broadcast(spark.createDataFrame(meta, _META_SCHEMA))
    return union_all(parts).join(metadata, "_cid").select(*_RAW_COLUMNS)


def evaluate_block(block: Block) -> DataFrame:
    """Unscored result rows of one dataset: row-level checks fused into one aggregate."""
    return _evaluate([block])


def status_expr(policy: str = "raw") -> Column:
    """Status of a result row.

    ``raw`` (also used for the mart): INFO for severity INFO, PASS with no
    failures, WARN when the failure rate is within the threshold, else the
    severity. ``clean``: the same but PASS instead of WARN, and an undefined
    rate counts as 0.
    """
    sev = F.col("severity")
    fail = F.col("fail_count")
    pct = F.col("fail_pct")
    thr = F.col("threshold_pct")
    base = F.when(sev == "INFO", F.lit("INFO")).when(fail == 0, F.lit("PASS"))
    if policy == "clean":
        return base.when(F.coalesce(pct, F.lit(0.0)) <= thr, F.lit("PASS")).otherwise(sev)
    return base.when(pct.isNotNull() & (pct <= thr), F.lit("WARN")).otherwise(sev)


def score(unscored: DataFrame, *, run_id: str, executed_at, layer: str, policy: str) -> DataFrame:
    """Add run columns, the failure rate and the status; return the 15 result columns."""
    out = unscored.select(
        F.lit(run_id).alias("run_id"),
        F.lit(executed_at).cast("timestamp").alias("executed_at"),
        F.lit(layer).alias("layer"),
        *_RAW_COLUMNS,
    ).withColumn("fail_pct", F.try_divide(F.col("fail_count").cast("double"), F.col("total_count").cast("double")))
    out = out.withColumn("status", status_expr(policy))
    if policy == "clean":
        out = out.withColumn("fail_pct", F.coalesce(F.col("fail_pct"), F.lit(0.0)))
    return out.select(*RESULT_COLUMNS)


def previous_counts(history: DataFrame, layer: str) -> DataFrame:
    """Per dataset of ``layer``: the greatest non-VOLUME ``total_count`` of its latest earlier run."""
    rows = history.where((F.col("layer") == layer) & (F.col("check_type") != "VOLUME"))
    return latest_per_group(rows, ["dataset"], "executed_at").groupBy("dataset").agg(
        F.max("total_count").alias("prev")
    )


def volume_rows(counts: DataFrame, history: DataFrame | None, layer: str, tolerance: float = 0.10) -> DataFrame:
    """Not-empty and volume-drift rows for each dataset of ``counts`` (dataset, n).

    Not empty: FAIL when n is 0. Drift: INFO without an earlier count, PASS when
    |n - prev| / prev <= tolerance, else WARN with |n - prev| failures, 1 at least (a
    previous count of 0 warns with an undefined rate); ``metric_value`` holds prev.
    """
    not_empty = counts.select(
        "dataset",
        F.lit("row_count_not_empty").alias("check_name"),
        F.lit("VOLUME").alias("check_type"),
        F.lit("FAIL").alias("severity"),
        F.lit(0.0).alias("threshold_pct"),
        F.lit("data-platform").alias("owner"),
        F.lit("an empty dataset makes every other check pass vacuously").alias("details"),
        F.when(F.col("n") == 0, 1).otherwise(0).cast("bigint").alias("fail_count"),
        F.lit(1).cast("bigint").alias("total_count"),
        F.col("n").cast("double").alias("metric_value"),
    )
    if history is None:
        prev = counts.select("dataset", F.lit(None).cast("bigint").alias("prev"))
    else:
        prev = counts.select("dataset").join(previous_counts(history, layer), "dataset", "left")
    j = counts.join(prev, "dataset", "left")
    delta = F.abs(F.col("n") - F.col("prev"))
    drift = F.try_divide(delta.cast("double"), F.when(F.col("prev") > 0, F.col("prev")).cast("double"))
    within = drift.isNotNull() & (drift <= tolerance)
    sev = F.when(F.col("prev").isNull(), F.lit("INFO")).otherwise(F.lit("WARN"))
    vol = j.select(
        "dataset",
        F.lit("volume_stable_vs_previous_run").alias("check_name"),
        F.lit("VOLUME").alias("check_type"),
        sev.alias("severity"),
        F.lit(tolerance).alias("threshold_pct"),
        F.lit("data-platform").alias("owner"),
        F.lit("row count against the previous run of this layer").alias("details"),
        F.when(F.col("prev").isNull() | within, 0).otherwise(F.greatest(delta, F.lit(1))).cast("bigint").alias("fail_count"),
        F.coalesce(F.col("prev"), F.col("n")).cast("bigint").alias("total_count"),
        F.col("prev").cast("double").alias("metric_value"),
    )
    return not_empty.unionByName(vol).select(*_RAW_COLUMNS)


def run_suite(
    blocks: Sequence[Block],
    *,
    layer: str,
    run_id: str,
    executed_at,
    policy: str = "raw",
    history: DataFrame | None = None,
) -> DataFrame:
    """Evaluate every block, add not-empty and volume rows per dataset, and score."""
    unscored = _evaluate(blocks)
    counts = union_all(
        [
            (b.rows if b.rows is not None else b.data).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(b.dataset).alias("dataset"), "n"
            )
            for b in blocks
        ],
    )
    volume = volume_rows(counts, history, layer)
    scored = score(unscored, run_id=run_id, executed_at=executed_at, layer=layer, policy=policy)
    vol_scored = score(volume, run_id=run_id, executed_at=executed_at, layer=layer, policy="raw")
    return scored.unionByName(vol_scored)


def failing_rows(results: DataFrame) -> DataFrame:
    """FAIL rows with the failure rate as a percentage to 4 places."""
    return results.where(F.col("status") == "FAIL").select(
        "layer",
        "run_id",
        "dataset",
        "check_name",
        "fail_count",
        "total_count",
        F.round(F.col("fail_pct") * 100, 4).alias("fail_rate_pct"),
    )


class GateError(RuntimeError):
    """Raised when a quality gate finds failing checks; later layers must not run."""


def exit_gate(results: DataFrame) -> DataFrame:
    """Return the FAIL rows; raise ``GateError`` naming the failing layers when there are any."""
    fails = failing_rows(results)
    layers = [r["layer"] for r in fails.select("layer").distinct().limit(10).collect()]
    if layers:
        raise GateError(f"quality gate failed for layer(s): {', '.join(sorted(map(str, layers)))}")
    return fails

