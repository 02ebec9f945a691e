"""Mixing sources into one training order, by weights that change over the course of training.

Every source has a schedule: points (time, weight) from time 0 to the end of
training, with straight lines between them. The integral of a schedule is the
source's weight in the mix and decides how many words it gives. Its course
decides when: the demand for a source's words grows with the integral, and the
document that holds the n-th word is due at the time when demand reaches n.
Documents of a source come in a random order that is the same in every run. A
source that is wanted more than once starts over, so a repeat is as far from
the first reading as it can be.

Everything is a DataFrame expression. A source's documents are dealt into as
many buckets as the square root of the table's size: words are summed per
bucket, and only inside a bucket are they added up row by row. No task
therefore holds a source, however large it is.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.llm.tables import store

Schedule = Sequence[tuple[float, float]]

_SEGMENT = "array<struct<start:double,weight:double,slope:double,before:double>>"


def count_words(text: Column) -> Column:
    """Number of words between blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _segments(schedule: Schedule) -> tuple[Column, float]:
    """The straight pieces of a schedule with the integral before each, and the whole integral."""
    points = sorted(schedule)
    if any(w < 0 for _, w in points) or len(points) < 2:
        raise ValueError(f"a schedule needs two points or more and no negative weight: {schedule}")
    pieces, total = [], 0.0
    for (t0, w0), (t1, w1) in zip(points, points[1:]):
        if t1 > t0:
            pieces.append(F.struct(*[F.lit(float(v)) for v in (t0, w0, (w1 - w0) / (t1 - t0), total)]))
            total += (w0 + w1) / 2 * (t1 - t0)
    return F.array(*pieces).cast(_SEGMENT), total


def _due(demand: Column, segments: Column) -> Column:
    """The time at which the integral of a schedule reaches ``demand``."""
    piece = F.element_at(F.filter(segments, lambda s: s["before"] <= demand), -1)
    rest = demand - piece["before"]
    # The smaller root of weight * x + slope / 2 * x^2 = rest, in a form that also holds for slope 0.
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return piece["start"] + F.when(rest > 0, 2 * rest / (piece["weight"] + root)).otherwise(0.0)


def _look_up(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Add the columns of the one row with the same keys, of which any may be NULL."""
    others = others.withColumnsRenamed({key: f"other_{key}" for key in keys})
    return rows.join(others, reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys])).drop(*[f"other_{key}" for key in keys])


def source_targets(sources: DataFrame, schedules: Sequence[Schedule] | Mapping[str | None, Schedule], share: float, repeats: float) -> DataFrame:
    """Add each source's schedule (``segments``, ``weight``) and its ``target`` in words.

    ``sources`` has one row per source: ``source`` and ``source_size``. The
    targets add up to ``share`` times all words, in proportion to the weights.
    None exceeds ``repeats`` times its source's size; what is over goes to the
    others by weight. The water level that this comes to is found by trying
    the sources in the order in which they fill up.
    """
    place = Window.orderBy(F.col("source").isNull(), "source")
    if isinstance(schedules, Mapping):
        named = [(F.col("source").eqNullSafe(F.lit(name)), *_segments(s)) for name, s in schedules.items()]
        pick = lambda k, other: reduce(lambda rest, n: F.when(n[0], n[k]).otherwise(rest), named, other)
        dealt = sources.select("*", pick(1, F.lit(None).cast(_SEGMENT)).alias("segments"), pick(2, F.lit(0.0)).alias("weight"))
    else:
        each = [_segments(s) for s in schedules]
        turn = (F.row_number().over(place) - 1) % len(each) + 1
        deal = lambda values: F.element_at(F.array(*values), turn)
        dealt = sources.select("*", deal([s for s, _ in each]).alias("segments"), deal([F.lit(w) for _, w in each]).alias("weight"))
    most = F.col("source_size") * F.lit(float(repeats))
    dealt = dealt.withColumns({"most": most, "full_at": F.when(F.col("weight") > 0, most / F.col("weight")).otherwise(float("inf"))})
    order = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    dealt = dealt.withColumn("level", F.when(open_weight > 0, (budget - before) / open_weight))
    level = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everything)
    target = F.when(F.col("weight") > 0, F.least("most", F.coalesce(F.col("weight") * level, F.col("most")))).otherwise(0.0)
    return dealt.select(*sources.columns, "segments", "weight", target.alias("target"))


def mix_documents(
    docs: DataFrame, schedules: Sequence[Schedule] | Mapping[str | None, Schedule], *, share: float = 1.5, repeats: float = 2, keep: Sequence[str] | None = None,
    seed: int = 13, doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """What the mix takes of every document, and when.

    ``schedules`` names the schedule of each source, or lists schedules that
    the sources take in turn, in the order of their names, NULL last. Returns
    one row per row of ``docs``: ``doc`` (its columns, or those in ``keep``),
    source, size (words), source_size, target, taken and ``placements``: for
    each reading its number from 0, the words taken and the time they are due.
    The last document that a source gives is cut where the target is reached,
    so its words add up to the rounded target exactly.

    NULL and empty texts have no words and are never placed. Sources that a
    mapping does not name give nothing. Rows that repeat an id count each.
    """
    columns = [docs[c] for c in (docs.columns if keep is None else keep)]
    rows = store(
        docs.select(
            F.struct(*columns).alias("doc"), docs[source].alias("source"), count_words(docs[text]).alias("size"),
            F.xxhash64(F.lit(seed), docs[doc_id], docs[text]).alias("draw"),
        ),
        "sized-documents",
    )
    buckets = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, share, repeats)
    earlier = lambda value, *by: F.coalesce(F.sum(value).over(Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.withColumn("before", earlier("words", "source", "bucket"))
    placed = _look_up(rows, _look_up(sums, sources, "source"), "source", "bucket")
    placed = placed.withColumn("first", F.col("before") + earlier("size", "source", "bucket", "draw"))

    wanted = F.round("target").cast("long")
    start = lambda reading: reading * F.col("source_size") + F.col("first")

    def placement(reading: Column) -> Column:
        words = F.least(F.greatest(wanted - start(reading), F.lit(0)), F.col("size"))
        due = _due(start(reading) / wanted * F.col("weight"), F.col("segments"))
        return F.struct(reading.cast("int").alias("reading"), words.cast("long").alias("words"), due.alias("due"))

    readings = F.sequence(F.lit(0).cast("long"), F.floor((wanted - 1) / F.col("source_size")).cast("long"))
    placements = F.filter(F.transform(readings, placement), lambda p: p["words"] > 0)
    placements = F.when((wanted > 0) & (F.col("size") > 0), placements).otherwise(F.array())
    placed = placed.withColumn("placements", placements)
    taken = F.aggregate("placements", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return placed.select("doc", "source", "size", "source_size", "target", taken.alias("taken"), "placements", "draw")


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix in the order of training, one row per reading.

    Returns the columns of ``doc`` in a struct, with reading, words (the length
    of the part to read) and due, sorted by range: rows of one partition come
    before those of the next.
    """
    each = mixed.select("doc", F.explode("placements").alias("p"), "draw").select("doc", "p.reading", "p.words", "p.due", "draw")
    return each.repartitionByRange("due", "draw").sortWithinPartitions("due", "draw").drop("draw")
