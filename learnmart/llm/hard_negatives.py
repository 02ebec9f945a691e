"""Hard negatives: vectors of another label that come close to an anchor, but not as close as its positives.

Vectors are written to Parquet in the order of a Hilbert curve, label by
label, in blocks of a few thousand rows. A zone map has the smallest and
largest value of every dimension in a block. From these, interval arithmetic
gives the range of inner products that an anchor can have with any vector of
the block. An anchor reads only the blocks whose range meets what it looks
for: scores above a floor for its positives, and a window below each positive
for the negatives. The blocks left out can't hold a result, so nothing is lost.

Components are whole numbers, so that scores are exact and ties are real.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.llm.tables import store

BLOCK_BITS = 12  # blocks have up to 2^12 rows
GROUP_ROWS = 1 << 12
# The curve runs through this many random directions, each divided into 2^CURVE_BITS cells.
CURVE_DIRECTIONS, CURVE_BITS = 6, 8

# What an anchor brings to a block that it reads, and the block's name: its run of rows and its label.
_CHOSEN = "group int, anchor_id long, vector array<double>, tags array<long>, low array<double>, high array<double>, run long, label long"
_NUMBERS = pa.list_(pa.float64())
_CHOSEN_ARROW = pa.schema(dict(group=pa.int32(), anchor_id=pa.int64(), vector=_NUMBERS, tags=pa.list_(pa.int64()), low=_NUMBERS, high=_NUMBERS, run=pa.int64(), label=pa.int64()))
_BLOCK = ["run", "label"]


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each cell (a row of coordinates below 2^bits) on a Hilbert curve: neighbours on it touch each other."""
    x = cells.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns and reflections of each level, from the coarsest on
        low = level - 1
        for axis in x:
            mirrored = (axis & level) != 0
            swap = np.where(mirrored, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(mirrored, low, swap)
            axis ^= swap
        level >>= 1
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    index = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> bit & 1)
    return index


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _curve(size: int, seed: int):
    """Where vectors of ``size`` components lie on the curve, by direction only."""
    directions = np.random.default_rng(seed).normal(size=(size, CURVE_DIRECTIONS))

    @F.arrow_udf("long")
    def run(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        places = x @ directions / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
        cells = np.clip((places + 4) / 8 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        return pa.array(hilbert_index(cells, CURVE_BITS))

    return run


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _describe(positives: int):
    """A block's zone map and its anchors, each with the score that its positives reach at least."""

    def run(key: tuple, block: pa.Table) -> pa.Table:
        x, ids, asks = _matrix(block["vector"]), block["id"].to_numpy(), block["asks"].to_numpy()
        own = np.flatnonzero(asks)
        floor = np.full(len(own), -np.inf)
        if len(x) > positives:
            scores = x[own] @ x.T
            scores[np.arange(len(own)), own] = -np.inf
            floor = np.partition(scores, -positives, axis=1)[:, -positives]
        anchors = pa.StructArray.from_arrays([pa.array(ids[own]), _lists(x[own]), pa.array(floor)], names=["anchor_id", "vector", "floor"])
        return pa.table({
            "run": [key[0].as_py()], "label": [key[1].as_py()],
            "low": _lists(x.min(0)[None]), "high": _lists(x.max(0)[None]),
            "anchors": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), anchors),
        })

    return run


def score_ranges(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each anchor with any vector between ``low`` and ``high``, per block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _choose(same_label: bool):
    """Which blocks each anchor must read."""

    def run(anchors: pa.Table, zones: pa.Table) -> pa.Table:
        brought = anchors.select(["group", "anchor_id", "vector", "tags", "low", "high"])
        if not anchors.num_rows or not zones.num_rows:
            nothing = pa.array([], pa.int64())
            return brought.slice(0, 0).append_column("run", nothing).append_column("label", nothing).cast(_CHOSEN_ARROW)
        least, most = score_ranges(_matrix(anchors["vector"]), _matrix(zones["low"]), _matrix(zones["high"]))
        fits = (anchors["label"].to_numpy()[:, None] == zones["label"].to_numpy()) == same_label
        windows = anchors["low"].combine_chunks()
        of = np.repeat(np.arange(len(windows)), windows.value_lengths().to_numpy())
        low, high = windows.flatten().to_numpy(), anchors["high"].combine_chunks().flatten().to_numpy()
        meets = np.zeros(fits.shape, bool)
        np.logical_or.at(meets, of, (most[of] >= low[:, None]) & (least[of] <= high[:, None]))
        row, block = np.nonzero(fits & meets)
        chosen, names = brought.take(pa.array(row)), zones.select(_BLOCK).take(pa.array(block))
        return chosen.append_column("run", names["run"]).append_column("label", names["label"]).cast(_CHOSEN_ARROW)

    return run


def _best(k: int):
    """The ``k`` highest scores of a block in each window of each anchor that reads it."""

    def run(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if anchors.num_rows and block.num_rows:
            ids = block["id"].to_numpy()
            order = np.argsort(ids)
            ids, x = ids[order], _matrix(block["vector"])[order]
            asked = anchors["anchor_id"].to_numpy()
            scores = _matrix(anchors["vector"]) @ x.T
            scores[asked[:, None] == ids] = np.nan  # an anchor is no answer to itself
            windows = zip(*[anchors[c].to_pylist() for c in ("tags", "low", "high")])
            for anchor, row, (tags, lows, highs) in zip(asked, scores, windows):
                falling = np.argsort(-row, kind="stable")  # equal scores stay in the order of ids
                falling = falling[: len(row) - np.isnan(row).sum()]
                for tag, low, high in zip(tags, lows, highs):
                    first, last = np.searchsorted(-row[falling], -high, "left"), np.searchsorted(-row[falling], -low, "right")
                    found = falling[first : min(last, first + k)]
                    out.append((np.full(len(found), anchor), np.full(len(found), tag), ids[found], row[found].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "tag", "id", "score"), columns)))

    return run


def _renewed(df: DataFrame) -> DataFrame:
    """The same columns under new identities, so that both sides of a cogroup may come from one table."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def best_in_windows(anchors: DataFrame, zones: DataFrame, rows: DataFrame, k: int, *, same_label: bool) -> DataFrame:
    """For each window of each anchor, the ``k`` highest-scoring rows of its own label, or of all others.

    ``anchors`` has anchor_id, label, vector and the windows: lists of their
    tags, lowest and highest scores. Returns anchor_id, tag, rank, id, score.
    """
    groups, zone_groups = (max(1, -(-df.count() // GROUP_ROWS)) for df in (anchors, zones))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select(deal("anchor_id", groups).alias("group"), every(zone_groups).alias("part"), "anchor_id", "label", "vector", "tags", "low", "high")
    right = _renewed(zones.select(every(groups).alias("group"), deal("run", zone_groups).alias("part"), *_BLOCK, "low", "high"))
    chosen = left.groupBy("group", "part").cogroup(right.groupBy("group", "part")).applyInArrow(
        _choose(same_label), _CHOSEN
    )
    chosen = store(chosen, "chosen-blocks")
    read = rows.join(chosen.select(*_BLOCK, "group").distinct(), _BLOCK)
    read = _renewed(read.select(*_BLOCK, "group", "id", "vector"))
    found = chosen.groupBy(*_BLOCK, "group").cogroup(read.groupBy(*_BLOCK, "group")).applyInArrow(_best(k), "anchor_id long, tag long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256,
    label: Column | str = "label", vec_id: str = "vec_id", vector: str = "embedding", seed: int = 3,
) -> DataFrame:
    """For each row that ``anchors`` picks and each of its positives, the hardest negatives.

    Components become whole numbers, rounded down after multiplying by
    ``scale``, and a score is their inner product. The positives of an anchor
    are the ``positives`` highest-scoring other rows of its label. The
    negatives of a positive are the highest-scoring rows of other labels whose
    score lies between ``least_percent`` and ``most_percent`` of the positive's.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score
    and negative_score; equal scores go by the smaller id. Positives without
    any negative have no row. Rows without id or label, and vectors that are
    NULL, hold a NULL or non-finite component or have another length than most
    take no part. Of rows that share an id, the first by label and vector
    counts. Scores are exact up to 2^53.
    """
    number = F.col(label) if isinstance(label, str) else label
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), number.cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")
    )
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False)))
    size = rows.agg(F.mode(F.size("vector"))).first()[0]
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size:
        return vectors.sparkSession.createDataFrame([], empty)
    first = F.row_number().over(Window.partitionBy("id").orderBy("label", "vector"))
    rows = rows.where(F.size("vector") == size).withColumn("copy", first).where("copy = 1")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    order = ["label", "curve", "id"]
    rows = rows.withColumn("curve", _curve(size, seed)("vector")).repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()  # partition and row number: runs of rows along the curve
    # A run that two labels share is a block for each.
    rows = store(rows.select("id", "label", "vector", "asks", F.shiftright(place, BLOCK_BITS).alias("run")), "curve")
    zones = rows.groupBy(*_BLOCK).applyInArrow(
        _describe(positives), "run long, label long, low array<double>, high array<double>, anchors array<struct<anchor_id:long,vector:array<double>,floor:double>>"
    )
    zones = store(zones, "zone-maps")
    asked = zones.select("label", F.explode("anchors").alias("a")).select("a.anchor_id", "label", "a.vector", "a.floor")
    one = F.array(F.lit(0).cast("long")).alias("tags")
    near = best_in_windows(asked.select("anchor_id", "label", "vector", one, F.array("floor").alias("low"), F.array(F.lit(float("inf"))).alias("high")), zones, rows, positives, same_label=True)
    near = store(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole scores between the two shares; a positive below 0 has none.
    low, high = F.ceil(F.col("positive_score") * least_percent / 100), F.floor(F.col("positive_score") * most_percent / 100)
    windows = near.withColumns({"low": low.cast("double"), "high": high.cast("double")}).where("low <= high")
    lists = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "low", "high"))).alias("w"))
    lists = asked.join(lists, "anchor_id").select("anchor_id", "label", "vector", F.col("w.positive_id").alias("tags"), F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    hard = best_in_windows(lists, zones, rows, negatives, same_label=False)
    hard = hard.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return hard.join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
