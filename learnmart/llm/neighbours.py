"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A table cuts space into cells: each of a few random directions is divided into
strips of equal width, and a vector's strips name its bucket. Near vectors
often share a bucket, and otherwise mostly lie just across a border. A query
therefore visits the buckets closest to it, in the order in which they are
likely to hold a neighbour, and goes on while they hold too few vectors. What
all tables yield is ranked by the exact inner product.

Inner products turn into distances by one more coordinate that gives every
vector the same length; queries are scaled to that length and have 0 there.
Beside a much longer vector all others would look alike, so vectors are hashed
in ranges of similar norm, each with a length of its own.

Equal vectors are hashed once, whatever their number. Buckets are split into
blocks as the table grows, and so is the set of queries, so no task holds more
than a bounded part of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnmart.llm.tables import store

BLOCK_ROWS = 1 << 16
# The longest vector of a norm range is at most this many times as long as its shortest. The last range has all that are shorter.
NORM_STEP, NORM_RANGES = 1.25, 32


class Tables:
    """Random directions and offsets of all tables, the same on every machine."""

    def __init__(self, size: int, length: float, tables: int, hashes: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.length, self.hashes, self.count = length, hashes, tables
        self.directions = rng.normal(size=(tables, size + 1, hashes)) / width
        self.shifts = rng.uniform(size=(tables, hashes))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table: its norm range, the table, and the strips that it lies in."""
        norms = np.linalg.norm(vectors, axis=1)
        band = np.clip(np.floor(np.log(self.length / norms) / np.log(NORM_STEP)), 0, NORM_RANGES - 1)
        scaled = vectors / (self.length * NORM_STEP**-band)[:, None]
        last = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
        out = np.empty((len(vectors), self.count, self.hashes + 2), np.int32)
        out[:, :, 0], out[:, :, 1] = band[:, None], np.arange(self.count)
        for t in range(self.count):
            out[:, t, 2:] = np.floor(np.column_stack([scaled, last]) @ self.directions[t] + self.shifts[t])
        return out

    def places(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Where each query lies along the table's directions, in strips; the same for all norm ranges."""
        scaled = queries / np.linalg.norm(queries, axis=1)[:, None]
        return scaled @ self.directions[table][:-1] + self.shifts[table]


def probes(places: np.ndarray, strips: np.ndarray, sizes: np.ndarray, count: int, least: int) -> list[np.ndarray]:
    """Which buckets each query visits, likeliest first: ``count``, and more until they hold ``least`` vectors.

    ``strips`` and ``sizes`` describe all buckets that hold any. Reaching one costs the squared distance to it.
    """
    cost = np.zeros((len(places), len(strips)))
    for k in range(places.shape[1]):
        place, strip = places[:, k, None], strips[:, k]
        cost += np.maximum(np.maximum(strip - place, place - strip - 1), 0) ** 2
    order = np.argsort(cost, axis=1, kind="stable")
    needed = (np.cumsum(sizes[order], axis=1) < least).sum(1) + 1
    return [row[:n] for row, n in zip(order, np.maximum(needed, count))]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _lists(names: list[list[bytes]]) -> pa.Array:
    return pa.array(names, pa.list_(pa.binary()))


def _own_buckets(tables: Tables):
    @F.arrow_udf("array<binary>")
    def run(vectors: pa.Array) -> pa.Array:
        return _lists([[cell.tobytes() for cell in row] for row in tables.cells(_matrix(vectors))])

    return run


def _visited_buckets(tables: Tables, filled: dict[bytes, int], count: int, least: int):
    """The buckets that a query visits, in every table and norm range; ``filled`` has the size of each bucket."""

    @F.arrow_udf("array<binary>")
    def run(vectors: pa.Array) -> pa.Array:
        x, names = _matrix(vectors), np.array([*filled], object)
        cells, sizes = np.frombuffer(b"".join(filled), np.int32).reshape(len(filled), -1), np.array([*filled.values()])
        out: list[list[bytes]] = [[] for _ in x]
        for band, table in np.unique(cells[:, :2], axis=0).tolist():
            here = np.flatnonzero((cells[:, 0] == band) & (cells[:, 1] == table))
            for first in range(0, len(x), 1024):
                places = tables.places(x[first : first + 1024], table)
                for row, chosen in enumerate(probes(places, cells[here, 2:], sizes[here], count, least), first):
                    out[row] += names[here[chosen]].tolist()
        return _lists(out)

    return run


def _best(k: int):
    """The ``k`` nearest points of a bucket for each query that visits it."""

    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        asked, near, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if queries.num_rows and points.num_rows:
            flat = lambda t: _matrix(t["vector"].combine_chunks() if t["vector"].num_chunks != 1 else t["vector"].chunk(0))
            x, y = flat(queries), flat(points)
            ids = points["point"].to_numpy()
            order = np.argsort(ids)
            y, ids = y[order], ids[order]
            for first in range(0, len(x), 512):
                part = x[first : first + 512]
                rough = part @ y.T
                # Rounding may swap equal products, so a few more than needed are ranked exactly.
                m = min(k + 8, len(y))
                top = np.argpartition(-rough, m - 1, axis=1)[:, :m] if m < len(y) else np.tile(np.arange(m), (len(part), 1))
                exact = (part[:, None] * y[top]).sum(2)
                rank = np.lexsort((ids[top], -exact), axis=1)[:, :k]
                asked.append(np.repeat(queries["query"].to_numpy()[first : first + 512], rank.shape[1]))
                near.append(np.take_along_axis(ids[top], rank, 1).ravel())
                scores.append(np.take_along_axis(exact, rank, 1).ravel())
        return pa.table({"query": np.concatenate(asked), "point": np.concatenate(near), "score": np.concatenate(scores)})

    return run


def usable(vector: Column) -> Column:
    """Vectors without NULL, infinite or undefined components, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, *, k: int = 20, tables: int = 6, hashes: int = 4, width: float = 1.5, probe: int = 20,
    seed: int = 7, vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """For each row that ``queries`` picks, its ``k`` nearest others by inner product.

    Returns query_id, rank from 1, vec_id and score, nearest first and ties by
    the smaller id; fewer than ``k`` only if there are no more others. NULL,
    zero and non-finite vectors take no part, nor do those without an id or of
    another length than most. Rows that repeat an id and its vector count once.
    Other columns are ignored.
    """
    # Conditions may name any column, so they are evaluated before the others go.
    single = vectors.select(vector).schema[0].dataType == T.ArrayType(T.FloatType(), True)
    kind = "array<float>" if single else "array<double>"
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast(kind).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))
    shape = rows.agg(F.mode(F.size("vector")).alias("size"), F.max("norm").alias("length"), F.count("*").alias("rows"), F.count_if("asks").alias("asks")).first()
    if not shape["rows"]:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == shape["size"])
    hashed = Tables(shape["size"], shape["length"], tables, hashes, width, seed)

    # Of equal vectors only the k + 1 smallest ids can be among anybody's nearest. They are picked
    # before the shuffle, so a very common vector stays small.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = rows.groupBy("vector", "vec_id").agg(F.max("asks").alias("asks")).withColumn("place", rank).where(F.col("place") <= k + 1)
    points = store(members.groupBy("vector").agg(F.min("vec_id").alias("point"), F.sort_array(F.collect_list("vec_id")).alias("members")), "points")
    asking = rows.where("asks").select("vec_id", "vector").distinct().join(points.select("vector", "point"), "vector")
    asking = store(asking.select("vec_id", "point"), "queries")
    asked = points.join(asking.select("point").distinct(), "point", "left_semi")

    point_blocks, query_blocks = -(-shape["rows"] // BLOCK_ROWS), max(1, -(-shape["asks"] // BLOCK_ROWS))
    own = lambda blocks: F.array(F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int"))
    every = lambda blocks: F.sequence(F.lit(0), F.lit(blocks - 1))
    spread = lambda df, names, p, q: df.withColumn("bucket", F.explode(names)).withColumn("p", F.explode(p)).withColumn("q", F.explode(q))
    own_buckets = _own_buckets(hashed)("vector").alias("names")
    # Vectors spread over a few strips of each direction, so the number of buckets hardly grows with the table.
    filled = points.select(own_buckets).select(F.explode("names").alias("bucket")).groupBy("bucket").count().collect()
    visited = _visited_buckets(hashed, {bytes(r["bucket"]): r["count"] for r in filled}, probe, k + 1)
    left = spread(asked.select(F.col("point"), "vector", visited("vector").alias("names")), "names", every(point_blocks), own(query_blocks))
    right = spread(points.select("point", "vector", own_buckets), "names", own(point_blocks), every(query_blocks))
    # Both sides come from one table, so one of them gets columns of its own.
    left = left.select(F.col("point").alias("query"), "vector", "bucket", "p", "q")
    right = right.select(*[F.col(c).alias(c) for c in ("point", "vector", "bucket", "p", "q")])
    found = left.groupBy("bucket", "p", "q").cogroup(right.groupBy("bucket", "p", "q")).applyInArrow(_best(k + 1), "query long, point long, score double")

    # A pair that several tables yield has the same score in all of them.
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))
    found = found.dropDuplicates(["query", "point"]).withColumn("place", best).where(F.col("place") <= k + 1)
    listed = found.join(points.select("point", "members"), "point").select("query", "score", F.explode("members").alias("vec_id"))
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("loss"), "vec_id")))
    listed = listed.groupBy("query").agg(F.slice(order, 1, k + 1).alias("near"))
    answers = asking.withColumnRenamed("vec_id", "query_id").join(listed, F.col("point") == F.col("query"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    answers = answers.select("query_id", F.posexplode(others).alias("place", "n"))
    return answers.select("query_id", (F.col("place") + 1).alias("rank"), F.col("n.vec_id").alias("vec_id"), (-F.col("n.loss")).alias("score"))
