"""Near-duplicate documents through HyperMinHash sketches.

A document is its set of word shingles. Each shingle's hash picks one of 128
registers, and a register keeps its smallest hash in compressed form: the
number of leading zeros and ten bits of mantissa, two bytes in all. Registers
are cut into bands; documents that agree on a whole band are candidates.
Comparing their registers, corrected for registers that agree by accident,
estimates how similar they are.

Documents with equal sets count as one text from the start. Each text is then
compared with the first one of every band that it is in. Texts that are unlike
it are compared among themselves, again with a first one, until none is left.
Estimates well below the threshold are dropped. What hangs together through the
rest is a cluster. Links are decided inside clusters, on the full shingle sets, so each
one is exact: a product of two blocks of sets gives the common shingles of all
their pairs at once. Only as many links leave a block as it takes to connect
its texts, and a large cluster is cut into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnmart.llm.blocks import RangeHasher, mix, runs, utf8_blocks
from learnmart.llm.components import connected_components
from learnmart.llm.tables import store

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
# Texts of one cluster are near its first ones, not always near enough for a link. The margin is eight
# standard deviations of the estimate.
ESTIMATE_MARGIN = 0.3
BLOCK_SHINGLES = 500_000
# Blocks of texts that are compared each with each: on sketches, and on full sets.
BAND_TEXTS, BLOCK_TEXTS = 4_000, 2_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False


def shingle_sets(column: pa.Array, words: int, hasher: RangeHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for _, data, offsets in utf8_blocks(column):
        data = _LOWER[data]
        starts, ends = runs(_WORD_BYTES[data], offsets)
        hashes = hasher(data)(starts, ends)
        begins = np.searchsorted(starts, offsets)
        joined = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            joined = mix(joined + hashes[k : k + len(joined)])
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                short = np.uint64([b - a])
                for h in hashes[a:b]:
                    short = mix(short + h)
                yield short
            else:
                yield np.zeros(0, np.uint64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of hashes; 0 marks an empty one."""
    shift = np.uint64(64 - REGISTERS.bit_length() + 1)
    first = np.searchsorted(hashes, np.arange(REGISTERS, dtype=np.uint64) << shift)
    smallest = np.append(hashes, np.uint64(0))[first]
    filled = (first < len(hashes)) & (smallest >> shift == np.arange(REGISTERS, dtype=np.uint64))
    rest = smallest & ((np.uint64(1) << shift) - np.uint64(1))
    # The exponent of a float is the place of the leading bit; its mantissa are the bits that follow.
    bits = rest.astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 64) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    register = np.minimum(zeros, np.uint64(62)) << np.uint64(MANTISSA_BITS) | mantissa
    return np.where(filled, register + np.uint64(1), np.uint64(0)).astype("<u2")


def estimate_jaccard(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Similarity of each pair of sketches, less the registers that agree by accident."""
    used = ((a > 0) | (b > 0)).sum(1)
    same = ((a == b) & (a > 0)).sum(1)
    ratio = sizes_a / np.maximum(sizes_b, 1)
    accident = 0.1699 * REGISTERS / 2**MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return np.clip((same - accident) / np.maximum(used, 1), 0, 1)


def _sketches(words: int):
    @F.arrow_udf("n long, set_id binary, registers binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = RangeHasher()
        for batch in batches:
            sizes, ids, registers = [], [], []
            for s in shingle_sets(batch, words, hasher):
                sizes.append(len(s))
                ids.append(_set_id(s))
                registers.append(sketch(s).tobytes())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(registers, pa.binary())], names=["n", "set_id", "registers"])

    return run


def _set_id(hashes: np.ndarray) -> bytes | None:
    """128 bits that stand for a set; None for the empty one."""
    if not len(hashes):
        return None
    return np.array([hashes.sum(dtype=np.uint64), mix(hashes).sum(dtype=np.uint64)]).tobytes()


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(registers: pa.Array) -> pa.Array:
    grid = np.frombuffer(b"".join(registers.to_pylist()), "<u2").reshape(len(registers), -1, BAND)
    keys = np.arange(grid.shape[1], dtype=np.uint64)[None]
    for k in range(BAND):
        keys = mix(keys + grid[:, :, k].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys = keys.view(np.int64)
    filled = grid.any(2)
    bounds = np.concatenate([[0], np.cumsum(filled.sum(1))])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys[filled]))


@F.arrow_udf(T.DoubleType())
def _estimate(a: pa.Array, b: pa.Array, sizes_a: pa.Array, sizes_b: pa.Array) -> pa.Array:
    grid = lambda x: np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(len(x), REGISTERS)
    return pa.array(estimate_jaccard(grid(a), grid(b), sizes_a.to_numpy(zero_copy_only=False), sizes_b.to_numpy(zero_copy_only=False)))


def sketch_links(registers: np.ndarray, sizes: np.ndarray, near: float, settled: float) -> list[tuple[int, int]]:
    """Pairs that connect all texts whose estimated similarity to a first one is at least ``near``.

    The texts below ``settled`` then get a new first one, until none is left.
    """
    links, group, rest = [], np.arange(len(sizes)), np.arange(len(sizes))
    while len(rest) > 1:
        head, rest = rest[0], rest[1:]
        similar = estimate_jaccard(registers[head][None], registers[rest], sizes[head], sizes[rest])
        close = rest[similar >= near]
        joined, first = np.unique(group[close], return_index=True)
        links += [(int(head), int(k)) for g, k in zip(joined, close[first]) if g != group[head]]
        if len(joined):
            group[np.isin(group, joined)] = group[head]
        rest = rest[similar < settled]
    return links


def _sketch_links(near: float, settled: float):
    def run(block: pa.Table) -> pa.Table:
        ids = block["set_id"].to_pylist()
        registers = np.frombuffer(b"".join(block["registers"].to_pylist()), "<u2").reshape(len(ids), REGISTERS)
        links = sketch_links(registers, block["n"].to_numpy(), near, settled)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.binary()), "b": pa.array([ids[b] for _, b in links], pa.binary())})

    return run


def candidate_links(texts: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a band and look similar; ``texts`` has set_id, n and registers."""
    bands = texts.select("set_id", F.explode(_bands("registers")).alias("band"))
    heads = bands.groupBy("band").agg(F.min("set_id").alias("head"), F.count("*").alias("size")).where("size > 1")
    met = bands.join(heads, "band").where("set_id <> head")
    pairs = met.select(F.col("head").alias("a"), F.col("set_id").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("registers").alias(f"r_{end}")), end)
    pairs = store(pairs.select("a", "b", _estimate("r_a", "r_b", "n_a", "n_b").alias("similar")), "estimates")
    near = percent / 100 - ESTIMATE_MARGIN
    # A near duplicate of a text is at most so much less similar to the first one than the text itself.
    settled = near + 1 - percent / 100

    unlike = pairs.where(F.col("similar") < settled).select(F.col("a").alias("head"), F.col("b").alias("set_id"))
    rest = store(met.select("band", "head", "set_id").join(unlike, ["head", "set_id"]).select("band", "set_id"), "unlike")
    sized = rest.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    rest = rest.join(sized.select("band", F.ceil(F.col("size") / BAND_TEXTS).cast("int").alias("blocks")), "band")
    rest = _each_two_blocks(rest).join(texts.select("set_id", "n", "registers"), "set_id").select("band", "low", "high", "set_id", "n", "registers")
    more = rest.groupBy("band", "low", "high").applyInArrow(_sketch_links(near, settled), "a binary, b binary")
    return pairs.where(F.col("similar") >= near).select("a", "b").union(more)


def _each_two_blocks(rows: DataFrame) -> DataFrame:
    """Deal rows over their number of ``blocks``, and repeat them so that each two blocks meet under one ``low`` and ``high``."""
    rows = rows.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))


def _full_sets(words: int):
    @F.arrow_udf("set_id binary, shingles array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = RangeHasher()
        for batch in batches:
            sets = [*shingle_sets(batch, words, hasher)]
            bounds = np.cumsum([0, *map(len, sets)])
            values = np.concatenate(sets or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.StructArray.from_arrays([pa.array([*map(_set_id, sets)], pa.binary()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))], names=["set_id", "shingles"])

    # Otherwise the optimiser would also run it on all texts, to filter them before they meet the clusters.
    return run.asNondeterministic()


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it hangs together with through links among ``sets``."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # A shingle of a single set is in no intersection.
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(1, min(8192, 8_000_000 // len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        grid = np.zeros((len(sets), width), np.float32)
        grid[row[a:b], column[a:b] - first] = 1
        common += grid @ grid.T
    linked = common * 100 >= (sizes[:, None] + sizes - common) * percent
    np.fill_diagonal(linked, True)
    names = np.arange(len(sets))
    while True:
        lower = np.where(linked, names, len(sets)).min(1)
        lower = lower[lower]
        if (lower == names).all():
            return names
        names = lower


def _links(percent: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        clusters, ids = block["cluster"].to_pylist(), block["set_id"].to_pylist()
        members: dict[bytes, dict[bytes, int]] = {}
        for k, (c, i) in enumerate(zip(clusters, ids)):
            members.setdefault(c, {})[i] = k
        column = block["shingles"]
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        bounds, values = column.offsets.to_numpy(), column.values.to_numpy()
        a, b = [], []
        for places in members.values():
            names = [*places]
            first = connect([values[bounds[k] : bounds[k + 1]] for k in places.values()], percent)
            for k in np.flatnonzero(first != np.arange(len(first))).tolist():
                a.append(names[first[k]])
                b.append(names[k])
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return run


def cluster_blocks(sets: DataFrame) -> DataFrame:
    """The rows of ``sets`` with the group, ``bin``, ``low`` and ``high``, in which a task compares them.

    Small clusters share a group. A cluster of more than ``BLOCK_SHINGLES``
    shingles or ``BLOCK_TEXTS`` texts is dealt over several blocks, and each two
    of them meet in a group of their own.
    """
    sized = sets.groupBy("cluster").agg(F.sum(F.size("shingles")).alias("total"), F.count("*").alias("texts")).where("texts > 1")
    blocks = F.greatest(F.ceil(F.col("total") / BLOCK_SHINGLES), F.ceil(F.col("texts") / BLOCK_TEXTS)).cast("int")
    total = sized.agg(F.sum("total")).first()[0] or 0
    bins = max(1, total // BLOCK_SHINGLES)
    rows = _each_two_blocks(sets.join(sized.select("cluster", blocks.alias("blocks")), "cluster"))
    group = F.when(F.col("blocks") > 1, F.xxhash64("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins)))
    return rows.withColumn("bin", group).select("bin", "low", "high", "cluster", "set_id", "shingles")


def exact_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the texts of each cluster; ``sets`` has cluster, set_id and shingles."""
    return cluster_blocks(sets).groupBy("bin", "low", "high").applyInArrow(_links(percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate class of every document.

    Two documents are linked when their sets of ``words``-word shingles share
    at least ``percent`` percent of their union. Words are separated by ASCII
    white space, with A to Z lower-cased; a text of fewer words is one shingle.
    Returns doc_id, n_shingles, component_id (the smallest id that links reach)
    and kept (whether that is the document itself), one row per row of ``docs``.
    Texts without words, NULL ones too, are linked with nothing. Rows that
    repeat an id belong to the class of their own text. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), _sketches(words)(F.col(text)).alias("s")).select("doc_id", "s.*")
    rows = store(rows, "sketches")
    firsts = rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    texts = rows.join(firsts.withColumnRenamed("set_id", "class"), (F.col("set_id") == F.col("class")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    texts = store(texts.select("set_id", "n", "registers", "doc_id").dropDuplicates(["set_id"]), "texts")

    clusters = connected_components(candidate_links(texts, percent))

    wanted = texts.join(clusters, F.col("set_id") == F.col("node")).select(F.col("doc_id").alias("wanted"))
    bodies = docs.select(F.col(doc_id).alias("wanted"), F.col(text).alias("text")).join(wanted.distinct(), "wanted", "left_semi")
    sets = bodies.select(_full_sets(words)("text").alias("s")).select("s.*")
    sets = store(sets.join(clusters, F.col("set_id") == F.col("node")).select(F.col("component").alias("cluster"), "set_id", "shingles"), "shingles")
    classes = connected_components(exact_links(sets, percent))
    classes = texts.select("set_id", "doc_id").join(classes.withColumnRenamed("node", "set_id"), "set_id")
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = classes.join(smallest, "component").select("set_id", "component_id")
    every = firsts.join(linked, "set_id", "left").select(F.col("set_id").alias("class"), F.coalesce("component_id", "first_id").alias("component_id"))
    out = rows.select("doc_id", "n", "set_id").join(every, F.col("set_id") == F.col("class"), "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, *, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, less those that are near duplicates of a row with a smaller id.

    Rows without words stay. Of rows that repeat both id and text all stay or none.
    """
    classes = near_duplicates(docs, words=words, percent=percent, doc_id=doc_id, text=text)
    gone = classes.where(~F.col("kept")).select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs[doc_id] == gone["gone"], "left_anti")
