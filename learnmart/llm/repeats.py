"""Removal of long repeated passages, found by refining buckets of byte strings.

Every byte covered by a string of 200 bytes that also starts anywhere else in
the corpus goes. The search refines buckets of equal strings until they are 200
bytes deep. A bucket has an identifier, and the identifier of a deeper bucket
is made from those of two shallower ones, at an offset and at a later one: 32
bytes give 64, 64 give 128, and two overlapping 128 give 200. Each level reuses
the identifiers of the level before.

Most offsets never need the last level. Of all 128-byte strings inside a
200-byte one, the one with the smallest identifier stands for it, and equal
200-byte strings have it at the same place. So only these anchors are compared
first, about 3 in 100 offsets:

* An anchor whose bucket has no second member rules out its 200-byte strings.
* An anchor whose whole surroundings, as far as any of its strings reach, occur
  again settles all of them at once. That is the inside of a copied passage.
* What is left lies at the edges of copies. Only there are buckets refined to
  200 bytes, offset by offset.

Equal strings within one Arrow batch are settled where they are, and one of
them goes on to meet those of other batches. A passage that very many documents
share therefore sends one row per batch into the shuffle.

What is deleted is decided on 128 bits: next to its 64-bit bucket identifier, a
string must agree in a second hash, which shares no table entry with the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnmart.llm.blocks import RangeHash, RangeHasher, mix, spread, utf8_blocks
from learnmart.llm.tables import store
from learnmart.session import temporary_table

LENGTH = 200
DEPTHS = (32, 64, 128)
_STEP = LENGTH - DEPTHS[-1]
_LAST = np.uint64(2**64 - 1)


def refine(ids: np.ndarray, later: int) -> np.ndarray:
    """Identifiers of deeper buckets, from those at each offset and at ``later`` bytes after it."""
    return mix(ids[: len(ids) - later] * np.uint64(0xD6E8FEB86659FD93) + ids[later:])


def _slide(values: np.ndarray, width: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values, from each value on."""
    size = -(-len(values) // width) * width + width
    grid = np.full(size, fill, np.uint64)
    grid[: len(values)] = values
    grid = grid.reshape(-1, width)
    ahead = pick.accumulate(grid, 1).ravel()
    behind = pick.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    return pick(behind[: len(values)], ahead[width - 1 : width - 1 + len(values)])


class Shard:
    """Bucket identifiers and anchors of a block of texts, each of which may hold strings of 200 bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher):
        self.offsets, n = offsets, len(data)
        hash_of: RangeHash = hasher(data)
        self.second: RangeHash = hasher(data + np.uint8(1))  # takes every byte's value from another table entry
        lengths = np.diff(offsets)
        self.whole = np.ones(n, bool)  # offsets with 200 bytes of their own text ahead
        tail = np.minimum(lengths, LENGTH - 1)
        self.whole[spread(offsets[1:] - tail, tail)] = False
        self.ids = np.full(n, _LAST)
        self.smallest = np.zeros(n, np.uint64)
        self.anchors = np.zeros(0, np.int64)
        if n < LENGTH:
            return
        at = np.arange(n - DEPTHS[0] + 1)
        ids = hash_of(at, at + DEPTHS[0])
        for depth in DEPTHS[:-1]:
            ids = refine(ids, depth)
        self.ids[: len(ids)] = ids
        self.smallest = np.where(self.whole, _slide(self.ids, _STEP + 1, np.minimum, _LAST), np.uint64(0))
        back = _slide(self.smallest[::-1], _STEP + 1, np.maximum, np.uint64(0))[::-1]
        self.anchors = np.flatnonzero((back == self.ids) & (back > 0))

    def surroundings(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As far as 200-byte strings around each anchor reach within its text."""
        row = np.searchsorted(self.offsets, anchors, "right") - 1
        return np.maximum(anchors - _STEP, self.offsets[row]), np.minimum(anchors + LENGTH, self.offsets[row + 1])

    def strings_at(self, anchors: np.ndarray) -> np.ndarray:
        """Offsets of the 200-byte strings that these anchors stand for."""
        start, end = self.surroundings(anchors)
        count = np.minimum(anchors, end - LENGTH) - start + 1
        at = spread(start, count)
        return np.unique(at[self.smallest[at] == np.repeat(self.ids[anchors], count)])

    def deepest(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of the buckets of 200-byte strings, and their second hashes."""
        return mix(self.ids[at] * np.uint64(0xD6E8FEB86659FD93) + self.ids[at + _STEP]), self.second(at, at + LENGTH)


def _group(ids: np.ndarray, seconds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings equal another one here, and which stand for themselves and their equals."""
    order = np.lexsort((seconds, ids))
    a, b = ids[order], seconds[order]
    new = np.ones(len(ids) + 1, bool)
    new[1:-1] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    again, first = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    again[order] = ~(new[:-1] & new[1:])
    first[order] = new[:-1]
    return again, first


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, as ranges that don't touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(starts) - 1)]


_KEY = ["doc_id", "text_key"]


def _rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Texts as they are searched. Rows that repeat an id are told apart by their text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("text_key"), body.alias("text"))


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher()
    for batch in batches:
        for first, data, offsets in utf8_blocks(batch["text"]):
            shard = Shard(data, offsets, hasher)
            at = shard.anchors
            row = np.searchsorted(offsets, at, "right") - 1
            start, end = shard.surroundings(at)
            columns = [batch[k].take(pa.array(first + row)) for k in _KEY]
            columns += [pa.array(x) for x in (at - offsets[row], shard.ids[at].view(np.int64), shard.second(start, end).view(np.int64))]
            # Anchors of a short text can share their surroundings, the whole text. That is one place, not several.
            places = np.ones(len(at), np.int64)
            short = np.flatnonzero(end - start < LENGTH + _STEP)
            places[short] = 0
            places[short[np.unique(np.stack([start[short], end[short], shard.ids[at[short]].view(np.int64)]), axis=1, return_index=True)[1]]] = 1
            yield pa.RecordBatch.from_arrays([*columns, pa.array(places)], names=[*_KEY, "at", "bucket", "around", "places"])


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settled ranges, and the 200-byte strings that may have equals in other batches.

    ``open`` has anchors to refine, ``closed`` those whose surroundings occur again.
    """
    hasher = RangeHasher()
    for batch in batches:
        parts: list[tuple[np.ndarray, ...]] = []  # row, start, identifier, second hash
        settled: list[tuple[np.ndarray, ...]] = []
        lists = {k: batch[k] for k in ("open", "closed")}
        for first, data, offsets in utf8_blocks(batch["text"]):
            shard = Shard(data, offsets, hasher)
            found = {}
            for k, column in lists.items():
                part = column.slice(first, len(offsets) - 1)
                lengths = part.value_lengths().to_numpy(zero_copy_only=False)
                found[k] = np.repeat(offsets[:-1], lengths) + part.flatten().to_numpy(zero_copy_only=False)
            # A gap of one between the texts keeps their ranges apart.
            start, end = shard.surroundings(found["closed"])
            row = np.searchsorted(offsets, start, "right") - 1
            start, end = _merge(start + row, end + row)
            row = np.searchsorted(offsets + np.arange(len(offsets)), start, "right") - 1
            settled.append((first + row, start - row - offsets[row], end - row - offsets[row]))
            at = shard.strings_at(found["open"])
            row = np.searchsorted(offsets, at, "right") - 1
            parts.append((first + row, at - offsets[row], *shard.deepest(at)))
        row, at, ids, seconds = (np.concatenate(x) for x in zip(*parts))
        again, sent = _group(ids, seconds)
        settled_row, settled_start, settled_end = (np.concatenate(x) for x in zip(*settled))
        # Neighbouring offsets that are settled here make one range.
        order = np.lexsort((at[again], row[again]))
        r, a = row[again][order], at[again][order]
        new = np.concatenate([[True], (r[1:] != r[:-1]) | (a[1:] > a[:-1] + LENGTH)])[: len(r)]
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(r))[: len(head)] - 1
        rows = np.concatenate([row[sent], settled_row, r[head]])
        starts = np.concatenate([at[sent], settled_start, a[head]])
        ends = np.concatenate([at[sent] + LENGTH, settled_end, a[last] + LENGTH])
        known = np.arange(len(rows)) >= sent.sum()
        keys = np.concatenate([ids[sent], mix(np.arange(len(rows) - int(sent.sum()), dtype=np.uint64))])
        columns = [batch[k].take(pa.array(rows)) for k in _KEY]
        seconds = np.concatenate([seconds[sent], np.zeros(len(rows) - int(sent.sum()), np.uint64)])
        columns += [pa.array(starts), pa.array(ends), pa.array(keys.view(np.int64)), pa.array(seconds.view(np.int64)), pa.array(known)]
        for k in range(0, max(len(rows), 1), 100_000):
            yield pa.RecordBatch.from_arrays([c.slice(k, 100_000) for c in columns], names=[*_KEY, "start", "end", "bucket", "second", "known"])


_RESULT = (
    T.StructType().add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())
    .add("kept_sha256", T.StringType()).add("kept", T.BinaryType())
)


@F.arrow_udf(_RESULT)
def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for text, a, b in zip(texts, starts, ends):
        body, a, b = (text.as_py() or "").encode(), a.as_py() or [], b.as_py() or []
        start, end = _merge(np.array(a, np.int64), np.array(b, np.int64))
        kept, at = [], 0
        for s, e in zip(start.tolist(), end.tolist()):
            kept.append(body[at:s])
            at = e
        rest = b"".join([*kept, body[at:]])
        out.append({"n_bytes": len(body), "n_removed": len(body) - len(rest), "n_spans": len(start), "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept": rest if len(start) else None})
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    return pa.array(out, pa.struct([*zip(names, kinds)]))


def repeated_ranges(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte ranges of each text that strings of 200 bytes with an equal elsewhere cover; they may overlap."""
    rows = _rows(docs, doc_id, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(_find_anchors, f"doc_id {kind}, text_key long, at long, bucket long, around long, places long")
    with temporary_table(found, "anchors") as anchors:
        buckets = anchors.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("places").alias("places"), F.min("around").alias("low"), F.max("around").alias("high"))
        buckets = buckets.where("size > 1").select("bucket", ((F.col("low") != F.col("high")) | (F.col("places") == 1)).alias("mixed"))
        shared = store(anchors.join(buckets, "bucket"), "shared-anchors")
    # One of several equal surroundings stands for them where the bucket has others too.
    place = F.struct(*_KEY, F.greatest(F.col("at") - _STEP, F.lit(0)).alias("start"))
    same = shared.where("mixed").groupBy("bucket", "around").agg(F.sum("places").alias("equal"), F.min(place).alias("first"))
    marked = shared.where("mixed").join(same, ["bucket", "around"])
    opened = (F.col("equal") == 1) | place.eqNullSafe(F.col("first"))
    marks = marked.select(*_KEY, F.when(opened, F.col("at")).alias("open"), F.when(F.col("equal") > 1, F.col("at")).alias("closed"))
    marks = marks.unionByName(shared.where("NOT mixed").select(*_KEY, F.lit(None).cast("long").alias("open"), F.col("at").alias("closed")))
    # A text has no more anchors than bytes.
    marks = marks.groupBy(*_KEY).agg(F.collect_list("open").alias("open"), F.collect_list("closed").alias("closed"))

    null_safe = [rows[k].eqNullSafe(marks[k]) for k in _KEY]
    edges = rows.join(marks, null_safe).select(rows["doc_id"], rows["text_key"], "text", "open", "closed")
    edges = edges.mapInArrow(_compare_edges, f"doc_id {kind}, text_key long, start long, end long, bucket long, second long, known boolean")
    # Equals within a batch are one row here, so no bucket grows with the number of copies.
    met = edges.withColumn("size", F.count("*").over(Window.partitionBy("bucket", "second")))
    return store(met.where("known OR size > 1").select(*_KEY, "start", "end"), "repeated-ranges")


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every passage that occurs elsewhere, in the same text or in another one.

    Texts are UTF-8 bytes, and a string of 200 bytes counts wherever it starts;
    what stays is judged on the input, so all copies of a passage go. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    ``kept``, the remaining bytes (NULL where nothing goes). NULL counts as
    empty. One row per input row; a row that occurs twice is its own copy.
    Other columns are ignored.
    """
    rows = _rows(docs, doc_id, text)
    ranges = repeated_ranges(docs, doc_id=doc_id, text=text).groupBy(*_KEY).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    found = rows.join(ranges, [rows[k].eqNullSafe(ranges[k]) for k in _KEY], "left")
    return found.select(rows["doc_id"], _cut("text", "starts", "ends").alias("r")).select("doc_id", "r.*")
