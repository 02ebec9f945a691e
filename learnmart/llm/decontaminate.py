"""Benchmark decontamination with suffix arrays over shards of the training texts.

A shard is a few megabytes of training text inside a task. Its words become
numbers, and the suffixes that start with words of the benchmark are sorted.
Every benchmark suffix is then looked up by binary search: the suffixes that
begin with its next ten words lie side by side. Matches on neighbouring words
join into the longest verbatim matches, with their place in the document.

The benchmark goes to the tasks in blocks of bounded size, and each document
is searched for every block, so a large benchmark costs more passes over a
shard but no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.llm.blocks import RangeHasher, runs, spread, utf8_blocks

WINDOW = 10
# Places are followed for so many at a time.
FOLLOWED = 1 << 21
BLOCK_ITEM_BYTES = 32 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and how many words stand before each row.

    Words are runs of letters a to z, digits and all characters beyond ASCII, after lower-casing A to Z.
    """
    data = _LOWER[data]
    starts, ends = runs(_WORD_BYTES[data], offsets)
    return hasher(data)(starts, ends), np.searchsorted(starts, offsets)


def suffix_keys(words: np.ndarray, at: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` words of each suffix as byte strings that sort like the words; shorter suffixes end early.

    Words are numbered from 1, so a zero marks the end.
    """
    step = np.arange(window)
    inside = step < lengths[:, None]
    grid = np.where(inside, words[np.minimum(at[:, None] + step, len(words) - 1)], 0).astype(">u4")
    return np.ascontiguousarray(grid).view(f"S{4 * window}")[:, 0]


@dataclass
class Benchmark:
    """A block of benchmark items, ready for the search."""

    vocabulary: np.ndarray  # sorted hashes of its words
    keys: np.ndarray  # distinct windows as suffix keys
    sizes: np.ndarray  # words in each window
    place_starts: np.ndarray  # where each window stands among all words of the block: ranges of ``places``
    places: np.ndarray
    item_starts: np.ndarray  # which items hold each window: ranges of ``items``
    items: np.ndarray
    names: list[str]

    @classmethod
    def build(cls, names: list[str], texts: list[str], window: int) -> Benchmark | None:
        hasher, column = RangeHasher(), pa.array(texts, pa.large_string())
        parts = [word_hashes(data, offsets, hasher) for _, data, offsets in utf8_blocks(column)]
        hashes = np.concatenate([h for h, _ in parts]) if parts else np.zeros(0, np.uint64)
        if not len(hashes):
            return None
        counts = np.concatenate([np.diff(b) for _, b in parts])
        vocabulary, words = np.unique(hashes, return_inverse=True)
        first = np.cumsum(counts) - counts
        windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        places, item = spread(first, windows), np.repeat(np.arange(len(names)), windows)
        sizes = np.minimum(counts[item], window)
        keys, index, which = np.unique(suffix_keys(words + 1, places, sizes, window), return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([which, item]), axis=1)
        starts = np.searchsorted(pairs[0], np.arange(len(keys) + 1))
        order = np.argsort(which, kind="stable")
        place_starts = np.searchsorted(which[order], np.arange(len(keys) + 1))
        return cls(vocabulary, keys, sizes[index], place_starts, places[order], starts, pairs[1], names)


@dataclass
class Matches:
    """What one shard has of the benchmark: hit runs of words, longest verbatim matches and items, by row."""

    n_words: np.ndarray
    hits: tuple[np.ndarray, np.ndarray, np.ndarray]  # row, first word, end
    longest: np.ndarray
    longest_at: np.ndarray
    items: tuple[np.ndarray, np.ndarray]  # row, item


def longest_matches(where: np.ndarray, found: np.ndarray, row_of: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Length and first word of the longest match of each row, up to the last row that has one; the first of equals.

    ``where``, ``found`` and ``row_of`` are the windows found, ordered by place.
    A match goes on as long as windows follow each other both here and at one
    of their places in the benchmark, so every place is followed. A bounded
    number of rows is looked at together.
    """
    longest, longest_at = np.zeros(row_of[-1] + 1, np.int64), np.zeros(row_of[-1] + 1, np.int64)
    held = bench.place_starts[found + 1] - bench.place_starts[found]
    row_ends = np.flatnonzero(np.append(row_of[1:] != row_of[:-1], True)) + 1
    total, first = np.append(0, np.cumsum(held)), 0
    while first < len(where):
        fit = np.searchsorted(total[row_ends], total[first] + FOLLOWED, "right")
        last = row_ends[max(fit - 1, np.searchsorted(row_ends, first, "right"))]
        part = slice(first, last)
        w, row, size = (np.repeat(x, held[part]) for x in (where[part], row_of[part], bench.sizes[found[part]]))
        shift = w - bench.places[spread(bench.place_starts[found[part]], held[part])]
        order = np.lexsort((w, shift, row))
        w, row, size, shift = w[order], row[order], size[order], shift[order]
        joined = np.append(False, (np.diff(w) == 1) & (np.diff(shift) == 0) & (np.diff(row) == 0))
        heads = np.flatnonzero(~joined)
        ends = np.append(heads[1:], len(w)) - 1
        length = w[ends] + size[ends] - w[heads]
        best = np.lexsort((-w[heads], length, row[heads]))  # of a row's matches the last one written stays
        longest[row[heads][best]], longest_at[row[heads][best]] = length[best], w[heads][best]
        first = last
    return longest, longest_at


def search_shard(data: np.ndarray, offsets: np.ndarray, bench: Benchmark, window: int, hasher: RangeHasher) -> Matches:
    """Sort the shard's suffixes and find every window of the benchmark among them."""
    hashes, begins = word_hashes(data, offsets, hasher)
    rows, n = len(offsets) - 1, len(hashes)
    at = np.minimum(np.searchsorted(bench.vocabulary, hashes), len(bench.vocabulary) - 1)
    words = np.where(bench.vocabulary[at] == hashes, at + 1, 0)
    # A suffix counts up to the first word that no item has; what is too short for any window can't match.
    stop = np.zeros(n + 1, bool)
    stop[begins] = True
    stop[:-1] |= words == 0
    stops = np.flatnonzero(stop)
    reach = stops[np.searchsorted(stops, np.arange(n), "right")] - np.arange(n) if n else np.zeros(0, np.int64)
    suffixes = np.flatnonzero((words > 0) & (reach >= bench.sizes.min()))
    longest, longest_at = np.zeros(rows, np.int64), np.full(rows, -1, np.int64)
    nothing = np.zeros(0, np.int64)
    if not len(suffixes):
        return Matches(np.diff(begins), (nothing, nothing, nothing), longest, longest_at, (nothing, nothing))

    keys = suffix_keys(words, suffixes, reach[suffixes], window)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    low = np.searchsorted(keys, bench.keys, "left")
    upper = bench.keys.astype(f"S{4 * window}").view(np.uint8).reshape(len(bench.keys), 4 * window).copy()
    upper[np.arange(4 * window) >= 4 * bench.sizes[:, None]] = 255
    high = np.searchsorted(keys, upper.view(f"S{4 * window}")[:, 0], "right")
    found = np.repeat(np.arange(len(bench.keys)), high - low)
    where = suffixes[spread(low, high - low)]
    if not len(where):
        return Matches(np.diff(begins), (nothing, nothing, nothing), longest, longest_at, (nothing, nothing))
    row_of = np.searchsorted(begins, where, "right") - 1

    covered = np.zeros(n + 1, np.int64)
    np.add.at(covered, where, 1)
    np.add.at(covered, where + bench.sizes[found], -1)
    first, end = runs(np.cumsum(covered)[:-1] > 0, begins)

    order = np.lexsort((where, row_of))
    length, at = longest_matches(where[order], found[order], row_of[order], bench)
    some = np.flatnonzero(length)
    longest[some], longest_at[some] = length[some], at[some] - begins[some]

    hold = bench.item_starts[found + 1] - bench.item_starts[found]
    pairs = np.unique(np.stack([np.repeat(row_of, hold), bench.items[spread(bench.item_starts[found], hold)]]), axis=1)
    hit_row = np.searchsorted(begins, first, "right") - 1
    return Matches(np.diff(begins), (hit_row, first - begins[hit_row], end - begins[hit_row]), longest, longest_at, (pairs[0], pairs[1]))


_RESULT = "n_words long, hits array<struct<start:int,end:int>>, longest int, longest_at int, items array<string>"


def _search(bench: Benchmark, window: int):
    def lists(rows: np.ndarray, size: int, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(size + 1)), pa.int32()), values)

    @F.arrow_udf(_RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, names = RangeHasher(), pa.array(bench.names, pa.string())
        for batch in batches:
            parts = []
            for _, data, offsets in utf8_blocks(batch):
                m, size = search_shard(data, offsets, bench, window, hasher), len(offsets) - 1
                spans = pa.StructArray.from_arrays([pa.array(m.hits[1], pa.int32()), pa.array(m.hits[2], pa.int32())], names=["start", "end"])
                columns = [
                    pa.array(m.n_words, pa.int64()),
                    lists(m.hits[0], size, spans),
                    pa.array(m.longest, pa.int32()),
                    pa.array(m.longest_at, pa.int32()),
                    lists(m.items[0], size, names.take(pa.array(m.items[1]))),
                ]
                parts.append(pa.StructArray.from_arrays(columns, names=["n_words", "hits", "longest", "longest_at", "items"]))
            if parts:
                yield pa.concat_arrays(parts)

    return search


def benchmark_blocks(items: DataFrame, window: int, item_id: str, text: str, block_bytes: int) -> list[Benchmark]:
    """The benchmark in blocks of about ``block_bytes``, however large it is."""
    rows = items.select(F.col(item_id).cast("string").alias("name"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("name IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    out = []
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).collect()
        out.append(Benchmark.build([r["name"] for r in part], [r["text"] for r in part], window))
    return [b for b in out if b is not None]


def match_column(items: DataFrame, texts: Column, *, window: int = WINDOW, item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_ITEM_BYTES) -> list[Column]:
    """For each block of the benchmark, a column with what it shares with ``texts``."""
    return [_search(b, window)(texts) for b in benchmark_blocks(items, window, item_id, item_text, block_bytes)]


def find_contamination(docs: DataFrame, items: DataFrame, *, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_ITEM_BYTES) -> DataFrame:
    """How much of each document stands verbatim in benchmark items.

    A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer. A document word inside any occurrence of a window is hit.
    Returns one row per document: its words, hit words, the number of items
    with occurring windows and the digest of their ids, whether any word is
    hit, and length and first word of the longest verbatim match (0 and NULL
    without one). NULL and empty texts have no words; items without an id or
    words match nothing. Other columns are ignored.
    """
    blocks = match_column(items, F.col(text), window=window, item_id=item_id, item_text=item_text, block_bytes=block_bytes)
    if not blocks:  # nothing to search for; an item that no text can hold still counts the words
        blocks = [_search(Benchmark.build([""], ["\x80" * 3], window), window)(F.col(text))]
    found = docs.select(F.col(doc_id).alias("doc_id"), *[b.alias(f"b{k}") for k, b in enumerate(blocks)])
    each = [f"b{k}" for k in range(len(blocks))]
    best = F.array_max(F.array(*[F.struct(F.col(b)["longest"].alias("n"), (-F.col(b)["longest_at"]).alias("at")) for b in each]))
    places = F.flatten(F.transform(F.concat(*[F.col(b)["hits"] for b in each]), lambda s: F.sequence(s["start"], s["end"] - 1)))
    found = found.select(
        "doc_id",
        F.col("b0.n_words").alias("n_words"),
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.concat(*[F.col(b)["items"] for b in each]))).alias("items"),
        best.alias("best"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("best.n").cast("long").alias("longest_match"),
        F.when(F.col("best.n") > 0, -F.col("best.at")).cast("long").alias("longest_match_at"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, *, window: int = WINDOW, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text holds no window of any benchmark item."""
    for matches in match_column(items, F.col(text), window=window, item_id=item_id, item_text=item_text):
        docs = docs.where(F.size(matches["hits"]) == 0)
    return docs
