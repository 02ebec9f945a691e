"""Ranked lexical search as a product of dense blocks.

Every document is scored for every item. Tasks first count, in each document,
the terms that any item uses. Documents then meet the items in tiles: a tile
has the impacts of a few thousand terms in a few hundred documents, and one
matrix product with the items' term weights scores them all. Weights and
impacts are whole numbers, and tiles are so small that no sum reaches 2^53, so
products in double precision are exact and equal scores are really equal.

A task keeps the best documents of each item while it goes through its tiles,
ties at the last place included, and hands on only those.

Items come in blocks of bounded size. Each block is shipped to the tasks and
takes a pass over the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.llm.tables import store

# A digit of a weight times the largest impact, over all terms of a tile, stays below 2^53.
DIGIT_BITS, MOST_IMPACT, TILE_TERMS = 20, 1_000_000, 1 << 13
TILE_DOCS = 512
BLOCK_ITEM_BYTES, BLOCK_ITEMS = 1 << 20, 1 << 10
PIECE_BYTES = 1 << 20

# Terms are runs of digits, letters and everything beyond ASCII; A to Z become small, all else a blank.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded size however long the text is."""
    first = 0
    while first < len(text):
        last = first + PIECE_BYTES
        piece = text[first:last].translate(_TERM_BYTES)
        while last < len(text) and piece[-1] != 0x20:  # go on to the end of the term
            more = text[last : last + 64].translate(_TERM_BYTES)
            end = more.find(b" ")
            piece += more if end < 0 else more[: end + 1]
            last += len(more) if end < 0 else end + 1
        yield piece.split()
        first = last


@dataclass
class Items:
    """A block of items: which terms they hold, and how often."""

    vocabulary: dict[bytes, int]
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray
    names: list

    @classmethod
    def build(cls, names: list, texts: list[str]) -> Items:
        vocabulary: dict[bytes, int] = {}
        rows = []
        for k, text in enumerate(texts):
            found = Counter(t for part in terms(text.encode()) for t in part)
            rows += [(k, vocabulary.setdefault(t, len(vocabulary)), n) for t, n in found.items()]
        item, term, count = np.array(rows, np.int64).reshape(-1, 3).T
        return cls(vocabulary, item, term, count, names)


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    for k in range(0, len(column), 256):
        yield from column.slice(k, 256).cast(pa.large_binary()).to_pylist()


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document: its number of terms, and the counts of those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for batch in batches:
            lengths, sizes, found, counts = [], [], [], []
            for text in _texts(batch["text"]):
                n, held = 0, Counter()
                for part in terms(text or b""):
                    n += len(part)
                    held.update(map(number, part))
                held.pop(None, None)
                lengths.append(n)
                sizes.append(len(held))
                found += held.keys()
                counts += held.values()
            at = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(v, pa.int64())) for v in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return run


class Best:
    """The best documents of each item so far; equal scores go by the smaller id."""

    def __init__(self, k: int, items: int):
        self.k = k
        self.item, self.doc, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.ones(items, np.int64)  # what a document must reach to come in

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile: ``scores`` has a row per item and a column per document."""
        item, column = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        item, doc, score = np.append(self.item, item), np.append(self.doc, docs[column]), np.append(self.score, scores[item, column])
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        stay = place < self.k
        self.item, self.doc, self.score = item[stay], doc[stay], score[stay]
        last = place[stay] == self.k - 1
        self.least[self.item[last]] = self.score[last]


def score_tile(items: Items, weights: np.ndarray, columns: np.ndarray, found: np.ndarray, impacts: np.ndarray, docs: int) -> np.ndarray:
    """Scores of ``docs`` documents for all items.

    ``columns``, ``found`` and ``impacts`` say which document has which term with which impact.
    ``weights`` belong to the entries of ``items``.
    """
    scores = np.zeros((len(items.names), docs), np.int64)
    present = np.unique(found)
    for first in range(0, len(present), TILE_TERMS):
        used = present[first : first + TILE_TERMS]
        place = np.full(len(items.vocabulary), -1)
        place[used] = np.arange(len(used))
        tile = np.zeros((len(used), docs))
        inside = place[found] >= 0
        tile[place[found[inside]], columns[inside]] = impacts[inside]
        held = place[items.term] >= 0
        item, term, rest, shift = items.item[held], place[items.term[held]], weights[held], 0
        while rest.any():  # one pass, but for terms that an item repeats very often
            matrix = np.zeros((len(items.names), len(used)))
            matrix[item, term] = rest & ((1 << DIGIT_BITS) - 1)
            scores += (matrix @ tile).astype(np.int64) << shift
            rest, shift = rest >> DIGIT_BITS, shift + DIGIT_BITS
    return scores


def _rank(items: Items, term_weights: np.ndarray, documents: int, total: int, k: int):
    """The best documents of each item among those of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, weights = Best(k, len(items.names)), term_weights[items.term] * items.count
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(first, TILE_DOCS)
                # Whole numbers of any size: a long document in a large table exceeds 64 bits on the way.
                length = np.array([100 - 75 + 75 * n * documents // total for n in part["n_terms"].to_pylist()], np.int64)
                columns = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                found, often = (part[c].flatten().to_numpy() for c in ("terms", "counts"))
                impacts = 1_000_000_000 * often // (1000 * often + 8 * length[columns])
                best.add(part["doc_id"].to_numpy(), score_tile(items, weights, columns, found, impacts, part.num_rows))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (best.item, best.doc, best.score)], names=["item", "doc_id", "score"])

    return run


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of about a megabyte, one after the other; ``items`` has the columns item_id and text."""
    items = items.where("text IS NOT NULL").distinct()
    size = items.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(1, -(-(size["bytes"] or 0) // BLOCK_ITEM_BYTES), -(-size["n"] // BLOCK_ITEMS))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = Items.build([r["item_id"] for r in part], [r["text"] for r in part])
        if len(block.term):
            yield block


def search_documents(docs: DataFrame, items: DataFrame, *, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item, over all documents.

    A term counts more the fewer documents hold it, and the more often it
    occurs in a document in relation to the document's length. Returns item_id,
    rank from 1, doc_id and score; equal scores go by the smaller doc_id, and
    documents that share no term with the item are not listed.

    NULL and empty texts have no terms. Items that repeat an id and its text
    count once, those that repeat only the id are ranked each. Other columns
    are ignored.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    asked = items.select(items[item_id].alias("item_id"), items[item_text].alias("text"))
    kind = asked.schema["item_id"].dataType
    answers = [rows.sparkSession.createDataFrame([], "item_id string, rank int, doc_id long, score long")]
    for block in item_blocks(asked):
        counted = rows.mapInArrow(_count_terms(block.vocabulary), "doc_id long, n_terms long, terms array<long>, counts array<long>")
        counted = store(counted, "term-counts").where("n_terms > 0")
        size = counted.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("total")).first()
        if not size["documents"]:
            break
        rarity = F.floor(1000 * F.log((2 * F.lit(size["documents"]) + 2) / (2 * F.count("*") + 1))).cast("long")
        # One row for each term of the block, whose size is bounded.
        known = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(rarity.alias("weight")).collect()
        weights = np.zeros(len(block.vocabulary), np.int64)
        for r in known:
            weights[r["term"]] = r["weight"]
        found = counted.mapInArrow(_rank(block, weights, size["documents"], size["total"], k), "item long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        names = F.array(*[F.lit(None if n is None else str(n)) for n in block.names])
        found = found.withColumn("rank", place).where(F.col("rank") <= k)
        answers.append(found.select(F.get(names, F.col("item").cast("int")).alias("item_id"), "rank", "doc_id", "score"))
    ranked = reduce(DataFrame.unionByName, answers)
    return ranked.withColumn("item_id", F.col("item_id").cast(kind))
