"""Text quality by ordinal regression: one set of weights, one threshold between each two grades.

Ratings are ordered grades. The cumulative-link model gives a text a single
value from its hashed features, and the grades lie along it: the probability
of a grade above k is the logistic of the value less threshold k. It yields
the expected grade, and the probability of reaching a grade that is wanted,
which selects texts.

The features are hashed character trigrams, the text's shape, and how much of
it repeats what stands just before. Learning runs on a bounded sample of rated
texts. A large sample is learnt in shards whose models are averaged; scoring
runs over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.llm.blocks import utf8_blocks
from learnmart.llm.toxicity import held_out

LEARN_ROWS = 20_000
BUCKETS = 1 << 12
SHARD_ROWS = 10_000
# A trigram counts as repeated if it also stands at most this many bytes before, as in a word written twice.
REPEAT_REACH = 24

# Classes of bytes whose shares describe a text's shape: letters, digits, blanks, line ends, other ASCII, the rest.
_SHAPE = np.full(256, 5)
_SHAPE[:128] = 4
_SHAPE[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 0
_SHAPE[0x30:0x3A] = 1
_SHAPE[0x20], _SHAPE[0x0A] = 2, 3
WIDTH = BUCKETS + 9


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Features of each text: root frequencies of hashed trigrams, shares of byte classes, length, variety, repetition."""
    for _, data, offsets in utf8_blocks(column):
        wide = data.astype(np.uint32)
        grams = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64) if len(data) > 2 else np.zeros(0, np.int64)
        small, repeated = grams.astype(np.uint16), np.zeros(len(grams), bool)
        for lag in range(2, REPEAT_REACH + 1):
            repeated[lag:] |= small[lag:] == small[:-lag]
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            x = np.zeros(WIDTH)
            counts = np.bincount(grams[a : max(a, b - 2)], minlength=BUCKETS)
            x[:BUCKETS] = np.sqrt(counts / max(1, b - a - 2))
            x[BUCKETS : BUCKETS + 6] = np.bincount(_SHAPE[data[a:b]], minlength=6) / max(1, b - a)
            x[BUCKETS + 6] = np.log1p(b - a) / 10
            x[BUCKETS + 7] = np.count_nonzero(counts) / max(1, min(b - a, BUCKETS))
            x[BUCKETS + 8] = np.count_nonzero(repeated[a : max(a, b - 2)]) / max(1, b - a - 2)
            yield x


def grade_probabilities(value: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of a grade above each threshold; it falls from one threshold to the next."""
    return 1 / (1 + np.exp(np.clip(thresholds - value[:, None], -40, 40)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, passes: int = 40, batch: int = 256, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make the ratings likeliest, by gradient steps of adapted size.

    Each step reads one small batch of rows, and steps shrink towards the end.
    Short tables are passed over more often, for 300 steps at least.
    """
    w, gaps = np.zeros(x.shape[1], x.dtype), np.zeros(grades - 1)
    gaps[0] = -1.0
    sizes = [np.zeros_like(w), np.zeros_like(gaps)]
    speeds = [np.zeros_like(w), np.zeros_like(gaps)]
    batches = -(-len(x) // batch)
    steps, draw = max(300, passes * batches), np.random.default_rng(0)
    for step in range(1, steps + 1):
        if step % batches == 1 or batches == 1:
            order = draw.permutation(len(x))
        first = (step - 1) % batches * batch
        some, known = x[order[first : first + batch]], grade[order[first : first + batch]]
        # Thresholds grow by positive amounts, so they stay in order.
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        above = np.column_stack([np.ones(len(some)), grade_probabilities(some @ w, thresholds), np.zeros(len(some))])
        rows = np.arange(len(some))
        likely = np.maximum(above[rows, known] - above[rows, known + 1], 1e-12)
        slope = above * (1 - above)
        by_value = ((slope[rows, known] - slope[rows, known + 1]) / likely).astype(x.dtype)
        by_threshold = np.zeros((len(some), grades + 1))
        by_threshold[rows, known] -= slope[rows, known] / likely
        by_threshold[rows, known + 1] += slope[rows, known + 1] / likely
        inner = by_threshold[:, 1:-1].mean(0)
        tail = np.cumsum(inner[::-1])[::-1]
        tail[1:] *= np.exp(gaps[1:])
        rate = 0.1 * (1 - (step - 1) / steps)
        for k, (target, up) in enumerate(((w, by_value @ some / len(some) - penalty * w), (gaps, tail))):
            speeds[k] = 0.9 * speeds[k] + 0.1 * up
            sizes[k] = 0.99 * sizes[k] + 0.01 * up**2
            target += rate * (speeds[k] / (1 - 0.9**step)) / (np.sqrt(sizes[k] / (1 - 0.99**step)) + 1e-8)
    return w, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


@dataclass
class QualityModel:
    """Weights that all grades share, and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def column(self, text: Column) -> Column:
        """Expected grade, and for each grade from 1 on the probability of reaching it."""
        weights, thresholds = self.weights, self.thresholds

        @F.arrow_udf("expected_grade double, reaches array<double>")
        def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                value = np.fromiter((x @ weights for x in text_features(batch)), float, len(batch))
                above = grade_probabilities(value, thresholds)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(thresholds), pa.int32()), pa.array(above.ravel()))
                yield pa.StructArray.from_arrays([pa.array(above.sum(1)), lists], names=["expected_grade", "reaches"])

        return grade(text)


def learn_quality(docs: DataFrame, ratings: DataFrame, *, max_rows: int = LEARN_ROWS, doc_id: str = "doc_id", text: str = "text", grade: str = "grade") -> QualityModel:
    """Learn from rated texts, from at most ``max_rows`` of them (those with the smallest id hashes).

    Grades are whole numbers from 0. NULL grades and ratings without a text
    teach nothing; of several ratings of a text the highest counts.
    """
    known = ratings.where(F.col(grade) >= 0).groupBy(F.col(doc_id).alias("rated")).agg(F.max(grade).cast("int").alias("grade"))
    known = known.orderBy(F.xxhash64("rated"), "rated").limit(max_rows)
    grades = max(2, (known.agg(F.max("grade")).first()[0] or 0) + 1)
    # Broadcast is safe: max_rows bounds the ratings.
    rows = docs.select(F.col(doc_id).alias("rated"), F.col(text).alias("text")).join(F.broadcast(known), "rated")

    def fit(shard: pa.Table) -> pa.Table:
        x = np.empty((len(shard), WIDTH), np.float32)
        for row, features in zip(x, text_features(shard["text"].combine_chunks())):
            row[:] = features
        w, thresholds = fit_ordinal(x, shard["grade"].to_numpy(), grades)
        return pa.table({"rows": [len(x)], "model": [np.concatenate([w, thresholds])]})

    count = -(-known.count() // SHARD_ROWS)
    shards = rows.withColumn("shard", F.pmod(F.xxhash64("rated", F.lit(1)), F.lit(max(1, count)))).groupBy("shard")
    fitted = shards.applyInArrow(fit, "rows long, model array<double>").collect()
    if not fitted:
        return QualityModel(np.zeros(WIDTH), np.zeros(grades - 1))
    model = np.average([r["model"] for r in fitted], axis=0, weights=[r["rows"] for r in fitted])
    return QualityModel(model[:WIDTH], np.maximum.accumulate(model[WIDTH:]))


def grade_texts(docs: DataFrame, ratings: DataFrame, *, wanted: int = 1, max_rows: int = LEARN_ROWS, doc_id: str = "doc_id", text: str = "text", grade: str = "grade") -> DataFrame:
    """Learn from the ratings that are not held out, then grade every document.

    Returns doc_id, held_out, expected_grade, score (the probability of grade
    ``wanted`` or better) and kept (a score of at least one half), one row per
    document. NULL counts as an empty text, which is graded too.
    """
    model = learn_quality(docs, ratings.where(~held_out(doc_id)), max_rows=max_rows, doc_id=doc_id, text=text, grade=grade)
    graded = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out(doc_id), F.lit(False)).alias("held_out"), model.column(F.col(text)).alias("g"))
    score = F.element_at("g.reaches", wanted)
    return graded.select("doc_id", "held_out", F.col("g.expected_grade").alias("expected_grade"), score.alias("score"), (score >= 0.5).alias("kept"))
