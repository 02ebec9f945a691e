"""Toxicity scores from a learnt lexicon, matched through Levenshtein automata.

Labelled documents give the lexicon: word stems and words that occur almost
only in toxic ones. The stems form a trie. Its intersection with the
Levenshtein automaton of each word is computed once, as one deterministic
automaton: a state holds the trie nodes that the letters read so far can have
reached, with the number of edits spent. A task then reads all words of a block
through this automaton side by side and learns which ones are a listed stem, or
a listed word with one misspelling.

Each hit is judged by a window of text around it: inside quotation marks, or
after words of reporting, it counts as quoted and weighs less. A logistic curve
turns the weight of a text's hits into its score.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.llm.blocks import runs, spread

LEARN_ROWS = 20_000
# Beginnings of words have 4 letters or more; shorter words count as a whole. No word of a language has more than 64 letters.
MIN_STEM, MAX_STEM, MAX_WORD = 4, 16, 64
MIN_FUZZY = 5
# In scripts without blanks any run of 2 to 6 characters may be a word.
RUN_LENGTHS = range(2, 7)
# Toxic documents that must hold a term, however many there are: rare insults count too.
MIN_SUPPORT = 5
CONTEXT = 48
BLOCK_CHARS = 1 << 19
MAX_CLEAN_NEAR = 0.001
# What a direct, a quoted, a misspelt and a misspelt quoted hit weigh.
HIT_WEIGHTS = (1.0, 0.25, 1.0, 0.25)

_QUOTES = "\"“”„«»"
# Words that report what somebody else said; a model can be given others.
REPORTING = ("said", "says", "called", "quote", "quoted", "wrote", "dijo", "dit", "sagte")


@dataclass
class Automaton:
    """Deterministic automaton over character classes; state 0 is dead and state 1 the start."""

    classes: np.ndarray  # of each code point; the last class is the end of a word
    next: np.ndarray  # state x class -> state
    stem: np.ndarray  # states that have just read a whole stem
    word: np.ndarray  # number of the word that a state ends with at most one misspelling, or -1


def build_automaton(stems: list[str], words: list[str], short: list[str] = ()) -> Automaton:
    """Intersect the trie with the edits: ``stems`` match as prefixes, ``words`` as a whole with one edit, ``short`` ones exactly."""
    letters = sorted({c for w in [*stems, *words, *short] for c in w})
    classes = np.zeros(0x110000, np.uint8 if len(letters) < 250 else np.uint16)
    classes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)

    trie: list[dict[str, int]] = [{}]
    whole: set[int] = set()
    number: dict[int, int] = {}
    exact: dict[int, int] = {}
    fuzzy: set[int] = {0}  # nodes on the path of a word that may be misspelt
    for kind, listed in (("stem", stems), ("word", words), ("short", short)):
        for place, w in enumerate(listed):
            node = 0
            for c in w:
                if c not in trie[node]:
                    trie[node][c] = len(trie)
                    trie.append({})
                node = trie[node][c]
                if kind == "word":
                    fuzzy.add(node)
            if kind == "stem":
                whole.add(node)
            elif kind == "word":
                number[node] = place
            else:
                exact[node] = len(words) + place

    def closed(state: set[tuple[int, int]]) -> frozenset:
        """With the nodes that leaving out a letter of the lexicon reaches."""
        more = {(t, 1) for n, e in state if e == 0 for t in trie[n].values() if t in fuzzy}
        full = state | more
        return frozenset(p for p in full if p[1] == 0 or (p[0], 0) not in full)

    def step(state: frozenset, c: str | None) -> set[tuple[int, int]]:
        out = set()
        for n, e in state:
            if c is not None and c in trie[n] and (e == 0 or trie[n][c] in fuzzy):
                out.add((trie[n][c], e))
            if e == 0:
                if n and n in fuzzy:
                    out.add((n, 1))  # a letter too many
                out.update((t, 1) for k, t in trie[n].items() if k != c and t in fuzzy)  # another letter
        return out

    start = closed({(0, 0)})
    numbers, todo, rows = {frozenset(): 0, start: 1}, [start], {0: [0] * (len(letters) + 1)}
    while todo:
        state = todo.pop()
        row = []
        for c in [None, *letters]:
            after = closed(step(state, c))
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows[numbers[state]] = row
    table = np.array([rows[k] for k in range(len(numbers))], np.int32)
    stem, word = np.zeros(len(numbers), bool), np.full(len(numbers), -1)
    for state, k in numbers.items():
        stem[k] = any(e == 0 and n in whole for n, e in state)
        word[k] = min([number[n] for n, _ in state if n in number] or [exact[n] for n, e in state if e == 0 and n in exact], default=-1)
    return Automaton(classes, table, stem, word)


# Scripts that write words without blanks between them: ideographs, kana, Thai, Lao, Myanmar and Khmer.
_SOLID = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3041, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]


@cache
def _letters() -> np.ndarray:
    """Of each code point: 1 for what words are made of (letters, digits and the signs on them), 2 in scripts without blanks."""
    kinds = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)], np.uint8)
    for first, last in _SOLID:
        kinds[first : last + 1] *= 2
    return kinds


def word_ranges(points: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Starts and ends of all words, and the number of those between blanks.

    They come first. In scripts without blanks a word may start at every character of a run.
    """
    kinds = letters[points]
    starts, ends = runs(kinds == 1, offsets)
    first, last = runs(kinds == 2, offsets)
    return np.append(starts, spread(first, last - first)), np.append(ends, np.repeat(last, last - first)), len(starts)


@dataclass
class Hits:
    """Words of a list of texts that the automaton accepts."""

    row: np.ndarray
    start: np.ndarray  # code points within the text
    end: np.ndarray
    word: np.ndarray  # number of the misspelt word, or -1 for a stem


def find_hits(lowered: list[str], automaton: Automaton, letters: np.ndarray) -> Hits:
    """Read all words of the texts through the automaton, one letter of each at a time."""
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    starts, ends, _ = word_ranges(points, offsets, letters)
    classes = automaton.classes[points]
    found, kinds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    live, state, step = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
    while len(live):
        over = starts[live] + step >= ends[live]
        near = over & (automaton.word[state] >= 0)
        found.append(live[near])
        kinds.append(automaton.word[state[near]])
        live, state = live[~over], state[~over]
        state = automaton.next[state, classes[starts[live] + step]]
        hit = automaton.stem[state]
        found.append(live[hit])
        kinds.append(np.full(int(hit.sum()), -1))
        rest = ~hit & (state > 0)
        live, state, step = live[rest], state[rest], step + 1
    at = np.concatenate(found)
    row = np.searchsorted(offsets, starts[at], "right") - 1
    return Hits(row, starts[at] - offsets[row], ends[at] - offsets[row], np.concatenate(kinds))


def hit_weights(texts: list[str], automaton: Automaton, letters: np.ndarray, reporting: Sequence[str] = REPORTING) -> np.ndarray:
    """The summed weight of each text's hits."""
    lowered = [t.lower() for t in texts]
    out = np.zeros(len(texts))
    hits = find_hits(lowered, automaton, letters)
    for row, start, end, word in zip(hits.row.tolist(), hits.start.tolist(), hits.end.tolist(), hits.word.tolist()):
        out[row] += HIT_WEIGHTS[2 * (word >= 0) + is_quoted(lowered[row], start, end, reporting)]
    return out


def is_quoted(text: str, start: int, end: int, reporting: Sequence[str] = REPORTING, context: int = CONTEXT) -> bool:
    """Whether the text around a word marks it as somebody else's."""
    before, after = text[max(0, start - context) : start], text[end : end + context]
    opened = any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)
    return opened or any(w in reporting for w in before.split()[-3:])


@dataclass
class ToxicityModel:
    """A learnt lexicon and the logistic curve over the weight of its hits."""

    stems: list[str]
    words: list[str]
    bias: float
    slope: float
    short: list[str] = field(default_factory=list)
    reporting: Sequence[str] = REPORTING

    def column(self, text: Column) -> Column:
        """The score of a text column, from 0 to 1. NULL and empty texts score as texts without hits."""
        weight, bias, slope = _weigher(self.stems, self.words, self.short, self.reporting), self.bias, self.slope
        return 1 / (1 + F.exp(-(F.lit(bias) + F.lit(slope) * F.log1p(weight(text)))))


def _weigher(stems: list[str], words: list[str], short: list[str], reporting: Sequence[str]):
    """The summed weight of the hits of a text column. The automaton is built once, here, and shipped to the tasks."""
    automaton = build_automaton(stems, words, short)

    @F.arrow_udf("double")
    def weight(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([hit_weights(t, automaton, _letters(), reporting) for t in _blocks(batch)] or [np.zeros(0)]))

    return weight


def _blocks(batch: pa.Array) -> Iterator[list[str]]:
    texts, chars = [], 0
    for text in batch:
        texts.append(text.as_py() or "")
        chars += len(texts[-1])
        if chars >= BLOCK_CHARS:
            yield texts
            texts, chars = [], 0
    if texts:
        yield texts


# -- learning -----------------------------------------------------------------------
def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int, min_support: int) -> tuple[list[str], list[str], list[str]]:
    """Stems, words and short words that mark toxic documents, from the documents of each kind that hold them.

    ``counts`` has beginnings of words, and whole words with a trailing blank.
    A stem is as long as it can be without losing documents.
    """
    def telling(term: str) -> bool:
        a, b = counts.get(term, (0, 0))
        return a >= min_support and math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1)) >= 4

    stems: list[str] = []
    children: dict[str, list[str]] = {}
    for term in counts:
        if not term.endswith(" "):
            children.setdefault(term[:-1], []).append(term)
    for term in sorted((t for t in counts if not t.endswith(" ") and telling(t)), key=lambda t: (len(t), t)):
        if any(term.startswith(s) for s in stems):
            continue
        while longer := [c for c in children.get(term, []) if counts[c][0] >= 0.98 * counts[term][0]]:
            term = longer[0]
        stems.append(term)
    words = [t[:-1] for t in counts if t.endswith(" ") and len(t) > MIN_FUZZY and telling(t)]
    short = [t[:-1] for t in counts if t.endswith(" ") and len(t) <= MIN_STEM and telling(t)]
    return sorted(set(stems)), sorted(words), sorted(short)


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = LEARN_ROWS, reporting: Sequence[str] = REPORTING, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from the labelled documents, from at most ``max_rows`` of them (those with the smallest id hashes).

    Labels other than 0 and 1, labels without a document and NULL ids teach
    nothing. Without any labelled toxic document no text gets a score above 0.5.
    ``reporting`` lists words after which an insult counts as quoted.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("labelled")).agg(F.max(label).alias("label"))
    known = known.orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows)
    # Broadcast is safe: max_rows bounds the labels.
    rows = docs.select(F.col(doc_id).alias("labelled"), F.col(text).alias("text")).join(F.broadcast(known), "labelled")

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            counts: dict[str, list[int]] = {}
            seen = [0, 0]
            for value, kind in zip(batch["text"], batch["label"].to_pylist()):
                lowered = (value.as_py() or "").lower()
                points = np.frombuffer(lowered.encode("utf-32-le", "replace"), np.uint32)
                starts, ends, spaced = word_ranges(points, np.array([0, len(points)]), letters)
                ranges, terms = [*zip(starts.tolist(), ends.tolist())], set()
                for w in {lowered[a:b] for a, b in ranges[:spaced] if b - a <= MAX_WORD}:
                    terms.update(w[:n] for n in range(MIN_STEM, min(len(w), MAX_STEM) + 1))
                    terms.add(w + " ")
                terms.update(lowered[a : a + n] for a, b in ranges[spaced:] for n in RUN_LENGTHS if a + n <= b)
                seen[kind] += 1
                for t in terms:
                    counts.setdefault(t, [0, 0])[kind] += 1
            counts[""] = seen
            names = [*counts]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([counts[n][1] for n in names]), pa.array([counts[n][0] for n in names])], names=["term", "toxic", "clean"])

    counted = rows.mapInArrow(beginnings, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # A telling term occurs in many toxic documents and few others, so few rows come back.
    total = known.agg(F.sum("label"), F.count("label")).first()
    toxic = total[0] or 0
    telling = counted.where((F.col("term") == "") | (F.col("toxic") >= MIN_SUPPORT) & (F.col("clean") * 20 * F.lit(max(toxic, 1)) <= F.col("toxic") * F.lit(max(total[1] - toxic, 1))))
    counts = {r["term"]: (r["toxic"], r["clean"]) for r in telling.collect()}
    toxic, clean = counts.pop("", (0, 0))
    stems, words, short = choose_terms(counts, toxic, clean, MIN_SUPPORT)
    if not stems and not short:
        return ToxicityModel([], [], math.log((toxic + 0.5) / (clean + 1.5)) if clean >= toxic else 0.0, 0.0)

    # A word stays open to misspellings only if clean documents hardly have any word that is so close.
    automaton = build_automaton([], words)

    @F.arrow_udf("array<int>")
    def near(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = _letters()
        for batch in batches:
            out = []
            for texts in _blocks(batch):
                hits = find_hits([t.lower() for t in texts], automaton, letters)
                sets = [set() for _ in texts]
                for row, word in zip(hits.row.tolist(), hits.word.tolist()):
                    sets[row].add(word)
                out += map(list, sets)
            yield pa.array(out, pa.list_(pa.int32()))

    close = rows.where("label = 0").select(F.explode(near("text")).alias("word")).groupBy("word").count().collect()
    common = {r["word"] for r in close if r["count"] > MAX_CLEAN_NEAR * clean}
    words = [w for k, w in enumerate(words) if k not in common]

    weight = _weigher(stems, words, short, reporting)
    # Rows with equal hits come back once, with their number.
    seen = rows.select(weight("text").alias("x"), "label").groupBy("x", "label").count().collect()
    x, y, n = (np.array([r[k] for r in seen], float) for k in ("x", "label", "count"))
    return ToxicityModel(stems, words, *fit_logistic(np.log1p(x), y, n), short, reporting)


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float = 1e-4) -> tuple[float, float]:
    """Bias and slope of a weighted logistic regression, by Newton's method; no hit makes a text kinder."""
    design, w, n = np.column_stack([np.ones(len(x)), x]), np.zeros(2), n / n.sum()
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ w))
        slope = design.T @ (n * (p - y)) + penalty * w
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0]), max(0.0, float(w[1]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that no model learns from: a fifth of all, by the checksum of their id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = LEARN_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Learn from the labels that are not held out, then score every document.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on), one
    row per document. NULL and empty texts are scored too. Only the text enters
    a score.
    """
    teach = labels.where(~held_out(doc_id))
    model = learn_toxicity(docs, teach, max_rows=max_rows, doc_id=doc_id, text=text, label=label)
    scored = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out(doc_id), F.lit(False)).alias("held_out"), model.column(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
