"""Secret scan: known credential shapes, and strings that pass a battery of randomness tests.

Three shapes are always reported: an assignment to a password-like name, a
cloud access key and a long hexadecimal string. Beyond them, every run of 20 or
more key characters, with any = at its end, is judged by how it looks against its inferred encoding
(hexadecimal, base 32, base 64 and the like):

* chi-squared statistic of its characters against a uniform alphabet,
* runs test on characters above and below the middle of the alphabet,
* serial correlation of neighbouring characters.

A string that the battery rejects as random is ordinary text. The rest is held
against a model of ordinary strings: how often capitals, small letters, digits
and signs follow each other, and how frequent each letter is. Both are counted
over the whole table. Ordinary text is at most as likely to favour chance so
clearly as the ratio of its likelihoods under the model and under chance says.
Over all tested strings these probabilities pass a false-discovery procedure
(Benjamini-Hochberg): of the strings it reports, at most the share ``fdr`` is
expected to be ordinary. The model and the procedure need only counts, so a few
hundred numbers reach the driver at any table size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnmart.llm.blocks import runs, utf8_blocks
from learnmart.llm.tables import store

KINDS = ("assign", "access", "hex", "random")
MIN_RANDOM = 20
BINS_PER_DECADE = 4

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_MAYBE_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")

_KEY_BYTES = np.zeros(256, bool)
_KEY_BYTES[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"]] = True

# Alphabets from the narrowest to the widest.
_ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
# The tests reject randomness beyond this many standard deviations (one string in a thousand).
_REJECT = 3.29

# Small letters, capitals, digits and signs; a letter is the same character in either case.
_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"+/_-")
_GROUP, _CHARACTER = np.zeros(256, np.int64), np.zeros(256, np.int64)
for _k, _first in enumerate((0, 0, 26, 36)):
    _GROUP[[*_GROUPS[_k]]] = _k
    _CHARACTER[[*_GROUPS[_k]]] = _first + np.arange(len(_GROUPS[_k]))
# What is expected before anything is counted, worth a few strings: groups after each group (the last
# row is for the first character), and characters in percent of their kind.
_FOLLOW = np.array([[0.90, 0.04, 0.02, 0.04], [0.35, 0.55, 0.03, 0.07], [0.15, 0.05, 0.70, 0.10], [0.60, 0.20, 0.15, 0.05], [0.70, 0.20, 0.05, 0.05]])
_SHARES = np.array([8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1] + [10.0] * 10 + [25.0] * 4)
_CELLS = _FOLLOW.size + len(_SHARES)


def character_counts(text: str) -> np.ndarray:
    """How often each group follows each in ``text``, and how often each character occurs."""
    data = np.frombuffer(text.encode(), np.uint8)
    group = _GROUP[data]
    follow = np.append(4, group[:-1]) * 4 + group
    return np.bincount(np.concatenate([follow, _FOLLOW.size + _CHARACTER[data]]), minlength=_CELLS)


class OrdinaryText:
    """Model of ordinary strings, from the summed ``character_counts`` of many."""

    def __init__(self, counts: np.ndarray | None = None, tested: int = 0):
        counts = np.zeros(_CELLS) if counts is None else counts
        follow = counts[: _FOLLOW.size].reshape(_FOLLOW.shape) + 100 * _FOLLOW
        shares = counts[_FOLLOW.size :] + 5 * _SHARES
        kinds = [shares[a:b] / shares[a:b].sum() for a, b in ((0, 26), (26, 36), (36, 40))]
        self.tested = tested
        self.logs = np.log(np.concatenate([(follow / follow.sum(1, keepdims=True)).ravel(), *kinds]))

    def probability(self, text: str, size: int) -> float:
        """At most how likely ordinary text is to favour chance, over ``size`` characters, as clearly as ``text``."""
        ratio = float(character_counts(text) @ self.logs) + len(text) * math.log(size)
        # The narrowest of several alphabets was chosen after a look at the text.
        return math.exp(min(0.0, ratio + math.log(len(_ENCODINGS))))


def encoding_of(text: str) -> str | None:
    """The alphabet against which ``text`` is tested, if it is long enough and no number."""
    if len(text) < MIN_RANDOM or text.isdigit():
        return None
    return next((a for a in _ENCODINGS if set(text) <= set(a)), None)


def looks_random(text: str, alphabet: str) -> bool:
    """Whether no test of the battery rejects ``text`` as random."""
    n, size = len(text), len(alphabet)
    place = np.array([alphabet.index(c) for c in text], float)
    chi = size / n * float((np.bincount(place.astype(int), minlength=size) ** 2.0).sum()) - n
    uniform = (chi - (size - 1)) / math.sqrt(2 * (size - 1))
    high = place >= size / 2
    a, b = int(high.sum()), int((~high).sum())
    if not a or not b:
        return False
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    turns = (1 + int((high[1:] != high[:-1]).sum()) - mean) / spread
    centred = place - place.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9)) * math.sqrt(n)
    return uniform <= _REJECT and abs(turns) <= _REJECT and abs(serial) <= _REJECT


def ordinary_probability(text: str, model: OrdinaryText) -> float:
    """How likely ordinary text is to look as random as ``text``; 1 if it isn't random."""
    text = text.rstrip("=")
    alphabet = encoding_of(text)
    return model.probability(text, len(alphabet)) if alphabet and looks_random(text, alphabet) else 1.0


def random_parts(text: str, model: OrdinaryText) -> tuple[list[tuple[int, int, float]], list[str]]:
    """The random-looking parts of a run of key characters (start, end, probability), and all strings tested.

    A slash may belong to a key or stand between the parts of a path. The run
    is tested as a whole and piece by piece, and the likelier reading counts.
    """
    core = text.rstrip("=")
    tested = [core] if encoding_of(core) else []
    whole = ordinary_probability(text, model) if tested else 1.0
    pieces, at = [], 0
    for piece in text.split("/") if "/" in core else []:
        if encoding_of(piece.rstrip("=")):
            tested.append(piece.rstrip("="))
            pieces.append((at, at + len(piece), ordinary_probability(piece, model)))
        at += len(piece) + 1
    if whole < min([p for *_, p in pieces], default=1.0):
        return [(0, len(text), whole)], tested
    return [p for p in pieces if p[2] < 1], tested


def _count_ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed character counts of the strings that don't stand out as random, and in the last cell the number of all tested."""
    first = OrdinaryText()
    total = np.zeros(_CELLS + 1, np.int64)
    for batch in batches:
        for _, data, offsets in utf8_blocks(batch.column(0)):
            starts, ends = runs(_KEY_BYTES[data], offsets)
            long = ends - starts >= MIN_RANDOM
            for start, end in zip(starts[long].tolist(), ends[long].tolist()):
                parts, tested = random_parts(data[start:end].tobytes().decode(), first)
                total[-1] += len(tested)
                if tested and min([p for *_, p in parts], default=1.0) > 1e-3:
                    total[:-1] += character_counts(tested[0])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(_CELLS + 1)), pa.array(total)], names=["cell", "n"])


def learn_ordinary_text(texts: DataFrame) -> OrdinaryText:
    """The model of ordinary strings over the only column of ``texts``."""
    counts = np.zeros(_CELLS + 1, np.int64)
    for r in texts.mapInArrow(_count_ordinary, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[r["cell"]] = r["n"]
    return OrdinaryText(counts[:-1], int(counts[-1]))


def scan_texts(column: pa.Array, model: OrdinaryText) -> tuple[list[list[tuple]], list[list[tuple]]]:
    """Known spans (start, kind, end) and random-looking spans (start, end, probability) of each text.

    Offsets count code points, ends are exclusive.
    """
    known: list[list[tuple]] = [[] for _ in range(len(column))]
    random: list[list[tuple]] = [[] for _ in range(len(column))]
    column = pc.fill_null(column, "")
    for row in np.flatnonzero(pc.match_substring_regex(column, _MAYBE_ASSIGN).to_numpy(zero_copy_only=False)):
        for m in _ASSIGN.finditer(column[int(row)].as_py()):
            if len(m[2]) >= 6:
                known[row].append((m.start(), 0, m.end()))
    for first, data, offsets in utf8_blocks(column):
        starts, ends = runs(_KEY_BYTES[data], offsets)
        long = ends - starts >= MIN_RANDOM
        starts, ends = starts[long], ends[long]
        # '=' pads the end of a key; before another key character it separates a name from its value.
        pads, pad_ends = runs(data == ord("="), offsets)
        after = np.append(pad_ends, 0)[np.searchsorted(pads, ends)]
        padded = (np.append(pads, -1)[np.searchsorted(pads, ends)] == ends) & ~(_KEY_BYTES[np.append(data, 0)[after]] & ~np.isin(after, offsets))
        ends = np.where(padded, after, ends)
        rows = np.searchsorted(offsets, starts, "right") - 1
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            at = int(characters[start] - characters[offsets[row]])
            text = data[start:end].tobytes().decode()
            for kind, pattern, least in ((1, _ACCESS, 20), (2, _HEX, 24)):
                known[first + row] += [(at + m.start(), kind, at + m.end()) for m in pattern.finditer(text) if m.end() - m.start() >= least]
            random[first + row] += [(at + a, at + b, p) for a, b, p in random_parts(text, model)[0]]
    return [sorted(x) for x in known], random


def probability_bin(p: float) -> int:
    """Bins grow towards small probabilities; each counts as its largest one."""
    return int(min(300.0, -math.log10(max(p, 1e-300))) * BINS_PER_DECADE)


def least_bin(tested: int, counts: dict[int, int], fdr: float) -> int:
    """The smallest bin that the false-discovery procedure reports, given how many strings each bin has."""
    seen, least = 0, 10**9
    for b in sorted(counts, reverse=True):
        seen += counts[b]
        if 10 ** (-b / BINS_PER_DECADE) <= fdr * seen / max(tested, 1):
            least = b
    return least


def _spans(*names: str) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in names]))


_SPANS = T.StructType().add("known", _spans("start", "kind", "end")).add("random", _spans("start", "end", "bin"))


def _scan(model: OrdinaryText):
    @F.arrow_udf(_SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = lambda *names: pa.list_(pa.struct([(n, pa.int32()) for n in names]))
        for batch in batches:
            known, random = scan_texts(batch, model)
            yield pa.StructArray.from_arrays(
                [
                    pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row] for row in known], span("start", "kind", "end")),
                    pa.array([[{"start": a, "end": b, "bin": probability_bin(p)} for a, b, p in row] for row in random], span("start", "end", "bin")),
                ],
                names=["known", "random"],
            )

    return scan


def random_threshold(scanned: DataFrame, tested: int, fdr: float) -> int:
    """The false-discovery threshold for column ``random`` of ``scanned``, after ``tested`` strings in all."""
    bins = scanned.select(F.explode("random.bin").alias("bin")).groupBy("bin").count().collect()
    return least_bin(tested, {r["bin"]: r["count"] for r in bins}, fdr)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    text = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), text), ",")


def find_secrets(docs: DataFrame, *, fdr: float = 0.01, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets of every text, as spans ``kind:start:end``.

    Returns doc_id, the numbers of known shapes (n_assign, n_access, n_hex),
    the digest of the known spans and all ``spans``, ordered by start and kind.
    NULL and empty texts have none. Repeated rows are scanned and returned each
    on its own. Other columns are ignored.
    """
    model = learn_ordinary_text(docs.select(text))
    # The spans are small beside the texts, and are needed for the threshold and for the result.
    scanned = store(docs.select(F.col(doc_id).alias("doc_id"), _scan(model)(F.col(text)).alias("s")).select("doc_id", "s.*"), "secret-spans")
    least = random_threshold(scanned, model.tested, fdr)
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    reported = F.filter("random", lambda s: s["bin"] >= least)
    added = F.transform(reported, lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("kind"), s["end"].alias("end")))
    return scanned.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
        _joined(F.concat("known", added)).alias("spans"),
    )


def redact_secrets(docs: DataFrame, *, fdr: float = 0.01, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``mark``.

    Overlapping spans are replaced together. A NULL text stays NULL. The texts are scanned three
    times, for the model, the threshold and the result, instead of being shuffled to meet their spans.
    """
    model = learn_ordinary_text(docs.select(text))
    least = random_threshold(docs.select(_scan(model)(F.col(text)).alias("s")).select("s.random"), model.tested, fdr)

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            known, random = scan_texts(batch, model)
            out = {}
            for row, (a, b) in enumerate(zip(known, random)):
                spans = sorted([(s, e) for s, _, e in a] + [(s, e) for s, e, p in b if probability_bin(p) >= least])
                if spans:
                    old, new, at = batch[row].as_py(), [], 0
                    for start, end in spans:
                        if start >= at:
                            new += [old[at:start], mark]
                        at = max(at, end)
                    out[row] = "".join([*new, old[at:]])
            if out:
                changed = np.zeros(len(batch), bool)
                changed[list(out)] = True
                batch = pc.replace_with_mask(batch, pa.array(changed), pa.array(list(out.values()), batch.type))
            yield batch

    return docs.withColumn(text, redact(F.col(text)))
