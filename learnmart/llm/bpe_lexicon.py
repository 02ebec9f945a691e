"""Byte-pair encoding and decoding through a minimal acyclic transducer of frequent words.

The lexicon maps words to their token ids. It is an automaton that shares
suffixes as well as prefixes: equal tails of different words are one chain of
states. Each edge carries how many words sort before those that pass it, so
the sum along a path is the word's number, and the number finds its ids. The
arrays lie in one file, which Spark copies to each executor and all its workers
map into memory.

Words outside the lexicon are merged exactly, by the tokenizer's own merge
rules, once per task for each distinct word. The result is that of the
tokenizers library for every text.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.llm.blocks import spread
from learnmart.llm.tokenizer_files import load_tokenizer, read_tokenizer

CACHED_CHARS = 1 << 22
BLOCK_CHARS = 1 << 19

# The split pattern of byte-level BPE vocabularies.
_PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters that became letters or numbers in recent versions of Unicode, or lie where later ones
# may add some. Splitters differ on them, so texts that hold any are encoded whole by the library.
_UNSETTLED = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7f1\uab6c\uab6d"
    "\U000107bb-\U0001efff\U0001fb00-\U0010ffff]"
)


# -- the automaton ------------------------------------------------------------------
def compile_lexicon(words: Iterable[tuple[bytes, list[int]]]) -> np.ndarray:
    """The transducer of distinct non-empty words, as one array of 64-bit integers."""
    entries = sorted(words)
    register: dict[tuple, int] = {}
    sizes: list[int] = []  # words that end in or below each state
    edges: list[tuple] = []

    def settle(final: bool, out: list[tuple[int, int]]) -> int:
        """The number of the state with these edges, which equal tails share."""
        key = (final, *out)
        if key not in register:
            register[key] = len(sizes)
            sizes.append(final + sum(sizes[s] for _, s in out))
            edges.append(key)
        return register[key]

    path: list[list] = [[False, []]]  # the last word's states that may still get edges
    last = b""

    def close(depth: int) -> None:
        for k in range(len(path) - 1, depth, -1):
            path[k - 1][1].append((last[k - 1], settle(*path.pop())))

    for word, _ in entries:
        common = len(os.path.commonprefix([word, last]))
        close(common)
        path += [[False, []] for _ in range(len(word) - common)]
        path[-1][0] = True
        last = word
    close(0)
    root = settle(*path[0])

    keys, targets, skips = [], [], []
    for state, (final, *out) in enumerate(edges):
        before = int(final)
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += sizes[target]
    lengths = [len(ids) for _, ids in entries]
    finals = [int(key[0]) for key in edges]
    sections = [keys, targets, skips, finals, np.cumsum([0, *lengths]), [i for _, ids in entries for i in ids]]
    return np.concatenate([[root, *map(len, sections)], *sections]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled transducer, many at a time."""

    def __init__(self, data: np.ndarray):
        self.root = int(data[0])
        ends = np.cumsum([7, *data[1:7]])
        parts = [data[a:b] for a, b in zip(ends, ends[1:])]
        self.keys, self.targets, self.skips, self.finals, self.starts, self.ids = parts

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word in the lexicon's order, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        out = np.full(len(words), -1, np.int64)
        live = np.flatnonzero(lengths > 0)
        state, number, step = np.full(len(live), self.root), np.zeros(len(live), np.int64), 0
        while len(live) and len(self.keys):
            key = state << 8 | data[begins[live] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            live, at = live[known], at[known]
            state, number, step = self.targets[at], number[known] + self.skips[at], step + 1
            over = lengths[live] == step
            done = over & (self.finals[state] == 1)
            out[live[done]] = number[done]
            live, state, number = live[~over], state[~over], number[~over]
        return out


# -- encoding -----------------------------------------------------------------------
def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec:
    """Encodes and decodes texts as the tokenizer does, and remembers the words it has seen."""

    def __init__(self, spec: str, lexicon: Lexicon):
        self.tokenizer = load_tokenizer(spec)
        self.lexicon = lexicon
        model = json.loads(spec)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = byte_alphabet()
        text = {i: bytes(letters[c] for c in t) for t, i in model["model"]["vocab"].items() if t not in self.special}
        text |= {i: t.encode() for t, i in self.special.items()}
        table = [text.get(i, b"") for i in range(max(text) + 1)]
        self.token_length = np.array([len(t) for t in table], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.code = {t: k for k, t in enumerate(self.special)}
        self.ids = [np.array([*self.special.values()], np.int64)]
        self.counts = [np.ones(len(self.special), np.int64)]
        self.chars = 0

    def pieces(self, text: str) -> list[str] | None:
        """The words of a text and the special strings in it; None if the library has to split it."""
        if not text.isascii() and _UNSETTLED.search(text) or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return None
        if self.split_special is None or not any(t in text for t in self.special):
            return _PIECE.findall(text)
        parts = self.split_special.split(text)
        return [*chain.from_iterable([p] if p in self.special else _PIECE.findall(p) for p in parts)]

    def learn(self, pieces: set[str]) -> None:
        """Give ids to new words: from the lexicon, or by exact merging."""
        if self.chars > CACHED_CHARS:
            self.forget()
        new = [p for p in pieces if p not in self.code]
        if not new:
            return
        numbers = self.lexicon.numbers([p.encode() for p in new])
        listed = np.flatnonzero(numbers >= 0)
        starts = self.lexicon.starts[numbers[listed]]
        lengths = self.lexicon.starts[numbers[listed] + 1] - starts
        merged = [new[k] for k in np.flatnonzero(numbers < 0).tolist()]
        others = [e.ids for e in self.tokenizer.encode_batch_fast(merged, add_special_tokens=False)]
        for k, piece in enumerate(chain([new[k] for k in listed.tolist()], merged), len(self.code)):
            self.code[piece] = k
        self.ids += [self.lexicon.ids[spread(starts, lengths)], np.fromiter(chain.from_iterable(others), np.int64)]
        self.counts += [lengths, np.fromiter(map(len, others), np.int64, len(others))]
        self.chars += sum(map(len, new))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and where each text's begin and end."""
        split = [self.pieces(t) for t in texts]
        self.learn(set(chain.from_iterable(p for p in split if p is not None)))
        self.ids, self.counts = [np.concatenate(self.ids)], [np.concatenate(self.counts)]
        ids, counts = self.ids[0], self.counts[0]
        begins = np.cumsum(counts) - counts
        if all(p is not None for p in split):
            sizes = [len(p) for p in split]
            codes = np.fromiter(map(self.code.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
            lengths = counts[codes]
            upto = np.concatenate([[0], np.cumsum(lengths)])
            return ids[spread(begins[codes], lengths)], upto[np.cumsum([0, *sizes])]
        parts = []
        for text, pieces in zip(texts, split):
            if pieces is None:
                parts.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64))
            else:
                codes = np.fromiter(map(self.code.__getitem__, pieces), np.int64, len(pieces))
                parts.append(ids[spread(begins[codes], counts[codes])])
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of token ids in UTF-8; bytes that are none become replacement characters."""
        raw = self.token_bytes[spread(self.token_start[ids], self.token_length[ids])].tobytes()
        return raw.decode("utf-8", "replace").encode()


def vocabulary_words(spec: str) -> list[tuple[bytes, list[int]]]:
    """The frequent words of a vocabulary: those that it encodes as their own single token."""
    tokenizer = load_tokenizer(spec)
    letters = byte_alphabet()
    special = {t["content"] for t in json.loads(spec)["added_tokens"]}
    words = {}
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        word = bytes(letters[c] for c in token if c in letters)
        try:
            text = word.decode()
        except UnicodeDecodeError:
            continue
        if token not in special and _PIECE.fullmatch(text):
            words[text] = i
    ids = tokenizer.encode_batch_fast(list(words), add_special_tokens=False)
    return [(text.encode(), e.ids) for text, e in zip(words, ids) if e.ids == [words[text]]]


def share_lexicon(spark: SparkSession, words: Iterable[tuple[bytes, list[int]]]) -> str:
    """Compile a lexicon, send it to every executor as a file and return the file's name."""
    data = compile_lexicon(words)
    name = f"lexicon-{hashlib.sha256(data.tobytes()).hexdigest()[:16]}.npy"
    if any(f.endswith(f"/{name}") for f in spark.sparkContext.listFiles):
        return name
    folder = tempfile.mkdtemp(prefix="lexicon-")
    np.save(os.path.join(folder, name), data)
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def _codec(spec: str, name: str) -> Codec:
    return Codec(spec, Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")))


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


def bpe_round_trip(docs: DataFrame, tokenizer_file: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return size and digests of both.

    ids_sha256 is over the ids as little-endian unsigned 32-bit integers,
    decoded_sha256 over the decoded text in UTF-8. NULL counts as empty, which
    has no ids. One row per input row; other columns are ignored.
    """
    spec = read_tokenizer(tokenizer_file)
    lexicon = share_lexicon(docs.sparkSession, vocabulary_words(spec))

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(spec, lexicon)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for texts in _blocks(batch):
                ids, bounds = codec.encode(texts)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    counts.append(b - a)
                    encoded.append(hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest())
                    decoded.append(hashlib.sha256(codec.decode(ids[a:b])).hexdigest())
            columns = [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), run(F.col(text)).alias("r")).select("doc_id", "r.*")


def encode_texts(docs: DataFrame, tokenizer_file: str, *, text: str = "text", into: str = "token_ids") -> DataFrame:
    """The same rows with the token ids of the text in column ``into``, replacing one of that name."""
    spec = read_tokenizer(tokenizer_file)
    lexicon = share_lexicon(docs.sparkSession, vocabulary_words(spec))

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(spec, lexicon)
        for batch in batches:
            ids, sizes = [np.zeros(0, np.int32)], [0]
            for texts in _blocks(batch):
                found, bounds = codec.encode(texts)
                ids.append(found.astype(np.int32))
                sizes += np.diff(bounds).tolist()
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids)))

    return docs.withColumn(into, run(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer_file: str, *, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """The same rows with the text of the token ids in column ``into``. NULL ids give an empty text."""
    spec = read_tokenizer(tokenizer_file)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(spec, Lexicon(compile_lexicon([])))
        for batch in batches:
            yield pa.array([codec.decode(np.array(row.as_py() or [], np.int64)).decode() for row in batch], pa.string())

    return docs.withColumn(into, run(F.col(ids)))
