"""Exact token counts of texts of any length, from overlapping chunks.

A huge document is encoded in chunks that overlap. Two neighbouring encodings
are spliced at an offset where both have a token boundary that is proven
stable: one right after white space. The tokenizer drops white space, and
neither its normaliser, its split pattern nor a merge reaches across it, so
what follows such a boundary is encoded alike whatever stands before it. If the
overlap holds no such boundary, it is widened until it does.

For the same reason a word's tokens never depend on its neighbours. Each
distinct word is therefore encoded once per task and looked up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.llm.tokenizer_files import load_tokenizer, read_tokenizer

CHUNK = 1 << 16
OVERLAP = 1 << 8
CACHED_CHARS = 1 << 22

# White space as Unicode defines it. str.split() also splits at the separators U+001C to U+001F.
_WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordCounts:
    """Number of tokens of each word, as the tokenizer gives them for the word alone."""

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        self.known: dict[str, int] = {}
        self.chars = 0

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet; forget the old ones when they take too much memory."""
        new = [w for w in words if w not in self.known]
        if self.chars > CACHED_CHARS:
            self.known, self.chars, new = {}, 0, list(words)
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        self.chars += sum(map(len, new))

    def total(self, words: list[str]) -> int:
        return sum(map(self.known.__getitem__, words))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Offset and number of tokens of each word of ``text``."""
        found = [(m.start(), m.group()) for m in _WORD.finditer(text)]
        self.learn({w for _, w in found})
        return np.array([s for s, _ in found], np.int64), np.array([self.known[w] for _, w in found], np.int64)


def split_words(text: str) -> list[str]:
    """The words of a text, which white space separates."""
    if any(c in text for c in _SEPARATORS):
        return _WORD.findall(text)
    return text.split()


def count_spliced(text: str, words: WordCounts, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in overlapping chunks and spliced at stable boundaries."""
    total, start = 0, 0
    starts, counts = words.spans(text[:chunk])
    end = min(chunk, len(text))
    while end < len(text):
        wide = overlap
        while True:
            low = max(start, end - wide)
            high = min(len(text), low + chunk + wide)
            next_starts, next_counts = words.spans(text[low:high])
            # A chunk may begin or end inside a word, so the first offset and the left chunk's end prove nothing.
            common = np.intersect1d(starts[(starts > low) & (starts > start)], next_starts[next_starts > 0] + low)
            if len(common) or low == start:
                break
            wide *= 2
        if len(common):
            at = int(common[0])
            total += int(counts[starts < at].sum())
            kept = next_starts + low >= at
            start, starts, counts, end = at, next_starts[kept] + low, next_counts[kept], high
        else:  # one word fills the whole chunk: go on with a longer one
            end = min(len(text), start + 2 * (end - start))
            starts, counts = words.spans(text[start:end])
            starts = starts + start
    return total + int(counts.sum())


def token_counts(tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP):
    """A function from a text column to its numbers of tokens.

    Counts equal those of the tokenizers library for the whole text, without
    added special tokens, truncation or padding. Special strings inside a text
    count as the library takes them. NULL and empty texts have 0 tokens.
    """
    spec = read_tokenizer(tokenizer_file)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordCounts(spec)
        for batch in batches:
            out = np.zeros(len(batch), np.int64)
            for first in range(0, len(batch), 256):
                texts = [t or "" for t in batch.slice(first, 256).to_pylist()]
                split = [split_words(t) if len(t) <= chunk else [] for t in texts]
                words.learn(set(chain.from_iterable(split)))
                out[first : first + len(texts)] = [words.total(s) for s in split]
                for k, t in enumerate(texts):
                    if len(t) > chunk:
                        out[first + k] = count_spliced(t, words, chunk, overlap)
            yield pa.array(out)

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, *, limit: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    One row per input row, repeated ids included; an empty table gives an empty
    result. Columns other than the id and the text are ignored.
    """
    counted: Column = token_counts(tokenizer_file)(F.col(text))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), counted.alias("n_tokens")
    )
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
