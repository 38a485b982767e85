"""Words of whole texts as arrays of hashes, computed on the UTF-8 bytes.

Operators that compare word sequences (shingles, windows, phrases) need the
same few steps over every word of a corpus. Doing them per word in Python costs
more than everything else in such a job, so they run here as NumPy operations
over the bytes of an Arrow string column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the working memory, not the text length.
SEGMENT_BYTES = 1 << 20
#: Text bytes handled as one group of documents; a longer text is a group of its own.
GROUP_BYTES = 4 << 20

_RNG = np.random.default_rng(20_240_229)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_BYTE_KEYS = _RNG.integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


_FORWARD = _powers(_MULTIPLIER, SEGMENT_BYTES)
_BACKWARD = _powers(_INVERSE, SEGMENT_BYTES)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit affects every output bit."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and how bytes are folded before comparison."""

    word_bytes: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(cls, separators: bytes, lower: bool) -> WordRule:
        """Words are runs of bytes outside `separators`; with lower, A-Z count as a-z."""
        word_bytes = np.ones(256, dtype=bool)
        word_bytes[list(separators)] = False
        fold = np.arange(256, dtype=np.uint8)
        if lower:
            fold[65:91] += 32
        return cls(word_bytes, fold)


SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words between white space, as written.
PLAIN = WordRule.of(SPACES, lower=False)
#: Words between white space, A-Z lower-cased.
FOLDED = WordRule.of(SPACES, lower=True)
#: Runs of ASCII letters and digits and of everything outside ASCII, A-Z lower-cased.
ALPHANUMERIC = WordRule.of(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


@dataclass(frozen=True)
class Words:
    """The words of some documents: of document i, those from first[i] up to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word] : self.ends[word]].tobytes()


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words; words are taken in segments so that temporary arrays stay small."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, side="right")))
        size = int(ends[to - 1]) - base
        forward, backward = (_FORWARD, _BACKWARD) if size <= SEGMENT_BYTES else (_powers(_MULTIPLIER, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[fold[data[base : base + size]]] * forward[:size], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix((sums[e] - sums[s]) * backward[s] + (e - s).astype(np.uint64))
        at = to
    return out


def word_bounds(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts data[offsets[i]:offsets[i + 1]] start and end; a word never spans two texts."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = rule.word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    closes = inside[1:-1] & ~inside[2:]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def words_of(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]."""
    low, high = int(offsets[0]), int(offsets[-1])
    data, offsets = data[low:high], offsets.astype(np.int64) - low
    starts, ends = word_bounds(data, offsets, rule)
    return Words(hash_words(data, starts, ends, rule.fold), starts, ends, np.searchsorted(starts, offsets), data)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the offsets of a string column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8), offsets


def groups(batches: Iterator[pa.RecordBatch], text: str, size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows, small batches joined and large ones cut, in batches of about `size` bytes of text."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            if waiting and held + offsets[to] - offsets[at] > size:
                yield pa.concat_batches(waiting)
                waiting, held = [], 0
            waiting.append(batch.slice(at, to - at))
            held += int(offsets[to] - offsets[at])
            at = to
    if waiting:
        yield pa.concat_batches(waiting)


def scan(batches: Iterator[pa.RecordBatch], rule: WordRule, text: str = "text", size: int = GROUP_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Each slice of the rows, of about `size` bytes of text, with the words of its texts."""
    for part in groups(batches, text, size):
        yield part, words_of(*text_buffers(part.column(part.schema.get_field_index(text))), rule)


def spread(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions begin, begin + 1, ... of each run, one run after the other."""
    return np.arange(int(length.sum())) + np.repeat(begin - np.cumsum(length) + length, length)


def runs(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash of every n consecutive words; runs at the end that cross into the next document are the caller's to leave out."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    keyed = mix(hashes, seed)
    if n <= 8:
        out = keyed[:count].copy()
        for i in range(1, n):
            out = out * _MULTIPLIER + keyed[i : i + count]
        return mix(out, seed + 1)
    out = np.empty(count, dtype=np.uint64)
    step = SEGMENT_BYTES - n
    for at in range(0, count, step):
        part = keyed[at : at + step + n - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _FORWARD[: len(part)], out=sums[1:])
        k = len(part) - n + 1
        out[at : at + k] = (sums[n:] - sums[:k]) * _BACKWARD[:k]
    return mix(out, seed + 1)


def run_owner(words: Words, n: int) -> np.ndarray:
    """Of every n consecutive words, the document that holds them all, or -1."""
    count = max(0, len(words.hashes) - n + 1)
    owner = np.full(count, -1, dtype=np.int64)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if b - a >= n:
            owner[a : b - n + 1] = i
    return owner


def beginnings(words: Words, rule: WordRule, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Hashes of the first so many bytes of each word; a shorter word counts whole."""
    for n in lengths:
        yield hash_words(words.data, words.starts, np.minimum(words.ends, words.starts + n), rule.fold)
