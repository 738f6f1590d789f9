"""Words of a column of texts as 64-bit keys, computed for a whole Arrow batch at once.

A word is a maximal run of bytes that are no separators, with A-Z lower-cased unless
asked otherwise; bytes of non-ASCII characters always belong to words. The key of a word is a
polynomial over random per-byte codes, so equal words have equal keys in every
task, and different words collide with a chance of about 2**-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = bytes(c for c in range(0x80) if not chr(c).isalnum())

#: Bytes of text hashed in one step; a longer text makes a longer step.
STEP = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]


def translation(separators: bytes) -> bytes:
    """For ``bytes.translate``: lower-cases A-Z and turns separators into spaces."""
    table = bytearray(range(256))
    table[0x41:0x5B] = range(0x61, 0x7B)
    for c in separators:
        table[c] = 0x20
    return bytes(table)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection on uint64)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """``keys[offsets[i]:offsets[i + 1]]`` are the words of text ``i``."""

    keys: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts; nulls are empty."""
    column = texts.fill_null("").cast(pa.large_binary())
    _, offsets, values = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


class Hasher:
    """Finds words between ``separators``; ``fold`` lower-cases A-Z."""

    def __init__(self, separators: bytes = WHITE_SPACE, fold: bool = True):
        self.codes = _FOLDED if fold else _CODES
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        self._grow(STEP)

    def _grow(self, n: int) -> None:
        self.powers = np.full(n, _BASE, np.uint64)
        self.powers[0] = 1
        self.powers = np.multiply.accumulate(self.powers)
        self.inverses = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        self.inverses[0] = 1
        self.inverses = np.multiply.accumulate(self.inverses)

    def words(self, texts: pa.Array) -> Words:
        data, starts = text_bytes(texts)
        keys, counts, first = [], [], 0
        while first < len(starts) - 1:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + STEP, "right")) - 1)
            k, n = self._step(data[starts[first] : starts[last]], starts[first : last + 1] - starts[first])
            keys.append(k)
            counts.append(n)
            first = last
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts or [np.empty(0, np.int64)]))])
        return Words(np.concatenate(keys or [np.empty(0, np.uint64)]), offsets.astype(np.int64))

    def spans(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of the texts starts and ends."""
        inside = self.in_word[data]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        before[starts[:-1][starts[:-1] < len(data)]] = False
        first = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        after[starts[1:][starts[1:] > 0] - 1] = False
        return first, np.flatnonzero(inside & ~after) + 1

    def _step(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, np.uint64), np.zeros(len(starts) - 1, np.int64)
        if len(data) > len(self.powers):
            self._grow(len(data))
        first, end = self.spans(data, starts)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        keys = (sums[end] - sums[first]) * self.inverses[first]
        return mixed(keys), np.diff(np.searchsorted(first, starts))


def runs(words: Words, size: int = 5) -> Words:
    """Every run of ``size`` words of each text, in order; a shorter text is one run, an empty one has none."""
    n, total = words.counts(), len(words.keys)
    keys = np.zeros(total, np.uint64)
    left = np.repeat(words.offsets[1:], n) - np.arange(total)  # words from here to the end of the text
    for i in range(size):
        part = np.zeros(total, np.uint64)
        part[: max(total - i, 0)] = words.keys[i:]
        part[left <= i] = 0
        keys = keys * np.uint64(_BASE) + part
    kept = np.where(n < size, np.minimum(n, 1), n - size + 1)
    return Words(mixed(keys[left >= np.minimum(np.repeat(n, n), size)]), np.concatenate([[0], np.cumsum(kept)]))


def distinct(words: Words) -> Words:
    """The different keys of each text, sorted."""
    texts = words.texts()
    order = np.lexsort((words.keys, texts))
    texts, keys = texts[order], words.keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    return Words(keys[new], np.searchsorted(texts[new], np.arange(len(words.offsets))))


def batches(column_batches: Iterator[pa.RecordBatch], bytes_at_once: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most so many bytes of text, or one row.

    At the end, memory that Arrow holds in reserve goes back to the system, since worker processes live on.
    """
    for batch in column_batches:
        if not batch.num_rows:
            continue
        _, starts = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + bytes_at_once, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()
