"""Words and word shingles of whole Arrow text columns, without a Python loop.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  These are single bytes in UTF-8 and never part
of a longer character, so the functions work on the column's bytes: positions,
hashes and counts of all words of a batch come from a few numpy passes.

Hashes are 64 bits wide.  A word's hash depends on its bytes alone, a
shingle's on its words in order, so they are equal in every task and run.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
MAX_BATCH_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """All words of a batch of texts, in order.

    ``start`` and ``end`` are byte positions in ``data``; the words of text i
    are those from ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


# What tasks of this process share while one of the same kind follows another.
shared_values: dict[str, object] = {}


def release_memory(uses: str | None = None) -> None:
    """Forget all shared values but ``uses`` and give freed memory back to the system.

    A Python worker waits for further tasks after its own, and would keep the most
    that any of them needed.
    """
    for name in shared_values.keys() - {uses}:
        del shared_values[name]
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def batches_by_size(batch: pa.RecordBatch, text: str, most: int = MAX_BATCH_BYTES, uses: str | None = None):
    """Slices of whole rows with about ``most`` bytes of text each, so that memory
    follows the longest text and not the number of rows in a batch.

    ``uses`` names the shared value that the task needs; others are dropped.
    """
    if not batch.num_rows:
        return
    release_memory(uses)
    _, offsets = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
    release_memory(uses)


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> Words:
    """Split texts into words; a word never runs over the end of its text.

    ``between`` says of each byte value whether it lies between words.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[cuts] |= inside[cuts - 1]
    return Words(data, offsets, start, np.flatnonzero(ends), np.searchsorted(start, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), from a table kept for the usual batch size."""
    return _power_table(base, MAX_BATCH_BYTES + 1)[:n] if n <= MAX_BATCH_BYTES + 1 else _power_table.__wrapped__(base, n)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


def hash_words(words: Words, lower: bool = True) -> np.ndarray:
    """A hash of every word, with A-Z lower-cased first unless ``lower`` is false."""
    return hash_spans(_LOWER[words.data] if lower else words.data, words.start, words.end)


def shingle_hashes(word_hash: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and the text of each.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    mixed = np.zeros(len(word_hash), np.uint64)
    place = np.arange(len(word_hash)) - first[:-1][text_of]
    room = counts[text_of] - place
    used = np.minimum(counts[text_of], size)
    for k in range(min(size, len(word_hash))):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        shifted = np.zeros(len(word_hash), np.uint64)
        shifted[:len(word_hash) - k] = word_hash[k:]
        mixed += np.where(k < used, shifted * factor, np.uint64(0))
    keep = (room >= size) | ((place == 0) & (counts[text_of] < size))
    return mix(mixed[keep] + used[keep].astype(np.uint64)), text_of[keep]


def distinct_shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct lower-cased shingles: sorted hashes, and n + 1 offsets into them."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    hashes, text_of = shingle_hashes(hash_words(words), words.first, size)
    return distinct_in_groups(hashes, np.searchsorted(text_of, np.arange(len(offsets))))


def distinct_in_groups(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group ``values[bounds[i]:bounds[i + 1]]`` and drop its repeats."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    before = np.zeros(len(values) + 1, np.int64)
    np.cumsum(new, out=before[1:])
    return values[new], before[bounds]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each group, 0 for empty ones; integers wrap around."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
