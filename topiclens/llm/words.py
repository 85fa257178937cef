"""Words and byte spans of many texts at once, as numpy arrays.

The text operators run as Arrow batches inside Spark tasks. These helpers
find every word of a batch and hash it without a Python loop over words: a
span's hash is a polynomial over its bytes modulo 2**64, read off a running
sum. Equal spans always hash alike; different ones share a 64-bit hash with
negligible probability.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Null texts count as empty ones.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one step works on; a longer text is a step of its own.
STEP_BYTES = 1 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Byte spans and hashes of words; text ``i`` has ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)


def release_memory() -> None:
    """Give back what earlier tasks of this worker process freed but its allocators still hold."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the GNU C library has it
        trim(0)


def steps(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``STEP_BYTES`` of text at most."""
    release_memory()
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        begin = 0
        while begin < len(total):
            before = total[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(total, before + STEP_BYTES, "right")))
            yield batch.slice(begin, stop - begin)
            begin = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes of each text the mask marks."""
    counts = np.zeros(len(bounds) - 1, np.int64)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        counts[full] = np.add.reduceat(mask, bounds[:-1][full], dtype=np.int64)
    return counts


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps_ = np.full(_BLOCK + 1, base, np.uint64)
    steps_[0] = 1
    return np.multiply.accumulate(steps_)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap.

    Works through the bytes in blocks, so memory stays bounded whatever the
    length of a text or of a single span.
    """
    value = _VALUE[_LOWER] if lower else _VALUE
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        origin = start[i]
        j = int(np.searchsorted(end, origin + _BLOCK, "right"))
        if j == i:  # one span longer than a block: add up its pieces
            total, scale = 0, 1
            for at in range(int(origin), int(end[i]), _BLOCK):
                piece = value[data[at : min(at + _BLOCK, int(end[i]))]]
                total += int(np.sum(piece * _POWER[: len(piece)], dtype=np.uint64)) * scale
                scale = scale * int(_POWER[_BLOCK]) % (1 << 64)
            out[i] = total % (1 << 64)
            i += 1
            continue
        block = value[data[origin : end[j - 1]]]
        running = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _POWER[: len(block)], out=running[1:])
        a, b = start[i:j] - origin, end[i:j] - origin
        out[i:j] = (running[b] - running[a]) * _INVERSE[a]
        i = j
    return mix(out)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums of at most ``_BLOCK`` bytes, from which ``span_hash`` reads the hash of any span."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _POWER[: len(data)], out=running[1:])
    return running


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``start:end``; spans may overlap."""
    return mix((running[end] - running[start]) * _INVERSE[start])


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Every word of every text; ``lower`` hashes A-Z as a-z."""
    solid = ~_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    full = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    begins[heads], ends[tails] = solid[heads], solid[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, hash_spans(data, start, end, lower), np.searchsorted(start, bounds))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], words.per_text)[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = h * np.uint64(_BASE) + words.hash[at + k]
    return mix(h), at
