"""Hashes of words and of word windows, computed over whole Arrow batches.

A text column in Arrow is one buffer of UTF-8 bytes with offsets, so numpy can
hash every word of many texts at once, without a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text hashed at once; a longer text is hashed by itself.
STEP_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20250901)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`work`, a function for mapInArrow, that gives Arrow's free memory back when its task
    ends. The Python worker lives on beside the steps that follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other (the
    finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes, fold: bool = True) -> np.ndarray:
    """Random 64-bit value of each byte, 0 for separators. With `fold`, A-Z
    share the values of a-z; other letters keep their case."""
    table = _BYTE.copy()
    if fold:
        table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


def text_runs(texts: pa.Array, step: int = STEP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about `step` bytes, each with the row of its first. A null
    counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = _offsets(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + step, "right")) - 1)
        yield first, texts[first:last]
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def text_blocks(texts: pa.Array, step: int = STEP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, bytes, byte bounds of each text)."""
    for first, part in text_runs(texts, step):
        offsets = _offsets(part)
        yield first, np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the word bounds of each text. Words are
    runs of bytes that the table doesn't make separators."""
    values = table[data]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    spans = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), spans
    sizes = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    places = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    sums = np.add.reduceat(values[starts[0] :] * powers[places], starts - starts[0])
    return mix(sums), spans


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words, by its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    last = len(words) - size + 1
    total = np.zeros(last, np.uint64)
    for place in range(size):
        total += words[place : place + last] * _PLACE[place]
    return mix(total)


def shingle_sets(texts: pa.Array, table: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text. A text of fewer than `size` words
    is one shingle; a text without words has none."""
    for _, data, bounds in text_blocks(texts):
        words, spans = word_hashes(data, bounds, table)
        windows = window_hashes(words, size)
        for begin, end in zip(spans[:-1].tolist(), spans[1:].tolist()):
            if end - begin >= size:
                yield np.unique(windows[begin : end - size + 1])
            else:
                yield window_hashes(words[begin:end], end - begin) if end > begin else words[:0]
