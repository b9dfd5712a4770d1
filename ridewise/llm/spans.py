"""Texts as bytes, and an exact hash table of byte spans, both on whole Arrow columns.

The table finds equal spans (words, phrases) without making a Python object of
each. A hash only picks the slot: spans share an entry when their bytes are
equal, and otherwise the later one moves on to the next slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes read at once; a buffer needs as many behind its last span.
STEP = 8

# Spans longer than this are few, and are hashed and compared one by one.
LONG = 512

# Low 0 to 8 bytes of a number.
KEEP = np.array([(1 << 8 * n) - 1 for n in range(STEP + 1)], "<u8")

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null as empty), padded for reading, and where each text begins and ends."""
    held = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(held.buffers()[1], "<i8")[held.offset:held.offset + len(held) + 1]
    size = int(offsets[-1] - offsets[0]) if len(held) else 0
    data = np.zeros(size + STEP, "u1")
    if size:
        data[:size] = np.frombuffer(held.buffers()[2], "u1")[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0] if len(held) else np.zeros(1, "i8")


def by_size(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `most` bytes of text each; a longer text comes alone."""
    for batch in batches:
        held = batch.column(column).fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(held.buffers()[1], "<i8")[held.offset:held.offset + len(held) + 1] if len(held) else []
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _steps(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as numbers."""
    return np.ndarray((len(data) - STEP + 1,), "<u8", data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    steps, size = _steps(data), ends - starts
    out = size.astype("u8") * FACTOR
    left = np.arange(len(starts))
    for i in np.flatnonzero(size > LONG):
        out[i] ^= np.uint64(zlib.crc32(data[starts[i]:ends[i]]))
    if len(left) and size.max() > LONG:
        left = left[size <= LONG]
    at = 0
    while len(left):
        part = steps[starts[left] + at] & KEEP[np.minimum(size[left] - at, STEP)]
        mixed = (out[left] ^ part) * FACTOR
        out[left] = mixed ^ (mixed >> np.uint64(29))
        at += STEP
        left = left[size[left] > at]
    return out


def equal_spans(data: np.ndarray, one: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the `size` bytes from `one` and from `other` on are the same."""
    steps, equal = _steps(data), np.ones(len(one), bool)
    left = np.flatnonzero(one != other)
    for i in left[size[left] > LONG]:
        equal[i] = np.array_equal(data[one[i]:one[i] + size[i]], data[other[i]:other[i] + size[i]])
    left = left[size[left] <= LONG]
    at = 0
    while len(left):
        differ = (steps[one[left] + at] ^ steps[other[left] + at]) & KEEP[np.minimum(size[left] - at, STEP)]
        equal[left[differ != 0]] = False
        at += STEP
        left = left[(differ == 0) & (size[left] > at)]
    return equal


def first_equals(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray,
                 hashes: np.ndarray | None = None) -> np.ndarray:
    """For each span, the number of the one that stands for all equal spans of its group."""
    size = ends - starts
    hashes = span_hashes(data, starts, ends) if hashes is None else hashes
    keys = (hashes ^ (group.astype("u8") + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)) * FACTOR
    bits = max(4, int(2 * len(starts)).bit_length())
    number = np.dtype("i4" if bits < 32 else "i8")
    slots = (keys >> np.uint64(64 - bits)).astype(number)
    table = np.full(1 << bits, -1, number)
    found = np.full(len(starts), -1, number)
    left = np.arange(len(starts), dtype=number)
    while len(left):
        free = left[table[slots[left]] < 0]
        table[slots[free]] = free  # of spans that meet in a free slot, one stays
        holder = table[slots[left]]
        same = (keys[holder] == keys[left]) & (group[holder] == group[left]) & (size[holder] == size[left])
        sure = np.flatnonzero(same)
        same[sure] = equal_spans(data, starts[left[sure]], starts[holder[sure]], size[left[sure]])
        found[left[same]] = holder[same]
        left = left[~same]
        slots[left] = (slots[left] + 1) & ((1 << bits) - 1)
    return found


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as a string column."""
    size = ends - starts
    offsets = np.concatenate([[0], np.cumsum(size)])
    places = np.repeat(starts - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets.astype("i8")),
                                            pa.py_buffer(data[places])).cast(pa.string())
