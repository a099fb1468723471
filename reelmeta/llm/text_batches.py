"""Arrow text columns as flat arrays of word hashes.

Tasks that look at every word of a corpus work on whole record batches: the
UTF-8 bytes of many texts are one array, so finding words and hashing them
costs a few array operations instead of a Python object for each word. A word
is a run of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_VALUE = np.where(_IS_SPACE, 0, np.arange(256) + 1).astype(np.uint64)
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[65:91] = _VALUE[97:123]

_powers: dict[str, np.ndarray] = {}


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (a
    longer text stands alone), each with its text column, null as empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(first, last - first), texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins (with the end
    of the last one)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(name: str, factor: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + (1 << 16)), factor, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if len(table) <= 2 * BLOCK_BYTES:
            _powers[name] = table
    return table


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: the 64-bit hashes of all words in order, where the
    words of text ``i`` are ``hashes[first[i]:first[i + 1]]``. ``lower`` takes
    A-Z as a-z."""
    data, bounds = text_bytes(texts)
    values = _LOWER_VALUE if lower else _VALUE
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:  # words stay whole
            ahead = np.flatnonzero(_IS_SPACE[data[end:end + BLOCK_BYTES]])
            end = end + int(ahead[0]) if len(ahead) else min(end + BLOCK_BYTES, len(data))
        block = data[at:end]
        inside = ~_IS_SPACE[block]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at
        begins[edges] = inside[edges]
        found = np.flatnonzero(begins)
        if len(found):
            sums = np.add.reduceat(values[block] * _power_table("up", _MULTIPLIER, len(block))[:len(block)], found)
            hashes.append(mixed(sums * _power_table("down", _INVERSE, len(block))[found]))
            starts.append(found + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, text, at)``: a hash for every run of ``size`` words that lies
    within one text, the index of its text, and the index of its first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _MULTIPLIER + words[k:k + count]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + size <= first[text + 1])
    return mixed(total[at]), text[at], at


_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[0x80:0x9F] += 32  # the second byte of Latin capitals with accents


def ngram_buckets(data: np.ndarray, size: int, bits: int, fold: bool = False) -> np.ndarray:
    """The hash bucket, below ``2**bits``, of the ``size`` (at most 4) bytes
    that begin at each byte; the last ones reach past the end into zeros.
    ``fold`` takes capitals as small letters."""
    padded = np.zeros(len(data) + 4, np.uint8)
    padded[:len(data)] = _FOLDED[data] if fold else data
    windows = np.ndarray((len(data),), "<u4", buffer=padded.data, strides=(1,))
    kept = windows & np.uint32((1 << (8 * size)) - 1) if size < 4 else windows
    return (kept * np.uint32(0x9E3779B1) + np.uint32(size)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - bits)


def sums_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:last[i]]`` for each ``i``; 0 where that is empty."""
    kind = np.result_type(values.dtype, np.int64)
    total = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
    return total[np.maximum(first, last)] - total[first]
