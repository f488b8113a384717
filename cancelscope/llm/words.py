"""Words and word shingles of whole text columns as NumPy arrays.

A word is a run of bytes other than the six ASCII white-space characters.
Texts are handled in blocks of about half a megabyte, so memory stays bounded
however many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE_CODES = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, np.ndarray] = {}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes each, or of one longer row."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _power(base: np.uint64, length: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < length:
        steps = np.full(max(length, 2 * BLOCK_BYTES), base)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:length]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in a block of rows, and each row's first word's index.

    ``offsets`` are the rows' byte offsets in ``data``.
    """
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] |= inside[edges]  # a row's first word starts even right after the row before
    first = np.flatnonzero(starts)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    ends[edges] |= inside[edges]
    last = np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[last + 1] - sums[first]) * _power(_BASE_INVERSE, len(data))[first])
    return hashes, np.searchsorted(first, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, row by row, and each row's first index.

    A row of one to four words has one shingle, all its words; a row without
    words has none.
    """
    words, row_start = word_hashes(data, offsets)
    counts = np.diff(row_start)
    runs = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    shingle_start = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    at = np.arange(shingle_start[-1]) + np.repeat(row_start[:-1] - shingle_start[:-1], runs)
    total = np.zeros(len(at), np.uint64)
    left = np.repeat(np.minimum(counts, SHINGLE_WORDS), runs)  # words that belong to the shingle
    short = bool((counts < SHINGLE_WORDS).any())
    for place, code in enumerate(_PLACE_CODES):
        part = padded[at + place] * code
        total += np.where(left > place, part, np.uint64(0)) if short else part
    return mix(total), shingle_start
