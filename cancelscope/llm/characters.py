"""Character n-grams and character statistics of whole text columns as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cancelscope.llm.words import text_buffer

NGRAM_BITS = 18
NGRAM_LENGTHS = (3, 4, 5)

_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text column in lower case."""
    return text_buffer(pc.utf8_lower(pc.fill_null(column, "").cast(pa.large_string())))


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One code per character of a block of rows, and each row's first character's index.

    An ASCII character's code is itself; a longer one's is its packed UTF-8 bytes.
    """
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    following = (data & 0xC0) == 0x80
    at = np.flatnonzero(~following)
    codes = data[at].astype(np.uint32)
    long = np.flatnonzero(codes >= 0xC0)
    place = at[long]
    for step in range(1, 4):
        more = np.minimum(place + step, len(data) - 1)
        inside = (codes[long] & 0xFF) >= (0xC0, 0xE0, 0xF0)[step - 1]
        codes[long] |= np.where(inside, data[more].astype(np.uint32) << np.uint32(8 * step), np.uint32(0))
    return codes, np.searchsorted(at, offsets)


def ngram_rows(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Hashed character 3-, 4- and 5-grams of each row in a block, repeats included."""
    codes, first = characters(data, offsets)
    codes[(codes >= 9) & (codes <= 13)] = 32
    spread = codes * np.uint32(0x2C1B3C6D)
    spread ^= spread >> np.uint32(15)
    total, hashed = np.zeros(len(spread), np.uint32), []
    for length, step in enumerate(_STEPS, 1):
        total = total[: len(spread) - length + 1] + spread[length - 1 :] * step if len(spread) >= length else total[:0]
        if length in NGRAM_LENGTHS:
            mixed = (total ^ (total >> np.uint32(16))) * np.uint32(0x7FEB352D)
            hashed.append((mixed >> np.uint32(32 - NGRAM_BITS)).astype(np.int64))
    rows = []
    for a, b in zip(first, first[1:]):
        rows.append(np.concatenate([h[a : max(a, b - n + 1)] for n, h in zip(NGRAM_LENGTHS, hashed)]))
    return rows
