"""Words of a text column as numpy arrays, for operators that compare word sequences.

A word is a run of characters other than space and the control characters 9 to 13, with
A-Z lower-cased. Words are told apart by 64-bit hashes of their UTF-8 bytes. Text is
handled a few megabytes at a time, so memory follows the slice and not the column; only a
single text longer than a slice is taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(n: int, inverse: bool = False) -> np.ndarray:
    if len(_powers[inverse]) < n:
        steps = np.full(max(n, SLICE_BYTES), _BASE_INVERSE if inverse else _BASE)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps, dtype=np.uint64)
    return _powers[inverse][:n]


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` of the slice has words bounds[i]:bounds[i+1]."""

    first: int            # position in the column of the slice's first text
    data: np.ndarray      # the slice's UTF-8 bytes
    offsets: np.ndarray   # where each text starts and ends in data
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a text column; a null is an empty text."""
    arr = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    arr = arr.cast(pa.large_string())
    if arr.null_count:
        arr = arr.fill_null("")
    _, offsets, data = arr.buffers()
    if offsets is None or not len(arr):
        return np.zeros(0, np.uint8), np.zeros(len(arr) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[arr.offset:arr.offset + len(arr) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), ends


def text_slices(texts: pa.Array | pa.ChunkedArray,
                size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first position, bytes, offsets) of runs of whole texts of about ``size`` bytes."""
    data, offsets = text_buffers(texts)
    first, count = 0, len(offsets) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_slices(texts: pa.Array | pa.ChunkedArray, gaps: np.ndarray = _SPACE) -> Iterator[Words]:
    """Words of the texts; ``gaps`` marks the bytes between words, white space by default."""
    codes = np.where(gaps, np.uint64(0), _CODES)
    for first, data, offsets in text_slices(texts):
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        gap = np.concatenate([[True], gaps[data], [True]])
        inside = ~gap[1:-1]
        starts = np.flatnonzero(inside & (gap[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside & (gap[2:] | edge[1:])) + 1
        yield Words(first, data, offsets, starts, ends, hash_spans(data, starts, codes),
                    np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """Hash of the bytes from each start to the next: a polynomial over their codes.

    A byte of code 0 is passed over; by default those are the white space bytes.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(codes[data] * _power(len(data)), starts)
    return mix(sums * _power(len(data), inverse=True)[starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs.

    A text with fewer words has one run, the whole text; one without words has none.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    left = np.repeat(words.bounds[1:], runs) - at
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total += np.where(left > k, padded[at + k], np.uint64(0)) * weights[k]
    return mix(total), bounds


def crc_of_id(ids) -> np.ndarray:
    """crc32 of each id written as decimal text: a split of the rows that never changes."""
    import zlib

    return np.fromiter((zlib.crc32(str(i).encode()) for i in ids), np.int64, len(ids))
