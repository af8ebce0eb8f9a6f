"""Word hashing over Arrow string columns, without a Python object per word.

Texts arrive in tasks as Arrow arrays: one buffer of UTF-8 bytes and one of
offsets.  Word boundaries and 64-bit word hashes are computed on that buffer
with numpy, a slice of documents at a time, so memory stays at a small
multiple of :data:`SLICE_BYTES` (or of the longest single text).  Upper-case
A-Z hash like their lower-case forms; all other characters count as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
_BYTES = np.arange(256)
#: Bytes of words that end at white space only.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of ASCII letters and digits and of all non-ASCII characters.
ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A) | (_BYTES >= 0x80)

_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x ^= x >> _U(33)
    x *= _U(0xC4CEB9FE1A85EC53)
    x ^= x >> _U(33)
    return x


_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_BYTE_CODES = mix((_LOWER + 1).astype(_U) * _U(_STEP))
_powers = [np.ones(1, _U), np.ones(1, _U)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the rolling base and of its inverse (modulo 2**64)."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_STEP, _STEP_INVERSE)):
            grown = np.full(size, base, _U)
            grown[0] = 1
            _powers[i] = np.cumprod(grown, dtype=_U)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of consecutive rows ``first`` to ``first + len(bounds) - 2``.

    ``bounds[i]:bounds[i + 1]`` are the words of row ``first + i``;
    ``starts`` and ``ends`` are their byte positions in ``data``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.ends[word]].tobytes()


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows of about SLICE_BYTES each."""
    data, offsets = _buffers(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def boundaries(inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of runs of ``inside`` bytes, cut before the positions ``cuts``."""
    begin, end = inside.copy(), inside.copy()
    if len(inside):
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        begin[cuts] = inside[cuts]
        end[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def _rolled(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for every pair of positions."""
    power, inverse = _powers_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, _U)
    np.cumsum(codes * power[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal spans (up to A-Z case) hash alike."""
    return mix(_rolled(_BYTE_CODES[data], starts, ends))


def words_of(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """Hashed words of all rows, a slice of rows at a time; null has no words."""
    for first, data, offsets in text_slices(texts):
        starts, ends = boundaries(word_bytes[data], offsets)
        yield Words(first, data, offsets, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the words from each start up to its end."""
    return mix(_rolled(hashes, starts, ends) + (ends - starts).astype(_U))


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``k`` consecutive words; returns (hashes, bounds by row).

    A row of fewer than ``k`` words, but not none, has one: all its words.
    """
    rows = np.diff(words.bounds)
    counts = np.where(rows >= k, rows - k + 1, np.minimum(rows, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    return grams(words.hashes, starts, np.minimum(starts + k, np.repeat(words.bounds[1:], counts))), bounds
