"""Words, lines and their hashes over whole Arrow batches of texts, with numpy.

All functions work on one flat byte buffer that holds many texts behind each
other, so a batch of documents costs a few vector operations and no Python loop.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# One random value per byte; odd multiplier of the rolling hash and its inverse.
_BYTE = np.random.Generator(np.random.PCG64(20260301)).integers(1, 2**63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


#: Returns freed memory to the system; only some C libraries have it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: None)


def free_memory() -> None:
    """Give memory that numpy and Arrow have freed back to the system, as an idle
    worker would keep it from the others of its executor."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary column; nulls count as empty.  First, memory
    that earlier work of this process freed goes back to the system."""
    free_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    n, start = len(column), column.offset
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1 + start)[start:] if n else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def rolling(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span."""
    out = np.empty(len(data) + 1, np.uint64)
    out[0] = 0
    np.cumsum(_BYTE[data] * powers(_STEP, len(data)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes, equal hash."""
    back = powers(_BACK, len(sums))
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a batch: byte spans, hashes, and where each document's begin."""
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # of document d: words first[d] .. first[d + 1]


def split(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the longest runs of bytes outside ``breaks`` within documents."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    turn = np.diff(inside)
    start, end = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
    # A word that runs over the border of two documents is two words.
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
    if len(cut):
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    return start, end


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES,
          lower: bool = True) -> Words:
    if lower:
        data = LOWER[data]
    start, end = split(data, offsets, breaks)
    sums = rolling(data)
    return Words(start, end, span_hash(sums, start, end), np.searchsorted(start, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` hashes, by its first position."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_STEP) + hashes[k:k + n]
    return mix(out)


def pieces(offsets: np.ndarray, most: int = 1 << 19) -> list[tuple[int, int]]:
    """Ranges of documents of about ``most`` bytes; a longer one stays whole."""
    out, a = [], 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        out.append((a, b))
        a = b
    return out


def doc_of(first: np.ndarray, n: int) -> np.ndarray:
    """Document of each of ``n`` items, given where each document's begin."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and the first line of each document."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, offsets[1:]]))
    return start, end, np.searchsorted(breaks, offsets) + np.arange(len(offsets))
