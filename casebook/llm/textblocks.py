"""Vectorised word hashing over blocks of texts, shared by the operators that compare word sequences.

A block is a run of texts held as one UTF-8 byte array.  Words are found by a table of word bytes, and each
word gets a 64-bit hash from prefix sums over the bytes, so the work per block is a handful of numpy passes,
whatever the lengths of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII upper case to lower case; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words between white space (space and U+0009 to U+000D).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64: spreads every input bit over the 64 output bits, one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))
_powers = {"n": 0}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, kept for the next block."""
    if _powers["n"] < n:
        size = max(n, BLOCK_BYTES + 1)
        both = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(size, base, dtype=_U)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers.update(n=size, both=both)
    up, down = _powers["both"]
    return up[:n], down[:n]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into (first row, end row, bytes, row offsets).

    A block holds whole texts of up to ``limit`` bytes together, or one longer text.  Null texts are empty.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` that stay within a row, and each row's first run."""
    n = len(inside)
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(n + 1, dtype=bool)
    after[:n] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:n])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans get equal hashes wherever they stand."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of a block, and each row's first word (one more entry than rows)."""
    data = LOWER[data]
    starts, ends, first = spans(word_bytes[data], offsets)
    return span_hashes(data, starts, ends), first


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position, rows not regarded; the last n - 1 have none."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, dtype=_U)
    for j in range(n):
        out = out * _U(_BASE_INVERSE) + hashes[j : j + count]
    return mix(out)
