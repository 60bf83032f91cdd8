"""Words, n-grams and rolling hashes over the UTF-8 bytes of Arrow text columns.

Everything works on a run of documents at once: their bytes lie one after the
other in one array, and ``offsets`` says where each document starts and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = 0xD6E8FEB86659FD93 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U(30))
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=U))


def _letters() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = np.arange(low, high)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


#: Lower-cased bytes of words; 0 marks what separates words: ASCII other than letters and digits.
WORD_BYTES = _letters()

_powers = np.ones(1, U), np.ones(1, U)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base of rolling hashes, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            powers = np.full(size, U(base))
            powers[0] = 1
            tables.append(np.cumprod(powers, dtype=U))
        _powers = tuple(tables)
    return _powers


class Texts(NamedTuple):
    """Consecutive documents of a column: ``first`` is the row of the first of them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_runs(column: pa.Array, limit: int = 1 << 20) -> Iterator[Texts]:
    """Split a text column into runs of whole documents of about ``limit`` bytes.

    A longer document forms a run of its own. Nulls count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, wide)[column.offset : column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


class Words(NamedTuple):
    """Words of a run of documents: byte positions, hashes, and where each document's words start."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def rolling(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE_CODES[data] * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end; equal spans have equal hashes wherever they lie."""
    return (sums[end] - sums[start]) * _power_tables(len(sums))[1][start]


def words_of(texts: Texts, table: np.ndarray = WORD_BYTES) -> Words:
    """The words of each document: longest runs of bytes that ``table`` doesn't map to 0."""
    folded = table[texts.data]
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 0
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = texts.offsets[1:-1]
    before[edges[edges < len(folded)]] = False
    after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(start, end, mix(span_hash(rolling(folded), start, end)), np.searchsorted(start, texts.offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n consecutive words from each word on, also across documents.

    The caller leaves out those that cross the end of a document.
    """
    count = max(0, len(hashes) - n + 1)
    out, power = np.zeros(count, U), 1
    for k in range(n):
        out += hashes[k : k + count] * U(power)
        power = power * _GRAM % (1 << 64)
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, in about log2(width) passes."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed integers that Spark stores."""
    return values.view(np.int64) if values.dtype == U else values.astype(np.int64)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list per row, with ``counts`` items each, from the values of all rows in order."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
