"""Vectorised word and shingle hashing for Arrow string columns.

A word is a run of bytes other than space and the control characters
``\\x09``-``\\x0d``.  These helpers turn a batch of texts into flat numpy arrays
(one entry per word, plus row bounds), so operators work on whole batches
instead of single strings.  Hashes are 64 bits wide and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_KIND = np.zeros(256, np.uint8)  # 1: ASCII letters and digits, 2: other printable ASCII but the apostrophe
_KIND[0x21:0x7F] = 2
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KIND[0x27] = 0
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


@dataclass
class WordBatch:
    """Words of consecutive rows: ``bounds[i]:bounds[i + 1]`` are the words of row ``first + i``.

    ``offsets`` are the same rows' bounds in ``data``, the UTF-8 bytes.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) >= size:
        return
    size = max(size, 2 * len(_powers), CHUNK_BYTES + 1)
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    _powers, _inverses = tables


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive rows with row offsets, about ``limit`` bytes at a time; null reads as empty.

    A single longer text forms a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(column))
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_batches(
    column: pa.Array,
    fold_case: bool = False,
    spaces_only: bool = False,
    cut_symbols: bool = False,
    whole: tuple[str, ...] = (),
    limit: int = CHUNK_BYTES,
) -> Iterator[WordBatch]:
    """Hash every word of every row.

    ``fold_case`` makes A-Z equal to a-z; with ``spaces_only`` the control characters belong to the words.
    With ``cut_symbols`` words also end where ASCII letters or digits meet other ASCII characters (the apostrophe
    excepted).  Where a text near by holds one of the strings ``whole``, in any case, neither is done.
    """
    for first, data, offsets in text_chunks(column, limit):
        size = len(data)
        if not size:
            none = np.zeros(0, np.int64)
            yield WordBatch(first, data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64), offsets)
            continue
        _grow_powers(size + 1)
        plain = whole and any(mark.lower().encode() in data.tobytes().lower() for mark in whole)
        values = _FOLDED_VALUES if fold_case and not plain else _BYTE_VALUES
        gap = data == 0x20
        if not spaces_only:
            gap |= (data >= 0x09) & (data <= 0x0D)
        inner = offsets[(offsets > 0) & (offsets < size)]
        begin, finish = ~gap, ~gap
        begin[1:] &= gap[:-1]
        begin[inner] = ~gap[inner]
        finish[:-1] &= gap[1:]
        finish[inner - 1] = ~gap[inner - 1]
        if cut_symbols and not plain:
            kind = _KIND[data]
            cut = (kind[1:] + kind[:-1] == 3) & (kind[1:] != 0) & (kind[:-1] != 0)
            begin[1:] |= cut
            finish[:-1] |= cut
        starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data] * _powers[:size], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * _inverses[starts])
        yield WordBatch(first, data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position; runs over the end are left out."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, length):
        total *= np.uint64(_BASE)
        total += hashes[i : i + count]
    return mix(total)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Like ``run_hashes``, with other values, in a time that doesn't grow with ``length``."""
    _grow_powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers[: len(hashes)], out=total[1:])
    return mix((total[length:] - total[:-length]) * _inverses[: len(hashes) - length + 1])


def row_of(bounds: np.ndarray) -> np.ndarray:
    """Row number of every entry of a flat array with these row bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
