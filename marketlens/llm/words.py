"""Words and word shingles of whole Arrow text columns as numpy arrays.

A word is a run of bytes outside ASCII white space (space, tab to carriage return); words
never cross documents. Hashes are 64-bit and ignore the case of A-Z. Work on large columns
runs over slices bounded in bytes, so memory follows the slice or the longest single text,
not the column. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0xD1342543DE82EF95

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX2
    x = (x ^ (x >> np.uint64(27))) * _MIX
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(FOLD.astype(np.uint64) + np.uint64(1))
_EXACT_VALUE = mix(np.arange(256, dtype=np.uint64) + np.uint64(1001))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, *, exact_case: bool = False) -> np.ndarray:
    """Hash of each byte span ``data[start:end]``."""
    size = 1 << max(20, int(len(data) + 1).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_EXACT_VALUE if exact_case else _BYTE_VALUE)[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them, without copying."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes (or one longer text)."""
    if not batch.num_rows:
        return
    _, offsets = raw_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


@dataclass
class Words:
    """Words of some documents: byte spans, the row each belongs to, and rows' first words."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    first: np.ndarray  # of each row, and at the end the number of words

    def hashes(self, exact_case: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, exact_case=exact_case)


def split_words(texts: pa.Array) -> Words:
    data, offsets = raw_bytes(texts)
    solid = ~SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | breaks[:-1]))
    ends = np.flatnonzero(solid & (~after | breaks[1:])) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, starts, ends, row, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their rows, in text order.

    A row with one to ``size - 1`` words gives one hash, of its whole word sequence.
    """
    hashes, first = words.hashes(), words.first
    count = np.diff(first)

    def joined(at: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(at), length, np.uint64)
        for k in range(length):
            out = out * _MIX + hashes[at + k]
        return mix(out)

    at = np.arange(max(0, len(hashes) - size + 1))
    at = at[words.row[at] == words.row[at + size - 1]] if len(at) else at
    found, rows = [joined(at, size)], [words.row[at]]
    for length in range(1, size):
        short = np.flatnonzero(count == length)
        if len(short):
            found.append(joined(first[short], length))
            rows.append(short)
    if len(found) == 1:
        return found[0], rows[0]
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(found)[order], np.concatenate(rows)[order]
