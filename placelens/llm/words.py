"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

The operators that compare texts by their words share this module.  Words are
runs of bytes other than the space and the ASCII control characters 0x09-0x0D,
with A-Z lower-cased.  Everything works on the UTF-8 bytes of an Arrow column,
so no Python object is made per word and memory stays a small multiple of the
text of one record batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
LONG_WORD = 4096          # longer words are hashed one by one
BLOCK_BYTES = 1 << 20     # bytes hashed at once

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, _U64)
    filled, step = 1, base
    while filled < count:
        n = min(filled, count - filled)
        out[filled:filled + n] = out[:n] * _U64(step)
        filled, step = filled * 2, step * step % 2**64
    return out


_POWERS = _powers(_BASE, BLOCK_BYTES + LONG_WORD + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + LONG_WORD + 1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Also cuts at ASCII punctuation, for operators that look at the words themselves.
PUNCTUATION = _SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = (mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE)) | _U64(1))[_LOWER]
_PLACE = mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=_U64)) | _U64(1)


class Words(NamedTuple):
    """Word hashes of a column: those of text i are hashes[bounds[i]:bounds[i + 1]].

    starts and ends are the byte offsets of each word in data, the column's text.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the offset of each text (null is empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, blanks: np.ndarray = _SPACE) -> Words:
    """Hash every word of every text of a string column; ``blanks`` marks the bytes between words."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~blanks[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    inner = edges[edges > 0]
    last[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(_hash_words(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), _U64)
    long = np.flatnonzero(ends - starts > LONG_WORD)
    at = 0
    while at < len(starts):
        begin = starts[at]
        stop = max(at + 1, int(np.searchsorted(starts, begin + BLOCK_BYTES)))
        if len(long) and at <= long[0] < stop:
            stop = int(long[0])
            if stop == at:
                word = _LOWER[data[starts[at]:ends[at]]].astype(np.uint8).tobytes()
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at, long = at + 1, long[1:]
                continue
        piece = _BYTE_VALUES[data[begin:ends[stop - 1]]]
        sums = np.zeros(len(piece) + 1, _U64)
        np.cumsum(piece * _POWERS[:len(piece)], out=sums[1:])
        s, e = starts[at:stop] - begin, ends[at:stop] - begin
        out[at:stop] = mix((sums[e] - sums[s]) * _INVERSES[s])
        at = stop
    return out


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; empty for a text without words.

    A shingle is a run of SHINGLE_WORDS words, or the whole of a shorter text.
    """
    words = split_words(column)
    count = max(len(words.hashes) - SHINGLE_WORDS + 1, 0)
    runs = np.zeros(count, _U64)
    for k in range(SHINGLE_WORDS):
        runs += words.hashes[k:k + count] * _PLACE[k]
    runs = mix(runs)
    for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            yield distinct(runs[begin:end - SHINGLE_WORDS + 1])
        elif end > begin:
            yield mix((words.hashes[begin:end] * _PLACE[:end - begin]).sum(keepdims=True) + _U64(end - begin))
        else:
            yield runs[:0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def by_bytes(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows with about ``most`` bytes of text each (one row at least)."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
