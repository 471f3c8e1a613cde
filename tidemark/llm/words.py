"""Words of many texts as 64-bit hashes, computed on whole Arrow batches.

A word is a longest run of bytes from a given class of UTF-8 bytes, with A-Z
lower-cased.  Every byte of a non-ASCII character is 0x80 or above, so byte
classes express any rule about ASCII characters that treats all others alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Everything but ASCII white space (space, \t, \n, \v, \f, \r).
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False

#: ASCII letters and digits, and every non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_BLOCK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit values (the finaliser of splitmix64)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BLOCK + 1, _BASE)
_DOWN = _powers(_BLOCK + 1, pow(_BASE, -1, 1 << 64))


def _block_words(data: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of a block that cuts no word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = kind[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if len(data) < len(_UP):
        up, down = _UP, _DOWN
    else:  # one word longer than a block
        up, down = _powers(len(data) + 1, _BASE), _powers(len(data) + 1, pow(_BASE, -1, 1 << 64))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start]), start, end


class Words(NamedTuple):
    """The words of a batch of texts in order; text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_words(data: np.ndarray, ends: np.ndarray, kind: np.ndarray) -> Words:
    """Words of texts that lie in ``data`` one after another, each followed by one space.

    ``ends`` holds the position of each text's closing space.  Works block by
    block, so memory beyond the result does not depend on the texts' length.
    """
    hashes, starts, stops, at = [], [], [], 0
    while at < len(data):
        to = min(at + _BLOCK, len(data))
        if to < len(data):
            cut = np.flatnonzero(~kind[data[at:to]])
            while not len(cut) and to < len(data):  # a word longer than a block
                to = min(to + _BLOCK, len(data))
                cut = np.flatnonzero(~kind[data[at:to]])
            if to < len(data):
                to = at + int(cut[-1]) + 1
        h, s, e = _block_words(data[at:to], kind)
        hashes.append(h)
        starts.append(s + at)
        stops.append(e + at)
        at = to
    h, s, e = (np.concatenate(x) if x else np.zeros(0, dtype=t) for x, t in ((hashes, np.uint64), (starts, np.int64), (stops, np.int64)))
    return Words(h, np.concatenate([[0], np.searchsorted(s, ends)]), s, e)


def batch_words(texts: pa.Array, kind: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of an Arrow array of strings or binaries (null: no words), with the bytes and text ends."""
    parts = [x.as_buffer() if x.is_valid else b"" for x in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8)
    ends = np.cumsum(np.fromiter((len(x) + 1 for x in parts), dtype=np.int64, count=len(parts))) - 1
    return hash_words(data, ends, kind), data, ends


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes at most (one text at least)."""
    from pyarrow import compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
