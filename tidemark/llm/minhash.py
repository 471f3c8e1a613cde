"""One-permutation MinHash signatures with optimal densification."""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import mix

BANDS, ROWS = 32, 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text as sorted 64-bit hashes, and their bounds.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
    left = np.repeat(counts, counts) - place  # words from here to the text's end
    rolled = np.full(len(hashes), size, dtype=np.uint64)
    for k in range(size):
        here = left > k
        rolled[here] = mix(rolled[here] * np.uint64(0x9E3779B97F4A7C15) + hashes[np.flatnonzero(here) + k])
    keep = (left >= size) | (place == 0)
    text, rolled = text[keep], rolled[keep]
    order = np.lexsort((rolled, text))
    text, rolled = text[order], rolled[order]
    first = np.ones(len(text), dtype=bool)
    first[1:] = (text[1:] != text[:-1]) | (rolled[1:] != rolled[:-1])
    text, rolled = text[first], rolled[first]
    return rolled, np.searchsorted(text, np.arange(len(counts) + 1))


def signatures(values: np.ndarray, bounds: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``bins`` values for each set; all sets must have a member.

    One hash deals the members over the bins and each bin keeps its smallest.
    An empty bin takes the value of the first full one in a random sequence of
    bins that depends on its own number only, so that equal bins of two sets
    agree with a probability of the sets' similarity.
    """
    sets = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    drawn = mix(values)
    flat = np.full((len(bounds) - 1) * bins, _EMPTY, dtype=np.uint64)
    np.minimum.at(flat, sets * bins + (drawn % np.uint64(bins)).astype(np.int64), drawn)
    out = flat.copy()
    empty, turn = np.flatnonzero(flat == _EMPTY), 0
    while len(empty):
        turn += 1
        own = empty % bins
        ask = mix((own + turn * 1_000_003).astype(np.uint64)) % np.uint64(bins)
        got = flat[empty - own + ask.astype(np.int64)]
        out[empty] = got
        empty = empty[got == _EMPTY]
    return out.reshape(-1, bins)


def band_keys(signature: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One bucket key for each band: equal only if all values of the band are."""
    parts = signature.reshape(len(signature), bands, rows)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)
