"""Word shingles of whole texts as 64-bit hashes, computed over byte arrays."""

from __future__ import annotations

import numpy as np

#: Lower-cases A to Z and leaves every other byte.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of the text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), dtype=np.uint8)
    in_word = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    starts = edges[::2]
    terms = (data.astype(np.uint64) + np.uint64(1)) * _power(_FACTOR, len(data))
    terms[~in_word[1:-1]] = 0
    return mixed(np.add.reduceat(terms, starts) * _power(_INVERSE, len(data))[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    rolled = hashes[: len(hashes) - size + 1]
    for i in range(1, size):
        rolled = mixed(rolled) + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(mixed(rolled + np.uint64(size)))
