"""Hashed word shingles of whole texts, in numpy."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1 << 64, size=256, dtype=np.uint64)
_PLACE = np.random.default_rng(12).integers(1 << 64, size=1 << 16, dtype=np.uint64) | np.uint64(1)
_SHIFT, _MIX = np.uint64(32), np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _MIX
    return (h ^ (h >> _SHIFT)) * _MIX


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word of the text, with A to Z in lower case."""
    data = np.frombuffer(text.encode().translate(_LOWER), np.uint8)
    inside = np.concatenate([[False], _IS_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    letters = _BYTE[data[inside[1:-1]]]
    if sizes.max() > len(_PLACE):  # beyond the table, each further stretch mixes the bytes anew
        letters, place = _mixed(letters + (place // len(_PLACE)).astype(np.uint64)), place % len(_PLACE)
    return _mixed(np.add.reduceat(letters * _PLACE[place], firsts) + sizes.astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words; of all its words if it has fewer."""
    hashes = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    total = np.full(len(hashes) - words + 1, words, np.uint64)
    for k in range(words):
        total = _mixed(total ^ hashes[k:len(hashes) - words + 1 + k])
    return np.unique(total)
