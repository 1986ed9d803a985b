"""Whole texts as sequences of hashed words, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Marks the end of a text. No word is likely to have this hash.
END = np.uint64(0x5851F42D4C957F2D)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with their bits spread, so that any of them serve as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_MULTIPLIER)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


_OF_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, each text followed by :data:`END`.

    Also returns where each text starts among them. Equal words have equal hashes in every
    process. A word's hash is a polynomial in its bytes, taken from one running sum over
    the joined texts.
    """
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = np.concatenate([[False], _IN_WORD[joined]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(joined) + 1, _MULTIPLIER, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_OF_BYTE[joined] * np.cumprod(powers)[:-1], out=sums[1:])
    back = np.full(len(joined) + 1, _INVERSE, np.uint64)
    back[0] = 1
    words = mixed((sums[ends] - sums[starts]) * np.cumprod(back)[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    before = np.searchsorted(starts, text_ends)
    places = np.concatenate([[0], before + np.arange(1, len(texts) + 1)])
    hashes = np.full(len(words) + len(texts), END, np.uint64)
    is_word = np.ones(len(hashes), bool)
    is_word[places[1:] - 1] = False
    hashes[is_word] = words
    return hashes, places[:-1]
