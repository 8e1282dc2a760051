"""Words and word shingles of a text as 64-bit hashes, computed on its bytes.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
text's bytes are hashed in one pass: a prefix sum of byte * base**position
gives every word's polynomial hash as a difference, without a Python object per
word.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_INVERSE = U64(pow(int(_BASE), -1, 2**64))

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWERED = np.arange(1, 257, dtype=U64)
_LOWERED[65:91] += U64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class _Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(n, base, U64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))


_POWERS = _Powers()


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word span of UTF-8 bytes."""
    if not len(starts):
        return np.empty(0, U64)
    _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_LOWERED[data] * _POWERS.up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``words`` words.

    A text with fewer words is one shingle of all of them; a null, empty or
    blank text has none.
    """
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    hashes = word_hashes(data, *word_spans(data))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    joined = np.full(count, U64(width), U64)
    for k in range(width):
        joined = joined * _BASE + hashes[k : k + count]
    joined = np.sort(mix(joined))
    return joined[np.append(True, joined[1:] != joined[:-1])]
