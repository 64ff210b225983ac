"""Vectorised word and shingle hashing of whole texts.

Words are maximal runs of bytes other than blank and ``\\x09-\\x0D``, after
lower-casing A-Z.  Every word gets a 64-bit hash, and every run of ``width``
words a 64-bit hash that depends on their order.  All hashing is arithmetic on
arrays, so a text costs a few passes over its bytes and no loop over words.
Hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np

#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: One random 64-bit value per byte; A-Z share the values of a-z.
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers = {True: np.ones(1, dtype=np.uint64), False: np.ones(1, dtype=np.uint64)}


def _power(forward: bool, size: int) -> np.ndarray:
    """Powers 0..size-1 of the multiplier or of its inverse, modulo 2**64."""
    have = _powers[forward]
    if len(have) < size:
        steps = np.full(max(size, 2 * len(have), 1 << 16), _BASE if forward else _INVERSE, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 1 << 19:
            _powers[forward] = have
    return have[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a text given as an array of bytes."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edge = np.flatnonzero(np.diff(inside))
    return edge[0::2], edge[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word, in order; empty for a null, empty or blank text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    start, end = word_spans(raw)
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * _power(True, len(raw)), out=total[1:])
    return mix((total[end] - total[start]) * _power(False, len(raw))[start])


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text of fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = len(words) - width + 1
    out = np.full(runs, width, dtype=np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + words[k : k + runs])
    return np.unique(out)
