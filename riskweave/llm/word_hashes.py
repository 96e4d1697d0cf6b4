"""64-bit hashes of words and word sequences, with numpy and without a Python string per word.

A hash of a run of items is a polynomial in an odd base modulo 2**64. Prefix sums of the terms
give the hash of any run as a difference, which the inverse base shifts to the run's start.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: True for bytes that belong to words: all but the space and the control characters 9 to 13.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        terms = np.full(max(n, 1 << 17), base, dtype=np.uint64)
        terms[0] = 1
        have = _powers[base] = np.multiply.accumulate(terms)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``items[start:end]`` for each pair of positions."""
    sums = np.zeros(len(items) + 1, dtype=np.uint64)
    np.cumsum(items * _powers_of(BASE, len(items)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(INVERSE, len(items) + 1)[starts])


def word_hashes(text: bytes, in_word: np.ndarray = NOT_SPACE) -> np.ndarray:
    """One hash per word of ``text``, in order; ``in_word`` tells which bytes make up words."""
    if not text:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return run_hashes(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return run_hashes(words, starts, starts + length)
