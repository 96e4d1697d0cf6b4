"""Counting quotient filters: compact, exact counters of number pairs, which merge like sorted lists.

A pair of numbers is permuted, so that keys spread evenly. The permuted key's upper bits, the
quotient, say in which slot it lies, and only the number of keys per slot is kept for them. The
lower bits, the remainder, are kept in full. As the permutation can be undone, nothing is lost: a
filter gives back every pair and its exact count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mixed(half: np.ndarray, factor: int, bits: int) -> np.ndarray:
    product = (half + np.uint64(1)) * np.uint64(factor)
    return (product ^ (product >> np.uint64(29))) * np.uint64(factor) >> np.uint64(64 - bits)


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Scatter pairs of ``bits``-bit numbers (1 to 64) one to one over all such pairs."""
    for factor in ROUNDS:
        left, right = right, left ^ _mixed(right, factor, bits)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``permute``."""
    for factor in reversed(ROUNDS):
        left, right = right ^ _mixed(left, factor, bits), left
    return left, right


def _narrow(values: np.ndarray) -> np.ndarray:
    """The values in the smallest unsigned type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max())) if len(values) else np.uint8)


def sum_sorted(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort pairs and add up the counts of equal ones."""
    order = np.lexsort((right, left))
    left, right, counts = left[order], right[order], counts[order]
    new = np.ones(len(left), dtype=bool)
    new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    starts = np.flatnonzero(new)
    return left[starts], right[starts], np.add.reduceat(counts, starts) if len(starts) else counts


@dataclass
class QuotientFilter:
    """Counts of permuted pairs of ``bits``-bit numbers, in the order of the permuted pairs.

    ``used`` has the number of keys per slot. ``rest`` and ``right`` are the remainder: what the
    slot doesn't say about the left number, and the right number.
    """

    bits: int
    slot_bits: int
    used: np.ndarray
    rest: np.ndarray
    right: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_sorted(cls, left: np.ndarray, right: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        """Pack sorted, different, permuted pairs."""
        slot_bits = min(bits, max(1, len(left).bit_length()))
        shift = np.uint64(bits - slot_bits)
        used = np.bincount((left >> shift).astype(np.int64), minlength=1 << slot_bits)
        rest = left & ((np.uint64(1) << shift) - np.uint64(1))
        return cls(bits, slot_bits, _narrow(used), _narrow(rest), _narrow(right), _narrow(counts))

    def sorted_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The permuted pairs, in order, and their counts."""
        slots = np.repeat(np.arange(len(self.used), dtype=np.uint64), self.used)
        left = slots << np.uint64(self.bits - self.slot_bits) | self.rest.astype(np.uint64)
        return left, self.right.astype(np.uint64), self.counts.astype(np.int64)

    def to_bytes(self) -> bytes:
        arrays = (self.used, self.rest, self.right, self.counts)
        head = np.array([self.bits, self.slot_bits, len(self.rest), *[a.itemsize for a in arrays]], dtype=np.int64)
        return b"".join([head.tobytes(), *[a.tobytes() for a in arrays]])

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits, slot_bits, n, *widths = (int(v) for v in np.frombuffer(data, dtype=np.int64, count=7))
        at, arrays = 56, []
        for size, width in zip((1 << slot_bits, n, n, n), widths):
            arrays.append(np.frombuffer(data, dtype=f"u{width}", count=size, offset=at))
            at += size * width
        return cls(bits, slot_bits, *arrays)


def merged(filters: list[QuotientFilter]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Permuted pairs of all filters with their total counts, in order."""
    parts = [f.sorted_pairs() for f in filters]
    return sum_sorted(*[np.concatenate(arrays) for arrays in zip(*parts)])
