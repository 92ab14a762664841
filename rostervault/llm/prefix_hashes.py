"""Polynomial hashes of all prefixes of a text, modulo the Mersenne prime 2^61 - 1.

Entry n of the array is the sum of (code point + 1) * base^i over the first n code points. The
difference of two entries is the hash of the span between them, times a power of the base, so any
two spans can be compared in constant time. For a random base, the collision probability for two
different spans of n code points is at most n / 2^61.
"""

from bisect import bisect_left
from collections.abc import Callable
from functools import cache

import numpy as np

PRIME = (1 << 61) - 1
BASE = 0x1B87_3593_CC9E_2D51

# Multiply in three 21-bit limbs so that sums over a chunk stay below the prime.
_LIMB_BITS = 21
_LIMB_SHIFTS = np.arange(3, dtype=np.uint64)[:, None] * _LIMB_BITS
_CHUNK_SIZE = 1 << 16


class PrefixHashes:
    """Prefix hashes of a text, used to compare spans without the text itself."""

    def __init__(self, prefixes: np.ndarray):
        self.prefixes = prefixes
        self.length = len(prefixes) - 1

    @classmethod
    def of(cls, text: str | None) -> "PrefixHashes":
        codes = np.frombuffer((text or "").encode("utf-32-le"), "<u4") + np.uint64(1)
        prefixes = np.zeros(len(codes) + 1, np.uint64)
        for start in range(0, len(codes), _CHUNK_SIZE):
            chunk = codes[start : start + _CHUNK_SIZE]
            sums = _from_limbs((_power_limbs()[:, : len(chunk)] * chunk).cumsum(axis=1))
            if start:
                sums = _reduce_mod_prime(
                    _multiply_mod_prime(sums, pow(BASE, start, PRIME)) + prefixes[start]
                )
            prefixes[start + 1 : start + 1 + len(chunk)] = sums
        return cls(prefixes.view(np.int64))

    @property
    def digest(self) -> str:
        """The length and hash of the full text, as 24 hexadecimal digits."""
        return f"{self.length:08x}{self.prefixes[-1]:016x}"

    def span_equals(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether both spans are in bounds and equal."""
        in_bounds = 0 <= length <= self._room(start, other, other_start, 1)
        return in_bounds and not self._differs(start, other, other_start)(length)

    def extension(
        self, start: int, other: "PrefixHashes", other_start: int, step: int = 1
    ) -> int:
        """Return the longest common extension in code points, going backward if ``step`` is -1."""
        lengths = range(
            step, step * (self._room(start, other, other_start, step) + 1), step
        )
        return bisect_left(lengths, True, key=self._differs(start, other, other_start))

    def _room(
        self, start: int, other: "PrefixHashes", other_start: int, step: int
    ) -> int:
        max_backward = min(start, other_start)
        max_forward = min(self.length - start, other.length - other_start)
        return (
            -1
            if min(max_backward, max_forward) < 0
            else max_forward if step > 0 else max_backward
        )

    def _differs(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> Callable[[int], bool]:
        hash_at = self.prefixes.item
        other_hash_at = other.prefixes.item
        shift = pow(BASE, other_start - start, PRIME)

        def differs(length: int) -> bool:
            shifted = (hash_at(start + length) - hash_at(start)) * shift
            return (
                shifted
                - other_hash_at(other_start + length)
                + other_hash_at(other_start)
            ) % PRIME != 0

        return differs


@cache
def _power_limbs() -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < _CHUNK_SIZE:
        powers = np.concatenate(
            [powers, _multiply_mod_prime(powers, pow(BASE, len(powers), PRIME))]
        )
    return _to_limbs(powers)


def _to_limbs(values: np.ndarray) -> np.ndarray:
    return values >> _LIMB_SHIFTS & (1 << _LIMB_BITS) - 1


def _from_limbs(limbs: np.ndarray) -> np.ndarray:
    """Combine limbs modulo the prime, where multiplying by a power of two is a 61-bit rotation."""
    return _reduce_mod_prime(
        (limbs << _LIMB_SHIFTS & PRIME | limbs >> 61 - _LIMB_SHIFTS).sum(axis=0)
    )


def _reduce_mod_prime(values: np.ndarray) -> np.ndarray:
    folded = (values & PRIME) + (values >> 61)
    # Unsigned subtraction wraps around wherever the value is already below the prime.
    return np.minimum(folded, folded - PRIME)


def _multiply_mod_prime(values: np.ndarray, factor: int) -> np.ndarray:
    multiples = np.array(
        [(factor << _LIMB_BITS * limb) % PRIME for limb in range(3)], np.uint64
    )
    return _from_limbs(_to_limbs(multiples) @ _to_limbs(values))
