"""The perfect binary Golay code (23, 12) as a hash that tolerates bit errors.

Every 23-bit word lies within three bits of exactly one of 4,096 codewords.  The
keys of a word are the codewords nearest to it and to each of its one-bit
neighbours: one key, or six.  Two words that differ in at most two bits share a
neighbour, or one is the other's neighbour, and so they share a key.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
LENGTH, CHECK_BITS = 23, 11


def remainder(word: int) -> int:
    """``word`` modulo the generator polynomial: its 11-bit syndrome."""
    for shift in reversed(range(LENGTH - CHECK_BITS)):
        if word >> (shift + CHECK_BITS) & 1:
            word ^= GENERATOR << shift
    return word


@lru_cache(maxsize=None)
def _tables(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the upper 12 bits, and per syndrome up to six error patterns.

    ``width`` is the number of bits in use; the bits above them are always zero.
    """
    upper = np.array([remainder(i << CHECK_BITS) for i in range(1 << (LENGTH - CHECK_BITS))])
    nearest = {}
    for weight in range(4):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << b for b in bits)
            nearest[remainder(error)] = error
    flips = [0] + [1 << b for b in range(width)]
    rows = [sorted({flip ^ nearest[syndrome ^ remainder(flip)] for flip in flips})
            for syndrome in range(1 << CHECK_BITS)]
    size = max(map(len, rows))
    return upper, np.array([row + [-1] * (size - len(row)) for row in rows])


def codeword_keys(words: np.ndarray, width: int = LENGTH) -> np.ndarray:
    """Keys of each word as a row of 12-bit codeword numbers, padded with -1."""
    upper, errors = _tables(width)
    words = words.astype(np.int64)
    found = errors[upper[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))]
    return np.where(found < 0, -1, (words[:, None] ^ found) >> CHECK_BITS)
