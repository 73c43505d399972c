"""Decoding with the perfect binary Golay code: every 23-bit word lies within three bits of exactly one codeword."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The check bits of each 12-bit message, and the error of three bits at most behind each remainder."""
    checks = np.array([_remainder(m << CHECK_BITS) for m in range(1 << (LENGTH - CHECK_BITS))], np.int64)
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(4):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << b for b in bits)
            errors[_remainder(error)] = error
    return checks, errors


def nearest(words: np.ndarray) -> np.ndarray:
    """The index, 0 to 4095, of the codeword nearest to each 23-bit word."""
    checks, errors = _tables()
    remainder = checks[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words ^ errors[remainder]) >> CHECK_BITS


def nearby(words: np.ndarray, bits: int) -> np.ndarray:
    """For each word, the codeword indices nearest to it and to each word that differs in one of its lowest ``bits`` bits.

    One row per word; an index may repeat in a row. Two words that differ in
    two of those bits at most share an index, that of a word between them.
    """
    flips = np.array([0, *(1 << b for b in range(bits))], np.int64)
    return nearest(words[:, None] ^ flips[None, :])
