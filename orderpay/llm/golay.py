"""Fuzzy keys from the binary Golay code of length 23.

The code has 4096 codewords, and every 23-bit word lies within three bits of
exactly one of them.  The keys of a word are the codewords within four bits:
six for most words, one for the others.  Two words that differ in at most one
bit therefore always share a key, the codeword nearest to either of them.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the message bits, and per syndrome its errors and their number."""
    remainders = np.zeros(1 << (LENGTH - CHECK_BITS), np.int64)
    for message in range(len(remainders)):
        rest = message << CHECK_BITS
        for shift in range(LENGTH - CHECK_BITS - 1, -1, -1):
            if rest >> (shift + CHECK_BITS) & 1:
                rest ^= GENERATOR << shift
        remainders[message] = rest
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for places in combinations(range(LENGTH), weight):
            error = sum(1 << p for p in places)
            syndrome = remainders[error >> CHECK_BITS] ^ (error & ((1 << CHECK_BITS) - 1))
            found[syndrome].append(error)
    errors = np.zeros((len(found), max(map(len, found))), np.int64)
    for syndrome, own in enumerate(found):
        errors[syndrome, : len(own)] = own
    return remainders, errors, np.array([len(own) for own in found])


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 23-bit word the 12-bit indices of its near codewords, nearest first, and how many count.

    Indices beyond a word's number are to be ignored.
    """
    remainders, errors, counts = _tables()
    words = words.astype(np.int64)
    syndromes = remainders[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words[:, None] ^ errors[syndromes]) >> CHECK_BITS, counts[syndromes]
