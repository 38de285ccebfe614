"""Hashes of words and word windows, for whole texts inside Python workers."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers that set the places of a window apart.
PLACES = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """Words as UTF-8; ``bytes.split`` parts them at blanks and at the characters 9 to 13, and nowhere else."""
    return text.encode().split() if text else []


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """One well-mixed hash for each run of ``n`` words."""
    count = max(0, len(hashes) - n + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(n):
        mixed += hashes[i : i + count] * PLACES[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= PLACES[-1]
    return mixed ^ (mixed >> np.uint64(29))
