"""Suffix arrays and a compressed full-text index over sequences of word numbers."""

from __future__ import annotations

import numpy as np


def suffix_order(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``tokens`` sorted by the first ``depth`` tokens, and the suffixes' ranks.

    Ranks of prefixes of length k give those of length 2k, so few rounds suffice; suffixes that
    agree that far share a rank.
    """
    rank, k = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1, 1
    while k < depth:
        step = min(k, depth - k)
        nxt = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])
        rank, k = np.unique(rank * (len(tokens) + 2) + nxt, return_inverse=True)[1].astype(np.int64) + 1, k + step
    return np.argsort(rank, kind="stable"), rank


class WaveletMatrix:
    """Counts of any symbol before any place, from one packed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        left = symbols
        for bit in range(self.bits - 1, -1, -1):
            ones = (left >> bit & 1).astype(bool)
            packed = np.packbits(np.concatenate([ones, np.zeros(64 + -len(ones) % 64, bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1].astype(np.int32)
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            left = np.concatenate([left[~ones], left[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        start, end = np.zeros_like(places), places
        for bit, packed, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            s, e = _ones(packed, before, start), _ones(packed, before, end)
            start, end = np.where(one, zeros + s, start - s), np.where(one, zeros + e, end - e)
        return end - start


def _ones(packed: np.ndarray, before: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Set bits before each place: those of whole 64-bit words, and of the word that holds it."""
    word = places >> 6
    below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
    return before[word] + np.bitwise_count(packed[word] & below)


class FMIndex:
    """Finds which words recur in ``tokens``, by backward search for sequences of up to ``depth`` words.

    It holds the wavelet matrix and, in the order of the sorted suffixes, one label for each token, but no suffix array.
    The last token must be a mark that no sequence looked up holds.
    """

    def __init__(self, tokens: np.ndarray, labels: np.ndarray, depth: int) -> None:
        order, _ = suffix_order(tokens, depth)
        self.wavelets = WaveletMatrix(tokens[order - 1])
        self.labels = labels[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(tokens))])

    def matches(self, tokens: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics: how many words up to and including each end occur in two places or more, ``most`` at most.

        Also the part of ``labels`` that belongs to these places, as its start and end.
        """
        length, low, high = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64), np.full(len(ends), len(self.labels), np.int64)
        going = np.arange(len(ends))
        for n in range(most):
            word = tokens[ends[going] - n]
            start, end = (self.first[word] + self.wavelets.rank(word, edge[going]) for edge in (low, high))
            again = end - start > 1
            going = going[again]
            length[going], low[going], high[going] = n + 1, start[again], end[again]
        return length, low, high

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest label of each part; the parts must belong to sequences of one length, so that no two overlap."""
        starts, at, which = np.unique(low, return_index=True, return_inverse=True)
        edges = np.stack([starts, high[at]], axis=1).ravel()
        return np.minimum.reduceat(np.append(self.labels, 0), edges)[::2][which] if len(low) else low
