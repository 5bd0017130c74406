"""An FM-index over sequences of words, with a wavelet matrix of bit vectors.

Built for patterns of a bounded length: suffixes are sorted by their first
words only, which keeps backward search exact for patterns no longer than that.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        packed = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8))
        self.words = packed.view(np.uint64)
        ones = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.before = np.append(0, ones[:-1])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` bits are set."""
        word = ends >> 6
        mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts how often a symbol occurs in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        bits_needed = max(1, int(size - 1).bit_length())
        for bit in reversed(range(bits_needed)):
            bits = (symbols >> bit) & 1
            self.levels.append((bit, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

        symbols = np.arange(size)
        self.starts = np.zeros(size, np.int64)
        self.starts = self._follow(symbols, self.starts)

    def _follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, vector, zeros in self.levels:
            ones = vector.ones(places)
            places = np.where((symbols >> bit) & 1, zeros + ones, places - ones)
        return places

    def counts(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``ends`` ones of the sequence."""
        return self._follow(symbols, ends) - self.starts[symbols]


class FMIndex:
    """Finds all places of patterns of at most ``longest`` symbols.

    ``text`` holds symbols from 1 to ``size`` - 1, with 0 between sequences and
    at the end.
    """

    def __init__(self, text: np.ndarray, size: int, longest: int):
        ranks = text.astype(np.int64)
        sorted_symbols = 1
        while sorted_symbols < longest:
            following = np.append(ranks[sorted_symbols:], np.zeros(min(sorted_symbols, len(ranks)), np.int64))
            pairs = ranks * (int(ranks.max()) + 1) + following[: len(ranks)]
            ranks = np.unique(pairs, return_inverse=True)[1]
            sorted_symbols *= 2
        self.places = np.argsort(ranks, kind="stable")
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=size)))
        self.wavelet = WaveletMatrix(text[self.places - 1], size)

    def repeats(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows of ``patterns`` that occur more than once, and their ranges of ``places``.

        Backward search adds one symbol at a time on the left and gives up on
        patterns whose range has shrunk to a single place.
        """
        rows = np.arange(len(patterns))
        starts, ends = self.first[patterns[:, -1]], self.first[patterns[:, -1] + 1]
        for column in reversed(range(patterns.shape[1])):
            if column < patterns.shape[1] - 1:
                symbols = patterns[rows, column]
                starts = self.first[symbols] + self.wavelet.counts(symbols, starts)
                ends = self.first[symbols] + self.wavelet.counts(symbols, ends)
            several = ends - starts > 1
            rows, starts, ends = rows[several], starts[several], ends[several]
        return rows, starts, ends
