"""Suffix sorting and a compressed full-text index over sequences of word numbers."""

from __future__ import annotations

import numpy as np


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of `symbols` (0 and up), by their first `depth` items at least.

    Ranks of single symbols are packed three to a key and sorted, then the ranks so found, each covering three
    times as many items. From about two million symbols on, only two ranks fit into a key. After the first sort only
    suffixes that are still tied take part.
    """
    n = len(symbols)
    bits = int(max(n, symbols.max(initial=0)) + 1).bit_length()
    packed = 3 if 3 * bits <= 63 else 2
    padded = np.zeros(n + packed - 1, np.int64)
    padded[:n] = symbols + 1
    keys = padded[:n].copy()
    for k in range(1, packed):
        keys = (keys << bits) | padded[k : n + k]
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(n, bool)
    new[1:] = ordered[1:] != ordered[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    covered = packed
    while covered < depth:
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)  # places in the order whose suffix has an equal neighbour
        if not len(at):
            break
        padded = np.zeros(n + (packed - 1) * covered, np.int64)
        padded[:n] = rank + 1
        suffix = order[at]
        keys = padded[suffix]
        for k in range(1, packed):
            keys = (keys << bits) | padded[suffix + k * covered]
        by = np.argsort(keys)
        order[at] = suffix[by]
        keys = keys[by]
        fresh = np.ones(len(at), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        new[at] = fresh
        rank[order[at]] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        covered *= packed
    return order


class WaveletTree:
    """Counts of any symbol before any place of a sequence, from one bit per place and level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            bits = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            bits[: (len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            bits = bits.view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))[:-1]
            self.levels.append((shift, bits, before.astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(n_symbols)
        self.start = self._descend(every, np.zeros(n_symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, before, zeros in self.levels:
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(bits[block] & below)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        return self._descend(symbol, at) - self.start[symbol]


class FullTextIndex:
    """FM-index: the Burrows-Wheeler transform of a text in a wavelet tree, searched from the last word to the first.

    Finds patterns of up to `depth` words. The text ends with symbol 0.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.order = sort_suffixes(text, depth)
        n_symbols = int(text.max(initial=0)) + 1
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=n_symbols)))
        self.tree = WaveletTree(text[self.order - 1], n_symbols)

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the suffixes that begin with a pattern to those that begin with a word and then the pattern."""
        return self.first[word] + self.tree.rank(word, low), self.first[word] + self.tree.rank(word, high)
