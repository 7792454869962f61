"""Matching statistics of a text against the rest of itself.

The Burrows-Wheeler transform of a repetitive text falls into few runs of
equal characters. Where a run begins, the match with the preceding suffix is
measured and sampled; everywhere else it is the match one position to the
left, less one. Reading the text from sample to sample therefore gives the
longest match of every position.
"""

from __future__ import annotations

import numpy as np

PACKED_BITS = 21  # below 2**21 positions a key and its place share one 63-bit number


def _sorted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``key`` and the sorted key."""
    if len(key) >= 1 << PACKED_BITS or (len(key) and key.max() >= 1 << 63 - PACKED_BITS):
        order = np.argsort(key)
        return order, key[order]
    packed = np.sort((key << PACKED_BITS) | np.arange(len(key)))
    return packed & ((1 << PACKED_BITS) - 1), packed >> PACKED_BITS


class RunLengthIndex:
    """Suffix order, runs and samples of ``text``.

    Symbols are small positive numbers. Zero may separate parts of the text;
    only matches that end before a zero have a meaning.
    """

    def __init__(self, text: np.ndarray):
        self.size = n = len(text)
        used = np.bincount(text, minlength=1) > 0
        used[0] = True
        bits = int(used.sum() - 1).bit_length() or 1
        self.first = first = 2 * PACKED_BITS // bits  # symbols sorted at once in the first round
        dense = (np.cumsum(used) - 1).astype(np.int32)[text]
        self.text = text = np.concatenate([dense, np.zeros(first, np.int32)])
        word = np.zeros(n, np.int64)
        for i in range(first):
            word = (word << bits) | text[i:i + n]
        order, word = _sorted(word)
        order = order.astype(np.int32)
        starts = np.concatenate([[True], word[1:] != word[:-1]])
        rank = np.empty(n, np.int32)
        rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n, dtype=np.int32), 0))
        self.ranks = [(first, rank.copy())]
        # double the sorted length; positions already alone in their class are done
        left, length = self._unresolved(order, starts), first
        del word, order
        while len(left):
            order, key = _sorted(self._pairs(rank, left, length))
            starts = np.concatenate([[True], key[1:] != key[:-1]])
            left = left[order]
            del order, key  # a text's arrays are large: none is held longer than needed
            old = rank[left]
            at = np.arange(len(left), dtype=np.int32)
            old_starts = np.concatenate([[True], old[1:] != old[:-1]])
            rank[left] = old + np.maximum.accumulate(np.where(starts, at, 0)) - np.maximum.accumulate(np.where(old_starts, at, 0))
            length *= 2
            self.ranks.append((length, rank.copy()))
            left = self._unresolved(left, starts)
        self.suffixes = np.empty(n, np.int32)
        self.suffixes[rank] = np.arange(n, dtype=np.int32)

        # run-compressed transform: the runs' first suffixes are sampled
        before = np.where(self.suffixes > 0, self.text[self.suffixes - 1], -1)
        heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        self.run_symbols, self.run_heads = before[heads], heads
        self.samples = self.suffixes[heads]
        self.sampled_matches = np.concatenate([[0], self._common(self.samples[1:], self.suffixes[heads[1:] - 1])])

    @staticmethod
    def _pairs(rank: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
        """The rank of each position in ``left`` and that of the one ``length`` further on, as one number."""
        pairs = rank[left].astype(np.int64) * (len(rank) + 1)
        inside = left < len(rank) - length
        pairs[inside] += rank[left[inside] + length] + 1
        return pairs

    @staticmethod
    def _unresolved(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
        alone = starts & np.append(starts[1:], True)
        return order[~alone]

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes at ``a`` and ``b`` have in common."""
        a, b = a.copy(), b.copy()
        begin = a.copy()
        for length, rank in reversed(self.ranks):
            inside = (a < self.size) & (b < self.size)
            step = length * (inside & (rank[np.minimum(a, self.size - 1)] == rank[np.minimum(b, self.size - 1)]))
            a += step
            b += step
        going = np.ones(len(a), bool)
        for _ in range(self.first):
            going &= (a < self.size) & (b < self.size)
            going &= self.text[np.minimum(a, self.size)] == self.text[np.minimum(b, self.size)]
            a += going
            b += going
        return a - begin

    def longest_matches(self) -> np.ndarray:
        """For every position the longest match that starts anywhere else."""
        order = np.argsort(self.samples)
        samples, matches = self.samples[order], self.sampled_matches[order]
        runs = np.diff(np.append(samples, self.size))
        # position 0 begins a run of its own, so every position has a sample before it
        preceding = np.repeat((matches + samples).astype(np.int32), runs) - np.arange(self.size, dtype=np.int32)
        by_rank = preceding[self.suffixes]
        best = np.maximum(by_rank, np.append(by_rank[1:], 0))
        found = np.empty(self.size, np.int32)
        found[self.suffixes] = best
        return found
