"""Multikey quicksort of word suffixes, for counting the phrases they begin with."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def frequent_prefixes(columns: np.ndarray, weights: np.ndarray, least: int, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The word sequences that suffixes begin with and how often they do.

    ``columns[d]`` holds the word at depth ``d`` of every suffix, 0 after its
    end, and ``weights`` how many suffixes a row stands for. Pointers to the
    rows are parted three ways around a pivot word; those equal to it are
    parted further by the next word, so that the size of an equal part is a
    count. Parts of fewer than ``least`` suffixes are given up, but for depths
    up to ``shared``, of which other tasks hold more. Yields a row that begins
    with the sequence, its length and its count.
    """
    parts = [(np.arange(columns.shape[1]), 0, int(weights.sum()))]
    while parts:
        pointers, depth, size = parts.pop()
        words = columns[depth][pointers]
        pivot = words[len(words) // 2]
        equal = words == pivot
        if not equal.all():
            below = words < pivot
            for side in (below, ~(below | equal)):
                other = pointers[side]
                if len(other):
                    weight = int(weights[other].sum())
                    if weight >= least or shared[other].max() > depth:
                        parts.append((other, depth, weight))
            pointers = pointers[equal]
            size = int(weights[pointers].sum())
        if not pivot or (size < least and shared[pointers[0]] <= depth):
            continue
        if depth:
            yield int(pointers[0]), depth + 1, size
        if depth + 1 < len(columns):
            parts.append((pointers, depth + 1, size))
