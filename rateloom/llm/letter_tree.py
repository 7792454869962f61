"""K-d trees over the letter counts of words.

A word of Latin-1 letters is a point with one coordinate for each letter. One
replaced letter moves it by one up and one down, one inserted letter by one
up. A search therefore enters only the boxes within that reach of its word;
what it finds there has about the right letters, and their order is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LETTERS = 26 + 64  # a to z and U+00C0 to U+00FF
LEAF = 24  # words in a leaf, at most, if their letters differ
CHECKED = 1 << 24  # letters or pairs compared at once
_RANDOM = np.random.Generator(np.random.PCG64(11))
_BITS = np.uint64(1) << _RANDOM.integers(0, 64, (LETTERS, 8), dtype=np.uint64)


def letters(words: np.ndarray, length: int) -> np.ndarray:
    """The letters of byte strings of one length as numbers, a row for each word."""
    values = np.frombuffer(words.astype(f"S{length}").tobytes(), np.uint8).reshape(-1, length)
    return np.where(values < 128, values - 97, values - 166).astype(np.uint8)


def letter_counts(values: np.ndarray) -> np.ndarray:
    """How often each row holds each letter."""
    n, length = values.shape
    kind = np.uint8 if length < 256 else np.int32
    found = np.zeros((n, LETTERS), kind)
    step = max(1, CHECKED // 8 // max(LETTERS, length))
    for a in range(0, n, step):
        some = values[a:a + step]
        place = np.arange(len(some))[:, None] * LETTERS + some
        found[a:a + step] = np.bincount(place.ravel(), minlength=len(some) * LETTERS).reshape(-1, LETTERS)
    return found


def _signs(counts: np.ndarray) -> np.ndarray:
    """64 bits of every row, of which one flips when a count changes by one."""
    found = np.zeros(len(counts), np.uint64)
    for letter in range(LETTERS):
        column = counts[:, letter]
        for level in range(int(column.max(initial=0))):
            found ^= np.where(column > level, _BITS[letter, level % 8], np.uint64(0))
    return found


class Splits:
    """The upper part of a tree: it deals words of one length to cells.

    ``cut`` holds a letter and a count for every inner node, or None for a
    cell; a word with at most that count goes left.
    """

    def __init__(self, counts: np.ndarray, cells: int):
        self.cut: list[tuple[int, int, int, int] | None] = []
        self.cell: dict[int, int] = {}
        self._grow(counts, cells)

    def _grow(self, counts: np.ndarray, cells: int) -> int:
        node = len(self.cut)
        self.cut.append(None)
        split = best_split(counts) if cells > 1 else None
        if split is None:
            self.cell[node] = len(self.cell)
            return node
        letter, most = split
        left = counts[:, letter] <= most
        share = min(cells - 1, max(1, round(cells * left.mean())))
        a = self._grow(counts[left], share)
        b = self._grow(counts[~left], cells - share)
        self.cut[node] = (letter, most, a, b)
        return node

    def visits(self, counts: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell with the rows that may have words there by so many counts more and fewer."""
        n = len(counts)
        return self._visit(0, counts, np.arange(n), np.full(n, up, np.int32), np.full(n, down, np.int32), {}, {})

    def _visit(self, node, counts, rows, up, down, low, high):
        if not len(rows):
            return
        if self.cut[node] is None:
            yield self.cell[node], rows
            return
        letter, most, a, b = self.cut[node]
        for child, keep, up_left, down_left, lows, highs in sides(counts[rows, letter], letter, most, up, down, low, high):
            yield from self._visit((a, b)[child], counts, rows[keep], up_left, down_left, lows, highs)


def best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter whose counts differ most, and a count that halves the rows best; None if all are the same."""
    if len(counts) < 2:
        return None
    letter = int(np.argmax(counts.astype(np.float32).var(axis=0)))
    column = np.sort(counts[:, letter])
    if column[0] == column[-1]:
        return None
    middle = column[len(column) // 2]
    below, above = np.searchsorted(column, middle), np.searchsorted(column, middle, side="right")
    # the middle count goes to the side that leaves the halves more alike
    if below and (above == len(column) or abs(2 * below - len(column)) <= abs(2 * above - len(column))):
        return letter, int(column[below - 1])
    return letter, int(middle)


def sides(column, letter, most, up, down, low, high):
    """For both halves of a box the queries that still reach it and what is left of their reach.

    ``column`` holds the queries' counts of ``letter``. ``low`` and ``high``
    are the bounds of the box so far, whose distance is already taken off.
    """
    column = column.astype(np.int32)
    gone = np.maximum(column - high[letter], 0) if letter in high else 0
    left = down - (np.maximum(column - most, 0) - gone)
    keep = left >= 0
    yield 0, keep, up[keep], left[keep], low, {**high, letter: most}
    gone = np.maximum(low[letter] - column, 0) if letter in low else 0
    left = up - (np.maximum(most + 1 - column, 0) - gone)
    keep = left >= 0
    yield 1, keep, left[keep], down[keep], {**low, letter: most + 1}, high


class LetterTree:
    """A tree over the words of one length, for searches of that length or one less."""

    def __init__(self, words: np.ndarray, length: int):
        self.values = letters(words, length)
        self.counts = letter_counts(self.values)
        self.signs = _signs(self.counts)

    def near(self, words: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a word of the tree that are one edit apart."""
        values = letters(words, length)
        counts = letter_counts(values)
        signs = _signs(counts)
        longer = self.values.shape[1] - length
        n = len(words)
        check = _one_inserted if longer else _one_replaced
        held, size = [], 0
        step = max(1, CHECKED // self.values.shape[1] // 4)
        for queries, found in self._search(np.arange(len(self.values)), counts, signs, np.arange(n), np.full(n, 1, np.int32),
                                           np.full(n, 1 - longer, np.int32), {}, {}, 2 - longer):
            held.append((queries, found))
            size += len(queries)
            if size > step:
                yield from self._verified(held, values, check, step)
                held, size = [], 0
        if held:
            yield from self._verified(held, values, check, step)

    def _verified(self, held, values, check, step):
        queries, found = (np.concatenate(x) for x in zip(*held))
        for a in range(0, len(queries), step):
            q, f = queries[a:a + step], found[a:a + step]
            right = check(values[q], self.values[f])
            if right.any():
                yield q[right], f[right]

    def _search(self, points, counts, signs, rows, up, down, low, high, flips):
        """Split the points and follow the queries that reach each half, down to the leaves."""
        if not len(rows) or not len(points):
            return
        split = best_split(self.counts[points]) if len(points) > LEAF else None
        if split is None:
            step = max(1, CHECKED // 8 // len(rows))
            for a in range(0, len(points), step):
                some = points[a:a + step]
                alike = np.bitwise_count(signs[rows][:, None] ^ self.signs[some]) <= flips
                q, f = np.nonzero(alike)
                yield rows[q], some[f]
            return
        letter, most = split
        left = self.counts[points, letter] <= most
        for child, keep, up_left, down_left, lows, highs in sides(counts[rows, letter], letter, most, up, down, low, high):
            yield from self._search(points[~left if child else left], counts, signs, rows[keep], up_left, down_left, lows, highs, flips)


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is that of ``a`` with one more letter."""
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= a.shape[1]
