"""Grouping the words of a corpus that differ by one edit.

Words within an edit of each other have nearly the same letters, so they lie
close together in a k-d tree over letter counts. The upper part of each tree,
one for each word length, deals the words to cells of bounded size. A word is
sent to the cells of its own length and of the next that its edits may reach,
and searched for in the lower part of the tree that is built there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm.batches import materialise, texts_of
from rateloom.llm.letter_tree import LetterTree, Splits, letter_counts, letters
from rateloom.llm.words import LOWER
from rateloom.operators.joins import lookup

CELL_WORDS = 1 << 14
SAMPLED_WORDS = 200_000  # words that the upper trees are laid out by; any layout gives the same result
COUNTED = 300_000  # distinct words that a task counts before it sends them on
WORD = re.compile(r"[a-zÀ-ÿ]+")


def count_words(docs: DataFrame) -> DataFrame:
    """Every run of Latin-1 letters in ``text``, A-Z lower-cased, and how often it occurs: ``word, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in texts_of(batch.column("text")):
                found.update(WORD.findall(text.translate(LOWER).decode()))
                if len(found) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys()), pa.array(found.values())], ["word", "n"])
                    found = Counter()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found.keys()), pa.array(found.values())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _layout(words: DataFrame) -> dict[int, tuple[int, Splits]]:
    """For each word length the number of its first cell and the splits that lead to its cells."""
    sizes = {r["length"]: r["n"] for r in words.groupBy("length").agg(F.count("*").alias("n")).collect()}
    large = [length for length, n in sizes.items() if n > CELL_WORDS]
    share = -(-sum(sizes[length] for length in large) // SAMPLED_WORDS)
    sample = words.where(F.col("length").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(max(share, 1))) == 0)).select("length", "word").toArrow()
    length_of, sampled = sample.column("length").to_numpy(), np.array(sample.column("word").to_pylist(), object)
    layout, first = {}, 0
    for length, n in sorted(sizes.items()):
        some = sampled[length_of == length]
        splits = Splits(letter_counts(letters(some.astype(bytes), length)) if len(some) else np.zeros((0, 1)), -(-n // CELL_WORDS))
        layout[length] = (first, splits)
        first += len(splits.cell)
    return layout


def _by_length(words: list[bytes], n: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    sizes = np.array([len(w) for w in words])
    for length in np.unique(sizes):
        at = np.flatnonzero(sizes == length)
        yield int(length), np.array([words[i] for i in at]), n[at]


def _dealt(words: DataFrame, layout: dict[int, tuple[int, Splits]]) -> DataFrame:
    """Every word in its own cell (``asks`` 0) and in the others that it has to be searched for."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some, n in _by_length(batch.column("word").to_pylist(), batch.column("n").to_numpy()):
                counts = letter_counts(letters(some, length))
                first, splits = layout[length]
                home = np.zeros(len(some), np.int64)
                for cell, rows in splits.visits(counts, 0, 0):
                    home[rows] = cell
                    yield _dealt_rows(first + cell, 0, some[rows], n[rows])
                for cell, rows in splits.visits(counts, 1, 1):
                    rows = rows[home[rows] < cell]  # of two cells the one asks the other
                    yield _dealt_rows(first + cell, 1, some[rows], n[rows])
                if length + 1 in layout:
                    first, splits = layout[length + 1]
                    for cell, rows in splits.visits(counts, 1, 0):
                        yield _dealt_rows(first + cell, 1, some[rows], n[rows])

    return words.select("word", "n").mapInArrow(deal, "cell int, asks int, word binary, n long")


def _dealt_rows(cell: int, asks: int, words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(words), cell, np.int32)), pa.array(np.full(len(words), asks, np.int32)),
        pa.array(words.tolist(), pa.binary()), pa.array(n)], ["cell", "asks", "word", "n"])


def _summary(words: np.ndarray, near: np.ndarray, near_n: np.ndarray) -> pa.RecordBatch:
    """For each of ``words`` the number of its near words and the most frequent one."""
    order = np.lexsort((near, -near_n, words))
    words, near, near_n = words[order], near[order], near_n[order]
    first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    return pa.RecordBatch.from_arrays([
        pa.array(words[first].tolist(), pa.binary()), pa.array(np.diff(np.append(first, len(words)))),
        pa.array(near[first].tolist(), pa.binary()), pa.array(near_n[first])], ["word", "n_near", "form", "form_n"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[bytes], np.ndarray]]:
    """The rows in runs of one cell and one value of ``asks``."""
    for batch in batches:
        cell, asks, n = (batch.column(c).to_numpy() for c in ("cell", "asks", "n"))
        edges = [0, *(np.flatnonzero(np.diff(cell * 2 + asks)) + 1), len(n)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                yield int(cell[a]), int(asks[a]), batch.column("word").slice(a, b - a).to_pylist(), n[a:b].copy()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each cell, from rows sorted by cell with its own words first."""
    for _, rows in groupby(_runs(batches), key=itemgetter(0)):
        tree = None
        for asks, some in groupby(rows, key=itemgetter(1)):
            if not asks:
                _, _, words, n = zip(*some)
                words, n = np.array(list(chain.from_iterable(words))), np.concatenate(n)
                length = words.dtype.itemsize
                tree = LetterTree(words, length)
                for q, f in tree.near(words, length):
                    yield _summary(words[q], words[f], n[f])  # holds both directions
            elif tree is not None:
                for _, _, asking, asking_n in some:
                    for length, other, other_n in _by_length(asking, asking_n):
                        for q, f in tree.near(other, length):
                            yield _summary(other[q], words[f], n[f])
                            yield _summary(words[f], other[q], other_n[q])


def spelling_variants(spark: SparkSession, docs: DataFrame, shortest: int = 5, least: int = 3, dominance: int = 2) -> DataFrame:
    """The words of a corpus with their more frequent spellings.

    Words are runs of Latin-1 letters in ``text``, A-Z lower-cased, of at
    least ``shortest`` letters and ``least`` occurrences; a null text has
    none. Two are near if one inserted, deleted or replaced letter makes them
    equal. A word's ``form`` is its most frequent near word (the first in
    code-point order on ties), if that is at least ``dominance`` times as
    frequent. ``root`` follows forms to the last. Returns ``word, form, root,
    n, n_near, form_n``.
    """
    words = count_words(docs).where((F.col("n") >= least) & (F.length("word") >= shortest))
    words = materialise(spark, words.select(F.encode("word", "ISO-8859-1").alias("word"), F.length("word").alias("length"), "n"), "words")
    layout = _layout(words)
    cells = max(1, sum(len(splits.cell) for _, splits in layout.values()))
    found = _dealt(words, layout).repartitionById(cells, "cell").sortWithinPartitions("cell", "asks").mapInArrow(
        _search, "word binary, n_near long, form binary, form_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    best = best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))
    follows = F.col("form_n") >= dominance * F.col("n")
    table = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("form")).alias("form"), F.when(follows, F.col("form_n")).alias("form_n"))
    table = materialise(spark, table, "word-forms")

    roots = materialise(spark, table.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    moved = True
    while moved:  # each pass doubles the steps taken at once; frequencies grow along a chain, so it ends
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialise(spark, lookup(roots, further, ["root"]).select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        moved = not steps.where("moved").isEmpty()
        roots = steps.select("word", "root")
    text = {c: F.decode(c, "ISO-8859-1").alias(c) for c in ("word", "form", "root")}
    return lookup(table, roots, ["word"]).withColumn("root", F.coalesce("root", "word")).select(
        *text.values(), "n", "n_near", "form_n")
