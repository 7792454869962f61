"""Finding the passages of benchmark items in documents by winnowing.

Every window of ten words is known by one fingerprint: the least hash among
the shorter word sequences inside it. Neighbouring windows mostly share it, so
that items leave few fingerprints, and a window that stands in an item and in
a document has the same one in both. Documents therefore look at a window only
if its fingerprint may be an item's. Such hits are extended to the whole
window and joined to the windows of the items.

An item of fewer than ten words is one window of its own length, and documents
are searched for windows of each length that occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.llm.batches import materialise
from rateloom.llm.bit_filter import bit_filter, may_hold
from rateloom.llm.words import Words, sequence_hashes, text_blocks

WINDOW = 10
# letters, digits and everything beyond ASCII
PART_OF_WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
KEY = ["size", "fingerprint", "window"]
HITS = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.int64())]))


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """For every ``size`` words in a row the least hash of the sequences of half that length in them."""
    grams = sequence_hashes(words, (size + 1) // 2)
    inside = size // 2 + 1
    if len(grams) < inside:
        return np.zeros(0, np.uint64)
    least = grams[:len(grams) - inside + 1]
    for i in range(1, inside):
        least = np.minimum(least, grams[i:i + len(least)])
    return least


def _windows(words: Words, hashes: np.ndarray, size: int, chosen=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and hash of the windows that lie in one text and that ``chosen`` takes."""
    prints = fingerprints(hashes, size)
    inside = words.text[:len(prints)] == words.text[size - 1:size - 1 + len(prints)]
    at = np.flatnonzero(inside if chosen is None else inside & chosen(prints))
    found = np.full(len(at), size, np.uint64)
    if len(at):
        found = sequence_hashes(hashes, size)[at]
    return at, prints[at], found


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of every item: ``item_id, size, fingerprint, window``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch):
                words = Words(texts, PART_OF_WORD)
                hashes, sizes = words.hashes(), np.minimum(words.counts, window)
                for size in np.unique(sizes[sizes > 0]):
                    at, prints, found = _windows(words, hashes, size)
                    own = sizes[words.text[at]] == size
                    yield pa.RecordBatch.from_arrays([
                        batch.column("item_id").take(pa.array(first + words.text[at[own]])), pa.array(np.full(own.sum(), size, np.int32)),
                        pa.array(prints[own].view(np.int64)), pa.array(found[own].view(np.int64))], ["item_id", *KEY])

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return rows.mapInArrow(cut, "item_id string, size int, fingerprint long, window long").distinct()


def _search(docs: DataFrame, bits: np.ndarray, sizes: list[int]) -> DataFrame:
    """Number of words of every row of ``docs`` (``row, text``), and its windows whose fingerprint may be an item's."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch):
                words = Words(texts, PART_OF_WORD)
                hashes = words.hashes()
                found = [(at, np.full(len(at), size, np.int32), prints, window) for size in sizes
                         for at, prints, window in [_windows(words, hashes, size, lambda p: may_hold(bits, p))]]
                at, size, prints, window = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.uint64)] * 4
                at = at.astype(np.int64)
                order = np.argsort(at, kind="stable")
                at, text = at[order], words.text[at[order]]
                start = at - (np.cumsum(words.counts) - words.counts)[text]
                hits = pa.StructArray.from_arrays(
                    [pa.array(start), pa.array(size[order].astype(np.int32)), *(pa.array(x[order].view(np.int64)) for x in (prints, window))], fields=list(HITS.value_type))
                offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(first, len(texts)), pa.array(words.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), hits)], ["row", "n_words", "hits"])

    return docs.mapInArrow(look, "row long, n_words long, hits array<struct<start:long,size:int,fingerprint:long,window:long>>")


def find_passages(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with the words that windows of items cover, and those items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; a null text has no words, and rows that repeat are judged each on
    its own. An item without an id marks words but is not named. Returns
    ``doc_id, n_words, n_hit`` and ``items``, the sorted ids as text.
    """
    # which items hold a window, in three numbers: windows of the same items are told apart no further
    held = materialise(spark, item_windows(items, window), "item-windows")
    who = F.col("item_id")
    groups = held.groupBy(*KEY).agg(F.xxhash64(F.bit_xor(F.xxhash64(who)), F.bit_xor(F.xxhash64(who, F.lit(1))), F.count("*")).alias("holders"))
    groups = materialise(spark, groups, "item-window-groups")
    one = groups.groupBy("holders").agg(F.min(F.struct(*KEY)).alias("w")).select("holders", "w.*")
    members = one.join(held, KEY).where(who.isNotNull()).select("holders", "item_id")

    rows = materialise(spark, docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered")
    sizes = sorted(r["size"] for r in held.select("size").distinct().collect())  # at most `window` of them
    searched = materialise(spark, _search(rows.select("row", "text"), bit_filter(held, "fingerprint"), sizes), "searched")
    hits = searched.select("row", F.inline("hits")).join(groups, KEY).select("row", "start", (F.col("start") + F.col("size")).alias("end"), "holders")

    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    marked = materialise(spark, hits.withColumn("new", new).groupBy("row").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("holders")).alias("found")), "marked")
    # documents with the same passages share the work of naming the items
    named = marked.select("found").distinct().select("found", F.explode("found").alias("holders")).join(members, "holders").groupBy("found").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    marked = marked.join(named, "found", "left").select("row", "n_hit", "items")
    return rows.select("row", "doc_id").join(searched.select("row", "n_words"), "row").join(marked, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
