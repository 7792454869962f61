"""Finding and removing long byte strings that a corpus holds more than once.

Every window of ``length`` bytes is filed under the least hash of the short
strings inside it, so equal windows have the same key wherever they stand.
Neighbouring windows mostly share a key and form a segment.

1. Segments are counted by key and content. One whose key occurs only once
   holds no repeated window; one that is itself repeated holds nothing else.
   Left are keys with several different segments, and periodic text.
2. Those segments, each once, are gathered by key and joined into texts of
   bounded size. A run-length compressed index streams the longest match of
   every position and marks the windows that recur.
3. Keys with very many different segments (the rims of a passage that much
   of the corpus shares) are not gathered at all: their windows are counted
   by hash.
4. The marked windows go back to every place where their segment stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm.batches import long_array, materialise, slices, sorted_groups, texts_of, tidy
from rateloom.llm.hashing import INVERSE, mix, powers, prefix_sums, range_hashes
from rateloom.llm.run_length_index import RunLengthIndex

ANCHOR = 64  # bytes hashed for a key
INDEX_BYTES = 1 << 20  # text indexed together, about
HOT_SEGMENTS = 5000  # different segments of a key that are gathered, at most
SEGMENTS = "place long, key long, digest long, start int, windows int, inner boolean"
SPANS = "array<struct<start:int,end:int>>"


def _windows_least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring hashes."""
    least, have = hashes, 1
    while 2 * have <= width:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    rest = width - have
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def segments_of(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Keys, content hashes, first windows and window counts of the segments.

    Last, whether the string behind the key recurs so that windows of one
    segment may equal each other.
    """
    data = np.frombuffer(text, np.uint8)
    anchor = min(ANCHOR, length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    sums = prefix_sums(data)
    hashes = mix((sums[anchor:] - sums[:-anchor]) * powers(INVERSE, len(sums))[:len(sums) - anchor])
    key = _windows_least(hashes, length - anchor + 1)
    edges = np.flatnonzero(key[1:] != key[:-1]) + 1
    starts, ends = np.append(0, edges), np.append(edges, len(key))
    # a window that begins with the least string hands over to another one in the next window
    handed = np.append(0, np.cumsum(hashes[:len(key)] == key))
    inner = handed[ends - 1] > handed[starts]
    digests = range_hashes(sums, starts, ends + length - 1)
    return key[starts].view(np.int64), digests.view(np.int64), starts, ends - starts, inner


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            found = [segments_of(t, length) for t in texts_of(batch.column("text"))]
            place = np.repeat(long_array(batch, "place"), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), *map(pa.array, columns[:2]), *(pa.array(c.astype(np.int32)) for c in columns[2:4]),
                 pa.array(columns[4].astype(bool))], ["place", "key", "digest", "start", "windows", "inner"])

    return cut


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values start and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _recurring_windows(length: int):
    """Marks the windows of each segment that recur in the segments gathered with it."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket"]):
            texts = group.column("text").to_pylist()
            sizes = np.array([len(t) for t in texts])
            text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
            starts = np.cumsum(np.append(0, sizes[:-1] + 1))
            text[starts + sizes] = 0
            recurring = RunLengthIndex(text).longest_matches() >= length
            recurring |= np.repeat(group.column("n").to_numpy() > 1, sizes + 1)
            # a window must end inside its segment
            at = np.arange(len(text)) - np.repeat(starts, sizes + 1)
            recurring &= at <= np.repeat(sizes, sizes + 1) - length
            first, last = _runs(recurring)
            owner = np.searchsorted(starts, first, side="right") - 1
            if len(first):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.column("key").to_numpy()[owner]), pa.array(group.column("digest").to_numpy()[owner]),
                     pa.array((first - starts[owner]).astype(np.int32)), pa.array((last - starts[owner]).astype(np.int32))],
                    ["key", "digest", "first", "last"])

    return mark


def _window_hashes(length: int):
    """A row for each window of the segments."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, n, text in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "n", "text"))):
                at = np.arange(len(text) - length + 1)
                hashes = range_hashes(prefix_sums(np.frombuffer(text, np.uint8)), at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), key)), pa.array(np.full(len(at), digest)), pa.array(np.full(len(at), n)),
                     pa.array(at.astype(np.int32)), pa.array(hashes)], ["key", "digest", "n", "first", "window"])

    return expand


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int, hot_segments: int = HOT_SEGMENTS) -> DataFrame:
    """Bytes covered by strings of ``length`` bytes that also start elsewhere.

    ``docs`` needs ``doc_id`` and ``text``, taken as UTF-8 bytes, a null being
    empty. Strings do not cross documents; they may overlap and may recur in
    the same document or in a repeated row. Returns a row for each row of
    ``docs``: the row itself as struct ``row``, and ``spans``, its maximal
    covered runs as an array of ``start, end`` (empty if there are none).
    """
    # rows equal in id and text are repeated in the same places
    placed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("place"))
    texts = placed.select("place", F.col("row.text").alias("text"))
    segments = materialise(spark, texts.mapInArrow(tidy(_cut(length)), SEGMENTS), "segments")

    distinct = segments.groupBy("key", "digest").agg(
        F.count("*").alias("n"), F.max("windows").alias("windows"), F.max("inner").alias("inner"), F.min(F.struct("place", "start")).alias("at"))
    distinct = materialise(spark, distinct, "segments-distinct")
    keys = distinct.groupBy("key").agg(
        F.count("*").alias("different"), F.sum("n").alias("total"), F.max("inner").alias("any_inner")).where("total > 1 OR any_inner")
    shared = materialise(spark, distinct.join(keys, "key"), "segments-shared")

    whole = shared.where("different = 1 AND n > 1").select("key", "digest", F.lit(0).alias("first"), F.col("windows").alias("last"))
    mixed = shared.where("different > 1 OR n = 1")
    totals = mixed.agg(F.sum(F.col("windows") + F.lit(length)), F.max("different")).first()
    buckets = int((totals[0] or 0) // INDEX_BYTES + 1)

    # one copy of the text of every segment left, from the place where it stands first
    wanted = mixed.select("at.place", F.struct("key", "digest", "n", "different", "at.start", (F.col("windows") + length - 1).alias("size")).alias("segment"))
    wanted = materialise(spark, wanted.groupBy("place").agg(F.collect_list("segment").alias("segments")), "segments-wanted")
    # both tables joined to the texts grow with them, and their files' size understates
    # them: a broadcast is ruled out
    found = texts.join(wanted.hint("merge"), "place").select(
        F.expr("cast(text as binary)").alias("data"), F.explode("segments").alias("s")).select(
        "s.key", "s.digest", "s.n", "s.different", F.expr("substring(data, s.start + 1, s.size)").alias("text"))
    if totals[1] and totals[1] > hot_segments:
        found = materialise(spark, found, "segments-text")
    # a repeated row gives its segments again: the bucket's index must see them once
    gathered = (found.where(F.col("different") <= hot_segments).withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
                .repartition(buckets, "bucket").dropDuplicates(["bucket", "key", "digest"]).sortWithinPartitions("bucket"))
    recurring = whole.unionByName(gathered.mapInArrow(tidy(_recurring_windows(length)), "key long, digest long, first int, last int"))
    if totals[1] and totals[1] > hot_segments:
        windows = found.where(F.col("different") > hot_segments).dropDuplicates(["key", "digest"]).mapInArrow(tidy(_window_hashes(length)), "key long, digest long, n long, first int, window long")
        windows = materialise(spark, windows, "windows")
        often = materialise(spark, windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"), "windows-often")
        recurring = recurring.unionByName(windows.join(often, "window").select(
            "key", "digest", "first", (F.col("first") + 1).alias("last")))
    recurring = materialise(spark, recurring, "segments-recurring")

    covered = segments.join(recurring, ["key", "digest"]).select(
        "place", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length - 1).alias("end")).alias("span"))
    covered = covered.groupBy("place").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    covered = materialise(spark, covered.select("place", _merged(F.col("spans")).alias("spans")), "repeats")
    return placed.join(covered.hint("merge"), "place", "left").select("row", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def _merged(spans):
    """Ascending spans with those that touch or overlap made one."""

    @F.pandas_udf(SPANS)
    def merge(column: pd.Series) -> pd.Series:
        def one(spans) -> list[dict]:
            start = np.array([s["start"] for s in spans])
            end = np.maximum.accumulate([s["end"] for s in spans])
            new = np.append(True, start[1:] > end[:-1])
            return [{"start": a, "end": b} for a, b in zip(start[new].tolist(), end[np.append(new[1:], True)].tolist())]

        return column.map(one)

    return merge(spans)


def without_spans(text: str | None, spans: list[dict]) -> bytes:
    """The bytes of ``text`` outside ``spans``."""
    data = (text or "").encode()
    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """Every row of ``docs`` with what its text keeps without repeated strings.

    Takes and returns what ``repeated_spans`` does, and ``left``, the text
    outside the spans. A character of which a cut leaves only a part goes too.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, s).decode(errors="ignore") for t, s in zip(text, spans)], dtype=object)

    found = repeated_spans(spark, docs, length)
    text = F.col("row.text")
    return found.withColumn("left", F.when(F.size("spans") > 0, cut(text, F.col("spans"))).otherwise(text))
