"""Deleting runs of lines that an earlier document already holds.

The corpus is a set of sequences of line ids. Their suffixes are ordered by
prefix doubling: ranks of runs of ``h`` lines, two of which make the rank of
a run of ``2h``, sorted over the cluster in every round. Suffixes that share
their first ``m`` lines are an interval of that order, named by the ranks of
two overlapping runs that span the ``m`` lines. In each interval the first
copy stays and the lines of the others go.

A repeated run of any length is the union of its parts that have just enough
words, seen from their first or from their last line. Only those are compared.

Lines found only once end every run, so each round keeps only what recurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm.batches import long_array, materialise, slices, texts_of, tidy

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LINES = "place long, doc_id long, at int, line int, id_a long, id_b long, needed array<int>"


def _number_lines(min_words: int):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each line with words.

        ``at`` counts these lines, ``line`` all of them; ``needed`` has the
        lengths of the runs from here on that hold ``min_words`` words, but
        would not without their last line or would not without their first.
        """
        for batch in slices(batches, 1024):
            rows = []
            for place, doc_id, text in zip(long_array(batch, "place"), batch.column("doc_id").to_pylist(), texts_of(batch.column("text"))):
                lines = [(i, line, n) for i, line in enumerate(text.split(b"\n")) if (n := len(WORD.findall(line)))]
                words = np.cumsum([0, *(n for _, _, n in lines)])
                ends = np.searchsorted(words, words[:-1] + min_words)
                # runs from here end before those from the next line do, but for the shortest
                stops = np.maximum(ends + 1, np.append(ends[1:], len(words))) if len(lines) else ends
                for at, ((line, content, _), end, stop) in enumerate(zip(lines, ends, stops)):
                    digest = xxhash.xxh3_128_digest(content)
                    rows.append((place, doc_id, at, line, int.from_bytes(digest[:8], "little", signed=True),
                                 int.from_bytes(digest[8:], "little", signed=True), list(range(end - at, stop - at)) if end < len(words) else []))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = [c.split(" ")[0] for c in LINES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    return number


def _ranks(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """``place, at, rank`` of the runs whose key ``(first, second)`` recurs.

    Ranks ascend with the keys over all tasks: each task numbers its own
    range of distinct keys.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = TaskContext.get().partitionId() << 40
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("first"), batch.column("second"), pa.array(np.arange(rank, rank + batch.num_rows))], ["first", "second", "rank"])
            rank += batch.num_rows

    keys = runs.groupBy("first", "second").count().where("count > 1").select("first", "second")
    keys = keys.repartitionByRange("first", "second").sortWithinPartitions("first", "second")
    keys = materialise(spark, keys.mapInArrow(tidy(number), "first long, second long, rank long"), "line-keys")
    return materialise(spark, runs.join(keys, ["first", "second"]).select("place", "at", "rank"), "line-ranks")


def repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that lie in a later copy of a run of at least ``min_words`` words.

    ``docs`` needs ``doc_id``, ``text`` and ``place``, one value for each
    document. Earlier means a smaller ``doc_id``, then ``place``, then line.
    Returns ``place`` and the ascending array ``lines``, numbered from 0.
    """
    lines = docs.select("place", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tidy(_number_lines(min_words)), LINES)
    # a repeated row is the same document
    lines = materialise(spark, lines.dropDuplicates(["place", "at"]), "lines")
    ranks = _ranks(spark, lines.select("place", "at", F.col("id_a").alias("first"), F.col("id_b").alias("second")))
    starts = lines.select("place", "doc_id", "at", F.explode("needed").alias("needed"))

    copies, span = None, 1
    while not ranks.isEmpty():
        # runs of `needed` lines, span <= needed < 2 * span, by the ranks of two runs that cover them
        ends = ranks.select("place", F.col("at").alias("end_at"), F.col("rank").alias("end_rank"))
        runs = (starts.where((F.col("needed") >= span) & (F.col("needed") < 2 * span)).join(ranks, ["place", "at"])
                .withColumn("end_at", F.col("at") + F.col("needed") - span).join(ends, ["place", "end_at"]))
        first = runs.groupBy("needed", "rank", "end_rank").agg(
            F.min(F.struct("doc_id", "place", "at")).alias("kept"), F.count("*").alias("n")).where("n > 1")
        first = materialise(spark, first, "line-intervals")
        later = runs.join(first, ["needed", "rank", "end_rank"]).where(
            (F.col("kept.place") != F.col("place")) | (F.col("kept.at") != F.col("at"))).select("place", "at", "needed")
        later = materialise(spark, later, "line-copies")
        copies = later if copies is None else copies.unionByName(later)
        if span >= min_words:  # every line has a word, so no run is longer
            break
        seconds = ranks.select("place", (F.col("at") - span).alias("at"), F.col("rank").alias("second"))
        ranks = _ranks(spark, ranks.withColumnRenamed("rank", "first").join(seconds, ["place", "at"]))
        span *= 2
    if copies is None:
        return spark.createDataFrame([], "place long, lines array<int>")
    covered = copies.select("place", F.explode(F.sequence("at", F.col("at") + F.col("needed") - 1)).alias("at")).distinct()
    found = covered.join(lines.select("place", "at", "line"), ["place", "at"])
    return materialise(spark, found.groupBy("place").agg(F.sort_array(F.collect_list("line")).alias("lines")), "lines-repeated")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Documents without the line runs that stand in an earlier one.

    ``docs`` needs ``doc_id`` and ``text``; a null text has no lines and
    stays null. Only runs of at least ``min_words`` words count, so short
    lines that many texts share stay. Rows equal in both columns are one
    document and keep the same lines. Returns a row for each row of ``docs``:
    the row itself as struct ``row``, ``n_removed`` lines, and ``left``, the
    remaining text.
    """
    placed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("place"))
    repeated = repeated_lines(spark, placed.select("place", "row.doc_id", "row.text"), min_words)

    text = F.col("row.text")
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("lines", i))
    # as many rows as documents, which their files understate: no broadcast
    return placed.join(repeated.hint("merge"), "place", "left").select(
        "row", F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"),
        F.when(F.col("lines").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("left"))
