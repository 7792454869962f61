"""Mining phrases whose words occur together more often than by chance.

1. Words are counted for each language. A phrase is no more frequent than its
   words, so that it ends before one that is too rare.
2. Every remaining place in a text is a suffix of up to five words. Suffixes
   are dealt to tasks by their two leading words, or by more of them where
   those alone begin too large a share. Equal ones travel once, with a count.
3. Each task sorts its suffixes by multikey quicksort, which counts every
   phrase and gives up parts that have become too small.
4. The frequent phrases, a small table, are scored against their parts and
   compared with the longer phrases that hold them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.llm.batches import materialise, slices, texts_of, tidy
from rateloom.llm.bit_filter import bit_filter, may_hold
from rateloom.llm.hashing import mix, prefix_sums, range_hashes
from rateloom.llm.suffix_sort import frequent_prefixes
from rateloom.llm.words import LOWER, Words, text_blocks
from rateloom.operators.joins import lookup

LONGEST = 5
TASK_SUFFIXES = 1 << 21  # suffixes in a task, about
SENT_SUFFIXES = 3 << 18  # suffixes that a task sorts before it sends them
SAMPLED_WORDS = 1 << 21
NUMBERED = 1 << 17  # words that travel as short numbers
COUNTED = 200_000  # distinct words that a task counts before it sends them on
TEXTS = 2000  # texts that are taken apart by language at once
PACKING = 3  # level of compression
NO_LANGUAGE = "und"
PART_OF_WORD = ~np.isin(np.arange(256), [0x20, *range(9, 14), *b".,;:!?"])
SPACED = bytes(c if inside else 0x20 for c, inside in zip(LOWER, PART_OF_WORD))
ENDS_PIECE = np.isin(np.arange(256), [*range(10, 14), *b".,;:!?"])


def _codes(words: Words, lang: str) -> np.ndarray:
    """Hashes of words that differ between languages, from 2**63 on."""
    name = np.frombuffer(lang.encode(), np.uint8)
    seed = range_hashes(prefix_sums(name), np.zeros(1, int), np.full(1, len(name)))
    return mix(mix(seed) + words.hashes()) | np.uint64(1 << 63)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in slices(batches, TEXTS):
        for lang in batch.column("lang").unique().to_pylist():
            yield lang, batch.filter(pc.equal(batch.column("lang"), lang))


def _language_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of blocks of texts of one language, and their codes."""
    for lang, batch in _by_language(batches):
        for _, texts in text_blocks(batch):
            words = Words(texts, PART_OF_WORD)
            yield words, _codes(words, lang)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, code, word, n`` of every word; ``code`` is its hash within the language."""

    def counted(lang: str, found: Counter[bytes]) -> pa.RecordBatch:
        codes = _codes(Words(list(found), PART_OF_WORD), lang)
        return pa.RecordBatch.from_arrays([
            pa.array([lang] * len(found)), pa.array(codes.view(np.int64)), pa.array(found.keys(), pa.binary()).cast(pa.string()),
            pa.array(found.values())], ["lang", "code", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter[bytes]] = defaultdict(Counter)
        for lang, batch in _by_language(batches):
            for text in texts_of(batch.column("text")):
                held[lang].update(text.translate(SPACED).split())
            if sum(map(len, held.values())) > COUNTED:
                yield from (counted(lang, held.pop(lang)) for lang in list(held) if held[lang])
        yield from (counted(lang, found) for lang, found in held.items() if found)

    return docs.mapInArrow(tidy(count), "lang string, code long, word string, n long").groupBy("lang", "code", "word").agg(F.sum("n").alias("n"))


class Numbering:
    """Short numbers for the most frequent words, which make up most of a corpus.

    They keep suffixes small on their way between tasks. Other words that may
    be frequent enough keep their codes, and 0 stands for no word.
    """

    def __init__(self, top: np.ndarray, bits: np.ndarray):
        self.codes, self.bits = np.append(np.uint64(0), top), bits
        self.order = np.argsort(self.codes)
        self.sorted = self.codes[self.order]

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.sorted, codes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == codes, self.order[at].astype(np.uint64), np.where(may_hold(self.bits, codes), codes, np.uint64(0)))

    def words(self, numbers: np.ndarray) -> np.ndarray:
        """The codes that numbers stand for."""
        known = numbers < len(self.codes)
        return np.where(known, self.codes[np.where(known, numbers, 0)], numbers)


def _suffixes(words: Words, numbers: np.ndarray) -> np.ndarray:
    """The words from each place on, up to the end of a piece or a rare word; one-word suffixes are left out."""
    piece = np.concatenate([[0], np.cumsum(ENDS_PIECE[words.data])])[words.starts]
    piece = np.append(piece, np.full(LONGEST, -1))
    numbers = np.append(numbers, np.zeros(LONGEST, np.uint64))
    n = len(words.starts)
    found = np.zeros((LONGEST, n), np.uint64)
    goes_on = np.ones(n, bool)
    for depth in range(LONGEST):
        goes_on &= (piece[depth:depth + n] == piece[:n]) & (numbers[depth:depth + n] > 0)
        found[depth] = np.where(goes_on, numbers[depth:depth + n], 0)
    return found[:, found[1] > 0]


def _packed(suffixes: np.ndarray) -> bytes:
    """Suffixes with bytes of one place together, most of which are 0."""
    places = np.ascontiguousarray(suffixes).view(np.uint8).reshape(LONGEST, -1, 8).transpose(0, 2, 1)
    return zstandard.compress(places.tobytes(), PACKING)


def _unpacked(packed: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(LONGEST, 8, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(places).view(np.uint64)[..., 0]


def _gathered(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The suffixes of several blocks together, for equal ones to meet before they are sent."""
    held, n = [], 0
    for block in blocks:
        held.append(block)
        n += block.shape[1]
        if n >= SENT_SUFFIXES:
            yield np.concatenate(held, axis=1)
            held, n = [], 0
    if n:
        yield np.concatenate(held, axis=1)


def _prefix_code(suffixes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the first ``length`` words of every suffix."""
    found = np.zeros(suffixes.shape[1], np.uint64)
    for column in suffixes[:length]:
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + column)
    return found


def _crowded(docs: DataFrame, numbering: Numbering, words: int) -> np.ndarray:
    """Hashes of leading words that begin more suffixes than a task should hold.

    They are found in a sample of the documents of about ``SAMPLED_WORDS``
    words. They only spread the work; any choice gives the same counts.
    """
    share = -(-words // SAMPLED_WORDS)
    if words <= TASK_SUFFIXES:
        return np.zeros(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, hashes in _language_blocks(batches):
            codes, n = np.unique(
                np.concatenate([_prefix_code(_suffixes(found, numbering.numbers(hashes)), k) for k in range(2, LONGEST)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes[n > 1].view(np.int64)), pa.array(n[n > 1])], ["code", "n"])

    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    counted = sample.mapInArrow(tidy(count), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    most = max(TASK_SUFFIXES // 8 // share, 32)
    return np.sort(counted.where(F.col("n") > most).select("code").toArrow().column(0).to_numpy().view(np.uint64))


def count_phrases(docs: DataFrame, numbering: Numbering, words: int, least: int) -> DataFrame:
    """Every phrase of two to five words that occurs ``least`` times: ``words`` (their codes) and ``a``.

    ``numbering`` knows the words that may be frequent enough, ``words`` says
    how many there are in all.
    """
    crowded = _crowded(docs, numbering, words)
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-words // TASK_SUFFIXES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _gathered(_suffixes(found, numbering.numbers(hashes)) for found, hashes in _language_blocks(batches)):
            route, shared = _prefix_code(suffixes, 2), np.zeros(suffixes.shape[1], np.uint8)
            again = np.arange(len(route)) if len(crowded) else np.zeros(0, int)
            for length in range(3, LONGEST + 1):  # where the words so far are crowded, one more tells the tasks apart
                again = again[np.isin(route[again], crowded)]
                route[again], shared[again] = _prefix_code(suffixes[:, again], length), length - 1
            whole = _prefix_code(suffixes, LONGEST)
            order = np.lexsort((whole, route))
            whole = whole[order]
            first = np.flatnonzero(np.concatenate([[True], whole[1:] != whole[:-1]])[:len(whole)])
            weights = np.diff(np.append(first, len(whole))).astype(np.uint32)
            order = order[first]
            task = ((route[order] >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
            edges = [0, *(np.flatnonzero(np.diff(task)) + 1), len(task)]
            # sorted by their first words, the suffixes of a task are alike and pack well
            rows = [(task[a], _packed(suffixes[:, order[a:b]]), weights[a:b].tobytes(), shared[order[a:b]].tobytes())
                    for a, b in zip(edges, edges[1:]) if a < b]
            if rows:
                numbers, *packed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), *(pa.array(c, pa.binary()) for c in packed)], ["task", "suffixes", "weights", "shared"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(_unpacked(packed), np.frombuffer(weights, np.uint32), np.frombuffer(shared, np.uint8))
                  for batch in batches for packed, weights, shared in zip(*(batch.column(c).to_pylist() for c in ("suffixes", "weights", "shared")))]
        if not blocks:
            return
        suffixes = np.concatenate([b[0] for b in blocks], axis=1)
        weights, shared = (np.concatenate([b[i] for b in blocks]) for i in (1, 2))
        del blocks
        phrases = frequent_prefixes(suffixes, weights, least, shared)
        while some := list(islice(phrases, 10_000)):
            yield pa.RecordBatch.from_arrays([
                pa.array([numbering.words(suffixes[:length, row]).view(np.int64) for row, length, _ in some], pa.list_(pa.int64())),
                pa.array([n for _, _, n in some], pa.int64())], ["words", "a"])

    dealt = docs.mapInArrow(tidy(deal), "task int, suffixes binary, weights binary, shared binary")
    found = dealt.repartitionById(tasks, "task").mapInArrow(tidy(sort), "words array<long>, a long")
    return found.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def surprise(a: Column, n: Column, left: Column, right: Column) -> Column:
    """How many thousandths as often as by chance two parts meet, rounded down; exact beyond 64 bits."""
    a, n, left, right = (c.cast("decimal(20,0)") for c in (a, n, left, right))
    return F.call_function("div", a * F.lit(1000).cast("decimal(4,0)") * n, left * right)


def phrase_collocations(spark: SparkSession, docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language that chance explains least.

    ``docs`` needs ``text`` and ``lang``; a null text is empty, a null language
    is ``und``. Phrases are two to five words, A-Z lower-cased, between marks
    and line ends, that occur at least ``least`` times. Each is cut where its
    two parts meet least surprisingly. Phrases that only occur within a longer
    one are left out. Returns the first ``top`` of each language: ``lang, rank,
    phrase, a, l, r, n, score``, where ``a``, ``l``, ``r`` and ``n`` count the
    phrase, its parts and all words.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = materialise(spark, count_words(docs), "word-counts")
    totals = materialise(spark, counted.groupBy("lang").agg(F.sum("n").alias("total")), "language-sizes")
    frequent = materialise(spark, counted.where(F.col("n") >= least), "frequent-words")
    size = totals.agg(F.sum("total")).first()[0] or 0
    numbered = frequent.orderBy(F.desc("n"), "code").limit(NUMBERED).select("code").toArrow().column(0).to_numpy()
    numbering = Numbering(numbered.view(np.uint64), bit_filter(frequent, "code"))
    phrases = materialise(spark, count_phrases(docs, numbering, size, least), "phrases")

    longer = phrases.where(F.size("words") > 2).select(
        F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), F.col("a").alias("within"))
    kept = phrases.join(longer.groupBy("words").agg(F.max("within").alias("within")), "words", "left")
    kept = kept.where(F.coalesce(F.col("within") < F.col("a"), F.lit(True))).select("words", "a")

    spelled = kept.select("words", "a", F.posexplode("words").alias("at", "code"))
    spelled = lookup(spelled, frequent.select("code", "lang", "word"), ["code"]).groupBy("words", "a").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    spelled = lookup(spelled, totals, ["lang"]).select("lang", "words", "a", F.col("total").alias("n"), F.array_join("spelled.word", " ").alias("phrase"))

    counts = materialise(spark, phrases.unionByName(frequent.select(F.array("code").alias("words"), F.col("n").alias("a"))), "phrase-counts")
    cuts = spelled.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words) - k)")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = lookup(cuts, counts.select(F.col("words").alias(side), F.col("a").alias(name)), [side])
    scored = cuts.withColumn("score", surprise(*map(F.col, ("a", "n", "l", "r")))).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
