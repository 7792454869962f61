"""Linking documents by the Jaccard similarity of their word n-grams.

The join is a sparse product of the document by n-gram incidence matrix with
its transpose, done in blocks:

1. The columns (n-grams) are dealt by hash into blocks, a few more than the
   number of n-grams in which two documents of a size may differ at most.
   Two documents above the bound must agree wholly in at least one block, so
   a key per block brings together every pair worth multiplying.
2. Documents that share keys, directly or through others, form a candidate
   group. Identical rows are kept once.
3. Passages that many texts share can chain unlike documents into a large
   group. Such a group is split first: each set is folded into a short row of
   parities, one bit for an n-gram, and two sets differ at least as much as
   their parities do. Pairs over the bound of their sizes are discarded.
4. In each group the product is accumulated column block by column block.
   The overlap counts are held against the bound that the two sizes give,
   and only the components of the pairs that reach it leave the task. Groups
   that are still large are cut into row blocks, a task for each two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm.batches import long_array, materialise, slices, sorted_groups, texts_of, tidy
from rateloom.llm.components import connected_components
from rateloom.llm.hashing import mix, prefix_sums, range_hashes

ROWS = 1024  # documents in a row block, about
ROWS_AT_ONCE = 256
COLUMNS = 2048  # n-grams in a column block of the product
KEYED = 2048  # documents whose keys are held at once
PARTS = 8  # parts of the keys for each task: many small ones spread evenly
TASK_NGRAMS = 1 << 23  # n-grams whose keys a task links, at most about
EXACT_BLOCKS = 3  # up to so many differences, keys span all blocks but as many
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Hashes of the distinct word ``n``-grams of a text, A-Z lower-cased.

    A text of fewer words gives one n-gram of all of them, one without words
    none.
    """
    data = LOWER[np.frombuffer(text, np.uint8)]
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = range_hashes(prefix_sums(data), starts, ends)
    grams = np.full(max(1, len(words) - n + 1), min(n, len(words)), np.uint64)
    for i in range(min(n, len(words))):
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(grams)])
    return np.unique(grams)


class Blocking:
    """Keys that any two sets of at least ``percent`` similarity share.

    Sets are classed by size so that a partner is of the same class or the
    next. Each set gives keys for its own class and the one below, blocked by
    the number of differences that the class allows.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(max(self.bounds[-1] + 1, self.bounds[-1] * 100 // percent))

    def classes(self, size: int) -> list[int]:
        """The classes in which a set of ``size`` members meets its partners."""
        own = int(np.searchsorted(self.bounds, size, side="right")) - 1
        return [c for c in (own, own - 1) if c >= 0 and 100 * self.bounds[c + 1] > self.percent * size]

    def keys(self, grams: np.ndarray) -> np.ndarray:
        return np.concatenate([self._class_keys(grams, c) for c in self.classes(len(grams))])

    def parities(self, grams: np.ndarray) -> list[dict]:
        """For each class of a set, whether the n-grams that fall on a bit are odd in number."""
        found = []
        for c in self.classes(len(grams)):
            bits = -(-self.bounds[c + 1] // 64) * 64
            odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
            found.append({"size_class": c, "bits": np.packbits(odd.astype(bool)).tobytes()})
        return found

    def _class_keys(self, grams: np.ndarray, size_class: int) -> np.ndarray:
        # the smaller set has fewer than bounds[c + 1] members, and the union at most 100 / percent as many
        most = (self.bounds[size_class + 1] - 1) * (100 - self.percent) // self.percent
        seed = np.uint64((size_class + 1) * 0xD6E8FEB86659FD93 % 2**64)
        if not most:
            return mix(np.array([grams.sum(dtype=np.uint64)]) + seed)
        blocks = most + 3 + most // 16
        block = (grams % np.uint64(blocks)).astype(np.int64)
        sums, filled = np.zeros(blocks, np.uint64), np.bincount(block, minlength=blocks) > 0
        np.add.at(sums, block, mix(grams ^ seed))
        if most <= EXACT_BLOCKS:
            # leave out any `most` blocks: the rest is the same in both sets for one choice
            masks = np.arange(1 << blocks)
            chosen = (masks[:, None] >> np.arange(blocks)) & 1
            chosen = chosen[chosen.sum(1) == blocks - most].astype(np.uint64)
            keys, usable = chosen @ sums, (chosen @ filled.astype(np.uint64)) > 0
            regular = usable.all()
            numbers = np.arange(len(keys), dtype=np.uint64)
        else:
            keys, usable, numbers = sums, filled, np.arange(blocks, dtype=np.uint64)
            regular = filled.sum() > most
        found = mix(mix(keys[usable]) + seed + numbers[usable])
        # sets agreeing only in empty blocks are both irregular, and meet under a key of their own
        return found if regular else np.append(found, mix(np.array([seed])))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node up to the largest the least one it can reach over links ``a, b``."""
    label = np.arange(max(a.max(), b.max()) + 1 if len(a) else 0)
    while True:
        least = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with a node of each, and links that join the nodes sharing keys.

    No node has more than one link, however many keys it shares.
    """
    names, node = np.unique(nodes, return_inverse=True)
    order = np.lexsort((node, keys))
    keys, node = keys[order], node[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    label = _joined(node, np.repeat(node[first], np.diff(np.append(first, len(keys)))))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return keys[first], names[label[node[first]]], names[moved], names[label[moved]]


def _candidate_links(docs: DataFrame, n: int, percent: int, tasks: int) -> DataFrame:
    """Links that join the documents sharing a key, directly or through others.

    Each batch sends one row for a distinct key, so that a key held by many
    documents is no larger than others; the rows travel packed.
    """
    blocking, parts = Blocking(percent), PARTS * tasks
    packed = "part int, keys binary, nodes binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, KEYED):
            ids = long_array(batch, "doc_id")
            grams = (ngram_set(t, n) for t in texts_of(batch.column("text")))
            lists = [blocking.keys(g) if len(g) else g for g in grams]
            if not sum(map(len, lists)):
                continue
            keys, nodes, a, b = _stars(np.concatenate(lists), np.repeat(ids, [len(x) for x in lists]))
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(p, keys[order[x:y]].tobytes(), nodes[order[x:y]].tobytes())
                    for p, (x, y) in enumerate(zip(edges, edges[1:])) if x < y]
            rows.append((-1, a.tobytes(), b.tobytes()))  # links within the batch
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "keys", "nodes"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3))))
        for part, some in groupby(rows, key=itemgetter(0)):  # the keys of one part are held at once
            kind = np.int64 if part < 0 else np.uint64
            keys, nodes = (np.concatenate(c) for c in zip(*((np.frombuffer(k, kind), np.frombuffer(n, np.int64)) for _, k, n in some)))
            found.append((keys, nodes) if part < 0 else _stars(keys, nodes)[2:])
        if found:  # documents that share keys of several parts need one link
            names, node = np.unique(np.concatenate([np.concatenate(f) for f in zip(*found)]), return_inverse=True)
            label = _joined(*np.split(node, 2))
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[label[moved]])], ["a", "b"])

    dealt = docs.select("doc_id", "text").mapInArrow(tidy(deal), packed)
    # links within a batch have no partner elsewhere: spread them
    target = F.when(F.col("part") >= 0, F.col("part")).otherwise(F.abs(F.xxhash64("keys")) % parts)
    return dealt.repartition(tasks, target).sortWithinPartitions("part").mapInArrow(tidy(link), "a long, b long").distinct()


def _least_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first one it can reach."""
    n = len(links)
    label = np.arange(n)
    while True:
        least = np.concatenate([np.where(links[i:i + ROWS_AT_ONCE], label, n).min(1) for i in range(0, n, ROWS_AT_ONCE)])
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it can reach over links, by blocked products."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        overlap += block @ block.T
    linked = np.empty(overlap.shape, bool)
    for at in range(0, len(sets), ROWS_AT_ONCE):  # exact numbers take more room than the overlaps
        part = overlap[at:at + ROWS_AT_ONCE].astype(np.int64)
        linked[at:at + ROWS_AT_ONCE] = 100 * part >= percent * (sizes[at:at + ROWS_AT_ONCE, None] + sizes - part)
    return _least_linked(linked)


def possibly_linked_rows(parities: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one it can reach over pairs whose parities allow a link."""
    packed = np.frombuffer(b"".join(parities), np.uint8).reshape(len(parities), -1)
    different = np.zeros((len(packed), len(packed)), np.float32)
    for start in range(0, packed.shape[1], COLUMNS // 8):
        signs = np.unpackbits(packed[:, start:start + COLUMNS // 8], axis=1).astype(np.float32) * 2 - 1
        different += (signs.shape[1] - signs @ signs.T) / 2
    linked = np.empty(different.shape, bool)
    for at in range(0, len(packed), ROWS_AT_ONCE):
        # members of one set only number at most (100 - percent) / (100 + percent) of both sizes
        part = different[at:at + ROWS_AT_ONCE].astype(np.int64)
        linked[at:at + ROWS_AT_ONCE] = (100 + percent) * part <= (100 - percent) * (sizes[at:at + ROWS_AT_ONCE, None] + sizes)
    return _least_linked(linked)


def _in_row_blocks(rows: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with the number of their row block and of all ``others`` of their group.

    Rows alone in their group are left out.
    """
    counts = rows.groupBy(*group).agg(F.ceil(F.count("*") / ROWS).cast("int").alias("n_blocks"), F.count("*").alias("n")).where("n > 1")
    return rows.join(counts, group).withColumns({
        "block": F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"), "others": F.sequence(F.lit(0), F.col("n_blocks") - 1)}).drop("n_blocks", "n")


def _links_of(rows: DataFrame, group: list[str], labels) -> DataFrame:
    """Links ``a, b`` between the rows of a group, a task taking each two row blocks.

    ``labels`` gives for each row of a table the first one that it is linked to.
    """
    keys = [*group, "i", "j"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, keys):
            if table.num_rows < 2:
                continue
            ids, label = table.column("doc_id").to_numpy(), labels(table)
            moved = label != np.arange(len(label))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])

    pairs = rows.withColumn("other", F.explode("others")).withColumns({
        "i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("block", "other", "others")
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(tidy(link), "a long, b long")


def _measured(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size and parities of every document's set, and what tells identical texts."""
    blocking = Blocking(percent)
    parities = pa.list_(pa.struct([("size_class", pa.int32()), ("bits", pa.binary())]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, KEYED):
            sizes, folded = [], []
            for text in texts_of(batch.column("text")):
                grams = ngram_set(text, n)
                sizes.append(len(grams))
                folded.append(blocking.parities(grams) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "hash", "size")), pa.array(sizes, pa.int64()), pa.array(folded, parities)],
                ["doc_id", "hash", "size", "n_shingles", "parities"])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"))
    return rows.mapInArrow(tidy(measure), "doc_id long, hash long, size int, n_shingles long, parities array<struct<size_class:int,bits:binary>>")


def similar_documents(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80, large: int = ROWS) -> DataFrame:
    """Components of documents linked by similar sets of word ``n``-grams.

    ``docs`` needs ``doc_id`` (distinct; rows without one are left out) and
    ``text``. Two documents link when their sets' intersection is at least
    ``percent`` of their union; every such pair counts, and no document is
    linked without one. A null text, or one without words, has an empty set
    and no links. Candidate groups of more than ``large`` different texts are
    split by parities first, which changes no result. Returns ``doc_id,
    n_shingles, component_id``, the last being the smallest id that links lead
    to, the document's own included.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    measured = materialise(spark, _measured(docs, n, percent), "ngram-sizes")
    ngrams = measured.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(-(-int(spark.conf.get("spark.sql.shuffle.partitions")) // 2), -(-ngrams // TASK_NGRAMS))

    groups = connected_components(spark, _candidate_links(docs, n, percent, tasks))
    # of identical texts in a group one is compared, however many there are
    texts = measured.select("doc_id", "hash", "size")
    groups = materialise(spark, groups.join(texts, groups["node"] == texts["doc_id"]).select("doc_id", "component", "hash", "size"), "ngram-groups")
    same = ["component", "hash", "size"]
    kept = materialise(spark, groups.groupBy(*same).agg(F.min("doc_id").alias("kept")), "ngram-distinct")
    copies = groups.join(kept, same).select(F.col("doc_id").alias("a"), F.col("kept").alias("b"))

    counted = kept.select(F.col("kept").alias("doc_id"), "component").join(
        kept.groupBy("component").agg(F.count("*").alias("n")), "component")
    # tables that grow with the documents, which their files understate: no broadcast
    folded = measured.join(counted.where(F.col("n") > large).hint("merge"), "doc_id").select(
        "doc_id", "component", "n_shingles", F.inline("parities"))
    possible = _links_of(_in_row_blocks(folded, ["component", "size_class"]), ["component", "size_class"], lambda table: possibly_linked_rows(
        table.column("bits").to_pylist(), table.column("n_shingles").to_numpy(), percent))
    split = connected_components(spark, possible).select(F.col("node").alias("doc_id"), "component")
    compared = counted.where(F.col("n") <= large).select("doc_id", "component").unionByName(split)

    compared = materialise(spark, _in_row_blocks(compared, ["component"]), "ngram-blocks")
    links = _links_of(docs.join(compared.hint("merge"), "doc_id"), ["component"], lambda table: linked_rows(
        [ngram_set(t, n) for t in texts_of(table.column("text"))], percent))
    components = connected_components(spark, links.unionByName(copies))
    return measured.join(components, measured["doc_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
