"""Packing documents into training sequences beside their lexical neighbours.

Documents are tokenised, laid out so that texts sharing words lie together,
and cut into shards. Each shard has a BM25 inverted index. A window starts
with a seed document; the index returns the unused documents nearest to it,
which fill the window in turn. The one that overflows is cut, and its rest
seeds the next window, so windows are full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rateloom.llm.batches import materialise, tidy
from rateloom.llm.hashing import mix
from rateloom.llm.tokens import ByteEncoder, encoder

WINDOW = 2048
SHARD_TOKENS = 4_000_000  # a shard closes once it holds as many tokens
SHARD_DOCS = 8192  # or as many documents
QUERY_TERMS = 12  # a seed asks with its terms of most weight
K1, B = 1.2, 0.75
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class Bm25Shard:
    """Inverted index of the documents of one shard by token id."""

    def __init__(self, docs: list[np.ndarray]):
        self.count = len(docs)
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(self.count), lengths)
        pairs, tf = np.unique(np.concatenate(docs).astype(np.int64) * self.count + owner, return_counts=True)
        terms, self.posting = pairs // self.count, pairs % self.count
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.begin = np.append(starts, len(terms))
        df = np.diff(self.begin)
        idf = np.log1p((self.count - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        term = np.repeat(np.arange(len(df)), df)
        self.weight = idf[term] * tf * (K1 + 1) / (tf + norm[self.posting])
        # the terms of each document, those of most weight first, if any other document has them
        shared = np.flatnonzero(df[term] > 1)
        order = shared[np.lexsort((-self.weight[shared], self.posting[shared]))]
        self.terms = term[order]
        self.first = np.searchsorted(self.posting[order], np.arange(self.count + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents sharing terms with ``seed``, the highest score first."""
        asked = self.terms[self.first[seed]:self.first[seed + 1]][:QUERY_TERMS]
        if not len(asked):
            return asked
        spans = [slice(self.begin[t], self.begin[t + 1]) for t in asked]
        docs = np.concatenate([self.posting[s] for s in spans])
        scores = np.bincount(docs, np.concatenate([self.weight[s] for s in spans]), self.count) * unused
        best = np.argpartition(-scores, 31)[:32] if self.count > 32 else np.arange(self.count)
        best = best[scores[best] > 0]
        return best[np.argsort(-scores[best], kind="stable")]


class Packer:
    """Cuts documents into pieces and lays them into windows without gaps."""

    def __init__(self, task: int):
        self.next_sequence = task << 36
        self.open: list[tuple] = []  # pieces of the window being filled
        self.filled = 0
        self.done: list[tuple] = []

    def _close(self, sequences: list[list[tuple]]) -> None:
        for pieces in sequences:
            at = 0
            for doc_id, start, ids, total in pieces:
                self.done.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")), total, self.next_sequence, at))
                at += len(ids)
            self.next_sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> bool:
        """Add a whole document; true if it ended a window or filled one."""
        at, closed = 0, False
        while at < len(ids):
            part = ids[at:at + WINDOW - self.filled]
            self.open.append((doc_id, at, part, len(ids)))
            at += len(part)
            self.filled += len(part)
            if self.filled == WINDOW:
                self._close([self.open])
                self.open, self.filled, closed = [], 0, True
        return closed

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two: none is padded."""
        sequences = []
        while self.filled:
            room = 1 << self.filled.bit_length() - 1
            self.filled -= room
            sequence = []
            while room:
                doc_id, start, ids, total = self.open.pop(0)
                sequence.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    self.open.insert(0, (doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            sequences.append(sequence)
        self._close(sequences)


def _pack_shard(packer: Packer, doc_ids: list[int | None], docs: list[np.ndarray]) -> None:
    index = Bm25Shard(docs)
    unused = np.ones(len(docs), bool)
    waiting: list[int] = []
    following = 0
    for _ in range(len(docs)):
        while waiting and not unused[waiting[0]]:
            waiting.pop(0)
        if waiting:
            doc = waiting.pop(0)
        else:
            while not unused[following]:
                following += 1
            doc = following
        unused[doc] = False
        closed = packer.add(doc_ids[doc], docs[doc])
        if closed or not waiting:  # the document now in the open window is its seed
            waiting = index.neighbours(doc, unused).tolist()


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Lay all documents into sequences of at most 2048 tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null text is an empty document.
    ``end_id`` follows each document. Every token lies in exactly one piece,
    repeated rows included; an empty table gives no pieces. Sequences are
    full but for the last ones of each task, whose lengths are powers of two.
    Returns one row per piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(ByteEncoder, tokenizer), np.array([end_id], "<u4")
        narrow = max(coder.size, end_id + 1) <= 1 << 16
        rank = mix(np.arange(1 << 17, dtype=np.uint64)) >> np.uint64(1)
        for batch in batches:
            packed, near = [], []
            for ids in coder.encode_all([t or "" for t in batch.column("text").to_pylist()]):
                ids = np.concatenate([np.frombuffer(ids, "<u4"), end])
                # documents with the same two least-ranked tokens are likely to share words
                least = np.partition(rank[ids % len(rank)], min(1, len(ids) - 1))[:2]
                near.append(int(least.min()))
                packed.append(ids.astype("<u2" if narrow else "<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(near, pa.int64()), pa.array([2 if narrow else 4] * len(near), pa.int32()), pa.array(packed, pa.binary())],
                ["doc_id", "near", "id_bytes", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId())

        def results() -> pa.RecordBatch:
            rows, packer.done = packer.done, []
            names = [c.split(" ")[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(names), names)

        doc_ids, held, tokens = [], [], 0
        for batch in batches:
            for doc_id, size, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "id_bytes", "ids"))):
                doc_ids.append(doc_id)
                held.append(np.frombuffer(ids, f"<u{size}"))
                tokens += len(held[-1])
                if tokens >= SHARD_TOKENS or len(held) >= SHARD_DOCS:
                    _pack_shard(packer, doc_ids, held)
                    doc_ids, held, tokens = [], [], 0
                    yield results()
        if held:
            _pack_shard(packer, doc_ids, held)
        packer.finish()
        yield results()

    tokens = docs.select("doc_id", "text").mapInArrow(tidy(tokenise), "doc_id long, near long, id_bytes int, ids binary")
    stored = materialise(spark, tokens, "packing-tokens")
    # a range of (near, doc_id) can be cut anywhere, so a frequent value fills no task
    laid_out = stored.repartitionByRange("near", "doc_id").sortWithinPartitions("near", "doc_id")
    return laid_out.mapInArrow(tidy(pack), PIECES)
