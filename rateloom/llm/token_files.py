"""Token files: one concatenated array of ids with compressed boundaries.

The files form a Parquet table, so that any file system Spark can write will
do. Each row is a block of whole documents, in ascending order of document:

============== ======= ====================================================
``shard``      int     ascending with the documents, one per writing task
``start``      long    ids of the shard before this block
``n_ids``      long    ids in the block
``id_bytes``   int     bytes of one id, 2 or 4, as the vocabulary needs
``ids``        binary  the ids of all documents, little-endian, end to end
``boundaries`` binary  Elias-Fano code of where each document starts and of
                       where the last one ends
``doc_ids``    array   the documents of the block
============== ======= ====================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.llm import elias_fano
from rateloom.llm.tokens import WordEncoder, encoder

BLOCKS = "shard int, start long, n_ids long, id_bytes int, ids binary, boundaries binary, doc_ids array<long>"
BLOCK_IDS = 1 << 21  # a block closes once it holds as many ids


def _block(shard: int, start: int, packed: list[np.ndarray], doc_ids: list[int | None], id_bytes: int) -> pa.RecordBatch:
    bounds = np.cumsum([0, *map(len, packed)])
    row = {"shard": shard, "start": start, "n_ids": int(bounds[-1]), "id_bytes": id_bytes,
           "ids": np.concatenate(packed).astype(f"<u{id_bytes}").tobytes(),
           "boundaries": elias_fano.encode(bounds, int(bounds[-1])), "doc_ids": doc_ids}
    return pa.RecordBatch.from_pylist([row], pa.schema([
        ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
        ("ids", pa.binary()), ("boundaries", pa.binary()), ("doc_ids", pa.list_(pa.int64()))]))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Tokenise every document of ``docs`` into token files at ``path``.

    ``docs`` needs ``doc_id`` and ``text``. A null text is an empty document;
    ``end_id`` follows each one. Documents are stored in ascending order of
    ``doc_id``, those without an id first; repeated rows are stored as often
    as they come. An empty table gives files without blocks.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(WordEncoder, tokenizer)
        id_bytes = 2 if max(coder.size, end_id + 1) <= 1 << 16 else 4
        shard, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        packed, doc_ids, held = [], [], 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode_all(texts)):
                packed.append(np.frombuffer(ids + end, "<u4").astype(f"<u{id_bytes}"))
                doc_ids.append(doc_id)
                held += len(packed[-1])
                if held >= BLOCK_IDS:
                    yield _block(shard, start, packed, doc_ids, id_bytes)
                    packed, doc_ids, start, held = [], [], start + held, 0
        if packed:
            yield _block(shard, start, packed, doc_ids, id_bytes)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: where it starts, its length and checksum.

    Returns ``doc_id, start, n_tokens, ids_crc32``. ``start`` counts the ids
    of all documents before it over all files; the checksum is the CRC-32 of
    the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                bounds = elias_fano.EliasFano(row["boundaries"]).values()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(sums), pa.int32()),
                     pa.array(bounds[:-1] + row["start"]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    ["doc_id", "shard", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # one row per writing task: small whatever the number of documents
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))
    found = blocks.mapInArrow(read, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def document_ids(block: dict, i: int) -> np.ndarray:
    """The token ids of document ``i`` of one block row, by two selections."""
    bounds = elias_fano.EliasFano(block["boundaries"])
    a, b = bounds.select(i), bounds.select(i + 1)
    size = block["id_bytes"]
    return np.frombuffer(block["ids"][a * size:b * size], f"<u{size}").astype(np.uint32)
