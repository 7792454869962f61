"""Helpers for Arrow-batched work inside tasks."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rateloom.session import new_run_folder


# where the paths of tables written within noting_tables are put down
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting_tables() -> Iterator[list[str]]:
    """Collects the paths of the tables that :func:`materialise` writes meanwhile."""
    token = _noted.set([])
    try:
        yield _noted.get()
    finally:
        _noted.reset(token)


def delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables noted before, and take them off the list."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read. It also gives
    the table a shuffle of its own in later joins, so that adaptive
    execution can split a hot key there.
    """
    path = f"{new_run_folder(spark, name)}-{uuid.uuid4().hex[:6]}"
    df.write.parquet(path)
    if _noted.get() is not None:
        _noted.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task``, giving back the memory that it has freed when it ends.

    A Python worker lives on between tasks, also those of later stages, and its
    allocators would keep that memory from the rest of the executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return run


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column, a null being empty."""
    return [b"" if v is None else v for v in column.cast(pa.binary()).to_pylist()]


def long_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for work that needs memory for each."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of rows equal in ``keys``, from a partition sorted by them.

    Only one group is held at a time, whatever the size of the partition.
    The keys must be integers without nulls.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([long_array(batch, k) for k in keys])
        starts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:]):
            key = tuple(values[:, a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
