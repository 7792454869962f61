"""Materialising intermediate tables.

Long jobs write each intermediate table once and read it back. That cuts
the lineage (a lost executor costs one re-read, not a recomputation of
the whole job), lets several later steps share one result, and leaves the
tables the job is meant to produce in a shared folder.

Tables that are joined and summed by the same key many times can be written in
buckets of it. Spark then works on them bucket by bucket without a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rateloom.session import new_run_folder


# With a file open for each value of the partition columns, Spark need not sort
# all rows by them first. A task that reads whole buckets writes whole ones.
WRITING = {"spark.sql.maxConcurrentOutputFileWriters": "4", "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}

# A column whose distinct values outgrow Parquet's usual dictionary of 1 MB is
# written out in full in every row: titles and item ids of a large catalogue.
FILE_OPTIONS = {"parquet.dictionary.page.size": str(16 << 20), "compression": "zstd"}


class Workspace:
    """One run's folder of written tables, below the checkpoint root."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_folder(spark, job)
        # Into how many buckets tables are divided that are written by a column.
        self.buckets: dict[str, int] = {}
        self._catalogue = f"{job}_{uuid.uuid4().hex}"

    @staticmethod
    def unique(name: str) -> str:
        """A table name no other call of the same run uses."""
        return f"{name}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              mode: str = "overwrite", by: str | None = None) -> str:
        """Write ``df`` to the folder of table ``name``, in buckets of the column
        ``by`` if the workspace has a number of them."""
        path = self.path(name)
        writer = df.write.mode(mode).options(**FILE_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        before = {key: self.spark.conf.get(key, None) for key in WRITING}
        try:
            for key, value in WRITING.items():
                self.spark.conf.set(key, value)
            if by in self.buckets:
                # only a table of the session's catalogue remembers its buckets
                writer.format("parquet").bucketBy(self.buckets[by], by).option("path", path).saveAsTable(self._entry(name))
            else:
                writer.parquet(path)
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)
        return path

    def _entry(self, name: str) -> str:
        return f"{self._catalogue}_{name}".replace("-", "_")

    def table(self, name: str, df: DataFrame, partition_by: list[str] | None = None, by: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back."""
        self.write(name, df, partition_by, by=by)
        return self.written(name, df, by)

    def written(self, name: str, like: DataFrame, by: str | None = None) -> DataFrame:
        """Table ``name``, written with the columns of ``like`` and the same ``by``."""
        if by in self.buckets:
            return self.spark.table(self._entry(name)).select(like.columns)
        # the schema keeps the type of partition columns and lets an empty table be read
        return self.spark.read.schema(like.schema).parquet(self.path(name)).select(like.columns)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
