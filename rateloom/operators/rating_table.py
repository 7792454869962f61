"""The stored current ratings, updated in place of being rebuilt.

The table is cut into buckets by user. A merge writes new copies of the buckets
that change and then adds one small file to the log, which names the folder
that holds each bucket from now on. Readers follow the log, so that they see
all of a merge or nothing: a job that stops midway leaves files that no log
entry names, and merging again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.operators.joins import is_small
from rateloom.operators.staging import FILE_OPTIONS

PAIR = ["user_id", "item_id"]
ROWS = "user_id bigint, item_id bigint, rating double, ts bigint, first_rating double, first_ts bigint"
LOG = "version bigint, bucket int, folder string"


def latest_of(events: DataFrame) -> DataFrame:
    """Per user and item the event with the greatest ``ts``, then the greatest rating."""
    return events.groupBy(*PAIR).agg(F.max(F.struct("ts", "rating")).alias("w")).select(*PAIR, "w.rating", "w.ts")


class RatingTable:
    """One rating per user and item below ``root``.

    Every row also keeps the rating and time that the pair had when the table
    was created, NULL for later pairs.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def _state(self) -> tuple[int, dict[int, str]]:
        """The last version, and the folder of every bucket; 0 before the table exists."""
        last = self._log().groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("w")).select("bucket", "w.*").collect()
        return max((r["version"] for r in last), default=0), {r["bucket"]: r["folder"] for r in last if r["bucket"] >= 0}

    def exists(self) -> bool:
        return self._state()[0] > 0

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], ROWS)
        paths = [f"{self.root}/data/{folder}/bucket={bucket}" for bucket, folder in folders.items()]
        return self.spark.read.schema(ROWS).parquet(*paths)

    def read(self) -> DataFrame:
        """All current ratings, with the values each pair was created with."""
        return self._read(self._state()[1])

    def _bucket(self):
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def _commit(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as the new content of their buckets and log them."""
        folder = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/{folder}"
        # rebalancing splits the bucket of a hot user over several files
        rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.options(**FILE_OPTIONS).partitionBy("bucket").parquet(path)
        written = [r["bucket"] for r in self.spark.read.schema(ROWS + ", bucket int").parquet(path).select("bucket").distinct().collect()]
        # bucket -1 marks the version itself, also that of an empty table
        entry = self.spark.createDataFrame([(version, bucket, folder) for bucket in [-1, *written]], LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def create(self, current: DataFrame) -> None:
        """Store ``current`` (``user_id, item_id, rating, ts``) as the first version."""
        self._commit(1, current.select(*PAIR, "rating", "ts", F.col("rating").alias("first_rating"), F.col("ts").alias("first_ts")))

    def merge(self, events: DataFrame) -> int:
        """Bring the table up to date with new rating events; returns how many pairs changed.

        An event counts if it is later than the stored rating, or of the same
        time and higher. Only buckets with such events are written anew, and
        without any there is no new version.
        """
        version, folders = self._state()
        path = f"{self.root}/changes/{uuid.uuid4().hex[:12]}"
        new = latest_of(events)
        stored = self._read(folders).select(*PAIR, F.struct("ts", "rating").alias("had"))
        if is_small(new):  # the stored rows are then filtered where they are read
            stored = stored.join(F.broadcast(new.select(*PAIR)), PAIR, "left_semi")
        new.join(stored, PAIR, "left").where(F.col("had").isNull() | (F.struct("ts", "rating") > F.col("had"))).select(
            *PAIR, "rating", "ts", self._bucket().alias("bucket")).write.parquet(path)
        changes = self.spark.read.schema("user_id bigint, item_id bigint, rating double, ts bigint, bucket int").parquet(path)
        touched = {r["bucket"]: r["n"] for r in changes.groupBy("bucket").agg(F.count("*").alias("n")).collect()}
        if touched:
            old = self._read({b: f for b, f in folders.items() if b in touched})
            new = changes.select(*PAIR, F.struct("rating", "ts").alias("new"))
            merged = old.join(new, PAIR, "full_outer").select(
                *PAIR, *[F.coalesce(f"new.{c}", c).alias(c) for c in ("rating", "ts")], "first_rating", "first_ts")
            self._commit(version + 1, merged)
        return sum(touched.values())


def with_change(rows: DataFrame) -> DataFrame:
    """Rows of a :class:`RatingTable` with ``change`` since it was created:
    'inserted', 'updated' or 'unchanged'."""
    same = (F.col("rating") == F.col("first_rating")) & (F.col("ts") == F.col("first_ts"))
    return rows.select(*PAIR, "rating", "ts", F.when(F.col("first_ts").isNull(), "inserted").when(same, "unchanged").otherwise("updated").alias("change"))
