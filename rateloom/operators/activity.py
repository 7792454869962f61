"""Active users and items of any range of days, from stored daily summaries.

A summary holds a sketch (HyperLogLog) of the day's users and one of its items,
16 KB each at most. Sketches of several days merge into that of their union, so
that someone active on many days counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.functions.time import utc_date

PRECISION = 14  # a standard error of 0.8 %
SUMMARY = "day date, users binary, items binary"


def add_to_summaries(valid: DataFrame, path: str) -> None:
    """Summarise valid ratings by the day of their ``ts`` and add the result to ``path``.

    A day may be added to again, for ratings that arrive late; repeats change nothing.
    """
    valid.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.hll_sketch_agg("user_id", PRECISION).alias("users"), F.hll_sketch_agg("item_id", PRECISION).alias("items")).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary for each day."""
    found = spark.read.schema(SUMMARY).parquet(path)
    return found.groupBy("day").agg(F.hll_union_agg("users").alias("users"), F.hll_union_agg("items").alias("items"))


def active_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """``users, items``: how many were active from ``first`` to ``last``, both included."""
    found = summaries.where(F.col("day").between(first, last)).agg(*[F.hll_union_agg(c).alias(c) for c in ("users", "items")])
    return found.select(*[F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).alias(c) for c in ("users", "items")])


def rolling_activity(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each day its active users, and the users and items of the ``days`` days up to it."""
    number = F.unix_date("day")
    own = F.floor(number / days)
    # a window reaches back into the stretch of days before its own at most: each stretch is a task's work
    spread = summaries.withColumns({"number": number, "own": own}).withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    window = Window.partitionBy("stretch").orderBy("number").rangeBetween(1 - days, 0)
    merged = spread.select("day", "own", "stretch", F.hll_sketch_estimate("users").alias("users_1d"),
                           *[F.hll_sketch_estimate(F.hll_union_agg(c).over(window)).alias(f"{c}_{days}d") for c in ("users", "items")])
    return merged.where("own = stretch").drop("own", "stretch")
