"""Cleaning the rating feed: validity, repeats and current ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.functions.rules import feed_reason

EVENT_KEY = ["user_id", "item_id", "rating", "ts"]
PAIR_KEY = ["user_id", "item_id"]


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every feed row with ``reason``: the first rule it breaks, NULL if valid.

    Row count and repeats are preserved; this is a narrow projection.
    """
    return ratings.withColumn(
        "reason", feed_reason(F.col("item_id"), F.col("rating"), F.col("ts")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Feed rows that break no rule (the predicate reaches the Parquet scan)."""
    return ratings.where(
        F.col("item_id").isNotNull() & F.col("rating").isNotNull() & F.col("ts").isNotNull()
    ).where(feed_reason(F.col("item_id"), F.col("rating"), F.col("ts")).isNull())


def dedupe_ratings(valid: DataFrame) -> DataFrame:
    """One row per distinct rating event with its first arrival time.

    Double writes and re-deliveries collapse; re-ratings (a new rating or
    time for the same pair) stay. Aggregated map-side before the shuffle,
    so a hot item or user only sends one partial row per task and key.
    """
    return valid.groupBy(*EVENT_KEY).agg(F.min("received_at").alias("received_at"))


def latest_rating_per_pair(valid: DataFrame, parts: int | None = None) -> DataFrame:
    """The current ratings: per (user, item) the row with the greatest
    (ts, received_at, rating), independent of arrival order.

    The rows are dealt out by user alone, so that tables written from the
    result keep each user's ratings together: they take less space, and sums
    per user shrink before they are shuffled. ``parts`` is the number of parts.
    """
    best = F.max(F.struct("ts", "received_at", "rating")).alias("w")
    return (valid.select(*PAIR_KEY, "ts", "received_at", "rating").repartition(*([parts] if parts else []), "user_id").groupBy(*PAIR_KEY).agg(best)
            .select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts")))
