"""What was known before each rating: running counts and means over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateloom.functions.time import SECONDS_PER_DAY
from rateloom.operators.feed import EVENT_KEY


def _before(total: Column, order: str, *within: str) -> Column:
    """``total`` over the rows with the same ``within`` and a smaller ``order``."""
    earlier = Window.partitionBy(*within).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return F.coalesce(total.over(earlier), F.lit(0))


def with_sums_before(rows: DataFrame, events: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` plus the number and sum of the ratings in ``events`` that have the
    same ``keys`` and a smaller ``ts``, as ``<name>_n`` and ``<name>_sum``.
    ``rows`` are those of ``events``, perhaps with further columns.

    One window runs over the sums of the days and one over the ratings of a
    day, so that a hot item is spread over its days.
    """
    day = F.floor(F.col("ts") / SECONDS_PER_DAY)
    days = events.groupBy(*keys, day.alias("day")).agg(F.count("*").alias("n"), F.sum("rating").alias("s")).select(
        *keys, "day", _before(F.sum("n"), "day", *keys).alias("n0"), _before(F.sum("s"), "day", *keys).alias("s0"))
    today = rows.withColumn("day", day).withColumns({
        "n1": _before(F.count("*"), "ts", *keys, "day"), "s1": _before(F.sum("rating"), "ts", *keys, "day")})
    return today.join(days, [*keys, "day"]).select(
        *rows.columns, (F.col("n0") + F.col("n1")).alias(f"{name}_n"), (F.col("s0") + F.col("s1")).alias(f"{name}_sum"))


def history_features(events: DataFrame) -> DataFrame:
    """Every rating with the number and mean of earlier ratings by its user and
    of its item, and the mean of all earlier ones. Ratings of the same second
    do not see each other."""
    events = events.select(*EVENT_KEY)
    # a user's ratings lie together already
    found = events.withColumns({"user_n": _before(F.count("*"), "ts", "user_id"), "user_sum": _before(F.sum("rating"), "ts", "user_id")})
    for keys, name in ((["item_id"], "item"), ([], "all")):
        found = with_sums_before(found, events, keys, name)
    means = {name: F.try_divide(f"{name}_sum", f"{name}_n").alias(f"{name}_mean") for name in ("user", "item", "all")}
    return found.select(*EVENT_KEY, "user_n", means["user"], "item_n", means["item"], means["all"])
