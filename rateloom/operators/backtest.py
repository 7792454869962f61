"""Refitting the additive model for every cut-off year in one go.

The model for a year learns from all earlier years. Instead of a fit for each
year, every effect table holds one value per cut-off: a single aggregation sums
each key's errors up to all of them, and the next key joins the result once. With very
many values of the first key the cut-offs are taken some at a time, so that its
table can be broadcast and the rows stay where they are.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.operators import joins
from rateloom.operators.joins import holds_null, is_small, lookup
from rateloom.operators.staging import Workspace

RESULT = "rating_year int, train_rows bigint, test_rows bigint, rmse double"


def backtest_by_year(rows: DataFrame, keys: list[str], lam: float, ws: Workspace) -> DataFrame:
    """The error on each year's rows of a model fitted on all earlier years.

    ``rows`` needs ``rating_year``, ``rating`` and ``keys``, whose effects are
    fitted in order with penalty ``lam``. A value not seen before the year
    counts 0. Returns ``rating_year, train_rows, test_rows, rmse`` for every
    year but the first.
    """
    rows = rows.select(*keys, "rating_year", "rating").where("rating_year IS NOT NULL")
    years = rows.groupBy("rating_year").agg(F.count("*").alias("n"), F.sum("rating").alias("s")).orderBy("rating_year").collect()
    cuts = [r["rating_year"] for r in years[1:]]
    if not cuts:
        return ws.spark.createDataFrame([], RESULT)
    before = list(accumulate(r["n"] for r in years[:-1]))
    means = [s / n for s, n in zip(accumulate(r["s"] for r in years[:-1]), before)]

    values = max(1, rows.select(keys[0]).distinct().count())
    at_once = joins.BROADCAST_MAX_BYTES // (8 * values) - 2  # a row has the key and an array of effects
    if at_once < 1:  # no table would be small
        at_once = len(cuts)
    found = None
    for i in range(0, len(cuts), at_once):
        part = slice(i, i + at_once)
        tested = _tested(rows, keys, lam, ws, cuts[part], before[part], means[part])
        found = tested if found is None else found.unionByName(tested)
    return found


def _tested(rows: DataFrame, keys: list[str], lam: float, ws: Workspace,
            cuts: list[int], before: list[int], means: list[float]) -> DataFrame:
    """The errors on the years ``cuts``, before which there are ``before`` rows of mean ``means``."""
    tables: dict[str, tuple[DataFrame, bool, bool]] = {}

    def with_effects(some: DataFrame) -> DataFrame:
        # tables that need a shuffle first, while the rows are narrow
        for key, (table, small, null_safe) in sorted(tables.items(), key=lambda t: t[1][1]):
            some = lookup(some, table.select(key, F.col("b").alias(f"b_{key}")), [key], null_safe=null_safe, small=small)
        return some

    def predicted(at: Column | int) -> Column:
        found = F.get(F.array(*map(F.lit, means)), at if isinstance(at, Column) else F.lit(at))
        for key in tables:
            found = found + F.coalesce(F.get(f"b_{key}", at if isinstance(at, Column) else F.lit(at)), F.lit(0.0))
        return found

    for key in keys:
        earlier = [F.col("rating_year") < cut for cut in cuts]
        sums = with_effects(rows).groupBy(key).agg(
            *[F.sum(F.when(seen, F.col("rating") - predicted(i))).alias(f"s{i}") for i, seen in enumerate(earlier)],
            *[F.count_if(seen).alias(f"n{i}") for i, seen in enumerate(earlier)])
        effects = F.array(*[F.col(f"s{i}") / (F.col(f"n{i}") + lam) for i in range(len(cuts))])
        table = ws.table(ws.unique(f"backtest_{key}"), sums.select(key, effects.alias("b")), by=key)
        small = is_small(table)
        # without an effect of NULL a plain comparison finds the same and lets Spark use the buckets
        tables[key] = (table, small, small or holds_null(table, key))

    place = (F.array_position(F.array(*map(F.lit, cuts)), F.col("rating_year")) - 1).cast("int")
    tested = with_effects(rows.where(F.col("rating_year").isin(cuts))).withColumn("_at", place)
    error = F.col("rating") - predicted(F.col("_at"))
    return tested.groupBy("rating_year", "_at").agg(F.count("*").alias("test_rows"), F.sqrt(F.avg(error * error)).alias("rmse")).select(
        "rating_year", F.get(F.array(*[F.lit(n).cast("long") for n in before]), F.col("_at")).alias("train_rows"), "test_rows", "rmse")
