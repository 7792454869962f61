"""Intervals for the errors of models, by drawing users anew.

Drawing as many users as there are, with replacement, gives each user a number
of draws that is close to a Poisson variable of mean 1. Every user has such
numbers from a generator of its own, so one pass over the users makes all
drawings, wherever the users lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWINGS = 2000
USERS_AT_ONCE = 1000


def user_errors(scored: DataFrame, actual: Column, predictions: list[Column]) -> DataFrame:
    """Per user the rows and, for each prediction, the sum of squared errors,
    NULL for a model that leaves any of the user's rows without one."""
    sums = [F.when(F.count(p) == F.count(F.lit(1)), F.sum((actual - p) * (actual - p))) for p in predictions]
    return scored.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"), F.array(*sums).alias("sse"))


def drawn_errors(users: DataFrame, models: int, drawings: int = DRAWINGS) -> DataFrame:
    """``drawing, rmse``: the error of every model over all rows of the users drawn.

    Drawing 0 takes each user once. A model without a prediction for some row has no error.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((drawings + 1, models + 1))
        for whole in batches:
            for at in range(0, whole.num_rows, USERS_AT_ONCE):
                batch = whole.slice(at, USERS_AT_ONCE)
                sums = np.column_stack([batch.column("n").to_numpy(), np.array(batch.column("sse").to_pylist(), float)])
                times = np.ones((len(sums), drawings + 1))
                for row, user in zip(times, batch.column("user_id").to_pylist()):
                    row[1:] = np.random.Generator(np.random.Philox(key=user % 2**64)).poisson(1, drawings)
                totals += times.T @ sums  # a missing error stays missing in all sums
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(drawings + 1)), pa.array(totals.tolist())], ["drawing", "totals"])

    parts = users.select("user_id", "n", "sse").mapInArrow(draw, "drawing long, totals array<double>")
    sums = parts.groupBy("drawing").agg(*[F.sum(F.col("totals")[i]).alias(f"t{i}") for i in range(models + 1)])
    errors = [F.sqrt(F.nanvl(F.try_divide(f"t{i}", "t0"), F.lit(None).cast("double"))) for i in range(1, models + 1)]
    return sums.select("drawing", F.array(*errors).alias("rmse"))


def intervals(drawn: DataFrame, models: int) -> DataFrame:
    """Per model, numbered from 0: its ``rmse``, the 2.5 % and 97.5 % points of
    it and those of the gain over the model before, on the same drawings."""
    each = drawn.select("drawing", F.posexplode("rmse").alias("model", "e"), "rmse")
    gain = F.when(F.col("model") > 0, F.get("rmse", F.col("model") - 1) - F.col("e"))
    again = F.col("drawing") > 0

    def points(value: Column) -> Column:
        # a drawing may miss all rows, but a model without errors has none in any
        return F.percentile(F.when(again, value), F.array(F.lit(0.025), F.lit(0.975)))

    found = each.withColumn("gain", gain).groupBy("model").agg(
        F.max(F.when(~again, F.col("e"))).alias("rmse"), points(F.col("e")).alias("p"), points(F.col("gain")).alias("g"))
    return found.select("model", "rmse", F.col("p")[0].alias("low"), F.col("p")[1].alias("high"), F.col("g")[0].alias("gain_low"), F.col("g")[1].alias("gain_high"))
