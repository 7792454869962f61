"""Fitting all additive effects together instead of one after another.

The effects that minimise the squared errors plus a penalty solve a linear
system with one unknown for each item, user and genre. It is never written
down: conjugate gradients only needs its product with a vector.

The effects of the key with the most values, the users, follow from all others,
so the ratings are gathered by user once and only the other effects are sought.
A step is then one pass over the users that shuffles no ratings. Where the other
effects are too many to send to every task, a step joins the ratings with the
vector and adds up the products for each key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.operators import effects as fx
from rateloom.operators.joins import BROADCAST_MAX_ROWS, is_small, lookup
from rateloom.operators.numbering import with_positions
from rateloom.operators.staging import Workspace


def fit_joint_effects(train: DataFrame, keys: list[str], lam: float, mu: float, ws: Workspace, tolerance: float = 0.0005,
                      max_rows: int = BROADCAST_MAX_ROWS) -> fx.EffectGrid:
    """The effects ``b`` of ``keys`` that minimise the sum over ``train`` of
    (rating - mu - effects)^2, plus ``lam`` times the sum of all b^2.

    NULL is a value of its own. The penalty bounds how far the effects can be
    from the minimum by what the equations are still off: the fit ends when no
    effect can be off by more than ``tolerance``. Up to ``max_rows`` effects are
    sent to every task.
    """
    if lam <= 0:
        raise ValueError("without a penalty the effects are not unique")
    rows = train.select(*keys, (F.col("rating") - mu).alias("y"))
    values = {key: ws.table(ws.unique(f"joint_{key}_values"), rows.groupBy(key).agg(F.count("*").alias("n"))) for key in keys}
    sizes = {key: values[key].count() for key in keys}
    most = max(keys, key=sizes.get)
    if sum(sizes.values()) - sizes[most] <= max_rows:
        tables = _fit_gathered(rows, values, sizes, most, lam, ws, tolerance)
    else:
        tables = _fit_joined(rows, values, lam, ws, tolerance)
    grid = fx.EffectGrid(mu=mu, lams=[lam], keys=list(keys))
    for key in keys:
        grid.add(key, ws.table(ws.unique(f"joint_{key}"), tables[key].select(key, "n", "b")))
    return grid


def _fit_gathered(rows: DataFrame, values: dict[str, DataFrame], sizes: dict[str, int], most: str,
                  lam: float, ws: Workspace, tolerance: float) -> dict[str, DataFrame]:
    """The effects of each key, from the rows gathered by their value of ``most``."""
    others, size = [key for key in values if key != most], 0
    numbered = {}
    for key in others:  # all values of the other keys stand in one vector
        place = (F.col("position") - 1 + size).cast("int").alias(f"k_{key}")
        numbered[key] = with_positions(values[key], [F.col(key).asc_nulls_first()], ws, f"joint_{key}").select(key, "n", place)
        rows = lookup(rows, numbered[key].select(key, f"k_{key}"), [key], null_safe=True)
        size += sizes[key]
    places = [f"k_{key}" for key in others]
    gathered = rows.groupBy(most).agg(F.collect_list(F.struct(*places, "y")).alias("rows"))
    gathered = ws.table(ws.unique("joint_rows"), gathered.select(most, *[F.col(f"rows.{c}").alias(c) for c in (*places, "y")]))

    def added_up(values_of, columns: list[str]) -> np.ndarray:
        """What ``values_of`` gives for each row, less the effect of ``most`` that
        fits it best, added up for every value of the other keys."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                group, count, lists = _flat(batch, columns)
                each = values_of(lists)
                left = each - (np.bincount(group, each, len(count)) / (count + lam))[group]
                for column in places:
                    total += np.bincount(lists[column], left, size)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "total"])

        parts = gathered.select(*columns).mapInArrow(add, "place long, total double")
        found, out = parts.groupBy("place").agg(F.sum("total").alias("total")).toArrow(), np.zeros(size)
        out[found["place"].to_numpy()] = found["total"].to_numpy()
        return out

    # x is the solution so far, r what the equations are off, p the direction of the next step
    scale = np.full(size, lam)
    for key in others:
        found = numbered[key].select(f"k_{key}", "n").toArrow()
        scale[found[f"k_{key}"].to_numpy()] += found["n"].to_numpy()
    x, r = np.zeros(size), added_up(lambda lists: lists["y"], [*places, "y"])
    p, scaled = r / scale, r @ (r / scale)
    while math.sqrt(r @ r) > lam * tolerance:
        ap = added_up(lambda lists, p=p: sum(p[lists[c]] for c in places), places) + lam * p
        length = scaled / (p @ ap)
        x, r = x + length * p, r - length * ap
        left = r @ (r / scale)
        p, scaled = r / scale + left / scaled * p, left

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, count, lists = _flat(batch, [*places, "y"])
            over = np.bincount(group, lists["y"] - sum(x[lists[c]] for c in places), len(count))
            yield pa.RecordBatch.from_arrays([batch.column(most), pa.array(count), pa.array(over / (count + lam))], [most, "n", "x"])

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(x[batch.column(2).to_numpy()])], [*batch.schema.names[:2], "x"])

    def schema(key: str) -> str:
        return f"{key} {values[key].schema[key].dataType.simpleString()}, n long, x double"

    tables = {key: numbered[key].mapInArrow(effects, schema(key)) for key in others} | {most: gathered.mapInArrow(own, schema(most))}
    return {key: table.withColumn("b", F.array("x")) for key, table in tables.items()}


def _flat(batch: pa.RecordBatch, columns: list[str]) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """The lists in ``columns`` end to end, with the group of each element and the size of each group."""
    count = batch.column(columns[0]).value_lengths().to_numpy().astype(np.int64)
    return np.repeat(np.arange(len(count)), count), count, {c: batch.column(c).flatten().to_numpy() for c in columns}


def _fit_joined(rows: DataFrame, values: dict[str, DataFrame], lam: float, ws: Workspace, tolerance: float) -> dict[str, DataFrame]:
    """The effects of each key, with all vectors kept as tables."""
    keys, values = list(values), dict(values)
    for i, key in enumerate(keys):
        values[key] = with_positions(values[key], [F.col(key).asc_nulls_first()], ws, f"joint_{key}", f"k{i}")
        rows = lookup(rows, values[key].select(key, f"k{i}"), [key], null_safe=True)
    places = [f"k{i}" for i in range(len(keys))]
    rows = ws.table(ws.unique("joint_rows"), rows.select(*places, "y"))
    small = {key: is_small(values[key]) for key in keys}

    def sums(some: DataFrame, column: str) -> DataFrame:
        """``column`` added up for every value of every key."""
        each = some.select(F.inline(F.array(*[F.struct(F.lit(i).alias("key"), F.col(k).alias("place")) for i, k in enumerate(places)])), column)
        return each.groupBy("key", "place").agg(F.sum(column).alias(column), F.count("*").alias("n"))

    def product(vector: DataFrame) -> DataFrame:
        some = rows.select(*places)
        for i, key in sorted(enumerate(keys), key=lambda x: small[x[1]]):  # tables that need a shuffle first
            part = vector.where(F.col("key") == i).select(F.col("place").alias(f"k{i}"), F.col("p").alias(f"p{i}"))
            some = lookup(some, part, [f"k{i}"], small=small[key])
        return sums(some.withColumn("ap", sum((F.col(f"p{i}") for i in range(len(keys))), F.lit(0.0))), "ap").drop("n")

    # x is the solution so far, r what the equations are off, p the direction of the next step
    scale = F.col("n") + lam
    start = sums(rows, "y").select("key", "place", "n", F.lit(0.0).alias("x"), F.col("y").alias("r"), (F.col("y") / scale).alias("p"))
    state = ws.table(ws.unique("joint_state"), start)
    off, scaled = state.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("r") / scale)).first()
    while off and math.sqrt(off) > lam * tolerance:
        step = state.join(product(state), ["key", "place"]).withColumn("ap", F.col("ap") + lam * F.col("p"))
        step = ws.table(ws.unique("joint_state"), step)
        r, ap = F.col("r"), F.col("ap")
        total = step.agg(F.sum(F.col("p") * ap).alias("pap"), *[
            F.sum(a * b / by).alias(name) for by, end in ((F.lit(1.0), ""), (scale, "_scaled"))
            for a, b, name in ((r, r, "rr" + end), (r, ap, "rap" + end), (ap, ap, "apap" + end))]).first()
        length = scaled / total["pap"]
        # the squares of r - length * ap, before and after scaling
        off, left = (max(0.0, total["rr" + end] - 2 * length * total["rap" + end] + length**2 * total["apap" + end]) for end in ("", "_scaled"))
        rest = r - length * ap
        state = step.select("key", "place", "n", (F.col("x") + length * F.col("p")).alias("x"), rest.alias("r"),
                            (rest / scale + left / scaled * F.col("p")).alias("p"))
        scaled = left

    tables = {}
    for i, key in enumerate(keys):
        found = state.where(F.col("key") == i).select(F.col("place").alias(f"k{i}"), F.array("x").alias("b"))
        tables[key] = lookup(values[key], found, [f"k{i}"])
    return tables
