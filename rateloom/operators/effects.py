"""Additive rating models: a global mean plus one effect per key.

With training ratings r, mean mu and ordered keys k1 .. km, the effect of
value v of key kj is

    b_j(v) = sum over rows with kj = v of (r - mu - b_1 - .. - b_(j-1)) / (n_v + lambda)

fitted once, in order, each on the residual of the earlier ones; lambda = 0
gives plain means. A prediction is mu plus the effects of the row's values.

Effects for several penalties are fitted together: every effect table
holds an array with one value per penalty, so a whole penalty grid costs
the same passes over the training rows as one fit. The first key needs
only per-value sums (and yields mu), each further key one join and one
aggregation, and a trailing run of low-cardinality keys (genre, year) is
fitted together from one small table of per-combination sums. Effect tables
too large to broadcast (users, at scale) are joined before the broadcast
ones, so the rows they shuffle carry only keys and the rating.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.operators.joins import BROADCAST_MAX_ROWS, holds_null, is_small, lookup
from rateloom.operators.staging import Workspace

# Short names of model keys, as reported in effect tables.
KEY_LABELS = {"item_id": "item", "user_id": "user", "genre": "genre", "rating_year": "year"}

LOW_CARDINALITY_KEYS = ("genre", "rating_year")


@dataclass
class EffectGrid:
    """A fitted model for one or more penalties.

    ``tables[key]`` has columns ``key``, ``n`` (training rows with the
    value) and ``b`` (array of effects, one per entry of ``lams``).
    """

    mu: float
    lams: list[float]
    keys: list[str]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    # Per key: whether its table is small enough to broadcast, checked once.
    small: dict[str, bool] = field(default_factory=dict)
    # Per key: whether a large table has an effect of the value NULL, checked once.
    null_effect: dict[str, bool] = field(default_factory=dict)
    # Sums and counts from which the first key's effects follow: with many
    # penalties a much smaller table than that of the effects.
    sums: dict[str, DataFrame] = field(default_factory=dict)
    broadcast_max_rows: int = BROADCAST_MAX_ROWS

    def index(self, lam: float) -> int:
        """Where the effects at penalty ``lam`` stand in every array."""
        return self.lams.index(float(lam))

    def add(self, key: str, table: DataFrame, sums: DataFrame | None = None) -> None:
        self.tables[key] = table
        if sums is not None:
            self.sums[key] = sums
        self.check(key)

    def check(self, key: str) -> None:
        """Find out how the effects of ``key`` are to be joined."""
        if key not in self.small:
            table = self.sums.get(key, self.tables[key])
            self.small[key] = is_small(table, self.broadcast_max_rows)
            self.null_effect[key] = self.small[key] or holds_null(table, key)

    def join_effect(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """``df`` plus the array of effects of its ``key`` value as ``name``."""
        self.check(key)
        if key in self.sums:
            table = self.sums[key].select(key, F.col("s").alias("_s1"), F.col("n").alias("_n1"))
            effects = _effects(F.col("_s1"), F.col("_n1"), _zeros(self.lams), self.mu, self.lams)
        else:
            table = self.tables[key].select(key, F.col("b").alias("_b1"))
            effects = F.col("_b1")
        # without an effect of NULL a plain comparison finds the same and lets Spark use the buckets
        found = lookup(df, table, [key], "left", null_safe=self.null_effect[key], small=self.small[key])
        if key in self.sums:
            effects = F.when(F.col("_n1").isNotNull(), effects)
        return found.select(*df.columns, effects.alias(name))

    def effect_table(self, key: str, index: int = 0) -> DataFrame:
        """One key's effects at one penalty: key value, ``b`` and ``n``."""
        t = self.tables[key]
        return t.select(key, F.col("b")[index].alias("b"), "n")


def _lam_array(lams) -> Column:
    return F.array(*[F.lit(float(x)) for x in lams])


def _zeros(lams) -> Column:
    return F.array(*[F.lit(0.0) for _ in lams])


def _sum_array(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _array_sums(col: str, size: int) -> list[Column]:
    return [F.sum(F.col(col)[i]).alias(f"_p{i}") for i in range(size)]


def _effects(s: Column, n: Column, prior_sums: Column, mu: float, lams) -> Column:
    """(sum r - n mu - sum of prior effects) / (n + lambda), per penalty."""
    return F.zip_with(_lam_array(lams), prior_sums,
                      lambda lam, p: (s - n * F.lit(mu) - p) / (n + lam))


def fit_effect_grid(train: DataFrame, keys: list[str], lams, ws: Workspace,
                    low_cardinality=LOW_CARDINALITY_KEYS, rating: str = "rating",
                    name: str = "model", broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> EffectGrid:
    """Fit the sequential effects of ``keys`` for every penalty in ``lams``.

    Training rows must have a non-NULL rating. Each effect table is written
    to ``ws`` and read back, so later steps join a small file-backed table
    instead of re-running the fit.
    """
    lams = [float(x) for x in lams]
    size = len(lams)
    zeros = _zeros(lams)
    first = keys[0]
    sums = ws.table(f"{name}_{first}_sums", train.groupBy(first).agg(
        F.sum(rating).alias("s"), F.count("*").alias("n")), by=first)
    tot = sums.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    mu = float(tot["s"]) / float(tot["n"]) if tot["n"] else math.nan  # no rows, no mean
    grid = EffectGrid(mu=mu, lams=lams, keys=list(keys), broadcast_max_rows=broadcast_max_rows)
    grid.add(first, ws.table(f"{name}_{first}", sums.select(
        first, "n", _effects(F.col("s"), F.col("n"), zeros, mu, lams).alias("b")), by=first), sums)

    tail_start = len(keys)
    while tail_start > 1 and keys[tail_start - 1] in low_cardinality:
        tail_start -= 1

    def with_prior(df: DataFrame, upto: int) -> DataFrame:
        """Rows plus the sum of their effects for the first ``upto`` keys.
        Tables too large to broadcast are joined first, while the rows they
        shuffle are still narrow; the effect arrays are added up last."""
        out = with_effects(grid, df, ordered_for_join(grid, keys[:upto]))
        prior = zeros
        for k in keys[:upto]:
            prior = _sum_array(prior, F.col(f"b_{k}"))
        return out.withColumn("_prior", prior).drop(*[f"b_{k}" for k in keys[:upto]])

    def prior_of(prefix: str = "_p") -> Column:
        return F.array(*[F.col(f"{prefix}{i}") for i in range(size)])

    tail = keys[tail_start:]
    for j in range(1, tail_start):
        key = keys[j]
        rows = with_prior(train.select(*keys, rating), j)
        agg = rows.groupBy(key).agg(F.sum(rating).alias("s"), F.count("*").alias("n"),
                                    *_array_sums("_prior", size))
        grid.add(key, ws.table(f"{name}_{key}", agg.select(
            key, "n", _effects(F.col("s"), F.col("n"), prior_of(), mu, lams).alias("b")), by=key))

    if tail:
        rows = with_prior(train.select(*keys, rating), tail_start)
        tail_sums = rows.groupBy(*tail).agg(
            F.sum(rating).alias("s"), F.count("*").alias("n"), *_array_sums("_prior", size))
        combos = ws.table(f"{name}_tail_sums", tail_sums)
        combos = combos.select(*tail, "s", "n", F.array(*[F.col(f"_p{i}") for i in range(size)]).alias("prior"))
        for t_index, key in enumerate(tail):
            g = combos
            for e_index, earlier in enumerate(tail[:t_index]):
                g = grid.join_effect(g, earlier, f"_e{e_index}")
                g = g.withColumn("prior", F.zip_with(F.col("prior"), F.col(f"_e{e_index}"),
                                                     lambda p, e: p + F.col("n") * e)).drop(f"_e{e_index}")
            g = g.withColumn("_s", F.col("s") - F.col("n") * F.lit(mu))
            agg = g.groupBy(key).agg(F.sum("_s").alias("s0"), F.sum("n").alias("n"),
                                     *[F.sum(F.col("prior")[i]).alias(f"_p{i}") for i in range(size)])
            prior = F.array(*[F.col(f"_p{i}") for i in range(size)])
            b = F.zip_with(_lam_array(lams), prior, lambda lam, p: (F.col("s0") - p) / (F.col("n") + lam))
            grid.add(key, ws.table(f"{name}_{key}", agg.select(key, "n", b.alias("b"))))
    return grid


def ordered_for_join(grid: EffectGrid, keys: list[str]) -> list[str]:
    """``keys`` with the tables that cannot be broadcast first."""
    for k in keys:
        grid.check(k)
    return [k for k in keys if not grid.small[k]] + [k for k in keys if grid.small[k]]


def with_effects(grid: EffectGrid, df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``df`` plus one array column ``b_<key>`` per model key; NULL where the
    row's value has no fitted effect. NULL values match a NULL effect."""
    out = df
    for key in ordered_for_join(grid, grid.keys if keys is None else keys):
        out = grid.join_effect(out, key, f"b_{key}")
    return out


def prediction(grid: EffectGrid, keys: list[str], index: int = 0, unseen: str = "zero") -> Column:
    """mu plus the effects of ``keys`` at penalty ``lams[index]``, on rows of
    :func:`with_effects`. ``unseen='zero'`` counts a missing effect as 0;
    ``unseen='null'`` makes the whole prediction NULL."""
    pred = F.lit(grid.mu)
    for key in keys:
        b = F.col(f"b_{key}")[index]
        pred = pred + (F.coalesce(b, F.lit(0.0)) if unseen == "zero" else b)
    return pred


def rmse(actual: Column, predicted: Column) -> Column:
    """Root mean squared error as an aggregate; NULL when any prediction is
    NULL (a model that cannot score every row has no error)."""
    err = actual - predicted
    return F.when(F.count(F.lit(1)) == F.count(predicted), F.sqrt(F.avg(err * err)))


def effect_report(grid: EffectGrid, index: int = 0) -> DataFrame:
    """All effect tables stacked: effect label, key value as text, b, n."""
    out = None
    for key in grid.keys:
        t = grid.tables[key].select(
            F.lit(KEY_LABELS.get(key, key)).alias("effect"),
            F.col(key).cast("string").alias("key_value"),
            F.col("b")[index].alias("b"), F.col("n").cast("long").alias("n"))
        out = t if out is None else out.unionByName(t)
    return out


def save_grid(grid: EffectGrid, path: str, keys: list[str] | None = None, index: int | None = None) -> str:
    """Write a fitted model to ``path``: a one-row ``model`` table (mu,
    penalties, keys) and one ``effects_<key>`` table per key. With ``index``
    only that penalty is kept."""
    spark = next(iter(grid.tables.values())).sparkSession
    keys = keys or grid.keys
    lams = grid.lams if index is None else [grid.lams[index]]
    spark.createDataFrame([(grid.mu, lams, keys)], "mu double, lams array<double>, keys array<string>") \
        .write.mode("overwrite").parquet(f"{path}/model")
    for key in keys:
        t = grid.tables[key]
        if index is not None:
            t = t.select(key, "n", F.array(F.col("b")[index]).alias("b"))
        t.write.mode("overwrite").parquet(f"{path}/effects_{key}")
    return path


def load_grid(spark, path: str) -> EffectGrid:
    """A model written by :func:`save_grid`."""
    meta = spark.read.parquet(f"{path}/model").first()
    grid = EffectGrid(mu=meta["mu"], lams=list(meta["lams"]), keys=list(meta["keys"]))
    for key in grid.keys:
        grid.tables[key] = spark.read.parquet(f"{path}/effects_{key}")
    return grid
