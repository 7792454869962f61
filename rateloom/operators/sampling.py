"""Reproducible stratified hold-out splits.

A split draws, in every rating stratum of m rows, exactly ceil(m * p) rows:
the first ones when the stratum is ordered by the MD5 hex digest of a salt
plus the row key, then by the key. The choice depends only on the data, not
on partitioning, row order or a random generator, and SQL engines with an
``md5`` function reproduce it.

Ranking whole strata with a window would put each stratum (there are at
most four, and one may hold most rows) into a single task. Instead the rows
are counted per stratum and digest prefix, running totals over that small
table locate the one prefix per stratum that straddles the cut, the same
is done once more inside that prefix, and only the rows of the final,
tiny straddling group are ranked. Every other row is decided by comparing
its digest prefix with the cut.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateloom.operators.joins import lookup
from rateloom.operators.staging import Workspace

QUARTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)

# Hex digits of the digest used per refinement level: 16**3 = 4096 groups
# per stratum and level, so the rows ranked exactly are about
# n / (strata * 4096**2).
PREFIX_DIGITS = 3


def as_fraction(p) -> Fraction:
    """An exact fraction for a sampling rate; floats go through their text
    form so that 0.07 means 7/100, not the nearest binary double."""
    if isinstance(p, Fraction):
        return p
    if isinstance(p, float):
        return Fraction(repr(p))
    return Fraction(p)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count("*").alias("n"))


def quantiles_from_counts(counts: DataFrame, col: str, probs=QUARTILE_PROBS) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics at
    1 + (n - 1) q) from a table of value counts."""
    arr = counts.agg(F.percentile(F.col(col), list(probs), F.col("n")).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return arr.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), "value")


def rating_quartiles(df: DataFrame, col: str = "rating") -> DataFrame:
    """Minimum, quartiles and maximum of ``col``; each repeat counts."""
    return quantiles_from_counts(value_counts(df, col), col)


def quantile_breaks(value_counts: dict[float, int], probs=QUARTILE_PROBS) -> list[float]:
    """Distinct quantile values, ascending, from exact value counts: the value
    at 0-based position (n - 1) q, interpolated between its neighbours."""
    values = sorted(value_counts)
    n = sum(value_counts.values())
    if n == 0:
        return []
    ends, total = [], 0
    for v in values:
        total += value_counts[v]
        ends.append(total)

    def at(pos: int) -> float:
        for v, e in zip(values, ends):
            if pos < e:
                return v
        return values[-1]

    out = set()
    for q in probs:
        position = (n - 1) * q
        lower, higher = math.floor(position), math.ceil(position)
        lo, hi = at(lower), at(higher)
        out.add(lo if higher == lower else (higher - position) * lo + (position - lower) * hi)
    return sorted(out)


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """1-based right-closed interval number; the first interval holds the minimum."""
    s = F.lit(1)
    for b in breaks[1:-1]:
        s = s + F.when(value > F.lit(b), 1).otherwise(0)
    return s.cast("int")


def _stratum_value(v: float, breaks: list[float]) -> int:
    return 1 + sum(1 for b in breaks[1:-1] if v > b)


def _cut(counts: dict[str, int], need: int) -> tuple[str, int]:
    """The prefix at which the running count, in prefix order, first reaches
    ``need``, and how many rows of that prefix are taken."""
    before = 0
    for prefix in sorted(counts):
        if before + counts[prefix] >= need:
            return prefix, need - before
        before += counts[prefix]
    raise ValueError("quota exceeds the stratum")


def _by_stratum(values: dict[int, object], default) -> Column:
    """A per-stratum constant, looked up by position so that the row's own
    columns appear once in the expression."""
    k = max(values) if values else 0
    arr = F.array(*[F.lit(values.get(i, default)) for i in range(1, k + 1)])
    return F.element_at(arr, F.col("stratum"))


def stratified_sample(df: DataFrame, key: Column, salt: str, p, rating: str = "rating") -> DataFrame:
    """``df`` plus ``stratum`` (int) and ``sampled`` (boolean).

    ``rating`` must be a low-cardinality column (a star scale); ``key`` is
    the text that orders rows inside a stratum after its salted digest.
    The two count tables that locate the cuts hold at most one row per
    rating value and digest prefix (and per stratum and prefix), whatever
    the size of ``df``; only those reach the driver.
    """
    p = as_fraction(p)
    d = PREFIX_DIGITS
    digest = F.md5(F.concat(F.lit(salt), key))
    rows = df.withColumn("_pre", F.substring(digest, 1, 2 * d))

    # One pass: rows per (rating, first prefix), giving the value counts
    # behind the strata and the level-one prefix counts.
    summary = rows.groupBy(rating, F.substring("_pre", 1, d).alias("_p1")).agg(F.count("*").alias("c")).collect()
    values: dict[float, int] = {}
    for r in summary:
        values[r[rating]] = values.get(r[rating], 0) + r["c"]
    if not summary:
        return df.withColumns({"stratum": F.lit(None).cast("int"), "sampled": F.lit(False)})
    breaks = quantile_breaks(values)
    level1: dict[int, dict[str, int]] = {}
    for r in summary:
        s = _stratum_value(r[rating], breaks)
        level1.setdefault(s, {})
        level1[s][r["_p1"]] = level1[s].get(r["_p1"], 0) + r["c"]
    cut1 = {}
    for s, counts in level1.items():
        m = sum(counts.values())
        quota = -(-m * p.numerator // p.denominator)
        cut1[s] = _cut(counts, quota)
    rows = rows.withColumn("stratum", stratum_of(F.col(rating), breaks))

    # Level two, only inside each stratum's straddling first prefix.
    first = _by_stratum({s: c[0] for s, c in cut1.items()}, "")
    level2: dict[int, dict[str, int]] = {}
    for r in (rows.where(F.substring("_pre", 1, d) == first)
              .groupBy("stratum", F.substring("_pre", d + 1, d).alias("_p2")).agg(F.count("*").alias("c"))
              .collect()):
        level2.setdefault(r["stratum"], {})[r["_p2"]] = r["c"]
    cut2 = {s: _cut(level2[s], cut1[s][1]) for s in cut1}

    # Rows below the straddling six-digit prefix are sampled, rows above it
    # are not; only the rows of that one prefix per stratum are ranked.
    cut = _by_stratum({s: cut1[s][0] + c[0] for s, c in cut2.items()}, "")
    take = _by_stratum({s: c[1] for s, c in cut2.items()}, 0)
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("_h", "_k"))
    exact = (rows.where(F.col("_pre") == cut).withColumn("_k", key).withColumn("_h", digest)
             .withColumn("sampled", rank <= take).drop("_k", "_h"))
    decided = rows.where(F.col("_pre") != cut).withColumn("sampled", F.col("_pre") < cut)
    return exact.unionByName(decided).drop("_pre")


def warm_holdout(df: DataFrame, ws: Workspace, keys=("user_id", "item_id"), flag: str = "sampled") -> DataFrame:
    """``df`` plus ``held``: a sampled row stays held out only if every one of
    its ``keys`` also occurs in some unsampled row.

    Coverage is tested once against the unsampled rows, before any row
    moves back, so no row is lost and no held-out key is unseen.
    """
    rest = df.where(~F.col(flag))
    held = still_held(rest, df.where(F.col(flag)), ws, keys)
    return rest.withColumn("held", F.lit(False)).unionByName(held)


def still_held(rest: DataFrame, held: DataFrame, ws: Workspace, keys=("user_id", "item_id")) -> DataFrame:
    """The sampled rows ``held`` plus the column ``held``: whether all their ``keys`` occur in ``rest``.

    Few keys occur in sampled rows only. They are found from the keys alone
    and written to ``ws``, so that the rows with all their columns need no
    shuffle as long as those keys can be broadcast.
    """
    columns = held.columns
    stays = F.lit(True)
    for k in keys:
        seen = rest.select(k, F.lit(False).alias("_cold")).unionByName(held.select(k, F.lit(True).alias("_cold")))
        cold = seen.where(F.col(k).isNotNull()).groupBy(k).agg(F.bool_and("_cold").alias(f"_cold_{k}")).where(f"_cold_{k}")
        held = lookup(held, ws.table(ws.unique(f"cold_{k}"), cold), [k])
        stays = stays & F.col(k).isNotNull() & F.col(f"_cold_{k}").isNull()
    return held.withColumn("held", stays).select(*columns, "held")


def warm_split(sample: DataFrame, ws: Workspace, name: str, column: str, held: str, kept: str) -> DataFrame:
    """Write ``sample`` as table ``name`` with a folder for each value of ``column``:
    ``held`` for sampled rows that :func:`warm_holdout` holds out, ``kept`` for all others.

    The many unsampled rows are written once, at once. Only the sampled ones,
    first written apart, are read again and added where they belong.
    """
    first = ws.table(name, sample.withColumn(column, F.when(F.col("sampled"), "sampled").otherwise(kept)), [column], by="user_id")
    drawn = F.col(column) == "sampled"
    judged = still_held(first.where(~drawn), first.where(drawn), ws)
    ws.write(name, judged.withColumn(column, F.when(F.col("held"), held).otherwise(kept)).drop("held"), [column], mode="append", by="user_id")
    return ws.written(name, first, by="user_id").where(~drawn)
