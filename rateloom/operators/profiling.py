"""Profiles of a ratings table: counts, ranges, top lists and histograms.

Every profile is an aggregation that Spark computes partially on each task
before one shuffle. Rankings are taken on the aggregated table, never on
the rating rows, so a window without partitioning only ever sees one row
per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per group; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based place of each row of a small aggregated table."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based place.

    Planned as a per-task top-k followed by a final merge of k rows per task.
    """
    return with_rank(df.orderBy(*order).limit(k), order, name)


def table_shape(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(columns)).cast("int").alias("columns"))


def missing_counts(df: DataFrame, columns: list[str], nan_columns=("rating",)) -> DataFrame:
    """Per column, rows where it is NULL (or NaN for floating columns);
    one pass, then the one-row result is unpivoted."""
    aggs = []
    for c in columns:
        miss = F.col(c).isNull()
        if c in nan_columns:
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], columns, "column_name", "missing").select(
        "column_name", F.col("missing").cast("long"))


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact distinct values per column (a NULL counts as a value)."""
    return df.agg(*[F.count_distinct(F.struct(c)).alias(name) for name, c in columns.items()])


def value_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: least and greatest non-NULL value and NULL count."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    wide = df.agg(*aggs)
    parts = [wide.select(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"),
                         F.col(f"{c}__max").alias("max_value"),
                         F.col(f"{c}__nulls").cast("long").alias("nulls")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Number of bins of the activity histograms and the slack that keeps a
# value lying exactly on a bin edge in the lower bin.
HISTOGRAM_BINS = 30
EDGE_SLACK = 1e-8


def log_histogram(counts: DataFrame, count_col: str = "n", name: str = "items",
                  bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Bin a table of per-key counts on a log10 axis.

    With x = log10(n), lo and hi its least and greatest values and
    w = (hi - lo) / (bins - 1), bins are centred on whole multiples of w
    and closed on the right. Only non-empty bins are returned; when all
    counts are equal there is one bin, 0, centred on lo.
    """
    x = F.log10(F.col(count_col).cast("double"))
    ends = counts.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if ends["lo"] is None:
        return counts.sparkSession.createDataFrame([], f"bin bigint, center double, {name} bigint")
    lo, hi = float(ends["lo"]), float(ends["hi"])
    w = (hi - lo) / (bins - 1)
    if w == 0 or math.isnan(w):
        return counts.agg(F.count(F.lit(1)).alias(name)).select(
            F.lit(0).cast("long").alias("bin"), F.lit(lo).alias("center"), F.col(name).cast("long"))
    b = F.ceil(x / F.lit(w) - F.lit(0.5) - F.lit(EDGE_SLACK)).cast("long")
    return counts.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(name)).select(
        "bin", (F.col("bin") * F.lit(w)).alias("center"), F.col(name).cast("long"))


def merge_counts(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """One row from several one-row count aggregates, each holding some of
    ``columns``: the parts are stacked and summed, so no join is needed."""
    filled = [p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast("long").alias(c)
                         for c in columns]) for p in parts]
    stacked = filled[0]
    for f in filled[1:]:
        stacked = stacked.unionByName(f)
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])
