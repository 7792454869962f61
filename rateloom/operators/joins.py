"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is shipped whole to every executor: its rows and
# an estimate of their bytes in memory. Tables beyond either are joined by a
# shuffle, where adaptive execution splits the partitions of hot keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 << 20


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` is within both bounds (one counting job).

    Texts are measured, arrays counted at eight bytes an element, and every
    other column taken at eight bytes.
    """
    size = F.lit(8 * len(df.columns))
    for field in df.schema:
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0))
        elif kind == "array":
            size = size + 8 * F.coalesce(F.size(field.name), F.lit(0))
    found = df.agg(F.count("*").alias("rows"), F.sum(size.cast("long")).alias("bytes")).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= BROADCAST_MAX_BYTES


def holds_null(df: DataFrame, key: str) -> bool:
    """Whether ``key`` is NULL in some row of ``df``."""
    return not df.where(F.col(key).isNull()).isEmpty()


def lookup(left: DataFrame, table: DataFrame, keys: list[str], how: str = "left",
           null_safe: bool = False, max_rows: int = BROADCAST_MAX_ROWS,
           small: bool | None = None) -> DataFrame:
    """Join ``left`` to a many-to-one lookup ``table`` on ``keys``.

    With ``null_safe`` a NULL key matches a NULL key, so a NULL category
    can carry a value of its own. The table is broadcast when ``small`` is
    true, or, when ``small`` is not given, after counting it. The result
    keeps the columns of ``left`` followed by the non-key columns of ``table``.
    """
    if small is None:
        small = is_small(table, max_rows)
    right = F.broadcast(table) if small else table
    if not null_safe:
        return left.join(right, keys, how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__lk_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__lk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__lk_{k}" for k in keys])
