"""Validity rules of the rating feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten stars a rating may take.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Plausible epoch seconds: from 1970-01-01 up to, not including, 2100-01-01 UTC.
TS_MIN = 0
TS_END = 4102444800


def on_scale(rating: Column) -> Column:
    """True for one of the ten stars; NaN and NULL are not on the scale."""
    return rating.isin(*RATING_SCALE)


def plausible_ts(ts: Column) -> Column:
    return (ts >= TS_MIN) & (ts < TS_END)


def feed_reason(item_id: Column, rating: Column, ts: Column) -> Column:
    """First rule a feed row breaks: 'missing', 'rating', 'ts', or NULL when valid."""
    return (
        F.when(item_id.isNull() | rating.isNull() | ts.isNull(), F.lit("missing"))
        .when(~on_scale(rating), F.lit("rating"))
        .when(~plausible_ts(ts), F.lit("ts"))
    )
