"""The hold-out split, cleaning to genre grain, and the train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.functions.time import utc_year
from rateloom.operators.sampling import stratified_sample, warm_split
from rateloom.operators.staging import Workspace

# Salts of the two samples: they differ so that the splits are independent.
OUTER_SALT = "1:outer:"
INNER_SALT = "1:inner:"
OUTER_RATE = "0.1"
INNER_RATE = "0.25"


def pair_key() -> Column:
    return F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("item_id").cast("string"))


def genre_row_key() -> Column:
    return F.concat(pair_key(), F.lit(":"), F.coalesce(F.col("genre"), F.lit("")))


def holdout_split(ratings: DataFrame, ws: Workspace, rate=OUTER_RATE, salt: str = OUTER_SALT) -> DataFrame:
    """Current ratings plus ``stratum``, ``sampled`` and ``split``.

    A 10% stratified sample is held out as 'validation', except sampled rows
    whose user or item occurs in no unsampled row: those return to 'dev'. The
    result is the table ``holdout`` of ``ws``.
    """
    return warm_split(stratified_sample(ratings, pair_key(), salt, rate), ws, "holdout", "split", "validation", "dev")


def genre_rows(split_rows: DataFrame, keep: tuple[str, ...] = ("split",)) -> DataFrame:
    """Ratings with their rating year (UTC), one row per genre token of the
    column ``genre_list`` (a NULL list gives one NULL genre)."""
    return split_rows.select(*keep, "user_id", "item_id", "rating", utc_year(F.col("ts")).alias("rating_year"),
                             F.explode_outer("genre_list").alias("genre"))


def clean_ratings(split_rows: DataFrame, keep: tuple[str, ...] = ("split",)) -> DataFrame:
    """Genre-grain rows as in :func:`genre_rows` with trimmed title and release year.

    Expects the parsed catalogue columns that enrichment attaches
    (``clean_title``, ``release_year``, ``genre_list``).
    """
    return genre_rows(split_rows, (*keep, F.col("clean_title").alias("title"), "release_year")).select(*keep, *CLEANED_COLUMNS)


CLEANED_COLUMNS = ["user_id", "item_id", "rating", "rating_year", "title", "release_year", "genre"]


def role_split(rows: DataFrame, key: Column, ws: Workspace, name: str,
               rate=INNER_RATE, salt: str = INNER_SALT) -> DataFrame:
    """``rows`` plus ``role``: a 25% stratified, warm-repaired sample is 'test'.
    The result is the table ``name`` of ``ws``."""
    sample = stratified_sample(rows, key, salt, rate)
    return warm_split(sample, ws, name, "role", "test", "train").drop("sampled", "stratum")


def inner_split(cleaned_dev: DataFrame, ws: Workspace) -> DataFrame:
    """Split genre-grain dev rows into train and test. A rating exploded into
    several genres may land in both sets; :func:`leak_free_inner_split`
    draws the split on whole ratings instead."""
    return role_split(cleaned_dev, genre_row_key(), ws, "inner_split")


def leak_free_inner_split(dev: DataFrame, ws: Workspace) -> DataFrame:
    """Split unexploded dev ratings, then explode: a rating's genre rows all
    share its role, so no rating is in both train and test."""
    roles = role_split(dev, pair_key(), ws, "leak_free_sample")
    return clean_ratings(roles, keep=("role",))
