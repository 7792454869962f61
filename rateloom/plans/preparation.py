"""The load, split and cleaning job that every report and model starts from.

Steps, each written once to the run's folder and read back:

1. current ratings: valid feed rows, latest rating per user and item;
2. hold-out split: 10% stratified validation sample, kept warm;
3. cleaned rows: rating year, one row per genre;
4. train/test roles of the cleaned dev rows (25% stratified, kept warm).

The written tables hold no titles: those are looked up in the catalogue, which has
each item once, by the jobs that show them. All are in buckets of the user, so that
the many joins and sums by user need no shuffle.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.text import UNICODE_WHITE_SPACE
from rateloom.operators.catalogue import enrich_ratings, parsed_catalogue
from rateloom.operators.feed import latest_rating_per_pair, valid_ratings
from rateloom.operators.joins import is_small, lookup
from rateloom.operators.splits import (
    CLEANED_COLUMNS, genre_rows, holdout_split, inner_split, leak_free_inner_split, pair_key, role_split)
from rateloom.operators.staging import Workspace
from rateloom.session import session_key
from rateloom.sources.tables import read_table


# Whether jobs of one session share the staged preparation tables of an
# input folder whose files have not changed since they were staged.
REUSE_PREPARED = True
# Feed rows for each bucket of users: few enough to be sorted in a task's memory.
BUCKET_ROWS = 2_000_000
_PREPARED: dict[tuple, "Preparation"] = {}


def _fingerprint(base_dir: str, names=("ratings", "movies")) -> tuple | None:
    """Sizes and modification times of the input tables when they are local
    files; None (no reuse) for other file systems."""
    root = base_dir[len("file:"):] if base_dir.startswith("file:") else base_dir
    if "://" in root or not os.path.isdir(root):
        return None
    out = []
    for name in names:
        path = os.path.join(root, f"{name}.parquet")
        if not os.path.exists(path):
            return None
        files = [path] if os.path.isfile(path) else [
            os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs]
        out.append(tuple(sorted((f, os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in files)))
    return tuple(out)


def prepared(spark: SparkSession, base_dir: str) -> "Preparation":
    """The session's preparation of ``base_dir``, staged once and shared by
    later jobs while the input files stay unchanged."""
    fp = _fingerprint(base_dir) if REUSE_PREPARED else None
    if fp is None:
        return Preparation(spark, base_dir)
    key = (session_key(spark), base_dir, fp)
    if key not in _PREPARED:
        _PREPARED[key] = Preparation(spark, base_dir)
    return _PREPARED[key]


class Preparation:
    """Lazily staged tables of the preparation job for one input folder."""

    def __init__(self, spark: SparkSession, base_dir: str, ws: Workspace | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.ws = ws or Workspace(spark, "prepare")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def valid(self) -> DataFrame:
        return valid_ratings(self.ratings)

    @cached_property
    def current(self) -> DataFrame:
        return self.ws.table("current_ratings", latest_rating_per_pair(self.valid, self.user_buckets), by="user_id")

    @cached_property
    def user_buckets(self) -> int:
        """Into how many buckets of users the tables are written."""
        number = max(self.spark.sparkContext.defaultParallelism, -(-self.ratings.count() // BUCKET_ROWS))
        self.ws.buckets["user_id"] = number
        return number

    @cached_property
    def small_catalogue(self) -> bool:
        return is_small(parsed_catalogue(self.movies))

    @property
    def enriched(self) -> DataFrame:
        return enrich_ratings(self.current, self.movies, self.small_catalogue)

    @cached_property
    def split_ratings(self) -> DataFrame:
        """Current ratings with their split, without the catalogue's fields."""
        return holdout_split(self.current, self.ws)

    @property
    def split(self) -> DataFrame:
        return enrich_ratings(self.split_ratings, self.movies, self.small_catalogue)

    @property
    def dev(self) -> DataFrame:
        return self.split.where(F.col("split") == "dev")

    @property
    def validation(self) -> DataFrame:
        return self.split.where(F.col("split") == "validation")

    @cached_property
    def genre_ratings(self) -> DataFrame:
        """The cleaned rows without titles and release years."""
        genres = parsed_catalogue(self.movies).select("item_id", "genre_list")
        rows = genre_rows(lookup(self.split_ratings, genres, ["item_id"]))
        return self.ws.table("cleaned", rows, partition_by=["split"], by="user_id")

    def titled(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the cleaned title and release year of their items."""
        titles = parsed_catalogue(self.movies).select("item_id", F.col("clean_title").alias("title"), "release_year")
        others = [c for c in rows.columns if c not in CLEANED_COLUMNS]
        return lookup(rows, titles, ["item_id"], small=self.small_catalogue).select(*others, *CLEANED_COLUMNS)

    @property
    def cleaned(self) -> DataFrame:
        return self.titled(self.genre_ratings)

    @property
    def dev_rows(self) -> DataFrame:
        return self.genre_ratings.where(F.col("split") == "dev").drop("split")

    @property
    def validation_rows(self) -> DataFrame:
        return self.genre_ratings.where(F.col("split") == "validation").drop("split")

    @property
    def cleaned_dev(self) -> DataFrame:
        return self.cleaned.where(F.col("split") == "dev").drop("split")

    @property
    def cleaned_validation(self) -> DataFrame:
        return self.cleaned.where(F.col("split") == "validation").drop("split")

    @cached_property
    def roles(self) -> DataFrame:
        """Cleaned dev rows with their role, without titles and release years."""
        return inner_split(self.dev_rows, self.ws)

    @property
    def inner(self) -> DataFrame:
        return self.titled(self.roles)

    @property
    def train(self) -> DataFrame:
        return self.roles.where(F.col("role") == "train")

    @property
    def test(self) -> DataFrame:
        return self.roles.where(F.col("role") == "test")

    @cached_property
    def rating_roles(self) -> DataFrame:
        """Train and test roles of whole dev ratings, before any genre is split off."""
        dev = self.split_ratings.where("split = 'dev'").select("user_id", "item_id", "rating")
        return role_split(dev, pair_key(), self.ws, "rating_roles")

    @cached_property
    def leak_free_inner(self) -> DataFrame:
        return self.ws.table("leak_free_inner_split", leak_free_inner_split(self.dev, self.ws),
                             partition_by=["role"])


def sql_char_set(chars: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in chars)


# Reference SQL (DuckDB dialect) of the preparation steps, as common table
# expressions over the tables ``ratings`` and ``movies``. Query modules
# append their own final SELECT; tests run them against the Spark jobs.
VALID_SQL = """
valid AS (
  SELECT * FROM ratings
  WHERE item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND ts >= 0 AND ts < 4102444800)"""

CURRENT_SQL = VALID_SQL + """,
current_ratings AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY ts DESC, received_at DESC, rating DESC) AS rn
    FROM valid) WHERE rn = 1)"""

PARSED_TITLES_SQL = f"""
parsed_titles AS (
  SELECT item_id, title, genres, t AS clean_title,
         CASE WHEN regexp_full_match(h, '[0-9]+') THEN TRY_CAST(h AS INTEGER) END AS release_year
  FROM (
    SELECT *, trim(CASE WHEN length(c) > 4 THEN split_part(c, '-', 1) ELSE c END) AS h
    FROM (
      SELECT *, CASE WHEN regexp_matches(t, '(?s)^(.*) \\(([0-9 \\-]*)\\)\\z')
                     THEN regexp_extract(t, '(?s)^(.*) \\(([0-9 \\-]*)\\)\\z', 2) END AS c
      FROM (SELECT *, trim(title, {sql_char_set(UNICODE_WHITE_SPACE)}) AS t FROM movies))))"""

ENRICHED_SQL = CURRENT_SQL + "," + PARSED_TITLES_SQL + """,
enriched AS (
  SELECT c.user_id, c.item_id, c.rating, c.ts, m.title, m.genres,
         m.clean_title, m.release_year
  FROM current_ratings c LEFT JOIN parsed_titles m ON c.item_id = m.item_id)"""


def strata_sql(source: str, name: str) -> str:
    """Quartile strata of ``source``'s ratings, as a CTE ``name``."""
    return f"""
{name}_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS br
  FROM {source}),
{name} AS (
  SELECT s.*, 1 + len(list_filter(b.br[2:len(b.br) - 1], lambda x: s.rating > x)) AS stratum
  FROM {source} s, {name}_breaks b)"""


def sample_sql(source: str, key: str, salt: str, numerator: int, denominator: int, name: str) -> str:
    """Exact stratified sample of ``source`` as CTE ``name`` with ``sampled``."""
    return strata_sql(source, f"{name}_strata") + f""",
{name} AS (
  SELECT * EXCLUDE (rn, m, k),
         rn <= (m * {numerator} + {denominator - 1}) // {denominator} AS sampled
  FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{salt}' || k), k) AS rn,
              count(*) OVER (PARTITION BY stratum) AS m
    FROM (SELECT *, {key} AS k FROM {name}_strata)))"""


def warm_sql(source: str, name: str, held: str, kept: str, column: str) -> str:
    """Warm repair of a sample: CTE ``name`` with ``column`` set to ``held``
    for sampled rows whose user and item occur among unsampled rows."""
    return f"""
{name} AS (
  SELECT * EXCLUDE (sampled, stratum),
         CASE WHEN sampled
               AND user_id IN (SELECT user_id FROM {source} WHERE NOT sampled)
               AND item_id IN (SELECT item_id FROM {source} WHERE NOT sampled)
              THEN '{held}' ELSE '{kept}' END AS {column}
  FROM {source})"""


PAIR_KEY_SQL = "CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)"
GENRE_KEY_SQL = PAIR_KEY_SQL + " || ':' || coalesce(genre, '')"

SPLIT_SQL = ENRICHED_SQL + "," + sample_sql("enriched", PAIR_KEY_SQL, "1:outer:", 1, 10, "outer_sample") + \
    "," + warm_sql("outer_sample", "holdout", "validation", "dev", "split")

CLEANED_SQL = SPLIT_SQL + """,
cleaned AS (
  SELECT split, user_id, item_id, rating,
         CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
         clean_title AS title, release_year,
         unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END) AS genre
  FROM holdout),
cleaned_dev AS (SELECT * EXCLUDE (split) FROM cleaned WHERE split = 'dev')"""

INNER_SQL = CLEANED_SQL + "," + sample_sql("cleaned_dev", GENRE_KEY_SQL, "1:inner:", 1, 4, "inner_sample") + \
    "," + warm_sql("inner_sample", "inner_split", "test", "train", "role")


def with_ctes(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select
