"""Jobs that load, enrich, split and clean the ratings.

Each function takes a session and an input folder holding ``ratings`` and
``movies`` and returns one table of the preparation job. ``*_SQL``
constants state the same results in DuckDB SQL over those two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.operators import catalogue as cat
from rateloom.operators.profiling import merge_counts
from rateloom.operators.sampling import rating_quartiles as quartiles_of
from rateloom.operators.splits import CLEANED_COLUMNS
from rateloom.plans.preparation import (
    CLEANED_SQL, ENRICHED_SQL, INNER_SQL, PAIR_KEY_SQL, SPLIT_SQL, prepared, sample_sql, warm_sql,
    with_ctes)

HOLDOUT_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genres"]


def enrich_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings with their item's title and genres (NULL when the
    catalogue lacks the item)."""
    return prepared(spark, base_dir).enriched.select(*cat.ENRICHED_COLUMNS)


ENRICH_RATINGS_SQL = with_ctes(ENRICHED_SQL, "SELECT user_id, item_id, rating, ts, title, genres FROM enriched")


def rating_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of the enriched ratings: the strata cuts."""
    return quartiles_of(prepared(spark, base_dir).current)


RATING_QUARTILES_SQL = with_ctes(ENRICHED_SQL, """
SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS q,
       unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS value
FROM enriched""")


def stratified_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10% rating-stratified sample of enriched ratings, before repair."""
    return prepared(spark, base_dir).split_ratings.select("user_id", "item_id", "rating", "stratum", "sampled")


STRATIFIED_SAMPLE_SQL = with_ctes(
    ENRICHED_SQL + "," + sample_sql("enriched", PAIR_KEY_SQL, "1:outer:", 1, 10, "outer_sample"),
    "SELECT user_id, item_id, rating, CAST(stratum AS INTEGER) AS stratum, sampled FROM outer_sample")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enriched rating with ``split``: 'dev' or 'validation'."""
    return prepared(spark, base_dir).split.select(*HOLDOUT_COLUMNS, "split")


HOLDOUT_SPLIT_SQL = with_ctes(SPLIT_SQL, "SELECT user_id, item_id, rating, ts, title, genres, split FROM holdout")


def holdout_coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation rows whose user or item never occurs in dev (0 when sound)."""
    split = prepared(spark, base_dir).split_ratings
    dev = split.where(F.col("split") == "dev")
    val = split.where(F.col("split") == "validation")
    ws = prepared(spark, base_dir).ws
    users = ws.table(ws.unique("dev_users"), dev.select("user_id").distinct(), by="user_id").withColumn("_u", F.lit(True))
    items = ws.table(ws.unique("dev_items"), dev.select("item_id").distinct()).withColumn("_i", F.lit(True))
    cold = (val.join(users, "user_id", "left").join(items, "item_id", "left")
            .agg(F.count(F.lit(1)).alias("validation_rows"),
                 F.count_if(F.col("_u").isNull()).alias("cold_users"),
                 F.count_if(F.col("_i").isNull()).alias("cold_items")))
    return merge_counts([dev.agg(F.count(F.lit(1)).alias("dev_rows")), cold],
                        ["dev_rows", "validation_rows", "cold_users", "cold_items"])


HOLDOUT_COVERAGE_CHECK_SQL = with_ctes(SPLIT_SQL, """
SELECT (SELECT count(*) FROM holdout WHERE split = 'dev') AS dev_rows,
       count(*) AS validation_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM holdout WHERE split = 'dev')) AS cold_users,
       count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM holdout WHERE split = 'dev')) AS cold_items
FROM holdout WHERE split = 'validation'""")


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dev and validation rows at genre grain with rating year, trimmed title
    and release year."""
    return prepared(spark, base_dir).cleaned.select("split", *CLEANED_COLUMNS)


CLEAN_RATINGS_SQL = with_ctes(CLEANED_SQL, """
SELECT split, user_id, item_id, rating, rating_year, title, release_year, genre FROM cleaned""")


def inner_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dev rows with ``role``: 'train' or 'test' (25%, stratified, warm)."""
    return prepared(spark, base_dir).inner.select(*CLEANED_COLUMNS, "role")


INNER_SPLIT_SQL = with_ctes(INNER_SQL, """
SELECT user_id, item_id, rating, rating_year, title, release_year, genre, role FROM inner_split""")


def leak_free_inner_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/test roles drawn on whole ratings before the genre explode."""
    return prepared(spark, base_dir).leak_free_inner.select(*CLEANED_COLUMNS, "role")


LEAK_FREE_INNER_SPLIT_SQL = with_ctes(
    SPLIT_SQL + """,
dev AS (SELECT * EXCLUDE (split) FROM holdout WHERE split = 'dev'),""" +
    sample_sql("dev", PAIR_KEY_SQL, "1:inner:", 1, 4, "leak_free_sample") + "," +
    warm_sql("leak_free_sample", "leak_free", "test", "train", "role"), """
SELECT user_id, item_id, rating,
       CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
       clean_title AS title, release_year,
       unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END) AS genre,
       role
FROM leak_free""")


def split_leakage_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows of the genre-grain split whose rating also has a train row."""
    pairs = prepared(spark, base_dir).roles.groupBy("user_id", "item_id").agg(
        F.count_if(F.col("role") == "train").alias("train"), F.count_if(F.col("role") == "test").alias("test"))
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return pairs.agg(total(F.col("train")).alias("train_rows"), total(F.col("test")).alias("test_rows"),
                     total(F.when(F.col("train") > 0, F.col("test"))).alias("shared_test_rows"))


SPLIT_LEAKAGE_COUNT_SQL = with_ctes(INNER_SQL, """
SELECT (SELECT count(*) FROM inner_split WHERE role = 'train') AS train_rows,
       count(*) AS test_rows,
       count(*) FILTER (WHERE (user_id, item_id) IN
                        (SELECT (user_id, item_id) FROM inner_split WHERE role = 'train')) AS shared_test_rows
FROM inner_split WHERE role = 'test'""")
