"""Exploratory reports on the development set.

The shape, missing-value, distinct and preview reports describe the dev
rows before cleaning; the others count cleaned dev rows, one per rating
and genre, so a rating with three genres counts three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.time import utc_year
from rateloom.operators import profiling as prof
from rateloom.operators.splits import CLEANED_COLUMNS
from rateloom.plans.preparation import CLEANED_SQL, SPLIT_SQL, prepared, with_ctes

DEV_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genres"]

_DEV_SQL = SPLIT_SQL + """,
dev AS (SELECT user_id, item_id, rating, ts, title, genres FROM holdout WHERE split = 'dev')"""


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the dev set before cleaning."""
    return prof.table_shape(prepared(spark, base_dir).dev.select(*DEV_COLUMNS), DEV_COLUMNS)


TABLE_SHAPE_SQL = with_ctes(_DEV_SQL, "SELECT count(*) AS rows, 6 AS columns FROM dev")


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per dev column (NULL, or NaN for the rating)."""
    return prof.missing_counts(prepared(spark, base_dir).dev, DEV_COLUMNS)


MISSING_COUNTS_SQL = with_ctes(_DEV_SQL, """
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS missing FROM dev UNION ALL
SELECT 'item_id', count(*) FILTER (WHERE item_id IS NULL) FROM dev UNION ALL
SELECT 'rating', count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM dev UNION ALL
SELECT 'ts', count(*) FILTER (WHERE ts IS NULL) FROM dev UNION ALL
SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM dev UNION ALL
SELECT 'genres', count(*) FILTER (WHERE genres IS NULL) FROM dev""")


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact numbers of distinct users and items in dev."""
    return prof.distinct_counts(prepared(spark, base_dir).dev, {"users": "user_id", "items": "item_id"})


DISTINCT_COUNTS_SQL = with_ctes(_DEV_SQL, """
SELECT count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
       count(DISTINCT item_id) + max(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) AS items
FROM dev""")


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve dev rows with the smallest (user_id, item_id)."""
    dev = prepared(spark, base_dir).dev.select(*DEV_COLUMNS)
    out = prof.top_k(dev, 12, [F.col("user_id"), F.col("item_id")], name="rn")
    return out.select(F.col("rn").cast("int"), *DEV_COLUMNS)


PREVIEW_ROWS_SQL = with_ctes(_DEV_SQL, """
SELECT CAST(row_number() OVER (ORDER BY user_id, item_id) AS INTEGER) AS rn, *
FROM dev ORDER BY user_id, item_id LIMIT 12""")


def preview_cleaned_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first six cleaned dev rows, in the order of each item's genre list."""
    # every rating gives at least one cleaned row, so six ratings are enough
    dev = prepared(spark, base_dir).dev.orderBy("user_id", "item_id").limit(6)
    rows = dev.select("user_id", "item_id", "rating", utc_year(F.col("ts")).alias("rating_year"),
                      F.col("clean_title").alias("title"), "release_year", F.posexplode_outer("genre_list").alias("pos", "genre"))
    out = prof.top_k(rows, 6, [F.col("user_id"), F.col("item_id"), F.col("pos")], name="rn")
    return out.select(F.col("rn").cast("int"), *CLEANED_COLUMNS)


def table_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names, types and row counts of dev before and after cleaning."""
    prep = prepared(spark, base_dir)
    tables = {"dev": prep.dev.select(*DEV_COLUMNS), "cleaned": prep.cleaned_dev.select(*CLEANED_COLUMNS)}
    out = None
    for name, table in tables.items():
        columns = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("name"), F.lit(kind).alias("type"))
                            for i, (c, kind) in enumerate(table.dtypes)])
        rows = table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("dataset"), F.inline(columns), "rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def _cleaned_dev(spark, base_dir) -> DataFrame:
    return prepared(spark, base_dir).cleaned_dev


def rating_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dev rows per rating value."""
    rows = _cleaned_dev(spark, base_dir).where(F.col("rating").isNotNull())
    return prof.count_by(rows, "rating")


RATING_FREQUENCIES_SQL = with_ctes(CLEANED_SQL, """
SELECT rating, count(*) AS n FROM cleaned_dev WHERE rating IS NOT NULL GROUP BY rating""")


def value_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest rating year and release year, with NULL counts."""
    return prof.value_ranges(_cleaned_dev(spark, base_dir), ["rating_year", "release_year"])


VALUE_RANGES_SQL = with_ctes(CLEANED_SQL, """
SELECT 'rating_year' AS column_name, min(rating_year) AS min_value, max(rating_year) AS max_value,
       count(*) FILTER (WHERE rating_year IS NULL) AS nulls FROM cleaned_dev
UNION ALL
SELECT 'release_year', min(release_year), max(release_year),
       count(*) FILTER (WHERE release_year IS NULL) FROM cleaned_dev""")


def ratings_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dev rows per item."""
    return prof.count_by(_cleaned_dev(spark, base_dir), "item_id")


RATINGS_PER_ITEM_SQL = with_ctes(CLEANED_SQL, "SELECT item_id, count(*) AS n FROM cleaned_dev GROUP BY item_id")


def ratings_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dev rows per user."""
    return prof.count_by(_cleaned_dev(spark, base_dir), "user_id")


RATINGS_PER_USER_SQL = with_ctes(CLEANED_SQL, "SELECT user_id, count(*) AS n FROM cleaned_dev GROUP BY user_id")


def top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most rated (item, title) groups, genre rows counted separately."""
    counts = prof.count_by(_cleaned_dev(spark, base_dir), "item_id", "title")
    order = [F.col("n").desc(), F.col("item_id").asc(), F.col("title").asc_nulls_first()]
    return prof.top_k(counts, 10, order).select(F.col("rank").cast("int"), "item_id", "title", "n")


TOP_ITEMS_SQL = with_ctes(CLEANED_SQL, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id, title NULLS FIRST) AS INTEGER) AS rank,
       item_id, title, n
FROM (SELECT item_id, title, count(*) AS n FROM cleaned_dev GROUP BY item_id, title)
ORDER BY n DESC, item_id, title NULLS FIRST LIMIT 10""")


def top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most active users."""
    counts = prof.count_by(_cleaned_dev(spark, base_dir), "user_id")
    return prof.top_k(counts, 10, [F.col("n").desc(), F.col("user_id").asc()]).select(
        F.col("rank").cast("int"), "user_id", "n")


TOP_USERS_SQL = with_ctes(CLEANED_SQL, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM cleaned_dev GROUP BY user_id)
ORDER BY n DESC, user_id LIMIT 10""")


def item_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items binned by their number of ratings on a log10 axis (30 bins)."""
    return prof.log_histogram(prof.count_by(_cleaned_dev(spark, base_dir), "item_id"), name="items")


def user_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users binned by their number of ratings on a log10 axis (30 bins)."""
    return prof.log_histogram(prof.count_by(_cleaned_dev(spark, base_dir), "user_id"), name="users")


def _histogram_sql(key: str, name: str) -> str:
    return with_ctes(CLEANED_SQL + f""",
counts AS (SELECT log10(count(*)) AS x FROM cleaned_dev GROUP BY {key}),
ends AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM counts)""", f"""
SELECT CAST(b AS BIGINT) AS bin, CASE WHEN w = 0 THEN lo ELSE b * w END AS center, count(*) AS {name}
FROM (SELECT CASE WHEN e.w = 0 THEN 0 ELSE ceil(c.x / e.w - 0.5 - 1e-8) END AS b, e.w, e.lo
      FROM counts c, ends e)
GROUP BY b, w, lo""")


ITEM_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("item_id", "items")
USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("user_id", "users")


def ratings_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dev rows per rating year, ranked busiest first."""
    counts = prof.count_by(_cleaned_dev(spark, base_dir), "rating_year")
    return prof.with_rank(counts, [F.col("n").desc(), F.col("rating_year").asc()]).select(
        "rating_year", "n", F.col("rank").cast("int"))


RATINGS_PER_YEAR_SQL = with_ctes(CLEANED_SQL, """
SELECT rating_year, n, CAST(row_number() OVER (ORDER BY n DESC, rating_year NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT rating_year, count(*) AS n FROM cleaned_dev GROUP BY rating_year)""")


def ratings_per_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dev rows per release year; NULL is a group of its own."""
    return prof.count_by(_cleaned_dev(spark, base_dir), "release_year")


RATINGS_PER_RELEASE_YEAR_SQL = with_ctes(CLEANED_SQL, """
SELECT release_year, count(*) AS n FROM cleaned_dev GROUP BY release_year""")


def ratings_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dev rows per genre token as written, ranked largest first."""
    counts = prof.count_by(_cleaned_dev(spark, base_dir), "genre")
    return prof.with_rank(counts, [F.col("n").desc(), F.col("genre").asc_nulls_last()]).select(
        "genre", "n", F.col("rank").cast("int"))


RATINGS_PER_GENRE_SQL = with_ctes(CLEANED_SQL, """
SELECT genre, n, CAST(row_number() OVER (ORDER BY n DESC, genre NULLS LAST) AS INTEGER) AS rank
FROM (SELECT genre, count(*) AS n FROM cleaned_dev GROUP BY genre)""")


def genre_frequency_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres ordered from least to most frequent (the chart's level order)."""
    rows = _cleaned_dev(spark, base_dir).where(F.col("genre").isNotNull())
    counts = prof.count_by(rows, "genre")
    return prof.with_rank(counts, [F.col("n").asc(), F.col("genre").asc()], name="level").select(
        "genre", "n", F.col("level").cast("int"))


GENRE_FREQUENCY_RANK_SQL = with_ctes(CLEANED_SQL, """
SELECT genre, n, CAST(row_number() OVER (ORDER BY n, genre) AS INTEGER) AS level
FROM (SELECT genre, count(*) AS n FROM cleaned_dev WHERE genre IS NOT NULL GROUP BY genre)""")


def ratings_per_genre_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dev rows per genre and rating year."""
    return prof.count_by(_cleaned_dev(spark, base_dir), "genre", "rating_year")


RATINGS_PER_GENRE_YEAR_SQL = with_ctes(CLEANED_SQL, """
SELECT genre, rating_year, count(*) AS n FROM cleaned_dev GROUP BY genre, rating_year""")


def mean_rating_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating and rows per rating year of the cleaned dev rows: the drift
    over time that the rating-year effect absorbs."""
    return _cleaned_dev(spark, base_dir).groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


MEAN_RATING_PER_YEAR_SQL = with_ctes(CLEANED_SQL, """
SELECT rating_year, count(*) AS n, avg(rating) AS mean_rating FROM cleaned_dev GROUP BY rating_year""")


def mean_rating_per_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating and rows per release year of the cleaned dev rows (NULL is
    a group of its own): whether older or newer titles are rated higher."""
    return _cleaned_dev(spark, base_dir).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


MEAN_RATING_PER_RELEASE_YEAR_SQL = with_ctes(CLEANED_SQL, """
SELECT release_year, count(*) AS n, avg(rating) AS mean_rating FROM cleaned_dev GROUP BY release_year""")
