"""Jobs on the rating feed: validity, repeats, current ratings and profiles
of arrival, activity and popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.functions.time import epoch_seconds
from rateloom.operators import activity, feed
from rateloom.operators.catalogue import parse_titles
from rateloom.operators.history import history_features
from rateloom.operators.joins import lookup
from rateloom.operators.profiling import merge_counts
from rateloom.operators.staging import Workspace
from rateloom.plans.preparation import CURRENT_SQL, PARSED_TITLES_SQL, VALID_SQL, prepared, with_ctes
from rateloom.sources.tables import read_table

_REASON_SQL = """
validated AS (
  SELECT *, CASE WHEN item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'missing'
                 WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) OR isnan(rating) THEN 'rating'
                 WHEN NOT (ts >= 0 AND ts < 4102444800) THEN 'ts' END AS reason
  FROM ratings)"""


def validate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row with the first rule it breaks; invalid rows are also
    written to a quarantine table."""
    rows = feed.validate_ratings(read_table(spark, base_dir, "ratings"))
    prep = prepared(spark, base_dir)
    prep.ws.write(prep.ws.unique("quarantine"), rows.where(F.col("reason").isNotNull()))
    return rows


VALIDATE_RATINGS_SQL = with_ctes(_REASON_SQL, "SELECT user_id, item_id, rating, ts, received_at, reason FROM validated")

QUALITY_CHECKS = ["rows", "valid", "missing", "rating", "ts", "repeated", "rerated", "unknown_item"]


def rating_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows per data quality problem, as (check, n)."""
    prep = prepared(spark, base_dir)
    rows = feed.validate_ratings(prep.ratings)
    reason = F.col("reason")
    by_reason = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(reason.isNull()).alias("valid"),
                         *[F.count_if(reason == r).alias(r) for r in ("missing", "rating", "ts")])
    events = feed.dedupe_ratings(prep.valid).agg(F.count(F.lit(1)).alias("events"))
    current = prep.current
    pairs = current.agg(F.count(F.lit(1)).alias("pairs"))
    known = prep.movies.select("item_id")
    unknown = (current.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
               .join(known, "item_id", "left_anti").agg(F.sum("c").alias("unknown_item")))
    wide = merge_counts([by_reason, events, pairs, unknown],
                        ["rows", "valid", "missing", "rating", "ts", "events", "pairs", "unknown_item"])
    wide = wide.select("rows", "valid", "missing", "rating", "ts",
                       (F.col("valid") - F.col("events")).alias("repeated"),
                       (F.col("events") - F.col("pairs")).alias("rerated"), "unknown_item")
    return wide.unpivot([], QUALITY_CHECKS, "check", "n").select("check", F.col("n").cast("long"))


RATING_QUALITY_REPORT_SQL = with_ctes(_REASON_SQL + "," + CURRENT_SQL.lstrip() + """,
events AS (SELECT DISTINCT user_id, item_id, rating, ts FROM valid)""", """
SELECT unnest(['rows', 'valid', 'missing', 'rating', 'ts', 'repeated', 'rerated', 'unknown_item']) AS "check",
       unnest([(SELECT count(*) FROM validated),
               (SELECT count(*) FROM validated WHERE reason IS NULL),
               (SELECT count(*) FROM validated WHERE reason = 'missing'),
               (SELECT count(*) FROM validated WHERE reason = 'rating'),
               (SELECT count(*) FROM validated WHERE reason = 'ts'),
               (SELECT count(*) FROM valid) - (SELECT count(*) FROM events),
               (SELECT count(*) FROM events) - (SELECT count(*) FROM current_ratings),
               (SELECT count(*) FROM current_ratings WHERE item_id NOT IN (SELECT item_id FROM movies))]) AS n""")


def dedupe_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct valid rating event with its first arrival time,
    written as the deduplicated table."""
    prep = prepared(spark, base_dir)
    return prep.ws.table(prep.ws.unique("deduplicated"), feed.dedupe_ratings(prep.valid))


DEDUPE_RATINGS_SQL = with_ctes(VALID_SQL, """
SELECT user_id, item_id, rating, ts, min(received_at) AS received_at
FROM valid GROUP BY user_id, item_id, rating, ts""")


def latest_rating_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current ratings: each user's latest rating of each item."""
    return prepared(spark, base_dir).current


LATEST_RATING_PER_PAIR_SQL = with_ctes(CURRENT_SQL, "SELECT user_id, item_id, rating, ts FROM current_ratings")


def unknown_item_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that current ratings name but the catalogue lacks, with counts.
    Counting comes first, so the anti-join sees one row per item."""
    prep = prepared(spark, base_dir)
    counts = prep.current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(prep.movies.select("item_id"), "item_id", "left_anti")


UNKNOWN_ITEM_RATINGS_SQL = with_ctes(CURRENT_SQL, """
SELECT item_id, count(*) AS n FROM current_ratings
WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id""")

# Arrival lag buckets: label and lower bound in seconds, ascending.
LAG_BUCKETS = [("0-1h", 0), ("1h-1d", 3600), ("1d-30d", 86400), (">=30d", 2592000)]


def arrival_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows per bucket of lag between rating time and arrival time."""
    valid = prepared(spark, base_dir).valid
    lag = epoch_seconds(F.col("received_at")) - F.col("ts")
    bucket = F.when(lag < 0, "<0")
    for i, (label, low) in enumerate(LAG_BUCKETS):
        high = LAG_BUCKETS[i + 1][1] if i + 1 < len(LAG_BUCKETS) else None
        cond = (lag >= low) if high is None else ((lag >= low) & (lag < high))
        bucket = bucket.when(cond, label)
    return valid.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


ARRIVAL_LAG_REPORT_SQL = with_ctes(VALID_SQL, """
SELECT bucket, count(*) AS n FROM (
  SELECT CASE WHEN lag < 0 THEN '<0' WHEN lag < 3600 THEN '0-1h' WHEN lag < 86400 THEN '1h-1d'
              WHEN lag < 2592000 THEN '1d-30d' ELSE '>=30d' END AS bucket
  FROM (SELECT epoch_us(received_at) / 1000000.0 - ts AS lag FROM valid))
GROUP BY bucket""")

# Relative standard deviation of the distinct-count sketches; 0.5% keeps
# the estimate within 2% of the exact count with a wide margin.
DISTINCT_RSD = 0.005


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and items of the valid feed."""
    valid = prepared(spark, base_dir).valid
    return valid.agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users"),
                     F.approx_count_distinct("item_id", DISTINCT_RSD).cast("double").alias("items"))


# Quantiles of per-user activity and the sketch accuracy (rank error 1/accuracy).
ACTIVITY_QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10000


def approx_user_activity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of current ratings per user (rank error 0.01%)."""
    counts = prepared(spark, base_dir).current.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    qs = F.array(*[F.lit(q) for q in ACTIVITY_QUANTILES])
    est = counts.agg(F.percentile_approx("c", ACTIVITY_QUANTILES, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("long"))


# Share of current ratings from which an item is a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items holding at least 1% of current ratings, with their shares.

    Per-item counts are combined map-side before one shuffle, so exact
    shares cost no more than a sketch would and need no error margin.
    """
    current = prepared(spark, base_dir).current
    counts = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
    total = current.count()
    share = F.col("c") / F.lit(float(max(total, 1)))
    return counts.where(share >= HEAVY_HITTER_SHARE).select("item_id", share.alias("share"))


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: number and mean of current ratings, first and last rating time."""
    return prepared(spark, base_dir).current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


USER_RATING_STATS_SQL = with_ctes(CURRENT_SQL, """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM current_ratings GROUP BY user_id""")


def item_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated item: cleaned title, release year, number and mean of current
    ratings. Aggregated before the catalogue join, so it joins one row per item."""
    prep = prepared(spark, base_dir)
    stats = prep.current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    out = lookup(stats, parse_titles(prep.movies), ["item_id"], "left")
    return out.select("item_id", "title", "release_year", "n", "mean_rating")


ITEM_RATING_STATS_SQL = with_ctes(CURRENT_SQL + "," + PARSED_TITLES_SQL, """
SELECT s.item_id, p.clean_title AS title, p.release_year, s.n, s.mean_rating
FROM (SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM current_ratings GROUP BY item_id) s
LEFT JOIN parsed_titles p ON s.item_id = p.item_id""")


APPROX_TOP_ITEMS_SQL = with_ctes(CURRENT_SQL, """
SELECT item_id, share FROM (
  SELECT item_id, count(*) / (SELECT count(*) FROM current_ratings) AS share
  FROM current_ratings GROUP BY item_id)
WHERE share >= 0.01""")


def rating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a user who rates an item again goes from one rating to another."""
    order = Window.partitionBy("user_id", "item_id").orderBy("ts", "received_at", "rating")
    events = feed.dedupe_ratings(prepared(spark, base_dir).valid)
    changes = events.select(F.lag("rating").over(order).alias("from_rating"), F.col("rating").alias("to_rating"))
    return changes.where(F.col("from_rating").isNotNull()).groupBy("from_rating", "to_rating").agg(F.count("*").alias("n"))


RATING_CHANGES_SQL = with_ctes(VALID_SQL + """,
events AS (SELECT user_id, item_id, rating, ts, min(received_at) AS received_at FROM valid GROUP BY ALL),
changes AS (
  SELECT lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY ts, received_at, rating) AS from_rating, rating AS to_rating
  FROM events)""", """
SELECT from_rating, to_rating, count(*) AS n FROM changes WHERE from_rating IS NOT NULL GROUP BY ALL""")


def items_rated_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item pairs that at least one percent of all users rated both of.

    Only items with that many raters can be in such a pair. Their number is
    at most a hundred times the ratings of an average user, and so is what a
    very active user adds to the join.
    """
    prep = prepared(spark, base_dir)
    current = prep.current.select("user_id", "item_id")
    users = current.select("user_id").distinct().count()
    raters = current.groupBy("item_id").agg(F.count("*").alias("raters")).where(100 * F.col("raters") >= users)
    raters = prep.ws.table(prep.ws.unique("common_items"), raters)
    common = prep.ws.table(prep.ws.unique("common_ratings"), current.join(raters, "item_id"))
    other = common.select("user_id", F.col("item_id").alias("other_item_id"), F.col("raters").alias("other_raters"))
    pairs = (common.join(other, "user_id").where("item_id <> other_item_id")
             .groupBy("item_id", "other_item_id", "raters", "other_raters").agg(F.count("*").alias("n")).where(100 * F.col("n") >= users))
    return pairs.select("item_id", "other_item_id", "n", (F.col("n") / F.col("raters")).alias("share"),
                        (F.col("n") * F.lit(float(users)) / (F.col("raters").cast("double") * F.col("other_raters"))).alias("lift"))


ITEMS_RATED_TOGETHER_SQL = with_ctes(CURRENT_SQL + """,
raters AS (SELECT item_id, count(*) AS r FROM current_ratings GROUP BY 1),
users AS (SELECT count(DISTINCT user_id) AS u FROM current_ratings)""", """
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n, count(*) / any_value(x.r) AS share,
       count(*) * any_value(u)::DOUBLE / (any_value(x.r)::DOUBLE * any_value(y.r)) AS lift
FROM current_ratings a JOIN current_ratings b ON a.user_id = b.user_id AND a.item_id <> b.item_id
JOIN raters x ON x.item_id = a.item_id JOIN raters y ON y.item_id = b.item_id CROSS JOIN users
GROUP BY 1, 2 HAVING 100 * count(*) >= any_value(u)""")


def rolling_active_users(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Users per day, and users and items of the 30 days up to it, estimated
    from daily summaries, which are kept in ``work_dir`` (a new folder by default)."""
    path = Workspace(spark, "daily_summaries", work_dir).path("summaries")
    activity.add_to_summaries(feed.valid_ratings(read_table(spark, base_dir, "ratings")), path)
    return activity.rolling_activity(activity.read_summaries(spark, path))


def rating_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct rating with what was known about its user and item just
    before it, written as a feature table."""
    prep = prepared(spark, base_dir)
    rows = prep.valid.select(*feed.EVENT_KEY).repartition(prep.user_buckets, "user_id")
    events = prep.ws.table(prep.ws.unique("events"), rows.distinct(), by="user_id")
    return prep.ws.table(prep.ws.unique("history_features"), history_features(events))


RATING_HISTORY_FEATURES_SQL = with_ctes(VALID_SQL + """,
events AS (SELECT DISTINCT user_id, item_id, rating, ts FROM valid)""", """
SELECT user_id, item_id, rating, ts, count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean,
       count(*) OVER i AS item_n, avg(rating) OVER i AS item_mean, avg(rating) OVER a AS all_mean
FROM events
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       i AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       a AS (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")
