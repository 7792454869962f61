"""Where the current ratings of a user lie."""

from pyspark.sql import functions as F

from rateloom.operators.feed import latest_rating_per_pair


def test_current_ratings_keep_a_user_together(spark):
    feed = spark.range(3000).selectExpr("id % 50 AS user_id", "id AS item_id", "3.0D AS rating", "id AS ts", "timestamp_seconds(id) AS received_at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = latest_rating_per_pair(feed).select("user_id", F.spark_partition_id().alias("at")).distinct()
        assert places.count() == 50 and places.select("at").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
