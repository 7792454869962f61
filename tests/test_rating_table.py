"""The stored current ratings."""

from rateloom.operators.rating_table import RatingTable

CURRENT = "user_id bigint, item_id bigint, rating double, ts bigint"


def test_rows_are_computed_once_when_stored(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(100, numPartitions=1).selectExpr("id AS user_id", "id AS item_id", "3.0D AS rating", "id AS ts")
    table = RatingTable(spark, f"{scratch}/ratings")
    table.create(rows.mapInArrow(count, CURRENT))
    assert table.read().count() == 100 and seen.value == 100


def test_an_empty_table_exists(spark, scratch):
    table = RatingTable(spark, f"{scratch}/ratings")
    table.create(spark.createDataFrame([], CURRENT))
    assert table.exists() and table.read().count() == 0
