"""How intermediate tables are written."""

from pathlib import Path

from pyspark.sql import functions as F

from rateloom.operators.staging import Workspace


def test_staged_tables_write_a_repeated_title_once(spark, scratch):
    titles = spark.range(200_000, numPartitions=1).select(F.md5((F.pmod(F.xxhash64("id"), F.lit(40_000))).cast("string")).alias("title"))
    path = Workspace(spark, "titles", scratch).write("titles", titles)
    assert sum(f.stat().st_size for f in Path(path).glob("*.parquet")) < 2_000_000
