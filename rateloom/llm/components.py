"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm.batches import materialise


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the long columns ``a`` and ``b``; direction and repeats do
    not matter. Each round every node takes its smallest neighbour, and the
    links are redrawn between what was taken, so whole stars shrink to a
    point and the number of rounds grows with the logarithm of the longest
    path. Returns ``node, component``; nodes without links do not appear.
    """
    links = links.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    links = materialise(spark, links, "links")
    members = None
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("e")).select("e.*")
        taken = ends.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("taken"))
        taken = materialise(spark, taken, "links-taken")
        if members is None:
            members = taken.withColumnRenamed("taken", "component")
        else:
            step = taken.select(F.col("node").alias("component"), "taken")
            members = materialise(spark, members.join(step, "component", "left").select(
                "node", F.coalesce("taken", "component").alias("component")), "components")
        left = taken.select(F.col("node").alias("a"), F.col("taken").alias("x"))
        right = taken.select(F.col("node").alias("b"), F.col("taken").alias("y"))
        redrawn = links.join(left, "a").join(right, "b").where("x <> y")
        links = materialise(spark, redrawn.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if members is None:
        return spark.createDataFrame([], "node long, component long")
    return members
