"""Load jobs for zipped snapshots: member lines, typed ratings joined to the
snapshot's own catalogue, and the snapshot catalogues themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.rules import on_scale, plausible_ts
from rateloom.operators.staging import Workspace
from rateloom.plans.preparation import prepared
from rateloom.sources import archives as arc
from rateloom.sources.tables import read_table


def read_archive_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text line of every member of every archive."""
    return arc.read_archive_members(read_table(spark, base_dir, "archives"))


def _member_lines(spark, base_dir, ws: Workspace) -> DataFrame:
    return ws.table("member_lines", arc.read_archive_members(read_table(spark, base_dir, "archives")))


def load_archive_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed snapshot ratings with their archive's title and genres; the typed
    ratings and catalogue tables are written, each row keeping its archive."""
    ws = Workspace(spark, "snapshot")
    lines = _member_lines(spark, base_dir, ws)
    ratings = ws.table("ratings", arc.snapshot_ratings(lines))
    catalogue = ws.table("catalogue", arc.snapshot_catalogue(lines))
    # written, so that the join shuffles it like the ratings and can split a hot item
    return arc.join_snapshot(ratings, ws.table("first_lines", arc.first_lines(catalogue)))


def load_archive_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue carried in each snapshot, one row per usable line,
    written per archive."""
    ws = Workspace(spark, "snapshot_catalogue")
    lines = _member_lines(spark, base_dir, ws)
    return ws.table("catalogue", arc.snapshot_catalogue(lines), partition_by=["path"])


def reconcile_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot rating that the current ratings lack or hold differently,
    written as a table."""
    prep = prepared(spark, base_dir)
    found = reconcile(load_archive_snapshot(spark, base_dir), prep.current)
    return prep.ws.table(prep.ws.unique("snapshot_differences"), found)


def reconcile(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """The latest valid rating of each user and item in every archive, where
    ``current`` has another or none. ``status`` says whether the stored one is
    missing, behind, ahead, or of the same time with another rating."""
    usable = snapshots.where(on_scale(F.col("rating")) & plausible_ts(F.col("ts")))
    latest = usable.groupBy("path", "user_id", "item_id").agg(F.max(F.struct("ts", "rating")).alias("w")).select(
        "path", "user_id", "item_id", F.col("w.rating").alias("snapshot_rating"), F.col("w.ts").alias("snapshot_ts"))
    stored = current.select("user_id", "item_id", F.col("rating").alias("stored_rating"), F.col("ts").alias("stored_ts"))
    status = (F.when(F.col("stored_ts").isNull(), "missing").when(F.col("stored_ts") < F.col("snapshot_ts"), "behind")
              .when(F.col("stored_ts") > F.col("snapshot_ts"), "ahead")
              .when(F.col("stored_rating") != F.col("snapshot_rating"), "conflict"))
    return latest.join(stored, ["user_id", "item_id"], "left").withColumn("status", status).where("status IS NOT NULL").select(
        "path", "user_id", "item_id", "snapshot_rating", "snapshot_ts", "stored_rating", "stored_ts", "status")
