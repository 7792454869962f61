"""Jobs on a feed stored as a folder, on an empty feed and on a tiny one.

All rows are made up for these tests.
"""

import datetime as dt
import os

import pytest

from rateloom.plans import exploration, feed, ingest, modelling, splits
from rateloom.sources import archives as arc
from rateloom.operators.staging import Workspace

FEED = "user_id long, item_id long, rating double, ts long, received_at timestamp"
ITEMS = "item_id long, title string, genres string"


def write_tables(spark, folder, rows, files=1):
    spark.createDataFrame(rows, FEED).repartition(files).write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame([(i, f"Item {i} (1999)", "A|B") for i in range(30)], ITEMS).write.parquet(f"{folder}/movies.parquet")
    return folder


def rating(user, item, stars=3.0, ts=1_100_000_000):
    return user, item, stars, ts, dt.datetime(2005, 1, 1) + dt.timedelta(minutes=user)


def test_ingest_skips_finished_files(spark, scratch):
    folder = write_tables(spark, f"{scratch}/in", [rating(1, 2)])
    lines = lambda file, user: spark.createDataFrame([(file, 1, f"{user}::5::4::1200000000")], "file string, line_no long, line string")
    lines("a", 7).write.parquet(f"{folder}/rating_lines.parquet")
    assert ingest.ingest_rating_files(spark, folder, f"{scratch}/work").count() == 1
    lines("b", 8).write.mode("append").parquet(f"{folder}/rating_lines.parquet")
    found = ingest.ingest_rating_files(spark, folder, f"{scratch}/work").select("user_id").collect()
    assert sorted(r[0] for r in found) == [7, 8]
    seen = ingest.RatingStore(spark, f"{scratch}/work").ingested_files().select("file").collect()
    assert sorted(r[0] for r in seen) == ["a", "b"]


def test_every_error_has_its_row(spark, scratch):
    once = write_tables(spark, f"{scratch}/once", [rating(u, u) for u in range(20)])
    assert modelling.model_comparison(spark, once).count() == 7
    assert [r["rmse"] for r in modelling.validation_rmse(spark, once).collect()] == [None]


def test_empty_feed(spark, scratch):
    empty = write_tables(spark, f"{scratch}/empty", [])
    assert splits.holdout_split(spark, empty).count() == 0
    assert exploration.table_shape(spark, empty).first()["rows"] == 0
    assert modelling.model_comparison(spark, empty).count() == 7


def test_archive_paths_stay_text(spark):
    lines = spark.createDataFrame([("0042", "x/movies.dat", 1, "5::Title::A")], "path string, member string, line_no long, line string")
    table = lambda df: Workspace(spark, "paths").table("catalogue", arc.snapshot_catalogue(df), partition_by=["path"])
    assert table(lines).first()["path"] == "0042"
    assert table(lines.limit(0)).count() == 0


def test_changes_and_ties(spark, scratch):
    early, late = 1_100_000_000, 1_100_000_500
    rows = [rating(1, 5, 3.0, early), rating(1, 5, 4.0, late), rating(1, 5, 4.0, late), rating(2, 5, 2.0, early),
            rating(2, 5, 2.5, early), rating(1, 6), rating(2, 6)]
    folder = write_tables(spark, f"{scratch}/in", rows)
    assert sorted(map(tuple, feed.rating_changes(spark, folder).collect())) == [(2.0, 2.5, 1), (3.0, 4.0, 1)]
    latest = {(r["user_id"], r["item_id"]): r["rating"] for r in feed.latest_rating_per_pair(spark, folder).collect()}
    assert latest[1, 5] == 4.0 and latest[2, 5] == 2.5  # the same instant: the higher rating stays
    pairs = sorted(map(tuple, feed.items_rated_together(spark, folder).collect()))
    assert pairs == [(5, 6, 2, 1.0, 1.0), (6, 5, 2, 1.0, 1.0)]


def test_lag_bucket_edges(spark, scratch):
    ts = 1_100_000_000
    lags = [-1, 0, 3599, 3600, 86_399, 86_400, 2_591_999, 2_592_000]
    rows = [(1, i, 3.0, ts, dt.datetime.fromtimestamp(ts + lag, dt.timezone.utc)) for i, lag in enumerate(lags)]
    found = feed.arrival_lag_report(spark, write_tables(spark, f"{scratch}/in", rows)).collect()
    assert {r["bucket"]: r["n"] for r in found} == {"<0": 1, "0-1h": 2, "1h-1d": 2, "1d-30d": 2, ">=30d": 1}


def test_scores_with_a_model_saved_earlier(spark, scratch):
    fitted = write_tables(spark, f"{scratch}/fitted", [rating(u, i, 4.0) for u in range(12) for i in range(6)])
    model = modelling.save_final_model(modelling.fitted_model(spark, fitted))
    batch = write_tables(spark, f"{scratch}/batch", [])
    spark.createDataFrame([("a", 1, "3::5::2::1200000000")], "file string, line_no long, line string").write.parquet(f"{batch}/rating_lines.parquet")
    found = ingest.score_rating_batch(spark, batch, model).collect()
    assert [(r["genre"], r["pred"]) for r in sorted(found, key=lambda r: r["genre"])] == [("A", pytest.approx(4.0)), ("B", pytest.approx(4.0))]


def test_looks_at_the_cleaned_rows(spark, scratch):
    folder = write_tables(spark, f"{scratch}/in", [rating(u, u % 3) for u in range(1, 40)])
    first = exploration.preview_cleaned_rows(spark, folder).orderBy("rn").collect()
    assert [r["rn"] for r in first] == [1, 2, 3, 4, 5, 6]
    assert [r["genre"] for r in first] == ["A", "B"] * 3 and {r["release_year"] for r in first} == {1999}
    found = exploration.table_structure(spark, folder).orderBy("dataset", "position").collect()
    assert len(found) == 13 and tuple(found[0])[:4] == ("cleaned", 1, "user_id", "bigint")
    assert found[0]["rows"] == 2 * found[-1]["rows"]
