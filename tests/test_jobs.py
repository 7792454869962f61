"""Laws of the ingest, merge and profiling jobs on rows the tests build."""

import pytest
from pyspark.sql import functions as F

from rateloom.operators.catalogue import duplicate_items, upsert_catalogue
from rateloom.operators.profiling import log_histogram, merge_counts, missing_counts, value_ranges
from rateloom.plans.ingest import RatingStore, file_audit, ingest_lines
from rateloom.plans.snapshots import reconcile
from rateloom.sources.text_lines import parse_catalogue_lines, parse_rating_lines

LINES = "file string, line_no bigint, line string"
FEED = "user_id bigint, item_id bigint, rating double, ts bigint"


def test_ingest_is_exactly_once(spark, scratch):
    # Made-up deliveries: a repeated line, a re-delivered file and a stored rating.
    first = [("in/a.dat", 1, "1::10::4::1000"), ("in/a.dat", 2, "1::10::4::1000"),
             ("in/a.dat", 3, "2::10::3::1000"), ("in/a.dat", 4, "junk")]
    retry = [("in/a.dat.retry", i, l) for _, i, l in first] + [("in/b.dat", 1, "3::11::5::2000")]
    stored = spark.createDataFrame([(2, 10, 3.0, 1000)], FEED)
    store = RatingStore(spark, f"{scratch}/store")
    one = ingest_lines(spark.createDataFrame(first, LINES), stored, store)
    assert sorted(tuple(r) for r in one.collect()) == [(1, 10, 4.0, 1000)]
    two = ingest_lines(spark.createDataFrame(first + retry, LINES), stored, store)
    assert sorted(tuple(r) for r in two.collect()) == [(3, 11, 5.0, 2000)]
    again = ingest_lines(spark.createDataFrame(retry, LINES), stored, store)
    assert again.count() == 0
    total = sorted(tuple(r) for r in store.appended().drop("run").collect())
    assert total == [(1, 10, 4.0, 1000), (3, 11, 5.0, 2000)]
    assert store.ingested_files().select("file").distinct().count() == 3


def test_file_audit_counts_first_occurrences(spark):
    lines = [("a", 1, "1::10::4::1000"), ("a", 2, "1::10::4::1000"), ("a", 3, ""),
             ("b", 1, "1::10::4::1000"), ("b", 2, "1::10::9::1000"), ("b", 3, "2::10::4::1000")]
    audit = {r["file"]: r.asDict() for r in file_audit(parse_rating_lines(spark.createDataFrame(lines, LINES))).collect()}
    assert audit["a"]["lines"] == 3 and audit["a"]["good"] == 2 and audit["a"]["blank"] == 1
    assert audit["a"]["repeated"] == 1
    assert audit["b"]["repeated"] == 1 and audit["b"]["range"] == 1
    for r in audit.values():
        assert r["good"] + r["blank"] + r["fields"] + r["number"] + r["range"] == r["lines"]


def test_catalogue_merge_is_repeatable(spark):
    movies = spark.createDataFrame([(1, "One (1990)", None), (2, "Two (1991)", "A"), (3, "Three", "B")],
                                   "item_id bigint, title string, genres string")
    lines = spark.createDataFrame([("u1", 1, "1::One (1990)::"), ("u1", 2, "2::Two (1991)::A"),
                                   ("u2", 1, "2::Two (1991)::A|B"), ("u1", 3, "4::Four::C"),
                                   ("u1", 4, "bad::x::y")], LINES)
    parsed = parse_catalogue_lines(lines).where("ok")
    merged = upsert_catalogue(movies, parsed)
    got = {r["item_id"]: (r["title"], r["genres"], r["change"]) for r in merged.collect()}
    assert got == {1: ("One (1990)", "", "updated"), 2: ("Two (1991)", "A|B", "updated"),
                   3: ("Three", "B", "unchanged"), 4: ("Four", "C", "inserted")}
    again = upsert_catalogue(merged.select("item_id", "title", "genres"), parsed)
    assert {r["item_id"]: (r["title"], r["genres"]) for r in again.collect()} == \
        {k: v[:2] for k, v in got.items()}
    assert {r["change"] for r in again.collect()} == {"unchanged"}


def test_histogram_laws(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1, 1, 2, 3, 10, 100, 1000, 55])], "k int, n bigint")
    hist = log_histogram(counts, name="items").collect()
    assert sum(r["items"] for r in hist) == 8
    assert min(r["bin"] for r in hist) == 0 and max(r["bin"] for r in hist) == 29
    same = spark.createDataFrame([(i, 4) for i in range(5)], "k int, n bigint")
    assert [tuple(r) for r in log_histogram(same, name="items").collect()] == [(0, pytest.approx(0.60206, abs=1e-5), 5)]


def test_missing_and_ranges(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (None, 2.0, 1999), (3, None, 2001)],
                               "user_id bigint, rating double, year int")
    miss = {r["column_name"]: r["missing"] for r in missing_counts(df, ["user_id", "rating", "year"]).collect()}
    assert miss == {"user_id": 1, "rating": 2, "year": 1}
    ranges = value_ranges(df, ["year"]).first()
    assert (ranges["min_value"], ranges["max_value"], ranges["nulls"]) == (1999, 2001, 1)


def test_merge_counts(spark):
    a = spark.range(5).agg(F.count(F.lit(1)).alias("x"))
    b = spark.range(3).agg(F.count(F.lit(1)).alias("y"))
    assert tuple(merge_counts([a, b], ["x", "y"]).first()) == (5, 3)


def test_snapshots_are_compared_with_the_stored_ratings(spark):
    rows = [("a", 1, 10, 3.0, 100), ("a", 1, 10, 3.0, 100), ("a", 1, 10, 2.0, 90), ("a", 1, 11, 4.0, 100), ("a", 2, 10, 5.0, 200),
            ("a", 2, 11, 5.0, 100), ("a", 3, 10, 1.0, 100), ("b", 1, 10, 2.0, 90), ("b", 9, 9, 7.0, 100), ("b", 9, 9, 4.0, -1)]
    snapshots = spark.createDataFrame(rows, "path string, user_id bigint, item_id bigint, rating double, ts bigint")
    stored = spark.createDataFrame([(1, 10, 3.0, 100), (2, 10, 4.0, 100), (2, 11, 1.0, 100), (3, 10, 1.5, 300), (8, 8, 1.0, 1)], FEED)
    found = {tuple(r)[:3]: (r["status"], r["stored_ts"]) for r in reconcile(snapshots, stored).collect()}
    assert found == {("a", 1, 11): ("missing", None), ("a", 2, 10): ("behind", 100), ("a", 2, 11): ("conflict", 100),
                     ("a", 3, 10): ("ahead", 300), ("b", 1, 10): ("ahead", 100)}


def test_items_listed_twice(spark):
    titles = ["Harbor, The (1999)", "THE HARBOR (1999)", "The  Har-bor! (1999)", "The Harbor (2000)", "Café (1999)", "Cafe\u0301 (1999)",
              "... (1999)", "!!! (1999)", "No Year", "No Year", "Ⅷ (1999)", "viii (1999)", " Solo (1999) "]
    movies = spark.createDataFrame([(i, t, None) for i, t in enumerate(titles)], "item_id bigint, title string, genres string")
    found = {r["item_id"]: (r["group_id"], r["release_year"]) for r in duplicate_items(movies).collect()}
    assert found == {0: (0, 1999), 1: (0, 1999), 2: (0, 1999), 4: (4, 1999), 5: (4, 1999), 10: (10, 1999), 11: (10, 1999)}
