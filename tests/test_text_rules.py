"""Title, genre, time and line rules on hand-made rows, odd ones included."""

from pyspark.sql import functions as F

from rateloom.functions.time import utc_year
from rateloom.operators.catalogue import explode_genres, parse_titles
from rateloom.sources.text_lines import parse_catalogue_lines, parse_rating_lines


def test_release_year_cases(spark):
    titles = [
        (1, "Alpha (1995)", 1995),
        (2, "  Beta (Le Beta) (2001)\t", 2001),
        (3, "Gamma (1998-2003)", 1998),
        (4, "Delta (2005-)", 2005),
        (5, "Theta (1984 - 1986)", 1984),
        (6, "Epsilon", None),
        (7, "Zeta ()", None),
        (8, "Eta(1999)", None),
        (9, "Iota (84-6)", None),
        (10, " Kappa (1970) ", 1970),
        (11, '"Quoted" Name (2001)', 2001),
        (12, "Harbor, The (1950) ", 1950),
        (13, "Two\nLines (1960)", 1960),
    ]
    movies = spark.createDataFrame([(i, t, "A") for i, t, _ in titles], "item_id bigint, title string, genres string")
    got = {r["item_id"]: (r["title"], r["release_year"]) for r in parse_titles(movies).collect()}
    for i, title, year in titles:
        assert got[i][1] == year, (title, got[i])
    assert got[2][0] == "Beta (Le Beta) (2001)"
    assert got[10][0] == "Kappa (1970)"
    assert got[11][0] == '"Quoted" Name (2001)'


def test_null_title_gives_nulls(spark):
    movies = spark.createDataFrame([(1, None, None)], "item_id bigint, title string, genres string")
    row = parse_titles(movies).first()
    assert row["title"] is None and row["release_year"] is None


def test_genre_tokens(spark):
    movies = spark.createDataFrame(
        [(1, "t", None), (2, "t", ""), (3, "t", "A||B"), (4, "t", "A|"), (5, "t", "Drama|drama|Drama ")],
        "item_id bigint, title string, genres string")
    rows = sorted((r["item_id"], r["position"], r["genre"]) for r in explode_genres(movies).collect())
    assert rows == [(1, 1, None), (2, 1, ""), (3, 1, "A"), (3, 2, ""), (3, 3, "B"), (4, 1, "A"), (4, 2, ""),
                    (5, 1, "Drama"), (5, 2, "drama"), (5, 3, "Drama ")]


def test_rating_year_is_utc(spark):
    df = spark.createDataFrame([(946684799,), (946684800,), (-1,)], "ts bigint")
    years = [r[0] for r in df.select(utc_year(F.col("ts"))).collect()]
    assert years == [1999, 2000, 1969]


def test_rating_line_verdicts(spark):
    # Made-up delivery lines covering every verdict.
    lines = [
        ("f", 1, "1::2::3.5::1000"),
        ("f", 2, ""),
        ("f", 3, "   \t "),
        ("f", 4, "# user::item::rating::time"),
        ("f", 5, "1::2::3"),
        ("f", 6, "1::2::3::4::5"),
        ("f", 7, "1\t2\t4\t1000"),
        ("f", 8, " 1 :: 2 :: 4.0 :: 1000 \r"),
        ("f", 9, "1::2::4,5::1000"),
        ("f", 10, "1::2::four::1000"),
        ("f", 11, "1::2::NaN::1000"),
        ("f", 12, "1::2::::1000"),
        ("f", 13, "1a::2::4::1000"),
        ("f", 14, "1::2::5.5::1000"),
        ("f", 15, "1::2::4::5000000000000"),
        ("f", 16, "1::2::-1::1000"),
        ("f", 17, "99999999999999999999::2::4::1000"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_rating_lines(df).collect()}
    reasons = {k: v["reason"] for k, v in got.items()}
    assert reasons == {1: None, 2: "blank", 3: "blank", 4: "number", 5: "fields", 6: "fields", 7: None,
                       8: None, 9: "number", 10: "number", 11: "number", 12: "number", 13: "number",
                       14: "range", 15: "range", 16: "range", 17: "number"}
    assert (got[8]["user_id"], got[8]["item_id"], got[8]["rating"], got[8]["ts"]) == (1, 2, 4.0, 1000)
    assert got[14]["rating"] == 5.5 and got[10]["rating"] is None


def test_catalogue_line_fields(spark):
    # Made-up catalogue update lines.
    lines = [
        ("m", 1, "﻿item::title::genres"),
        ("m", 2, '2::"Quoted" Name (2001)::A'),
        ("m", 3, "3::Odd (1999)::A::B"),
        ("m", 4, "4::Short (2000)"),
        ("m", 5, " 5 ::Spaced::B"),
        ("m", 6, "12a::Letter::C"),
        ("m", 7, ""),
        ("m", 8, "8"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    got = {r["line_no"]: (r["item_id"], r["title"], r["genres"], r["ok"]) for r in parse_catalogue_lines(df).collect()}
    assert got[1] == (None, "title", "genres", False)
    assert got[2] == (2, '"Quoted" Name (2001)', "A", True)
    assert got[3] == (3, "Odd (1999)", "A::B", True)
    assert got[4] == (4, "Short (2000)", "", True)
    assert got[5] == (5, "Spaced", "B", True)
    assert got[6][3] is False and got[7] == (None, "", "", False)
    assert got[8] == (8, "", "", True)
