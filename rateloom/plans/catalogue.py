"""Catalogue jobs: title cleaning, genre tokens, quality and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.text import UNICODE_WHITE_SPACE, genre_tokens, trim_white_space
from rateloom.operators import catalogue as cat
from rateloom.operators.staging import Workspace
from rateloom.plans.preparation import PARSED_TITLES_SQL, sql_char_set, with_ctes
from rateloom.sources import text_lines
from rateloom.sources.tables import read_table


def parse_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's trimmed title and the release year in its trailing bracket."""
    return cat.parse_titles(read_table(spark, base_dir, "movies"))


PARSE_TITLES_SQL = with_ctes(PARSED_TITLES_SQL, "SELECT item_id, clean_title AS title, release_year FROM parsed_titles")


def explode_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item and genre token, with the token's 1-based position."""
    return cat.explode_genres(read_table(spark, base_dir, "movies"))


GENRE_TOKENS_SQL = """
tokens AS (
  SELECT item_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS genre
  FROM (SELECT item_id,
               CASE WHEN genres IS NULL THEN [NULL::VARCHAR] ELSE string_split(genres, '|') END AS l
        FROM movies))"""

EXPLODE_GENRES_SQL = with_ctes(GENRE_TOKENS_SQL, "SELECT item_id, position, genre FROM tokens")


def items_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct catalogue items per genre token as written."""
    tokens = cat.explode_genres(read_table(spark, base_dir, "movies")).select("genre", "item_id").distinct()
    return tokens.groupBy("genre").agg(F.count(F.lit(1)).alias("items"))


ITEMS_PER_GENRE_SQL = with_ctes(GENRE_TOKENS_SQL, """
SELECT genre, count(DISTINCT item_id) AS items FROM tokens GROUP BY genre""")

QUALITY_CHECKS = ["items", "untrimmed_title", "no_release_year", "null_genres", "empty_genres",
                  "empty_token", "repeated_token"]


def catalogue_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows per title and genre problem, in one pass."""
    movies = read_table(spark, base_dir, "movies")
    tokens = genre_tokens(F.col("genres"))
    g = F.col("genres")
    rows = cat.parsed_catalogue(movies)
    wide = rows.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("title") != trim_white_space(F.col("title"))).alias("untrimmed_title"),
        F.count_if(F.col("release_year").isNull()).alias("no_release_year"),
        F.count_if(g.isNull()).alias("null_genres"),
        F.count_if(g == "").alias("empty_genres"),
        F.count_if((g != "") & F.array_contains(tokens, "")).alias("empty_token"),
        F.count_if(F.size(F.array_distinct(tokens)) < F.size(tokens)).alias("repeated_token"),
    )
    return wide.unpivot([], QUALITY_CHECKS, "check", "n").select("check", F.col("n").cast("long"))


CATALOGUE_QUALITY_REPORT_SQL = with_ctes(PARSED_TITLES_SQL, f"""
SELECT unnest(['items', 'untrimmed_title', 'no_release_year', 'null_genres', 'empty_genres',
               'empty_token', 'repeated_token']) AS "check",
       unnest([count(*),
               count(*) FILTER (WHERE title <> trim(title, {sql_char_set(UNICODE_WHITE_SPACE)})),
               count(*) FILTER (WHERE release_year IS NULL),
               count(*) FILTER (WHERE genres IS NULL),
               count(*) FILTER (WHERE genres = ''),
               count(*) FILTER (WHERE genres <> '' AND list_contains(string_split(genres, '|'), '')),
               count(*) FILTER (WHERE len(list_distinct(string_split(genres, '|')))
                                      < len(string_split(genres, '|')))]) AS n
FROM parsed_titles""")


def parse_catalogue_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue update lines split into id, title and genres, with ``ok``;
    lines without a usable id are written to a quarantine table."""
    parsed = text_lines.parse_catalogue_lines(read_table(spark, base_dir, "movie_lines"))
    ws = Workspace(spark, "catalogue_lines")
    ws.write("quarantine", parsed.where(~F.col("ok")))
    return parsed


_CATALOGUE_LINES_SQL = f"""
split1 AS (
  SELECT file, line_no, line, strpos(line, '::') AS p1 FROM movie_lines),
split2 AS (
  SELECT *, CASE WHEN p1 = 0 THEN line ELSE substr(line, 1, p1 - 1) END AS f1,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(line, p1 + 2) END AS rest FROM split1),
fields AS (
  SELECT file, line_no, f1,
         CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN ''
              ELSE substr(rest, strpos(rest, '::') + 2) END AS genres,
         trim(f1, {sql_char_set(UNICODE_WHITE_SPACE)}) AS id_text
  FROM split2),
parsed_lines AS (
  SELECT file, line_no,
         CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS item_id,
         title, genres
  FROM fields)"""

PARSE_CATALOGUE_LINES_SQL = with_ctes(_CATALOGUE_LINES_SQL, """
SELECT file, line_no, item_id, title, genres, item_id IS NOT NULL AS ok FROM parsed_lines""")


def upsert_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue after merging the update lines, with each item's change;
    the merged catalogue is written as a new table."""
    movies = read_table(spark, base_dir, "movies")
    parsed = text_lines.parse_catalogue_lines(read_table(spark, base_dir, "movie_lines"))
    merged = cat.upsert_catalogue(movies, parsed.where(F.col("ok")))
    ws = Workspace(spark, "catalogue_merge")
    return ws.table("catalogue", merged)


UPSERT_CATALOGUE_SQL = with_ctes(_CATALOGUE_LINES_SQL + """,
winners AS (
  SELECT item_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY file DESC, line_no DESC) AS rn
    FROM parsed_lines WHERE item_id IS NOT NULL) WHERE rn = 1)""", """
SELECT coalesce(m.item_id, w.item_id) AS item_id,
       CASE WHEN w.item_id IS NULL THEN m.title ELSE w.title END AS title,
       CASE WHEN w.item_id IS NULL THEN m.genres ELSE w.genres END AS genres,
       CASE WHEN w.item_id IS NULL THEN 'unchanged'
            WHEN m.item_id IS NULL THEN 'inserted'
            WHEN m.title IS DISTINCT FROM w.title OR m.genres IS DISTINCT FROM w.genres THEN 'updated'
            ELSE 'unchanged' END AS change
FROM movies m FULL OUTER JOIN winners w ON m.item_id = w.item_id""")


def duplicate_catalogue_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of one release year whose names differ at most in case, accents,
    punctuation and the place of a trailing article."""
    return cat.duplicate_items(read_table(spark, base_dir, "movies"))
