"""The item catalogue: titles, release years, genre tokens and merges."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.functions.text import genre_tokens, release_year, trim_white_space
from rateloom.operators.joins import lookup


def parse_titles(movies: DataFrame) -> DataFrame:
    """Per item: the title trimmed of Unicode white space and the release year
    from its trailing bracket (NULL when there is none)."""
    title = trim_white_space(F.col("title"))
    return movies.select("item_id", title.alias("title")).withColumn(
        "release_year", release_year(F.col("title")))


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per genre token: item_id, 1-based position and the token as
    written. NULL genres give one row with a NULL genre at position 1."""
    return movies.select(
        "item_id", F.posexplode_outer(genre_tokens(F.col("genres"))).alias("pos", "genre")
    ).select("item_id", F.coalesce(F.col("pos") + 1, F.lit(1)).alias("position"), "genre")


def parsed_catalogue(movies: DataFrame) -> DataFrame:
    """The catalogue with both raw and cleaned fields, computed once per item
    so that no per-rating row has to run the title pattern."""
    return movies.select(
        "item_id", "title", "genres",
        trim_white_space(F.col("title")).alias("clean_title"),
        genre_tokens(F.col("genres")).alias("genre_list"),
    ).withColumn("release_year", release_year(F.col("clean_title")))


def enrich_ratings(current: DataFrame, movies: DataFrame, small: bool | None = None) -> DataFrame:
    """Attach title and genres to each rating, keeping ratings of unknown items.

    The result also carries the cleaned title, release year and genre list
    of the item, so later cleaning does not repeat per-item work per rating.
    The catalogue is broadcast only after its size is checked.
    """
    return lookup(current, parsed_catalogue(movies), ["item_id"], "left", small=small)


ENRICHED_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genres"]


def upsert_catalogue(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge parsed update lines (item_id, title, genres, file, line_no) into
    the catalogue. The winning line per item has the greatest file, then
    line number; ``change`` says 'inserted', 'updated' or 'unchanged'.

    Re-applying the same lines yields the same catalogue.
    """
    win = F.max(F.struct("file", "line_no", "title", "genres")).alias("w")
    winners = updates.groupBy("item_id").agg(win).select(
        "item_id", F.col("w.title").alias("new_title"), F.col("w.genres").alias("new_genres"),
        F.lit(True).alias("has_update"))
    base = movies.select("item_id", "title", "genres", F.lit(True).alias("known"))
    merged = base.join(winners, "item_id", "full_outer")
    has_update = F.col("has_update").isNotNull()
    differs = (~F.col("title").eqNullSafe(F.col("new_title"))) | (~F.col("genres").eqNullSafe(F.col("new_genres")))
    change = (F.when(~has_update, "unchanged")
              .when(F.col("known").isNull(), "inserted")
              .when(differs, "updated")
              .otherwise("unchanged"))
    return merged.select(
        "item_id",
        F.when(has_update, F.col("new_title")).otherwise(F.col("title")).alias("title"),
        F.when(has_update, F.col("new_genres")).otherwise(F.col("genres")).alias("genres"),
        change.alias("change"),
    )


TITLE_YEAR = re.compile(r"(.*) \([0-9 \-]*\)", re.DOTALL)
LAST_WORD = re.compile(r"(.*), ([^\s,]+)", re.DOTALL)


def plain_name(title: str) -> str:
    """The letters and digits of a title without its year, in upper case and
    without accents; 'Harbor, The' counts as 'The Harbor'."""
    year = TITLE_YEAR.fullmatch(title)
    name = year[1] if year else title
    moved = LAST_WORD.fullmatch(name)
    if moved:
        name = f"{moved[2]} {moved[1]}"
    return "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] in "LN").upper()


def duplicate_items(movies: DataFrame) -> DataFrame:
    """``item_id, group_id, title, release_year`` of the items that share their
    release year and plain name with others; ``group_id`` is the least id."""

    def name_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array([plain_name(t) for t in batch.column("title").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, names], [*batch.schema.names, "name"])

    named = parse_titles(movies).where("release_year IS NOT NULL AND title IS NOT NULL").mapInArrow(
        name_all, "item_id bigint, title string, release_year int, name string").where("name <> ''")
    groups = named.groupBy("release_year", "name").agg(F.min("item_id").alias("group_id"), F.count("*").alias("n")).where("n > 1")
    return named.join(groups, ["release_year", "name"]).select("item_id", "group_id", "title", "release_year")
