"""Parsing raw ``::``-delimited text drops.

Rating drops carry ``user::item::rating::epoch_seconds`` lines and
catalogue drops ``item::title::genres`` lines; both arrive as rows of
(file, line_no, line). Parsing is a narrow projection, so it runs in the
scan's tasks with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rateloom.functions.rules import on_scale, plausible_ts
from rateloom.functions.text import as_bigint_id, trim_spaces_and_tabs, trim_white_space

LINES_SCHEMA = StructType([
    StructField("file", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])

RATING_FIELD_SEPARATOR = r"::|\t"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) rows of the text files below ``path``.

    Each file is read whole by one task (``wholetext``) so that line
    numbers are exact; drops are many modest files, which spreads evenly.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value").alias("text"))
    lines = F.split(F.col("text"), "\n")
    body = F.when(F.col("text").endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return files.select("file", F.posexplode(body).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a verdict for every rating line.

    ``reason`` is 'blank', 'fields' (not four fields), 'number' (a field is
    not a number of the right form), 'range' (rating off the scale or an
    implausible time) or NULL for a good line. Typed values are kept for
    good and 'range' lines.
    """
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    fields = F.transform(F.split(line, RATING_FIELD_SEPARATOR), lambda f: trim_spaces_and_tabs(f))
    out = lines.select("file", "line_no", line.alias("_l"), fields.alias("_f"))
    f = [F.get(F.col("_f"), i) for i in range(4)]
    user_id, item_id, ts = as_bigint_id(f[0]), as_bigint_id(f[1]), as_bigint_id(f[3])
    rating = F.when(f[2].rlike(DECIMAL_PATTERN), f[2].try_cast("double"))
    numeric = user_id.isNotNull() & item_id.isNotNull() & ts.isNotNull() & rating.isNotNull()
    reason = (F.when(trim_spaces_and_tabs(F.col("_l")) == "", F.lit("blank"))
              .when(F.size("_f") != 4, F.lit("fields"))
              .when(~numeric, F.lit("number"))
              .when(~(on_scale(rating) & plausible_ts(ts)), F.lit("range")))
    out = out.select("file", "line_no", user_id.alias("user_id"), item_id.alias("item_id"),
                     rating.alias("rating"), ts.alias("ts"), reason.alias("reason"))
    keep = F.col("reason").isNull() | (F.col("reason") == "range")
    return out.select("file", "line_no", *[F.when(keep, F.col(c)).alias(c) for c in
                                           ("user_id", "item_id", "rating", "ts")], "reason")


def split_catalogue_line(line: Column) -> tuple[Column, Column, Column]:
    """First field, title and genres: the line split on its first two '::'
    only, the last field keeping any further '::'; missing fields are ''."""
    parts = F.split(line, "::", 3)
    return (F.coalesce(F.get(parts, 0), F.lit("")), F.coalesce(F.get(parts, 1), F.lit("")),
            F.coalesce(F.get(parts, 2), F.lit("")))


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """item_id, title and genres of every catalogue line, with ``ok`` false
    for lines without a usable id (blank, header, byte-order mark, '12a')."""
    first, title, genres = split_catalogue_line(F.col("line"))
    item_id = as_bigint_id(trim_white_space(first))
    return lines.select("file", "line_no", item_id.alias("item_id"), title.alias("title"),
                        genres.alias("genres")).withColumn("ok", F.col("item_id").isNotNull())
