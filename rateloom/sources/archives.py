"""Zipped snapshots: member lines, typed ratings and catalogues.

Archives arrive as binary rows (path, content), either from a table or from
``spark.read.format('binaryFile')``. A zip cannot be split, so each archive
is read by one task; its members are streamed in chunks and emitted as
Arrow batches of bounded size, so a large member never sits in memory as
a whole list of lines. Everything after the unzip is Spark expressions.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.text import as_bigint_id, trim_white_space
from rateloom.sources.text_lines import split_catalogue_line

# The unzip functions travel to the Python workers by value, so executors
# need no installed copy of this package to read archives.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

MEMBER_LINES_SCHEMA = "path string, member string, line_no bigint, line string"
_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("member", pa.string()),
                           ("line_no", pa.int64()), ("line", pa.string())])
# Lines per emitted Arrow batch and bytes read from a member at a time.
LINES_PER_BATCH = 65536
READ_CHUNK = 1 << 20


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Zip files below ``path`` as (path, content) rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")


def member_lines(stream, chunk: int = READ_CHUNK) -> Iterator[str]:
    """Lines of a binary stream: split at newlines, a carriage return before
    a newline dropped, text after the last newline one more line, no empty
    line after a final newline; decoded as UTF-8."""
    rest = b""
    while True:
        block = stream.read(chunk)
        if not block:
            break
        parts = (rest + block).split(b"\n")
        rest = parts.pop()
        for p in parts:
            if p.endswith(b"\r"):
                p = p[:-1]
            yield p.decode("utf-8", errors="replace")
    if rest:
        yield rest.decode("utf-8", errors="replace")


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols = {name: [] for name in _ARROW_SCHEMA.names}

    def flush():
        out = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        for v in cols.values():
            v.clear()
        return out

    for batch in batches:
        paths = batch.column("path")
        contents = batch.column("content")
        for i in range(batch.num_rows):
            path = paths[i].as_py()
            with zipfile.ZipFile(io.BytesIO(contents[i].as_py())) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    with zf.open(info) as member:
                        for n, line in enumerate(member_lines(member), start=1):
                            cols["path"].append(path)
                            cols["member"].append(info.filename)
                            cols["line_no"].append(n)
                            cols["line"].append(line)
                            if len(cols["line"]) >= LINES_PER_BATCH:
                                yield flush()
    if cols["line"]:
        yield flush()


def read_archive_members(archives: DataFrame) -> DataFrame:
    """One row per line of every member file of every archive: path, member
    (the stored name), line_no (1-based within the member) and line."""
    return archives.select("path", "content").mapInArrow(_unzip_batches, MEMBER_LINES_SCHEMA)


INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def snapshot_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings from the ``ratings.dat`` members: lines of exactly four
    '::' fields that give the needed numbers; others are dropped."""
    r = lines.where(F.col("member").endswith("ratings.dat"))
    parts = F.split(F.col("line"), "::")
    f = [F.get(parts, i) for i in range(4)]

    def integer(c):
        return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))

    typed = r.select("path", "line_no", F.size(parts).alias("_n"),
                     integer(f[0]).alias("user_id"), integer(f[1]).alias("item_id"),
                     F.when(f[2].rlike(DECIMAL_PATTERN), f[2].try_cast("double")).alias("rating"),
                     integer(f[3]).alias("ts"))
    return typed.where((F.col("_n") == 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                       & F.col("rating").isNotNull() & F.col("ts").isNotNull()).drop("_n")


def snapshot_catalogue(lines: DataFrame) -> DataFrame:
    """Catalogue rows from the ``movies.dat`` members, split on the first two
    '::' only; lines whose trimmed first field is not ASCII digits are dropped."""
    m = lines.where(F.col("member").endswith("movies.dat"))
    first, title, genres = split_catalogue_line(F.col("line"))
    out = m.select("path", "line_no", as_bigint_id(trim_white_space(first)).alias("item_id"),
                   title.alias("title"), genres.alias("genres"))
    return out.where(F.col("item_id").isNotNull())


def first_lines(catalogue: DataFrame) -> DataFrame:
    """The first catalogue line of every item in each archive."""
    return catalogue.groupBy("path", "item_id").agg(
        F.min(F.struct("line_no", "title", "genres")).alias("w")).select(
        "path", "item_id", F.col("w.title").alias("title"), F.col("w.genres").alias("genres"))


def join_snapshot(ratings: DataFrame, first: DataFrame) -> DataFrame:
    """Ratings with the title and genres that ``first`` (see :func:`first_lines`)
    has in the same archive for their item, NULL when there are none."""
    return ratings.join(first, ["path", "item_id"], "left").select(
        "path", "user_id", "item_id", "rating", "ts", "title", "genres")
