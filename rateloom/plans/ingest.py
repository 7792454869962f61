"""Ingest of delivered rating text files.

Lines are parsed and judged; bad lines are quarantined with their reason,
and the good rating events that the store lacks are appended exactly once.
Each run writes its additions under a new run folder of the store and
records the files it read; a rerun, a resumed run or a repeated delivery
finds its events already stored and adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.operators import feed
from rateloom.operators.joins import is_small
from rateloom.operators.rating_table import RatingTable, with_change
from rateloom.operators.staging import Workspace
from rateloom.plans.catalogue import GENRE_TOKENS_SQL
from rateloom.operators.effects import load_grid
from rateloom.plans.modelling import FINAL_MODEL_SQL, fitted_model, save_final_model, score_ratings
from rateloom.plans.preparation import CURRENT_SQL, VALID_SQL, with_ctes
from rateloom.sources import text_lines
from rateloom.sources.tables import read_table

EVENT_KEY = feed.EVENT_KEY


def parse_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating text line with typed fields and its verdict; lines with a
    reason are written to a quarantine table with file and line number."""
    parsed = text_lines.parse_rating_lines(read_table(spark, base_dir, "rating_lines"))
    ws = Workspace(spark, "rating_lines")
    ws.write("quarantine", parsed.where(F.col("reason").isNotNull()))
    return parsed


_PARSED_LINES_SQL = """
fields AS (
  SELECT file, line_no, l,
         list_transform(string_split_regex(l, '::|\\t'), lambda f: trim(f, ' ' || chr(9))) AS f
  FROM (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS l FROM rating_lines)),
typed AS (
  SELECT file, line_no, l, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
  FROM fields),
judged AS (
  SELECT file, line_no, user_id, item_id, rating, ts,
         CASE WHEN trim(l, ' ' || chr(9)) = '' THEN 'blank'
              WHEN len(f) <> 4 THEN 'fields'
              WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'number'
              WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                   OR NOT (ts >= 0 AND ts < 4102444800) THEN 'range' END AS reason
  FROM typed),
parsed_lines AS (
  SELECT file, line_no,
         CASE WHEN reason IS NULL OR reason = 'range' THEN user_id END AS user_id,
         CASE WHEN reason IS NULL OR reason = 'range' THEN item_id END AS item_id,
         CASE WHEN reason IS NULL OR reason = 'range' THEN rating END AS rating,
         CASE WHEN reason IS NULL OR reason = 'range' THEN ts END AS ts,
         reason
  FROM judged)"""

PARSE_RATING_LINES_SQL = with_ctes(_PARSED_LINES_SQL, """
SELECT file, line_no, user_id, item_id, rating, ts, reason FROM parsed_lines""")


class RatingStore:
    """Append-only store of ingested rating events below ``root``.

    ``appended/run=<id>`` holds each run's new events and
    ``files/run=<id>`` the files that run read with their line counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def appended(self) -> DataFrame:
        return self._read("appended", "user_id bigint, item_id bigint, rating double, ts bigint, run string")

    def ingested_files(self) -> DataFrame:
        return self._read("files", "file string, lines bigint, good bigint, run string")


def ingest_lines(lines: DataFrame, stored: DataFrame, store: RatingStore,
                 run: str | None = None) -> DataFrame:
    """Append to ``store`` the good events of ``lines`` absent from ``stored``
    (valid feed rows) and from earlier runs; returns this run's additions.

    When the new events are few, they are broadcast to filter the stored
    rows during the scan, so the large side is never shuffled.
    """
    run = run or uuid.uuid4().hex[:12]
    parsed = text_lines.parse_rating_lines(lines)
    store_ws = Workspace(store.spark, "ingest", root=store.root)
    store_ws.write(f"quarantine/run={run}", parsed.where(F.col("reason").isNotNull()))
    good = parsed.where(F.col("reason").isNull()).select(*EVENT_KEY).distinct()
    good = store_ws.table(f"candidates/run={run}", good)
    # Only stored rows inside the new events' time range can match; the range
    # reaches the Parquet scan, which skips row groups outside it.
    span = good.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    known = stored.select(*EVENT_KEY).unionByName(store.appended().select(*EVENT_KEY))
    if span["lo"] is not None:
        known = known.where(F.col("ts").between(span["lo"], span["hi"]))
    if is_small(good):
        known = known.join(F.broadcast(good), EVENT_KEY, "left_semi")
    new = good.join(known, EVENT_KEY, "left_anti")
    store_ws.write(f"appended/run={run}", new)
    files = parsed.groupBy("file").agg(F.count(F.lit(1)).alias("lines"),
                                       F.count_if(F.col("reason").isNull()).alias("good"))
    store_ws.write(f"files/run={run}", files)
    return store.appended().where(F.col("run") == run).drop("run")


def ingest_rating_files(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the good ratings of the delivered text files to a store, once
    each, and return all that the store has appended.

    The store is kept in ``work_dir``, a new folder by default. Files that an
    earlier run has finished are not parsed again.
    """
    store = RatingStore(spark, Workspace(spark, "rating_store", work_dir).root)
    stored = feed.valid_ratings(read_table(spark, base_dir, "ratings"))
    lines = read_table(spark, base_dir, "rating_lines").join(store.ingested_files().select("file").distinct(), "file", "left_anti")
    ingest_lines(lines, stored, store)
    return store.appended().drop("run")


INGEST_RATING_FILES_SQL = with_ctes(_PARSED_LINES_SQL + "," + VALID_SQL, """
SELECT DISTINCT user_id, item_id, rating, ts FROM parsed_lines WHERE reason IS NULL
EXCEPT
SELECT user_id, item_id, rating, ts FROM valid""")


def merge_rating_files(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Update the stored current ratings with the delivered text files and
    return the whole table, each pair with its ``change`` since the start.

    The table is kept in ``work_dir``, a new folder by default, and created
    from the feed on the first call. Bad lines go to a quarantine table. Files
    that an earlier call has finished are not read again; a call that stopped
    midway is made good by the next.
    """
    root = Workspace(spark, "current_ratings", work_dir).root
    table, done = RatingTable(spark, f"{root}/ratings"), RatingStore(spark, root)
    if not table.exists():
        table.create(feed.latest_rating_per_pair(feed.valid_ratings(read_table(spark, base_dir, "ratings"))))
    lines = read_table(spark, base_dir, "rating_lines").join(done.ingested_files().select("file").distinct(), "file", "left_anti")
    merge_lines(lines, table, done)
    return with_change(table.read())


def merge_lines(lines: DataFrame, table: RatingTable, done: RatingStore) -> int:
    """Merge the good events of ``lines`` into ``table``, then record their
    files in ``done``; returns how many pairs changed."""
    run = uuid.uuid4().hex[:12]
    ws = Workspace(table.spark, "merge", root=done.root)
    parsed = text_lines.parse_rating_lines(lines)
    ws.write(f"quarantine/run={run}", parsed.where(F.col("reason").isNotNull()))
    changed = table.merge(parsed.where(F.col("reason").isNull()).select(*EVENT_KEY))
    ws.write(f"files/run={run}", parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("good")))
    return changed


MERGE_RATING_FILES_SQL = with_ctes(_PARSED_LINES_SQL + "," + CURRENT_SQL + """,
candidates AS (
  SELECT user_id, item_id, rating, ts FROM parsed_lines WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1)""", """
SELECT user_id, item_id,
       CASE WHEN s.ts IS NULL OR n.ts > s.ts OR (n.ts = s.ts AND n.rating > s.rating) THEN n.rating ELSE s.rating END AS rating,
       CASE WHEN s.ts IS NULL OR n.ts > s.ts THEN n.ts ELSE s.ts END AS ts,
       CASE WHEN s.ts IS NULL THEN 'inserted'
            WHEN n.ts > s.ts OR (n.ts = s.ts AND n.rating > s.rating) THEN 'updated' ELSE 'unchanged' END AS change
FROM current_ratings s FULL JOIN candidates n USING (user_id, item_id)""")

AUDIT_REASONS = ["blank", "fields", "number", "range"]


def file_audit(parsed: DataFrame) -> DataFrame:
    """Per file: lines, good lines, lines per reason, and good lines repeating
    an event already seen on an earlier line (files ordered by name)."""
    good = parsed.where(F.col("reason").isNull())
    first = (good.groupBy(*EVENT_KEY).agg(F.min(F.struct("file", "line_no")).alias("w"))
             .groupBy(F.col("w.file").alias("file")).agg(F.count(F.lit(1)).alias("firsts")))
    reason = F.col("reason")
    counts = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(reason.isNull()).alias("good"),
        *[F.count_if(reason == r).alias(r) for r in AUDIT_REASONS])
    out = counts.join(first, "file", "left")
    return out.select("file", *[F.col(c).cast("long") for c in ["lines", "good", *AUDIT_REASONS]],
                      (F.col("good") - F.coalesce(F.col("firsts"), F.lit(0))).cast("long").alias("repeated"))


def ingest_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: lines parsed and why the others were quarantined;
    written as the audit table."""
    parsed = text_lines.parse_rating_lines(read_table(spark, base_dir, "rating_lines"))
    return Workspace(spark, "file_audit").table("audit", file_audit(parsed))


INGEST_FILE_AUDIT_SQL = with_ctes(_PARSED_LINES_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rating, ts ORDER BY file, line_no) AS occurrence
  FROM parsed_lines WHERE reason IS NULL)""", """
SELECT p.file, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'fields') AS fields,
       count(*) FILTER (WHERE reason = 'number') AS number,
       count(*) FILTER (WHERE reason = 'range') AS range,
       (SELECT count(*) FROM ranked r WHERE r.file = p.file AND r.occurrence > 1) AS repeated
FROM parsed_lines p GROUP BY p.file""")


def score_rating_batch(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the good events of the delivered text files with the saved
    regularised model, one prediction per rating and genre token.

    ``model_dir`` is where ``save_final_model`` put the model. Without it one
    is fitted on the ratings of ``base_dir`` and saved first."""
    model = load_grid(spark, model_dir or save_final_model(fitted_model(spark, base_dir)))
    parsed = text_lines.parse_rating_lines(read_table(spark, base_dir, "rating_lines"))
    batch = parsed.where(F.col("reason").isNull()).select(*EVENT_KEY).distinct()
    scored = score_ratings(model, batch, read_table(spark, base_dir, "movies"))
    return Workspace(spark, "scoring").table("scored_batch", scored)


SCORE_RATING_BATCH_SQL = with_ctes(FINAL_MODEL_SQL + "," + _PARSED_LINES_SQL + "," + GENRE_TOKENS_SQL + """,
batch AS (SELECT DISTINCT user_id, item_id, rating, ts FROM parsed_lines WHERE reason IS NULL),
batch_tokens AS (SELECT b.*, t.genre FROM batch b LEFT JOIN tokens t ON b.item_id = t.item_id)""", """
SELECT x.user_id, x.item_id, x.rating, x.ts, x.genre,
       mu.mu + coalesce(i.b, 0) + coalesce(u.b, 0) + coalesce(g.b, 0) AS pred
FROM batch_tokens x CROSS JOIN mu
LEFT JOIN r_i i ON x.item_id = i.item_id LEFT JOIN r_u u ON x.user_id = u.user_id
LEFT JOIN r_g g ON x.genre IS NOT DISTINCT FROM g.genre""")
