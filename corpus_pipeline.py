"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each one's result is written as Parquet
below the shared checkpoint folder and read back as the next one's input, so
a lost executor never costs more than the stage it was working on. By then the
tables that a stage wrote on its way are no longer needed: the next one deletes
them. A process therefore runs one pipeline at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm import compression_classifier, line_dedup, ngram_join, retrieval_packing, substring_dedup
from rateloom.llm.batches import delete_tables, materialise, noting_tables
from rateloom.llm.queries import tokenizer_file
from rateloom.session import new_run_folder
from rateloom.sources.tables import read_table

LEAST_QUALITY = 0.5
PASSAGE_BYTES = 200  # some 35 words: repeated passages of 50 words are well above
HAS_WORD = r"[^\x20\x09-\x0D]"


_passing_tables: list[str] = []  # written by the last stage for its own use


def _stage(function: Callable[[SparkSession, DataFrame, str], DataFrame]):
    """A stage that first deletes the tables of the one before, whose result is written."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        delete_tables(spark, _passing_tables)
        with noting_tables() as written:
            result = function(spark, docs, base_dir)
        _passing_tables.extend(written)
        return result

    return run_stage


def _with_text(docs: DataFrame, columns: list[str], old: str, new: str) -> DataFrame:
    """Rows of ``docs`` with text ``new``, but for those that have lost every word."""
    emptied = F.coalesce(F.col(old).rlike(HAS_WORD) & ~F.col(new).rlike(HAS_WORD), F.lit(False))
    changed = {"text": F.col(new), "n_chars": F.length(new).cast("long")}
    return docs.where(~emptied).select(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in columns])


@_stage
def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that compress better with good text than with bad."""
    labels = read_table(spark, base_dir, "labels").where(~compression_classifier.is_held_out(F.col("doc_id")))
    model = compression_classifier.fit(docs, labels)
    return docs.where(compression_classifier.quality_score(model, "text") >= LEAST_QUALITY)


@_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one holds."""
    found = line_dedup.delete_repeated_lines(spark, docs)
    return _with_text(found, docs.columns, "row.text", "left")


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of every group with like sets of five-word sequences.

    Rows are told apart by a number of their own, so that of a document
    delivered twice one row stays, with or without an id.
    """
    rows = materialise(spark, docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "numbered")
    groups = ngram_join.similar_documents(spark, rows.select(F.col("place").alias("doc_id"), "row.text"), n=5, percent=80)
    ids = rows.select("place", F.col("row.doc_id").alias("id"))
    # texts without words are like no other: only rows of one id are the same
    same = [F.when(F.col("n_shingles") > 0, F.col("component_id")), F.when(F.col("n_shingles") == 0, F.col("id"))]
    first = groups.withColumnRenamed("doc_id", "place").join(ids, "place").groupBy(*same).agg(
        F.min(F.struct(F.col("id").isNull(), "id", "place")).alias("first"))
    # as many rows as documents, which their files understate: no broadcast
    return rows.join(first.select("first.place").hint("merge"), "place", "left_semi").select("row.*")


@_stage
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that recur anywhere in the corpus."""
    left = substring_dedup.remove_repeats(spark, docs, PASSAGE_BYTES)
    return _with_text(left, docs.columns, "row.text", "left")


@_stage
def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of documents beside their lexical neighbours."""
    return retrieval_packing.pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), 1)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``base_dir``."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
