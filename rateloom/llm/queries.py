"""Corpus jobs over the tables of an input folder.

Each takes (spark, folder) and returns a DataFrame. Tokenizer files are read
from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm import compression_classifier as quality
from rateloom.llm import (
    collocations, decontamination, line_cleaning, line_dedup, ngram_join, permutation_index, retrieval_packing, substring_dedup,
    token_files, url_filter, word_bpe)
from rateloom.llm.url_filter import Rule
from rateloom.session import new_run_folder
from rateloom.sources.tables import read_table

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
NEIGHBOURS = 20


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it stays."""
    return line_cleaning.clean_documents(read_table(spark, base_dir, "documents")).drop("cleaned_text")


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for every page by its URL."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def store_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents found in them."""
    path = new_run_folder(spark, "token-files")
    documents = read_table(spark, base_dir, "documents")
    token_files.write_token_files(documents, tokenizer_file("word_bpe_49k.json"), 2, path)
    return token_files.read_token_files(spark, path)


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lay the corpus into training sequences beside lexical neighbours."""
    documents = read_table(spark, base_dir, "documents")
    return retrieval_packing.pack_documents(spark, documents, tokenizer_file("byte_bpe_50k.json"), 1)


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learnt without the held-out labels."""
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~quality.is_held_out(F.col("doc_id")))
    model = quality.fit(documents, labels)
    scored = documents.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"),
                              quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of their decoding."""
    return word_bpe.encode_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def search_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector id among all vectors."""
    vectors = read_table(spark, base_dir, "embeddings")
    return permutation_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def link_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies: at least 85 % of the four-word sequences in common."""
    return ngram_join.similar_documents(spark, read_table(spark, base_dir, "documents"), n=4, percent=85)


def remove_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that recur."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
                left = substring_dedup.without_spans(text, spans)
                removed = sum(s["end"] - s["start"] for s in spans)
                rows.append((doc_id, len(left) + removed, removed, len(spans), hashlib.sha256(left).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()])], names)

    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    spans = substring_dedup.repeated_spans(spark, documents, 400)
    return spans.select("row.doc_id", "row.text", "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(spark, documents).select("row.doc_id", "n_removed", F.col("left").alias("text"))


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and which items."""
    found = decontamination.find_passages(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def find_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most telling phrases of every language."""
    return collocations.phrase_collocations(spark, read_table(spark, base_dir, "documents"))
