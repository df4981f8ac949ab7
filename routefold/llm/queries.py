"""Corpus jobs over the tables of one folder: each is a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefold.llm import archives, byte_pairs, copies, fingerprints, inverted_index, lines, near_copies, packing, personal, phrases, quality, repeats

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(spark: SparkSession, name: str):
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return byte_pairs.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced versions, with their likeness."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: every document encoded, then decoded."""
    tokens = byte_pairs.tokenize(_table(spark, data_dir, "documents"), _vocabulary(spark, RANK_FILE), decode=True)
    return tokens.select("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                         F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_corpus(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset: ``docs`` packed into sequences."""
    pieces = packing.cut_documents(docs, _vocabulary(spark, VOCABULARY_FILE))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_corpus(spark, _table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of another, up to white space, and which of them stays."""
    return copies.mark_copies(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in all documents."""
    return personal.report(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents by rules learned from the ``labels`` table."""
    return quality.score(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_copies.group_near_copies(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, repeated payloads as revisits."""
    return archives.read_records(archives.archive_pages(_table(spark, data_dir, "pages"))).drop("payload", "url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256: documents without passages that occur earlier."""
    kept = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_lines, n_removed, kept_sha256: documents without lines that occur earlier, or nearly so."""
    kept = lines.remove_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: how much of it lies in passages of the ``benchmark`` table, and of which items."""
    marked = inverted_index.mark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"), "n_near")
