"""Corpus jobs by name: (spark, source_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.llm import (
    bpe, embedding_dedup, exact_dedup, html_text, importance, packing, repeated_passages, secret_scan, simhash, toxicity,
)
from shelfcheck.llm.folders import run_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.exact_duplicates(table(spark, source_dir, "documents"), run_folder(spark, "exact-dedup"))


def secret_findings(spark: SparkSession, source_dir: str, ledger: str | None = None) -> DataFrame:
    """Credentials found in each document. With the ledger folder of earlier scans, only new texts are scanned."""
    return secret_scan.secret_findings(table(spark, source_dir, "documents"), ledger or run_folder(spark, "secret-ledger"))


def near_duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), run_folder(spark, "simhash"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(table(spark, source_dir, "embeddings"), run_folder(spark, "embedding-dedup"))


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    definition = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return packing.pack(packing.pieces(table(spark, source_dir, "documents"), definition))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document, by a classifier trained on the labelled ones."""
    docs = table(spark, source_dir, "documents")
    return toxicity.toxicity(docs, toxicity.train(docs, table(spark, source_dir, "labels")))


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of each document, with digests of its ids and of what they decode to."""
    return bpe.round_trip(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once strings that start earlier in the corpus are cut out."""
    left = repeated_passages.without_repeats(table(spark, source_dir, "documents"), run_folder(spark, "repeated-passages"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark texts, and the rank of those drawn."""
    docs, target = (table(spark, source_dir, name) for name in ("documents", "benchmark"))
    return importance.resample(docs, target, run_folder(spark, "importance"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.main_texts(table(spark, source_dir, "pages"), run_folder(spark, "page-texts"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
