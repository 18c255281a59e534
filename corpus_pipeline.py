"""Training sequences from raw documents: filter, deduplicate, redact and pack, one written table per stage.

Defined results: null texts count as empty, and one of them stays; rows without an id are
treated like others, but of copies one with an id stays; rows that repeat an id are each
judged by their own text; other columns pass through all stages but the last, whatever
their names; without labels of both kinds nothing is toxic; an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.llm import exact_dedup, packing, secret_scan, simhash, toxicity
from shelfcheck.llm.folders import run_folder, written
from shelfcheck.llm.queries import table, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones rejects."""
    return toxicity.without_toxic(docs, toxicity.train(docs, table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact_dedup.without_duplicates(docs, run_folder(spark, "exact-dedup"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs, run_folder(spark, "simhash"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    return secret_scan.without_secrets(docs, run_folder(spark, "secret-scan"))


#: Words whose token ids a packing worker keeps; it still holds memory of the stages before.
REMEMBERED_WORDS = 300_000


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(packing.pieces(docs, tokenizer_file("word_bpe_49k.json"), remembered=REMEMBERED_WORDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
