"""From raw documents to packed training sequences, one stage after another.

Each stage gets all rows that the one before kept.  ``run`` writes every
stage's result as Parquet in the shared work folder and reads it back, so an
executor lost in a later stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import without_leaks
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import keep_good, labelled_documents, train_quality
from tidemark.llm.secret_scan import redact_secrets
from tidemark.session import stored
from tidemark.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the labelled ones in ``folder``."""
    return keep_good(docs, train_quality(labelled_documents(spark, folder)))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8 or more)."""
    return drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", distinct_texts),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret redaction", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
