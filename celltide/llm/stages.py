"""Corpus pipeline stages. Each takes ``(spark, docs, folder)``, where ``folder`` holds the labels.

Every stage except the last preserves the schema of ``docs`` and leaves retained rows unchanged
unless documented otherwise. Decisions are joined back on ``doc_id``, so rows with the same id are
kept or dropped together, and rows with a null id pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.llm import packing
from celltide.llm.corpus import (
    join_by_doc_id,
    stored,
    resolve_tokenizer_path,
    sanitize_text,
)
from celltide.llm.near_duplicates import find_near_duplicate_groups
from celltide.llm.queries import (
    BYTE_BPE_FILE,
    classify_quality,
    classify_toxicity,
    table,
)
from celltide.llm.secret_ledger import SecretLedger, redact
from celltide.runtime import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    predictions = classify_quality(docs, table(spark, folder, "labels"))
    return _exclude_docs(docs, predictions.filter("predicted = 0"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold."""
    predictions = classify_toxicity(docs, table(spark, folder, "labels"))
    return _exclude_docs(docs, predictions.filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate group."""
    return _exclude_docs(docs, find_near_duplicate_groups(docs).filter("NOT kept"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars`` for redacted rows."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.update(docs)
    spans_col = "_" * max(map(len, docs.columns)) + "spans"
    df = ledger.with_spans(docs, spans_col)
    has_secrets = F.col(spans_col).isNotNull()
    text = F.when(
        has_secrets, redact(sanitize_text("text"), F.col(spans_col))
    ).otherwise(F.col("text"))
    df = df.withColumn("text", text)
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars", F.when(has_secrets, F.length("text")).otherwise(F.col("n_chars"))
        )
    return df.drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of at most 1,024 tokens.

    Each output row has a ``sequence_id``, its token ``ids`` as little-endian unsigned 32-bit
    integers, and the ``doc_ids`` and ``lengths`` of its pieces in order. Every row of ``docs`` is
    packed; null or empty text produces only the end-of-text token.
    """
    return packing.assemble_sequences(
        packing.pack_pieces(
            packing.tokenize_and_split(docs, resolve_tokenizer_path(BYTE_BPE_FILE))
        )
    )


def _exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    filtered = join_by_doc_id(
        docs, stored(rejected.select("doc_id"), "rejected"), "left_anti"
    )
    return filtered.select(*(docs[f"`{name}`"] for name in docs.columns))
