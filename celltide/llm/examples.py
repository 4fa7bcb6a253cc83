"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from celltide.llm.corpus import select_texts
from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import materialize, create_small_dataframe

# Each label, however rare, has a reserved quota of 1 / _NUM_PARTS of the row and byte budgets.
_NUM_PARTS = 8
# Texts longer than this multiple of the per-row byte budget are down-weighted by their length.
_LONG_TEXT_FACTOR = 4


def normalize_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and other values; 1 overrides 0."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``label`` and the full ``text`` for a sample of the labelled ``docs``.

    The sample has at most ``max_rows`` ids and ``max_bytes`` of text, and is independent of row
    order and of labels for documents outside ``docs``. It includes every label that occurs in
    ``docs``; ``ValueError`` is raised if the limits prevent this. Long texts are eligible, but are
    down-weighted so that a few of them cannot exhaust the budget.
    """
    text_bytes = F.octet_length("text") if max_bytes else F.lit(0)
    doc_sizes = (
        select_texts(docs)
        .select("doc_id", text_bytes.alias("size"))
        .join(labels, "doc_id")
    )
    doc_sizes = doc_sizes.groupBy("doc_id", "label").agg(F.sum("size").alias("size"))
    long_text_bytes = max(_LONG_TEXT_FACTOR * (max_bytes or 0) // max_rows, 1)
    sample_key = (1.0 + F.pmod(F.xxhash64("doc_id"), 2**52)) * F.greatest(
        "size", F.lit(long_text_bytes)
    )
    keyed_docs = materialize(doc_sizes.withColumn("draw", sample_key))
    rows_by_label = [
        keyed_docs.filter(F.col("label") == label)
        .orderBy("draw", "doc_id")
        .take(max_rows)
        for label in (0, 1)
    ]
    byte_budget = max_bytes or 0
    reserved = [
        _take_within_budget(
            rows, max(max_rows // _NUM_PARTS, 1), byte_budget // _NUM_PARTS
        )
        or _take_within_budget(rows, 1, byte_budget // 2)
        for rows in rows_by_label
    ]
    candidates = sorted(
        [*rows_by_label[0], *rows_by_label[1]], key=lambda row: (row.draw, row.doc_id)
    )
    selected = _take_within_budget(
        [*dict.fromkeys([*reserved[0], *reserved[1], *candidates])],
        max_rows,
        byte_budget,
    )
    if missing_labels := {row.label for row in candidates} - {
        row.label for row in selected
    }:
        raise ValueError(
            f"no text with the label {min(missing_labels)} fits the bounds of the sample"
        )
    ddl = f"doc_id {doc_sizes.schema['doc_id'].dataType.simpleString()}, label INT"
    selected_df = create_small_dataframe(
        docs.sparkSession, [row[:2] for row in selected], ddl
    )
    sample = select_texts(docs).join(
        broadcast_if_small(selected_df, len(selected), 16), "doc_id"
    )
    return sample.select("doc_id", "label", "text")


def _take_within_budget(
    rows: Sequence[Row], max_rows: int, byte_budget: int
) -> list[Row]:
    """Take up to ``max_rows`` in order, skipping any whose ``size`` exceeds the remaining bytes."""
    selected = []
    for row in rows:
        if len(selected) < max_rows and row.size <= byte_budget:
            selected.append(row)
            byte_budget -= row.size
    return selected
