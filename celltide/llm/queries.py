"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``labels`` (doc_id, quality, toxic). Large outputs, such as
token ids and payloads, are reported as digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.llm import packing, sentence_pieces, web_archives
from celltide.llm.corpus import stored, resolve_tokenizer_path
from celltide.llm.jaccard_join import find_similar_groups
from celltide.llm.main_text import extract_main_text
from celltide.llm.near_duplicates import find_near_duplicate_groups
from celltide.llm.quality import score_quality, train_quality
from celltide.llm.secret_ledger import SecretLedger
from celltide.llm.secret_rules import BASE_RULES, REPORT_RULES
from celltide.llm.toxicity import DECISION_THRESHOLD, score_toxicity
from celltide.llm.vector_search import find_nearest_neighbours
from celltide.runtime import new_scratch_path, repartition_if_few_splits

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
MIN_QUALITY = 0.3
QUERY_SAMPLE_INTERVAL = 100


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, without menus, ads, comments or markup."""
    return extract_main_text(repartition_if_few_splits(table(spark, data_dir, "pages")))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the archives to report on each page.

    Sizes and digests are computed from the bytes read back. A revisit record inherits them from
    the response it references, whose page id is ``refers_to``. Packages are written to
    ``output_dir``, which defaults to a new directory in the shared scratch location.
    """
    target_dir = output_dir or new_scratch_path(spark, "archives")
    packages = web_archives.write_packages(table(spark, data_dir, "pages"), target_dir)
    records = web_archives.read_records(web_archives.locate_records(packages))
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    id_cols = ["page_id", "record_type", "record_id", "refers_to_record"]
    records = stored(
        records.select(*id_cols, size.alias("size"), digest.alias("digest")), "records"
    )
    responses = records.filter("record_type = 'response'").drop(
        "record_type", "refers_to_record"
    )
    payload_lookup = stored(responses.distinct(), "responses").toDF(
        "holder_page", "holder", "payload_bytes", "payload_digest"
    )
    join_key = F.coalesce("refers_to_record", "record_id")
    resolved = records.join(payload_lookup, join_key == F.col("holder"), "left")
    refers_to = F.expr("IF(refers_to_record IS NULL, NULL, holder_page) AS refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 1,024-token sequences and return the placement of each piece."""
    return build_packing_plan(
        repartition_if_few_splits(table(spark, data_dir, "documents"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, searching all vectors."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicate_groups(
        repartition_if_few_splits(table(spark, data_dir, "documents"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs whose exact shingle Jaccard similarity is at least 0.8."""
    return find_similar_groups(
        repartition_if_few_splits(table(spark, data_dir, "documents"))
    )


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return per-document counts and a digest of base-rule findings, plus all ``spans`` as text.

    A base-rule span covers the whole match, so an assignment's span starts at the variable name.
    Given the ``ledger_dir`` of a previous run, only new texts and new rules are scanned.
    """
    docs = table(spark, data_dir, "documents")
    findings = SecretLedger(
        spark, ledger_dir or new_scratch_path(spark, "ledger"), REPORT_RULES
    ).scan(docs)
    kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    return classify_toxicity(
        repartition_if_few_splits(table(spark, data_dir, "documents")),
        table(spark, data_dir, "labels"),
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = repartition_if_few_splits(table(spark, data_dir, "documents"))
    return sentence_pieces.round_trip(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).select(
        "doc_id",
        (F.length("ids") / sentence_pieces.TOKEN_ID.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    return classify_quality(
        repartition_if_few_splits(table(spark, data_dir, "documents")),
        table(spark, data_dir, "labels"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Build the packing plan for ``docs``, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path(BYTE_BPE_FILE))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 for a toxic document)."""
    held_out = _assign_fold(3) == 1
    train_labels = labels.filter(~held_out).select(
        "doc_id", F.col("toxic").alias("label")
    )
    return _to_predictions(
        score_toxicity(docs, train_labels), held_out, DECISION_THRESHOLD
    )


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 for a good document)."""
    held_out = _assign_fold(5) == 0
    train_labels = labels.filter(~held_out).select(
        "doc_id", F.col("quality").alias("label")
    )
    return _to_predictions(
        score_quality(docs, train_quality(docs, train_labels)), held_out, MIN_QUALITY
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
