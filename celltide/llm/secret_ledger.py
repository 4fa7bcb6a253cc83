"""Incremental secret scanning that applies each rule to the same content only once.

Every file version is content-addressed by the SHA-256 of its text. A ledger records which rule
versions have scanned each blob, and their findings. A run scans only the (blob, rule) pairs missing
from the ledger, and the findings are then joined back to all paths and versions with that content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltide.llm.corpus import evaluate_once, map_chunks, stored, sanitize_text
from celltide.llm.secret_rules import RULES, Rule
from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import create_small_dataframe, temporary_settings
from celltide.sources import filesystem

PLACEHOLDER = "<SECRET>"

_SPAN_BYTES = 160
_FILTER_WORDS = 2**21
# Several off-heap copies of an Arrow batch exist during transfer to Python, and Spark allows
# 64 MB per batch by default.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")
_FINDINGS_TYPE = "ARRAY<STRUCT<rule: STRING, start: INT, end: INT>>"
_ENTRY_SCHEMA = f"blob BINARY, rules ARRAY<STRING>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class SecretLedger:
    """A scan ledger with one Parquet table per run. Stores hashes and offsets, never secrets.

    Runs without a ``_SUCCESS`` marker are ignored, so a failed run can safely be retried.
    If concurrent runs scan the same blob, its findings are deduplicated on read.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = RULES

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with the ``rules`` versions and their ``findings``."""
        run_paths = (
            f"{self.folder}/{name}"
            for name in filesystem.list_names(self.spark, self.folder)
        )
        committed_paths = [
            path
            for path in run_paths
            if filesystem.exists(self.spark, f"{path}/_SUCCESS")
        ]
        if not committed_paths:
            return create_small_dataframe(self.spark, [], _ENTRY_SCHEMA)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*committed_paths)

    def update(self, versions: DataFrame) -> DataFrame:
        """Scan each ``text`` in ``versions`` with its pending rules, and return the new entries.

        Pending work is identified from hashes alone, and most new texts need no shuffle.
        """
        rule_versions = F.array(*(F.lit(rule.version) for rule in self.rules))
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        text = sanitize_text("text")
        hashed_texts = versions.select(
            _content_hash(text).alias("blob"), text.alias("text")
        )
        pending_rules = F.coalesce(
            F.array_except(rule_versions, "seen"), rule_versions
        ).alias("rules")
        blobs = hashed_texts.groupBy("blob").count().join(scanned, "blob", "left")
        blobs = stored(blobs.select("blob", "count", pending_rules), "blobs")
        pending = blobs.filter(F.size("rules") > 0)
        most_common = (
            pending.groupBy("rules").count().orderBy(F.desc("count"), "rules").first()
        )
        if most_common is None:
            return create_small_dataframe(self.spark, [], _ENTRY_SCHEMA)
        rules = self.rules
        run_path = f"{self.folder}/run-{uuid4().hex}"
        entries = map_chunks(
            _select_texts_to_scan(
                _possibly_among(hashed_texts, pending), blobs, most_common["rules"]
            ),
            lambda chunk: [chunk["blob"], chunk["rules"], _scan(chunk, rules)],
            StructType.fromDDL(_ENTRY_SCHEMA),
        )
        writer = entries.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        with temporary_settings(self.spark, _SMALL_BATCH_CONF):
            writer.parquet(run_path)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(run_path)

    def findings(
        self, versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``key_cols`` and the ``spans`` already recorded for its text.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
        by start, then by rule order. Findings from other rule versions are excluded.
        """
        keyed_hashes = versions.select(
            F.struct(*key_cols).alias("key"),
            _content_hash(sanitize_text("text")).alias("blob"),
        )
        spans = F.coalesce("spans", F.array()).alias("spans")
        return keyed_hashes.join(self._spans_by_blob(), "blob", "left").select(
            "key.*", spans
        )

    def with_spans(self, versions: DataFrame, name: str) -> DataFrame:
        """Add a column ``name`` to ``versions`` with each row's spans, or null if it has none.

        The findings are counted first, and texts are shuffled only if there are too many findings
        to broadcast.
        """
        blob_spans = self._spans_by_blob()
        span_count = blob_spans.agg(
            F.coalesce(F.sum(F.size("spans")), F.lit(0))
        ).first()[0]
        blob_spans = broadcast_if_small(blob_spans, span_count, _SPAN_BYTES)
        joined = versions.join(
            blob_spans,
            _content_hash(sanitize_text(versions["text"])) == blob_spans["blob"],
            "left",
        )
        return joined.select(versions["*"], blob_spans["spans"].alias(name))

    def scan(
        self, versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return the :meth:`findings` of every row."""
        self.update(versions)
        return self.findings(versions, key_cols)

    def _spans_by_blob(self) -> DataFrame:
        rule_versions = F.array(*(F.lit(rule.version) for rule in self.rules))
        findings = self.entries().select("blob", F.inline("findings"))
        findings = findings.withColumn(
            "order", F.array_position(rule_versions, F.col("rule"))
        )
        findings = findings.filter("order > 0")
        kind = F.substring_index("rule", "@", 1).alias("kind")
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "order", "end", kind))
        )
        fields = ("kind", "start", "end")
        spans = F.transform(
            sorted_spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))
        )
        # Materialize so that AQE can split skewed join partitions (blobs with very many paths).
        return stored(findings.groupBy("blob").agg(spans.alias("spans")), "findings")


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each of the ``spans`` with ``placeholder``, merging overlapping spans.

    Text with null or empty spans is unchanged. Runtime is linear in the text length regardless of
    the span count, because fixed-width UTF-32 allows constant-time indexing by code point.
    """
    # With starts and ends sorted independently, the text to keep is between an end and the next start.
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    starts = F.array_append(F.sort_array(spans["start"]), F.length(text))
    gaps = F.zip_with(
        ends, starts, lambda a, b: F.struct(a.alias("at"), (b - a).alias("size"))
    )
    gaps = F.filter(gaps, lambda gap: gap["size"] >= 0)

    def join_gaps(utf32_text: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = F.substring(utf32_text, 4 * gap["at"] + 1, 4 * gap["size"])
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        return F.array_join(F.transform(gaps, decode_gap), placeholder)

    redacted = evaluate_once(F.encode(text, "UTF-32"), join_gaps)
    return F.when((F.size(spans) > 0) & text.isNotNull(), redacted).otherwise(text)


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _select_texts_to_scan(
    rows: DataFrame, blobs: DataFrame, common_rules: Sequence[str]
) -> DataFrame:
    """Return one row of ``blob``, ``rules`` and ``text`` for each blob with pending rules.

    A unique text whose pending rules equal ``common_rules`` needs neither a shuffle nor a sort.
    Only the remaining texts and a few Bloom filter false positives are shuffled.
    """
    rules = F.array(*map(F.lit, common_rules))
    rows = _with_bloom_filter_flag(
        rows, blobs.filter((F.col("count") > 1) | (F.col("rules") != rules))
    )
    unshuffled = rows.filter("NOT is_listed").select(
        "blob", rules.alias("rules"), "text"
    )
    shuffled = rows.filter("is_listed").select("blob", "text").dropDuplicates(["blob"])
    shuffled = shuffled.join(blobs.filter(F.size("rules") > 0), "blob")
    return unshuffled.union(shuffled.select("blob", "rules", "text"))


def _possibly_among(rows: DataFrame, blobs: DataFrame) -> DataFrame:
    """Filter ``rows`` to those in ``blobs`` without shuffling them. May keep false positives."""
    return _with_bloom_filter_flag(rows, blobs).filter("is_listed").drop("is_listed")


def _with_bloom_filter_flag(rows: DataFrame, blobs: DataFrame) -> DataFrame:
    """Add ``is_listed``, which is true for every ``blob`` in ``blobs`` and for false positives.

    The hashes are broadcast as a Bloom filter, whose size is bounded regardless of their number.
    """
    word_idx = F.pmod(F.shiftright(F.xxhash64("blob"), 6), _FILTER_WORDS).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(blob) & 63))")
    bloom_filter = F.broadcast(
        blobs.groupBy(word_idx).agg(F.bit_or(bit_mask).alias("bits"))
    )
    is_listed = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined = rows.select("*", word_idx).join(bloom_filter, "word", "left")
    return joined.select(*rows.columns, is_listed.alias("is_listed"))


def _scan(chunk: pa.RecordBatch, rules: Sequence[Rule]) -> list[list[tuple]]:
    texts = chunk["text"]
    pending_rules = chunk["rules"].to_pylist()
    findings: list[list[tuple]] = [[] for _ in pending_rules]
    for rule in rules:
        version = rule.version
        rows = np.flatnonzero([version in versions for versions in pending_rules])
        matches_hint = pc.match_substring_regex(texts.take(rows), rule.hint)
        for row in rows[matches_hint.to_numpy(zero_copy_only=False)].tolist():
            findings[row] += [
                (version, *span) for span in rule.spans(texts[row].as_py())
            ]
    return findings
