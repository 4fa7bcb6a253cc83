"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

from celltide.llm import queries, secret_ledger, stages
from celltide.llm.secret_ledger import SecretLedger, redact
from celltide.llm.secret_rules import RULES, Rule
from celltide.runtime import create_small_dataframe
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, make_documents_df

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2
CASES = {
    f'🙂 Api_Key\' : "{HEX}"': [("assign", HEX), ("hex", HEX)],
    f"{ACCESS[:-1]} {HEX[:-1]} token=short": [],
    "token: token: abcdefgh to\u212aen=abcdefgh": [],
    f"{'filler ' * 50_000}{ACCESS} PASSWD=a.b/c+d": [
        ("access", ACCESS),
        ("assign", "a.b/c+d"),
    ],
    "db://me:made-up@host Bearer "
    + "x" * 20: [("url_password", "made-up"), ("bearer", "x" * 20)],
    "ghp_" + "Z" * 36: [("service_key", "ghp_" + "Z" * 36)],
}


def make_history_df(spark, rows):
    return create_small_dataframe(spark, rows, "path STRING, blob INT, text STRING")


def test_scan_finds_spans_in_edge_case_and_duplicate_rows(spark, root):
    texts = [*CASES, *EDGE_CASE_TEXTS, *CASES]
    actual = collect_by_id(
        SecretLedger(spark, root).scan(make_documents_df(spark, texts))
    )
    for doc_id, text in enumerate(texts):
        spans = [
            (span.kind, text[span.start : span.end]) for span in actual[doc_id].spans
        ]
        assert spans == CASES.get(text, [])
    assert (
        SecretLedger(spark, f"{root}-empty").scan(make_documents_df(spark, [])).count()
        == 0
    )


def test_scans_only_new_blob_rule_pairs(spark, root):
    initial_rows = [
        ("a", 1, ACCESS),
        ("a", 2, "clean"),
        ("b", 1, ACCESS),
        (None, None, ACCESS),
    ]
    ledger = SecretLedger(spark, root)
    history_df = make_history_df(spark, [*initial_rows, ("b", 2, "pin 1234")])
    assert ledger.update(make_history_df(spark, initial_rows)).count() == 2
    assert ledger.update(history_df).count() == 1
    assert ledger.update(history_df).count() == 0
    rules = [
        RULES[0],
        replace(RULES[1], min_length=19),
        Rule("pin", "pin ([0-9]+)", "pin", group=1),
    ]
    new_rules_ledger = SecretLedger(spark, root, rules)
    assert [row.rules for row in new_rules_ledger.update(history_df).collect()] == [
        [r.version for r in rules[1:]]
    ] * 3
    actual = {
        row[:2]: [s.kind for s in row.spans]
        for row in new_rules_ledger.findings(history_df, ["path", "blob"]).collect()
    }
    access_key_findings = dict.fromkeys([("a", 1), ("b", 1), (None, None)], ["access"])
    assert actual == {**access_key_findings, ("a", 2): [], ("b", 2): ["pin"]}


def test_ignores_run_without_success_marker(spark, root):
    ledger = SecretLedger(spark, root)
    history_df = make_history_df(spark, [("a", 1, ACCESS)])
    ledger.update(history_df)
    next(Path(root).glob("*/_SUCCESS")).unlink()
    assert ledger.update(history_df).count() == 1


def test_overlapping_spans_are_redacted_once(spark, root):
    docs_df = make_documents_df(
        spark, [f"é token={HEX}x, {ACCESS}", f"{HEX} end", "clean", None]
    )
    ledger = SecretLedger(spark, root)
    ledger.update(docs_df)
    rows = collect_by_id(
        ledger.with_spans(docs_df, "found").select(
            "doc_id", redact(F.col("text"), F.col("found"), "#")
        )
    )
    assert [rows[n][1] for n in range(4)] == ["é token=#, #", "# end", "clean", None]


def test_redaction_matches_python_reference(spark):
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(300):
        text = "".join(rng.choices("ab é漢🙂\ufeff\ufffe\x00", k=30))
        starts = sorted(rng.choices(range(30), k=doc_id % 7))
        spans = [(start, min(30, start + rng.randint(1, 9))) for start in starts]
        redacted, pos = "", 0
        for start, end in spans:
            redacted, pos = redacted + (
                f"{text[pos:start]}#" if start >= pos else ""
            ), max(pos, end)
        rows.append(
            (doc_id, text, [{"start": start, "end": end} for start, end in spans])
        )
        expected.append(redacted + text[pos:])
    ddl = "doc_id INT, text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>"
    docs_df = create_small_dataframe(spark, rows, ddl)
    actual = collect_by_id(
        docs_df.select("doc_id", redact(F.col("text"), F.col("spans"), "#"))
    )
    assert [actual[doc_id][1] for doc_id in range(300)] == expected


def test_redacts_long_text_with_many_secrets(spark):
    docs_df = make_documents_df(
        spark, [f"é, a line of a log with {ACCESS} in it\n" * 100_000]
    )
    text = stages.redact_secrets(spark, docs_df, "").first().text
    assert text == "é, a line of a log with <SECRET> in it\n" * 100_000


def test_corpus_findings_match_regex_reference(spark, dataset):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)"""
    assign_pattern += r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    actual = collect_by_id(queries.document_secrets(spark, dataset))
    for doc in queries.table(spark, dataset, "documents").collect():
        spans_per_rule = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, doc.text)
                if len(m[1]) >= min_length
            ]
            for kind, pattern, min_length in rules
        ]
        serialized_spans = ",".join(
            "%s:%d:%d" % span
            for span in sorted(sum(spans_per_rule, []), key=lambda span: span[1])
        )
        assert actual[doc.doc_id][1:] == (
            *map(len, spans_per_rule),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert any(row.spans for row in actual.values())


def test_shuffles_text_only_for_new_blobs(spark, root, monkeypatch):
    shuffled_row_counts = []
    original_filter = secret_ledger._possibly_among

    def filter_spy(*args):
        shuffled_row_counts.append(original_filter(*args).count())
        return original_filter(*args)

    monkeypatch.setattr(secret_ledger, "_possibly_among", filter_spy)
    for num_docs in (5_000, 5_000, 5_003):
        SecretLedger(spark, root).update(
            spark.range(num_docs).selectExpr("string(id) AS text")
        )
    assert shuffled_row_counts == [5_000, 3]


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_scans_unique_texts_without_shuffling_them(spark, root):
    rng = random.Random(0)
    random_prefixes = (
        "".join(rng.choices("ghijklmnopqrstuv", k=10_000)) for _ in range(300)
    )
    texts = [f"{prefix} pin 1234 {ACCESS}" for prefix in random_prefixes]
    docs_df = make_documents_df(spark, texts + texts[:3] * 2)
    for rules, expected_span_count in (RULES, 1), (
        [*RULES, Rule("pin", "pin [0-9]+", "pin")],
        2,
    ):
        ledger, bytes_before = SecretLedger(
            spark, root, rules
        ), get_shuffle_write_bytes(spark)
        entries_df = ledger.update(docs_df)
        assert get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, texts)) / 10
        assert entries_df.count() == entries_df.select("blob").distinct().count() == 300
        assert [len(row.spans) for row in ledger.findings(docs_df).collect()] == [
            expected_span_count
        ] * 306


def test_scans_blobs_once_despite_filter_false_positives(spark, root, monkeypatch):
    monkeypatch.setattr(secret_ledger, "_FILTER_WORDS", 1)
    texts = [f"{ACCESS} {i}" for i in range(120)]
    SecretLedger(spark, root, RULES[:1]).update(make_documents_df(spark, texts[:10]))
    SecretLedger(spark, root).update(make_documents_df(spark, texts[10:30]))
    ledger = SecretLedger(spark, root)
    docs_df = make_documents_df(spark, texts + texts[::12])
    rule_counts = sorted(len(row.rules) for row in ledger.update(docs_df).collect())
    assert rule_counts == [len(RULES) - 1] * 10 + [len(RULES)] * 90
    assert [len(row.spans) for row in ledger.findings(docs_df).collect()] == [1] * 130


def test_arrow_batch_size_is_bounded(spark, root, monkeypatch):
    def fake_map_chunks(df, _, schema):
        def check_batch_sizes(batches):
            for batch in batches:
                assert batch.nbytes < 3 * 2**20
            yield from ()

        return df.mapInArrow(check_batch_sizes, schema)

    monkeypatch.setattr(secret_ledger, "map_chunks", fake_map_chunks)
    docs_df = spark.range(0, 500, 1, 1).selectExpr(
        "rpad(string(id), 100000, ' x') AS text"
    )
    SecretLedger(spark, root).update(docs_df)


def test_query_handles_edge_case_rows(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [None, "", f"token={HEX}", f"token={HEX}", ACCESS], [0, 1, 2, 2, None]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_secrets(spark, str(tmp_path)).collect()
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in actual
    )
    assert sorted(((*row[:4], row.spans) for row in actual), key=repr) == [
        *((0, 0, 0, 0, ""), (1, 0, 0, 0, "")),
        *[(2, 1, 0, 1, "assign:0:30,hex:6:30")] * 2,
        (None, 0, 1, 0, "access:0:20"),
    ]


def test_query_reports_full_match_spans_for_random_texts(spark, tmp_path):
    fragments = [
        "PassWord",
        "passwd",
        "SECRET",
        "token",
        "api_Key",
        "to\u212aen",
        HEX,
        HEX[1:],
        ACCESS,
    ]
    fragments += [*"==::  \"'\n\x00\ufeff🙂é", "AKIA", "abcde", "Z.9/+-"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=doc_id % 60)) for doc_id in range(2000)]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    actual = collect_by_id(queries.document_secrets(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans_per_rule = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text)
                if len(m[1]) >= min_length
            ]
            for kind, pattern, min_length in rules
        ]
        serialized_spans = ",".join(
            "%s:%d:%d" % span
            for span in sorted(sum(spans_per_rule, []), key=lambda s: s[1])
        )
        assert actual[doc_id][1:5] == (
            *map(len, spans_per_rule),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
    assert sum(row.n_assign for row in actual.values()) > 100
