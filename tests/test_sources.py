"""Tests for sources and sinks: tables, text files, topics, databases and store clients."""

import gzip
import json
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from celltide import runtime
from celltide.sources import filesystem, tables
from celltide.sources.jdbc import (
    JdbcTable,
    get_embedded_database_url,
    get_recommendation_target,
    build_rename_statements,
)
from celltide.sources.puts import SpoolClient, put_rows, read_spool
from celltide.sources.tables import WriteConflictError, Table, last_write_wins
from celltide.sources.topics import FolderTopics, KafkaTopics, from_kafka_records
from tests.samples import make_df, sorted_tuples

KEY_VALUE_SCHEMA = "key STRING, value INT"
CELL_SCHEMA = "tablename STRING, rowkey STRING, family STRING, qualifier STRING, cell_value STRING"


@pytest.fixture
def table(spark, root):
    return Table(spark, root, KEY_VALUE_SCHEMA, last_write_wins("key"), ["key"])


@pytest.fixture
def tiny_splits(spark):
    with runtime.temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "512"}
    ):
        yield


def failing(rows):
    return rows.withColumn("value", F.expr("int(raise_error('disk full'))"))


def test_upsert_is_idempotent_per_token(spark, table):
    assert sorted_tuples(table.read()) == []
    assert table.append(make_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA), "first")
    assert table.append(make_df(spark, [("a", None)], KEY_VALUE_SCHEMA), "second")
    assert not table.append(make_df(spark, [("a", 9)], KEY_VALUE_SCHEMA), "first")
    assert sorted_tuples(table.read()) == [("a", None), ("b", 1)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, table):
    rows = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    with pytest.raises(PySparkException):
        table.append(failing(rows), "batch")
    assert table.is_new()
    assert table.append(rows, "batch")
    with pytest.raises(PySparkException):
        table.compact(failing)
    assert sorted_tuples(table.read()) == [("a", 1)]


def test_compaction_preserves_data_tokens_and_concurrent_writes(spark, table):
    table.append(make_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA), "stream-0")
    table.append(make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), "stream-1")

    def append_during_compaction(df):
        table.append(make_df(spark, [("b", 3)], KEY_VALUE_SCHEMA))
        return df

    table.compact(append_during_compaction)
    assert sorted_tuples(table.read()) == [("a", 2), ("b", 3)]
    assert not table.append(make_df(spark, [("a", 9)], KEY_VALUE_SCHEMA), "stream-0")
    table.compact()
    assert sorted_tuples(table.read()) == [("a", 2), ("b", 3)]


def test_superseded_paths_exclude_live_data_and_replayable_batch(spark, table):
    table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), "stream-0")
    table.append(make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), "stream-1")
    table.append(make_df(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    table.compact()
    superseded = table.superseded_paths()
    assert len(superseded) == 4
    required_files = (
        table.read().inputFiles() + table.written_by("stream-1").inputFiles()
    )
    assert not [
        path for path in superseded if any(path in file for file in required_files)
    ]
    assert not [path for path in superseded if path.endswith("stream-1")]


def test_stale_write_conflicts_with_compaction(spark, table, monkeypatch):
    table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    table.compact()
    # Simulate a slow writer that listed the empty log before the other write and the compaction.
    listings = iter([[], table.log()])
    with monkeypatch.context() as patch, pytest.raises(WriteConflictError):
        patch.setattr(Table, "log", lambda _: next(listings))
        table.append(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA), "slow")
    assert table.append(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA), "slow")
    assert sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_writer_lists_only_latest_commit_log_pages(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "_MARKERS_PER_PAGE", 2)
    for batch_id in range(8):
        table.append(
            make_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), f"stream-{batch_id}"
        )
        table.compact(beyond=3)
    list_calls, list_names = [], filesystem.list_names
    monkeypatch.setattr(
        filesystem,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    assert not table.append(make_df(spark, [("a", 9)], KEY_VALUE_SCHEMA), "stream-0")
    assert len(list_calls) == 3
    assert (
        sorted_tuples(table.read())
        == sorted_tuples(replace(table, _pages={}).read())
        == [("a", 7)]
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


@pytest.mark.parametrize(
    ("upserts", "content", "last_bundle"),
    [(False, [0, 1, 2, 3, 4], [3, 4]), (True, [4], [4])],
)
def test_bundles_preserve_data_and_are_superseded_by_compaction(
    spark, table, monkeypatch, upserts, content, last_bundle
):
    monkeypatch.setattr(tables, "MAX_OPEN_WRITES", 2)
    target = table if upserts else replace(table, merge=None)

    def append_and_bundle(*values):
        for value in values:
            target.append(
                make_df(spark, [("a", value)], KEY_VALUE_SCHEMA), note=str(value)
            )
            target.bundle()

    append_and_bundle(0, 1, 2)
    # Writes 0-3 are bundled while writes 0-2 are being compacted.
    target.compact(lambda df: append_and_bundle(3) or df)
    append_and_bundle(4)
    assert sorted_tuples(target.read()) == [("a", value) for value in content]
    assert sorted_tuples(target.read(least_note="4")) == [
        ("a", value) for value in last_bundle
    ]


def test_concurrent_bundling_does_not_lose_slow_write(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_OPEN_WRITES", 2)
    for key in "ab":
        table.append(make_df(spark, [(key, 1)], KEY_VALUE_SCHEMA))
    table.bundle()
    listings = iter([[], table.log()])
    with monkeypatch.context() as patch:
        patch.setattr(Table, "log", lambda _: next(listings))
        table.append(make_df(spark, [("slow", 1)], KEY_VALUE_SCHEMA))
    assert sorted_tuples(table.read(), "key") == [("a",), ("b",), ("slow",)]
    table.bundle()
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    assert table.read().count() == 3


def test_converts_hadoop_paths_to_arrow_uris():
    assert filesystem.to_arrow_uri("s3a://bucket/a%20b/é") == "s3://bucket/a%20b/%C3%A9"
    assert filesystem.to_arrow_uri("hdfs://node:8020/x") == "hdfs://node:8020/x"
    assert filesystem.to_arrow_uri("/local/a:b c") == "/local/a:b c"


def test_publish_is_atomic_and_assigns_unique_offsets(spark, root):
    topics = FolderTopics(spark, root)
    lines = make_df(spark, [("é",), ("",), ("é",)], "line STRING").repartition(2)
    topics.publish(lines, "a")
    topics.publish(lines, "a")
    topics.publish(lines, "b")
    with pytest.raises(PySparkException):
        topics.publish(
            lines.selectExpr("IF(line = '', raise_error('broker down'), line) AS line"),
            "a",
        )
    messages = sorted_tuples(
        topics.read(["a"]), "partition_no", "msg_offset", "payload"
    )
    assert len({message[:2] for message in messages}) == 6
    assert sorted(message[2] for message in messages) == [b""] * 2 + ["é".encode()] * 4


def test_offsets_resume_from_high_water_mark(spark, root):
    topics = FolderTopics(spark, root)
    line = make_df(spark, [("x",)], "line STRING").coalesce(1)
    for topic in "aaaba":
        topics.publish(line, topic)
    offsets = sorted_tuples(topics.read(["a", "b"]), "topic", "msg_offset")
    assert offsets == [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 0)]
    assert filesystem.list_names(spark, f"{root}/_offsets/a") == ["1", "2", "3"]
    # Externally written messages (e.g. from a restore) above the high-water mark are detected too.
    topics.read(["a"]).withColumn("msg_offset", F.col("msg_offset") + 50).write.parquet(
        root, mode="append"
    )
    topics.publish(line, "a")
    assert max(sorted_tuples(topics.read(["a"]), "msg_offset")) == (54,)


def test_kafka_records_convert_to_messages_and_writes_require_acks(spark):
    records = spark.sql(
        "SELECT binary('k') AS key, binary('v') AS value, 't' AS topic, 3 AS partition,"
        " 9L AS offset, TIMESTAMP '2025-03-09 02:30:00.25 UTC' AS timestamp"
    )
    arrived_at = datetime(2025, 3, 9, 2, 30, 0, 250000)
    assert sorted_tuples(from_kafka_records(records)) == [("t", 3, 9, arrived_at, b"v")]
    kafka = KafkaTopics(spark, "broker.invalid:9092", {"kafka.retries": "3"})
    assert kafka.read_options(["a", "b"])["subscribe"] == "a,b"
    assert (
        replace(kafka, messages_per_batch=7).stream_options(["a"])[
            "maxOffsetsPerTrigger"
        ]
        == "7"
    )
    assert (
        kafka.write_options("a").items()
        >= {"kafka.acks": "all", "kafka.retries": "3"}.items()
    )


def test_jdbc_replace_overwrites_table_only_on_success(spark):
    target = JdbcTable(
        spark,
        get_embedded_database_url(spark),
        "replaced",
        column_types="label VARCHAR(9)",
    )
    ddl = "label STRING, value INT"
    target.replace(make_df(spark, [("a", 1), ("b", 2)], ddl))
    target.replace(make_df(spark, [("c", 3)], ddl))
    with pytest.raises(PySparkException):
        target.replace(failing(make_df(spark, [("d", 4)], ddl)))
    assert (
        sorted_tuples(target.read().filter("label = 'c'"))
        == sorted_tuples(target.read())
        == [("c", 3)]
    )


@pytest.mark.parametrize("rolls_back", [True, False])
def test_original_table_stays_readable_if_either_rename_fails(
    spark, monkeypatch, rolls_back
):
    name = f"swapped_{rolls_back}".upper()
    ddl = "label STRING, value INT"
    target = JdbcTable(
        spark, get_embedded_database_url(spark), name, column_types="label VARCHAR(9)"
    )
    target.replace(make_df(spark, [("old", 1)], ddl))
    execute = JdbcTable._execute
    for failing_prefix in (f"RENAME TABLE {name} TO", f"RENAME TABLE {name}_new"):

        def execute_with_failure(self, statements, failing_prefix=failing_prefix):
            patched_statements = [
                "no statement" if stmt.startswith(failing_prefix) else stmt
                for stmt in statements
            ]
            for transaction in (
                [patched_statements] if rolls_back else zip(patched_statements)
            ):
                execute(self, transaction)

        monkeypatch.setattr(JdbcTable, "_execute", execute_with_failure)
        with pytest.raises(Py4JError):
            target.replace(make_df(spark, [("new", 2)], ddl))
        assert sorted_tuples(target.read()) == [("old", 1)]
    catalog = replace(
        target, table="(SELECT tablename FROM sys.systables) names"
    ).read()
    assert [
        table_name
        for (table_name,) in sorted_tuples(catalog)
        if table_name.startswith(name)
    ] == [name]


def test_mysql_renames_both_tables_in_one_statement():
    renames = ("shop.t", "shop.old"), ("shop.new", "shop.t")
    assert build_rename_statements("jdbc:mysql://db.invalid/shop", *renames) == [
        "RENAME TABLE shop.t TO shop.old, shop.new TO shop.t"
    ]
    assert build_rename_statements("jdbc:postgresql://db.invalid/shop", *renames) == [
        "ALTER TABLE shop.t RENAME TO old",
        "ALTER TABLE shop.new RENAME TO t",
    ]


def test_recommendation_target_uses_configured_jdbc_url(spark):
    url = "jdbc:mysql://db.invalid/shop"
    with runtime.temporary_settings(spark, {"spark.celltide.jdbc.url": url}):
        assert get_recommendation_target(spark, "lists").url == url
    assert get_recommendation_target(spark, "lists").url == get_embedded_database_url(
        spark
    )


def test_cluster_without_database_logs_fallback_export_path(spark, root, caplog):
    context = SimpleNamespace(master="local-cluster[2,1,1024]")
    cluster = SimpleNamespace(conf={"spark.checkpoint.dir": root}, sparkContext=context)
    assert get_recommendation_target(cluster, "lists").path == f"{root}/exports/lists"
    assert f"{root}/exports/lists" in caplog.text


def test_put_rows_sends_one_put_per_row_and_is_idempotent(spark, root):
    rows = [
        ("t", "1", "b", "x", None),
        ("t", "1", "a", "y", "é"),
        ("t", "1", "a-", "x", ""),
    ]
    cells = make_df(spark, [*rows, ("u", "1", "a", "x", "2")], CELL_SCHEMA).repartition(
        3
    )
    for _ in range(2):
        assert put_rows(cells, partial(SpoolClient, root)) == 2
    assert sorted_tuples(read_spool(spark, root)) == [
        ("t", "1", [("a:y", "é"), ("a-:x", ""), ("b:x", None)]),
        ("u", "1", [("a:x", "2")]),
    ]
    spooled_puts = [
        json.loads(line)
        for file in Path(root).iterdir()
        for line in file.read_text().splitlines()
    ]
    assert {len(put["cells"]) for put in spooled_puts if put["tablename"] == "t"} == {3}


def test_put_rows_propagates_client_errors(spark):
    def connect():
        raise ConnectionError("store is down")

    with pytest.raises(PySparkException, match="store is down"):
        put_rows(make_df(spark, [("t", "1", "a", "x", "2")], CELL_SCHEMA), connect)


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert runtime.materialize(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster)
