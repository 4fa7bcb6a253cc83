"""End-to-end CLI tests for the behavior and sensor pipelines. The log lines are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from celltide import cli
from celltide.operators.cells import pivot_sensor_readings
from celltide.sources.dataset import TABLE_SCHEMAS
from celltide.sources.jdbc import JdbcTable, get_embedded_database_url
from celltide.sources.puts import read_spool
from tests.samples import (
    TopicFeed,
    make_arrow_table,
    timestamp_at,
    encode_envelope,
    encode_event,
    make_messages,
    sorted_tuples,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` arguments to paths under ``tmp_path``."""

    def run(command_line, *extra_args):
        args = [
            str(tmp_path / arg[1:]) if arg[0] == "@" else arg
            for arg in command_line.split()
        ]
        cli.main([*args, *extra_args])

    return run


def test_stop_at_blank_applies_per_file(spark, command, tmp_path):
    line = json.dumps({"data": {"k": {"f:a": "1"}}})
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "cut.txt").write_text(
        f"{line}\n{line}\n\t\xa0\n{line}\n\n{line}"
    )
    (tmp_path / "data" / "none.txt").write_text(f"\n{line}")
    (tmp_path / "data" / "whole.txt").write_text(f"{line}\n" * 4)
    common_args = "--topic-folder @topics --root @root"
    command(f"upload-files @data --topic rows --table t --stop-at-blank {common_args}")
    command(
        f"follow delivery-estimates --topics rows {common_args} --checkpoint @progress --once"
    )
    command("compact-view delivery-estimates --root @root")
    command("view delivery-estimates --root @root --output @estimates")
    estimates = sorted_tuples(spark.read.parquet(str(tmp_path / "estimates")))
    assert estimates == [("data/cut.txt", 2, 1), ("data/whole.txt", 4, 1)]


def test_loads_cells_and_runs_query_by_name(spark, command, tmp_path, dataset, capsys):
    (tmp_path / "cells.csv").write_text("3,A,name,Ada\n")
    command("load-cells @cells.csv --table people --root @root")
    command("scan --root @root --output @scanned")
    scanned_df = spark.read.parquet(str(tmp_path / "scanned"))
    assert sorted_tuples(scanned_df) == [("people", "3", "A", "name", "Ada")]
    command("copy-rows --root @root --table people --spool @puts")
    puts_df = read_spool(spark, str(tmp_path / "puts"))
    assert sorted_tuples(puts_df) == [("people", "3", [("A:name", "Ada")])]
    command("query top_active_users", dataset)
    assert "|place|user_id|ratings|" in capsys.readouterr().out


def test_streams_default_to_production_trigger_intervals():
    common_args = "--kafka broker.invalid:9092 --root r --checkpoint c".split()
    parse = cli.build_parser().parse_args
    assert (
        parse(
            ["ingest-behavior", "--topic", "t", "--table", "t", *common_args]
        ).interval
        == 60
    )
    assert parse(["ingest-sensors", "--topics", "a", "b", *common_args]).interval == 5
    assert (
        parse(["audit-sensors", "--topics", "a", *common_args, "--once"]).interval
        is None
    )


def test_train_save_score_and_refresh_in_bounded_batches(spark, command, tmp_path):
    ratings = [
        (user, item, 1, None) for user in range(1, 5) for item in range(1, user + 1)
    ]
    pq.write_table(
        make_arrow_table(ratings, TABLE_SCHEMAS["rating_history"]), tmp_path / "ratings"
    )
    feed = TopicFeed(spark, tmp_path / "topics")
    for item in ("D1", "D2"):
        feed.deliver(make_messages([encode_event("U4", "1", item, "")]))
    url = get_embedded_database_url(spark)

    command("train @ratings --model @first --iterations 2")
    command("train @ratings --model @second --iterations 1 --start-from @first")
    command(
        "score --model @second --rank 1 --items 1 --jdbc-table scored --jdbc-url", url
    )
    command(
        "refresh --model @second --rank 1 --items 1 --topic in --topic-folder @topics --root @root"
        " --checkpoint @progress --once --batch-limit 1 --output @lists"
    )

    assert (
        sorted_tuples(JdbcTable(spark, url, "scored").read(), "results")
        == [("D0000001",)] * 4
    )
    assert sorted_tuples(
        spark.read.parquet(str(tmp_path / "lists")), "user_id", "item_id"
    ) == [(4, 3)]
    assert len(list((tmp_path / "progress" / "commits").glob("[0-9]*"))) == 2


def test_audits_historical_messages_against_imported_manifest(spark, command, tmp_path):
    manifest_keys = [("a", "k1", timestamp_at(0)), ("a", "k2", timestamp_at(0))]
    messages = make_messages([encode_envelope(key, {}) for key in ("k1", "k2", "k1")])
    pq.write_table(
        make_arrow_table(manifest_keys, TABLE_SCHEMAS["manifest_keys"]),
        tmp_path / "log",
    )
    pq.write_table(
        make_arrow_table(messages[::-1], TABLE_SCHEMAS["sensor_messages"]),
        tmp_path / "past",
    )
    command("import-manifest @log --root @root")
    command(
        "audit-sensors --topics in --topic-table @past --batch-limit 2 --root @root"
        " --checkpoint @progress --once"
    )
    command("status --root @root --uploads --output @uploads")
    uploads = sorted_tuples(spark.read.parquet(str(tmp_path / "uploads")))
    assert uploads == [("a", timestamp_at(0), 2, 2, "retired", timestamp_at(1), 0)]
