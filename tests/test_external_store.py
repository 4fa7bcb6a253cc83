"""Test scanning and ingesting into an external store. The events and readings are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from functools import partial
from unittest.mock import MagicMock

import pytest

from celltide.jobs.behavior import recommend_from_external_store, recommend_from_scan
from celltide.runtime import temporary_settings
from celltide.sources.hbase import HBaseClient
from celltide.sources.puts import Put, CellVersion, put_newer_cells
from celltide.sources.tables import Table
from tests.samples import timestamp_at, make_df, sorted_tuples
from tests.sqlite_store import SqliteStore


@pytest.fixture
def connect(tmp_path):
    return partial(SqliteStore, str(tmp_path / "store.db"))


def make_put(tablename, rowkey, cells, written_at=timestamp_at(0)):
    versions = dict.fromkeys(cells, CellVersion(written_at))
    return Put(tablename, rowkey, [*cells.items()], versions=versions)


def ratings(count):
    for n in range(count):
        cells = {
            "Uid": f"U{n % 5}",
            "Aid": f"D{n % 3}",
            "behavior": "1",
            "Time": "then",
        }
        yield make_put(
            "site", str(n), {f"INFO:{name}": text for name, text in cells.items()}
        )


def test_hbase_client_sends_values_and_deletes_nulls():
    connection = MagicMock()
    HBaseClient(connection).send([Put("ns:t", "é", [("f:a", "1"), ("f:b", None)])])
    batch = connection.table.return_value.batch.return_value
    batch.put.assert_called_once_with("é".encode(), {b"f:a": b"1"})
    batch.delete.assert_called_once_with("é".encode(), columns=[b"f:b"])
    batch.send.assert_called_once()


def test_hbase_client_sends_decimals_and_scans_ranges():
    connection = MagicMock()
    table = connection.table.return_value
    client = HBaseClient(connection)
    cells = [("f:a", "-1.28"), ("f:b", "x")]
    client.send([Put("t", "k", cells, {"f:a": Decimal("-1.28"), "f:b": None})])
    stored_cells = {b"f:a": b"-1.28", b"f:b": b"x", b"f:a#decimal": b"\0\0\0\x02\x80"}
    table.batch.return_value.put.assert_called_once_with(b"k", stored_cells)
    table.batch.return_value.delete.assert_called_once_with(
        b"k", columns=[b"f:b#decimal"]
    )
    table.scan.return_value = [
        (b"k", {name: (data, 1000) for name, data in stored_cells.items()})
    ]
    expected = make_put("t", "k", dict(cells), datetime(1970, 1, 1, 0, 0, 1))
    assert list(client.scan("t", None, "m", ["a", "b"])) == [expected]
    expected_filter = (
        b"QualifierFilter(=, 'binary:a') OR QualifierFilter(=, 'binary:b')"
    )
    table.scan.assert_called_once_with(
        row_start=None, row_stop=b"m", filter=expected_filter, include_timestamp=True
    )


def test_hbase_client_round_trips_versions_and_lists_region_start_keys():
    connection = MagicMock()
    table = connection.table.return_value
    client = HBaseClient(connection)
    cells = [("f:a", "1"), ("f:b", None)]
    put = Put(
        "t",
        "k",
        cells,
        versions={name: CellVersion(timestamp_at(0.000001), 7) for name, _ in cells},
    )
    client.send([put])
    key, columns = table.batch.return_value.put.call_args.args
    table.rows.return_value = [
        (key, {name: (data, 5) for name, data in columns.items()})
    ]
    assert list(client.get("t", ["k"])) == [put]
    table.regions.return_value = [{"start_key": b""}, {"start_key": "mé".encode()[:2]}]
    assert client.regions("t") == ["", "m"]


def test_put_batches_contain_contiguous_row_keys(spark):
    class FakeClient:
        def get(self, tablename, rowkeys):
            assert int(max(rowkeys)) - int(min(rowkeys)) == len(rowkeys) - 1
            return []

        def send(self, puts):
            assert all(
                put.versions == {"f:a": CellVersion(timestamp_at(0), 7)} for put in puts
            )

        def close(self):
            """No-op: there are no resources to release."""

    rows = [("t", f"{n:04d}", "f", "a", "1", timestamp_at(0)) for n in range(2000)]
    versions_df = make_df(spark, rows, "cell_versions").selectExpr(
        "*", "7L AS write_seq"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert put_newer_cells(versions_df, FakeClient, batch_size=50) == 2000
