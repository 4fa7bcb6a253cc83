"""Write rows to an external wide-column store through a caller-supplied client."""

from __future__ import annotations

import hashlib
import itertools
import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from datetime import datetime
from decimal import Decimal
from operator import attrgetter
from typing import NamedTuple, Protocol
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from celltide.functions.arrow_values import python_values
from celltide.operators.cells import get_latest_cells, group_cells_by_row
from celltide.operators.envelopes import split_cell_name
from celltide.operators.ordering import get_latest_records
from celltide.runtime import get_task_count
from celltide.schemas import CELL_KEY
from celltide.sources import filesystem

PUT_SCHEMA = "tablename STRING, rowkey STRING, cells ARRAY<STRUCT<name: STRING, cell_value: STRING>>"


class CellVersion(NamedTuple):
    """A cell's write time and source message offset. Greater versions are newer."""

    written_at: datetime
    write_seq: int = -1


class Put(NamedTuple):
    """The cells of one row, as ``(family:qualifier, value)`` pairs.

    ``decimals`` maps each cell to its exact numeric value or None, if the writer supplies decimals.
    ``sent_at`` is shared by all puts of a job, in nanoseconds on the writer's clock. A store
    persists the cells' ``versions``, if present, and returns them on reads.
    """

    tablename: str
    rowkey: str
    cells: list[tuple[str, str | None]]
    decimals: Mapping[str, Decimal | None] = {}
    sent_at: int = 0
    versions: Mapping[str, CellVersion] = {}


class StoreClient(Protocol):
    """A connection to a store. Retried tasks resend their puts, so puts must be idempotent."""

    def send(self, puts: Sequence[Put]) -> None:
        """Synchronously overwrite the cells in ``puts``, raising on failure."""

    def get(self, tablename: str, rowkeys: Sequence[str]) -> Iterable[Put]:
        """Return the rows that exist, with versions. Only used by :func:`put_newer_cells`."""

    def close(self) -> None:
        """Release the connection."""


ClientFactory = Callable[[], StoreClient]


def put_rows(
    cells: DataFrame, client_factory: ClientFactory, batch_size: int = 1000
) -> int:
    """Write the current ``cells`` with one put per row, and return the number of puts.

    ``client_factory`` is called on the executors. Each task opens one connection and sends batches
    of at most ``batch_size`` puts. Blocks until all batches have been sent.
    """
    return _send_puts(
        group_cells_by_row(cells), client_factory, batch_size, lambda _, puts: puts
    )


def put_newer_cells(
    versions: DataFrame, client_factory: ClientFactory, batch_size: int = 1000
) -> int:
    """Like :func:`put_rows`, but write each cell's latest version only if the stored one is older.

    Versions are ordered by ``written_at``, then ``write_seq``, then text value with nulls lowest.
    A single task reads and writes each row, so the store converges to the latest version despite
    duplicate or out-of-order input, provided no two jobs write the same row concurrently. Rows are
    range-partitioned and sorted by key, so each batch touches only a small part of the store.
    """
    latest_df = get_latest_cells(versions, (*CellVersion._fields, "cell_value"))
    partitioned_df = latest_df.repartitionByRange(
        get_task_count(versions.sparkSession), "tablename", "rowkey"
    )
    rows = group_cells_by_row(
        partitioned_df, *CellVersion._fields
    ).sortWithinPartitions("tablename", "rowkey")
    return _send_puts(rows, client_factory, batch_size, _filter_newer_than_stored)


def _send_puts(
    rows: DataFrame,
    client_factory: ClientFactory,
    batch_size: int,
    filter_puts: Callable[[StoreClient, list[Put]], Iterable[Put]],
) -> int:
    sent_at = time.time_ns()

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent_count = 0
        with closing(client_factory()) as client:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    candidates = _rows_to_puts(batch.slice(start, batch_size), sent_at)
                    if puts := list(filter_puts(client, candidates)):
                        client.send(puts)
                    sent_count += len(puts)
        yield pa.record_batch({"sent": pa.array([sent_count], pa.int64())})

    counts_df = rows.mapInArrow(send_partition, "sent BIGINT")
    return counts_df.selectExpr("coalesce(sum(sent), 0)").first()[0]


def _filter_newer_than_stored(client: StoreClient, puts: list[Put]) -> Iterator[Put]:
    for tablename, group in itertools.groupby(puts, attrgetter("tablename")):
        table_puts, sort_keys_by_row = list(group), {}
        for row in client.get(tablename, [put.rowkey for put in table_puts]):
            sort_keys_by_row.setdefault(row.rowkey, {}).update(_cell_sort_keys(row))
        for put in table_puts:
            if not (stored_sort_keys := sort_keys_by_row.get(put.rowkey)):
                yield put
            elif newer := {
                name
                for name, sort_key in _cell_sort_keys(put)
                if sort_key > stored_sort_keys.get(name, ())
            }:
                yield put._replace(
                    cells=[cell for cell in put.cells if cell[0] in newer],
                    decimals={
                        name: value
                        for name, value in put.decimals.items()
                        if name in newer
                    },
                    versions={
                        name: version
                        for name, version in put.versions.items()
                        if name in newer
                    },
                )


def _cell_sort_keys(row: Put) -> Iterator[tuple[str, tuple]]:
    return (
        (name, (*row.versions[name], text is not None, text or ""))
        for name, text in row.cells
    )


def _rows_to_puts(rows: pa.RecordBatch, sent_at: int) -> list[Put]:
    """Build one put per row, converting the cells of the whole batch one column at a time."""
    flat_cells = rows["cells"].flatten()
    columns = {
        field.name: python_values(array)
        for field, array in zip(flat_cells.type, flat_cells.flatten())
    }
    names = columns["name"]
    cells = list(zip(names, columns["cell_value"]))
    decimals = list(zip(names, columns.get("value_decimal", ())))
    versions = list(
        zip(
            names,
            map(CellVersion, *(columns.get(name, ()) for name in CellVersion._fields)),
        )
    )
    offsets = itertools.accumulate(
        python_values(rows["cells"].value_lengths()), initial=0
    )
    row_slices = itertools.starmap(slice, itertools.pairwise(offsets))
    keys = zip(python_values(rows["tablename"]), python_values(rows["rowkey"]))
    return [
        Put(
            *key,
            cells[row_slice],
            dict(decimals[row_slice]),
            sent_at,
            dict(versions[row_slice]),
        )
        for key, row_slice in zip(keys, row_slices)
    ]


class SpoolClient:
    """Writes puts as JSON Lines to a shared folder, for stores that bulk-load from files.

    Files are named by content hash and published atomically, so task retries are idempotent.
    """

    def __init__(self, folder: str):
        self.files, self.folder = filesystem.resolve_arrow_filesystem(folder)
        self.files.create_dir(self.folder)

    def send(self, puts: Sequence[Put]) -> None:
        content = "".join(json.dumps(_put_to_dict(put)) + "\n" for put in puts).encode()
        temp_path = f"{self.folder}/_{uuid4().hex}"
        with self.files.open_output_stream(temp_path) as stream:
            stream.write(content)
        self.files.move(
            temp_path, f"{self.folder}/{hashlib.sha256(content).hexdigest()}.json"
        )

    def close(self) -> None:
        """Do nothing, as no resources are held between batches."""


def _put_to_dict(put: Put) -> dict:
    cells = [{"name": name, "cell_value": text} for name, text in put.cells]
    for cell in cells:
        if (number := put.decimals.get(cell["name"])) is not None:
            cell["value_decimal"] = f"{number:f}"
    return {
        "tablename": put.tablename,
        "rowkey": put.rowkey,
        "cells": cells,
        "sent_at": put.sent_at,
    }


def read_spool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated puts written by :class:`SpoolClient`."""
    return _read_spool_json(spark, folder, PUT_SCHEMA).distinct()


def read_spooled_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value of each cell, as if the spooled puts were applied in order."""
    cell_fields = "name: STRING, cell_value: STRING, value_decimal: STRING"
    schema = f"tablename STRING, rowkey STRING, cells ARRAY<STRUCT<{cell_fields}>>, sent_at BIGINT"
    cells_df = _read_spool_json(spark, folder, schema).selectExpr(
        "tablename",
        "rowkey",
        "sent_at",
        "inline(cells) AS (cell_name, cell_value, number)",
    )
    latest_df = get_latest_records(
        cells_df, ["tablename", "rowkey", "cell_name"], ["sent_at"]
    )
    return split_cell_name(latest_df).selectExpr(
        *CELL_KEY, "cell_value", "CAST(number AS DECIMAL(38, 18)) AS value_decimal"
    )


def _read_spool_json(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(
        [folder] if filesystem.exists(spark, folder) else []
    )
