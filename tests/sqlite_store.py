"""A fake external wide-column store backed by one SQLite file. Every put is an unconditional upsert."""

import itertools
import sqlite3
import sys
from datetime import datetime

from pyspark import cloudpickle

from celltide.sources.puts import Put, CellVersion

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = """
CREATE TABLE IF NOT EXISTS cells (
    tablename, rowkey, name, text, number, written_at, write_seq,
    PRIMARY KEY (tablename, rowkey, name));
CREATE TABLE IF NOT EXISTS calls (kind, tablename, detail);
"""
_RANGE_SCAN_SQL = """
FROM cells WHERE tablename = ?1 AND rowkey >= coalesce(?2, '') AND (?3 IS NULL OR rowkey < ?3)
ORDER BY rowkey
"""


class SqliteStore:
    """Store client with ``region_rows`` rows per region. Writing or scanning row ``broken_key`` fails."""

    def __init__(
        self, path: str, region_rows: int = 100, broken_key: str | None = None
    ):
        self.database = sqlite3.connect(path, timeout=60)
        self.database.executescript(f"PRAGMA synchronous = OFF; {_SCHEMA}")
        self.region_rows = region_rows
        self.broken_key = broken_key

    def query(self, sql: str, *params) -> list[tuple]:
        with self.database:
            return self.database.execute(sql, params).fetchall()

    def send(self, puts):
        for put in puts:
            self._touch(put.rowkey)
            self.query(
                "INSERT INTO calls VALUES ('put', ?, ?)", put.tablename, len(put.cells)
            )
            for name, text in put.cells:
                number, (written_at, write_seq) = (
                    put.decimals.get(name),
                    put.versions[name],
                )
                number = None if number is None else float(number)
                cell = (name, text, number, str(written_at), write_seq)
                self.query(
                    "REPLACE INTO cells VALUES (?, ?, ?, ?, ?, ?, ?)", *put[:2], *cell
                )

    def get(self, tablename, rowkeys):
        return [
            row
            for key in rowkeys
            for row in self._rows(tablename, key, key + "\x01", ())
        ]

    def tables(self):
        return [name for (name,) in self.query("SELECT DISTINCT tablename FROM cells")]

    def regions(self, tablename):
        return self.keys(tablename, None, None)[self.region_rows :: self.region_rows]

    def keys(self, *scan_params):
        return [
            key
            for (key,) in self.query(
                f"SELECT DISTINCT rowkey {_RANGE_SCAN_SQL}", *scan_params
            )
        ]

    def scan(self, tablename, start, stop, qualifiers=()):
        self.query(
            "INSERT INTO calls VALUES ('scan', ?, ?)", tablename, " ".join(qualifiers)
        )
        for row in self._rows(tablename, start, stop, qualifiers):
            self._touch(row.rowkey)
            yield row

    def close(self):
        self.database.close()

    def _rows(self, tablename, start, stop, qualifiers):
        scanned_cells = self.query(
            f"SELECT * {_RANGE_SCAN_SQL}", tablename, start, stop
        )
        filtered_cells = (
            c
            for c in scanned_cells
            if not qualifiers or c[2].partition(":")[2] in qualifiers
        )
        for key, group in itertools.groupby(filtered_cells, lambda cell: cell[1]):
            cells = list(group)
            versions = {
                c[2]: CellVersion(datetime.fromisoformat(c[5]), c[6]) for c in cells
            }
            yield Put(tablename, key, [cell[2:4] for cell in cells], versions=versions)

    def _touch(self, rowkey):
        if rowkey == self.broken_key:
            raise ConnectionError("region is offline")
