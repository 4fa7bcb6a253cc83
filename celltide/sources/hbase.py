"""An HBase store client built on the ``happybase`` package.

When known, a cell's decimal value and version are stored next to its text, in the columns
``<name>#decimal`` and ``<name>#version``. HBase's native timestamps are too coarse to order
writes, so they are only used as a fallback for cells written by other applications.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from celltide.sources.puts import Put, CellVersion

DECIMAL_SUFFIX = "#decimal"
VERSION_SUFFIX = "#version"

_KEYS_ONLY_FILTER = b"FirstKeyOnlyFilter() AND KeyOnlyFilter()"


class HBaseClient:
    """Runs puts, gets and scans. HBase has no nulls, so writing a null deletes the cell's text."""

    def __init__(self, connection):
        self.connection = connection

    @classmethod
    def connect(cls, host: str, **options) -> HBaseClient:
        try:
            import happybase
        except ImportError as error:
            raise RuntimeError(
                "HBaseClient needs the happybase package on executors"
            ) from error
        return cls(happybase.Connection(host, **options))

    def send(self, puts: Sequence[Put]) -> None:
        tables = {put.tablename for put in puts}
        batches = {name: self.connection.table(name).batch() for name in tables}
        for put in puts:
            batch = batches[put.tablename]
            key = put.rowkey.encode()
            cells = {
                name: None if text is None else text.encode()
                for name, text in put.cells
            }
            cells |= {
                name + DECIMAL_SUFFIX: _encode_decimal(n)
                for name, n in put.decimals.items()
            }
            for name, (written_at, write_seq) in put.versions.items():
                cells[name + VERSION_SUFFIX] = (
                    f"{written_at.isoformat()} {write_seq}".encode()
                )
            values = {
                name.encode(): data for name, data in cells.items() if data is not None
            }
            null_columns = [
                name.encode() for name, data in cells.items() if data is None
            ]
            if values:
                batch.put(key, values)
            if null_columns:
                batch.delete(key, columns=null_columns)
        for batch in batches.values():
            batch.send()

    def get(self, tablename: str, rowkeys: Sequence[str]) -> Iterator[Put]:
        keys = [key.encode() for key in rowkeys]
        for row in self.connection.table(tablename).rows(keys, include_timestamp=True):
            yield _decode_row(tablename, *row)

    def tables(self) -> list[str]:
        return [name.decode() for name in self.connection.tables()]

    def regions(self, tablename: str) -> list[str]:
        """Return the start key of each region.

        A boundary may fall inside a multi-byte character. Undecodable bytes are dropped, since
        any nearby key works equally well as a split point.
        """
        regions = self.connection.table(tablename).regions()
        return [region["start_key"].decode(errors="ignore") for region in regions]

    def keys(
        self, tablename: str, start: str | None, stop: str | None
    ) -> Iterator[str]:
        rows = self.connection.table(tablename).scan(
            **_scan_bounds(start, stop), filter=_KEYS_ONLY_FILTER
        )
        return (_decode_text(key) for key, _ in rows)

    def scan(
        self,
        tablename: str,
        start: str | None,
        stop: str | None,
        qualifiers: Sequence[str] = (),
    ) -> Iterator[Put]:
        escaped = (name.replace("'", "''") for name in qualifiers)
        qualifier_filter = " OR ".join(
            f"QualifierFilter(=, 'binary:{name}')" for name in escaped
        )
        options = {
            "filter": qualifier_filter.encode() or None,
            "include_timestamp": True,
        }
        for row in self.connection.table(tablename).scan(
            **_scan_bounds(start, stop), **options
        ):
            yield _decode_row(tablename, *row)

    def close(self) -> None:
        self.connection.close()


def _scan_bounds(start: str | None, stop: str | None) -> dict[str, bytes | None]:
    return {
        "row_start": start.encode() if start else None,
        "row_stop": stop and stop.encode(),
    }


def _decode_text(data: bytes) -> str:
    return data.decode(errors="replace")


def _decode_row(
    tablename: str, key: bytes, raw_cells: Mapping[bytes, tuple[bytes, int]]
) -> Put:
    columns = {_decode_text(name): cell for name, cell in raw_cells.items()}
    names = {name.removesuffix(VERSION_SUFFIX) for name in columns}
    cells, versions = [], {}
    for name in sorted(name for name in names if not name.endswith(DECIMAL_SUFFIX)):
        text, millis = columns.get(name, (None, 0))
        version, version_millis = columns.get(name + VERSION_SUFFIX, (None, 0))
        cells.append((name, None if text is None else _decode_text(text)))
        if version and version_millis >= millis:
            written_at, write_seq = version.decode().split()
            versions[name] = CellVersion(
                datetime.fromisoformat(written_at), int(write_seq)
            )
        else:
            versions[name] = CellVersion(
                datetime(1970, 1, 1) + timedelta(milliseconds=millis)
            )
    return Put(tablename, _decode_text(key), cells, versions=versions)


def _encode_decimal(number: Decimal | None) -> bytes | None:
    """Encode a decimal in HBase's format: a 4-byte scale, then the signed unscaled value."""
    if number is None:
        return None
    sign, digits, exponent = number.as_tuple()
    unscaled = int(Decimal((sign, digits, 0)))
    num_bytes = (unscaled + (unscaled < 0)).bit_length() // 8 + 1
    return (-exponent).to_bytes(4, signed=True) + unscaled.to_bytes(
        num_bytes, signed=True
    )
