"""Read and write web archives packaged as ZIP files (the WACZ layout) without extracting them.

A package contains WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes
under ``indexes/``. The reader gets member offsets from the ZIP central directory and record offsets
from the indexes, then fetches only the byte ranges of the requested records.
Paths may use any file system that PyArrow can open on the executors.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from celltide.llm import warc_records
from celltide.llm.corpus import CHUNK_BYTES, iter_chunks, stored, sanitize_text
from celltide.llm.warc_records import DIGEST_PREFIX, RESPONSE, REVISIT, Record
from celltide.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    ZipMember,
    get_data_offset,
    list_members,
)
from celltide.operators.shaping import broadcast_if_small
from celltide.runtime import get_task_count, utc_now
from celltide.sources import filesystem

MIN_REVISIT_BYTES = 100
RECORDS_PER_PACKAGE = 50_000
# Input split size. Records that start in the same split of a package are read by the same task.
SPLIT_BYTES = 4 * 2**20

PACKAGE_SCHEMA = pa.schema({"package": pa.string(), "records": pa.int64()})
LOCATION_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["package", "url", "stated_digest"], pa.string()),
        **dict.fromkeys(["position", "length"], pa.int64()),
    }
)
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(Record._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)

_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_REVISIT_BYTES = 200
_MAX_GAP_BYTES = 64 * 2**10


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record per row of ``pages`` to new packages in ``folder`` and return a manifest.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as the response and
    the others as revisits. Duplicate rows produce duplicate records. A row with a null ``page_id``
    is always a response, and ``url`` may be null.

    Every task attempt writes to unique file names, and the manifest saved in the folder lists only
    packages from successful attempts, so retries after executor loss do not duplicate records.
    """
    spark = pages.sparkSession
    output_dir = f"{filesystem.qualify_path(spark, folder)}/crawl-{uuid4().hex[:12]}"
    filesystem.make_folder(spark, output_dir)
    warc_date = f"{captured_at or utc_now():%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        records = (_build_record(warc_date, **row) for row in rows)
        for first in records:
            path = f"{output_dir}/{uuid4().hex}.wacz"
            rest = itertools.islice(records, records_per_package - 1)
            yield _to_record_batch(
                [(path, _write_package(path, itertools.chain([first], rest)))],
                PACKAGE_SCHEMA,
            )

    deduplicated = _deduplicate_payloads(pages, min_revisit_bytes)
    manifest = deduplicated.mapInArrow(
        write_partition, from_arrow_schema(PACKAGE_SCHEMA)
    )
    manifest.write.parquet(f"{output_dir}/listing")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/listing")


def locate_records(packages: DataFrame) -> DataFrame:
    """Return a :data:`LOCATION_SCHEMA` row per indexed record in the files listed in ``package``.

    Only ZIP directories and indexes are read, so filtering the result by ``url`` or
    ``stated_digest`` avoids reading the other records. Null paths are skipped and duplicate paths
    are read once. Raises :class:`ArchiveError` if a package is corrupt, has no index, or applies
    ZIP compression to its WARC files.
    """

    def scan_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["package"].to_pylist()
        ):
            for rows in itertools.batched(_read_record_locations(path), 10_000):
                yield _to_record_batch(rows, LOCATION_SCHEMA)

    paths = packages.select("package").dropna().distinct()
    partitioned = paths.repartition(get_task_count(packages.sparkSession))
    return partitioned.mapInArrow(scan_indexes, from_arrow_schema(LOCATION_SCHEMA))


def read_records(locations: DataFrame) -> DataFrame:
    """Read each location into a :data:`RECORD_SCHEMA` row. Nearby records share a range request."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, package_rows in itertools.groupby(rows, key=lambda row: row[0]):
            with _open(path) as file:
                for ranges in _coalesce_byte_ranges(row[1:] for row in package_rows):
                    start = ranges[0][0]
                    data = file.read_at(
                        max(offset + size for offset, size in ranges) - start, start
                    )
                    raw_records = (
                        data[offset - start : offset - start + size]
                        for offset, size in ranges
                    )
                    yield _to_record_batch(
                        list(map(warc_records.parse_record, raw_records)), RECORD_SCHEMA
                    )

    split_id = F.floor(F.col("position") / SPLIT_BYTES)
    byte_ranges = locations.select("package", "position", "length")
    partitioned = byte_ranges.repartition(
        get_task_count(locations.sparkSession), "package", split_id
    )
    sorted_ranges = partitioned.sortWithinPartitions("package", "position")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Tag each revisit with the ``page_id`` of its original response and null out its payload."""
    payload = sanitize_text("html").cast("binary")
    df = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    digests = df.where(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    digests = stored(digests.distinct(), "digests")
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    # Materialize: AQE splits a skewed digest only in a plain two-table join with no other steps.
    originals = stored(originals.where("original < last").drop("last"), "originals")
    revisits = stored(
        digests.join(originals, "digest").where("page_id > original"), "revisits"
    )
    # Join payloads by page, not digest alone, to avoid skew: one payload may be a third of a crawl.
    revisits = broadcast_if_small(revisits, revisits.count(), _REVISIT_BYTES)
    response_payload = F.when(F.col("original").isNull(), F.col("payload"))
    return df.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "digest", "original", response_payload.alias("payload")
    )


def _build_record(warc_date: str, page_id, url, digest, original, payload) -> Record:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{warc_date}/{page}/{digest}').urn}>"

    record_type, refers_to = (
        (RESPONSE, None) if original is None else (REVISIT, make_record_id(original))
    )
    stated_digest = DIGEST_PREFIX + digest
    return Record(
        make_record_id(page_id),
        record_type,
        page_id,
        url,
        warc_date,
        refers_to,
        stated_digest,
        payload,
    )


def _write_package(path: str, records: Iterable[Record]) -> int:
    """Stream records into a package, buffering only their index lines, and return the count."""
    fs, fs_path = filesystem.resolve_arrow_filesystem(path)
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    with fs.open_output_stream(fs_path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for record in records:
                data = warc_records.format_record(record)
                index_lines.append(
                    warc_records.format_index_line(record, _WARC_NAME, size, len(data))
                )
                size += warc.write(data)
                digest.update(data)
        index = b"".join(sorted(index_lines))
        package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, 1)
        members = [
            (f"archive/{_WARC_NAME}", size, digest),
            ("indexes/index.cdxj", len(index), hashlib.sha256(index)),
        ]
        resources = [
            {
                "name": member_path.split("/")[1],
                "path": member_path,
                "bytes": num_bytes,
                "hash": f"sha256:{sha.hexdigest()}",
            }
            for member_path, num_bytes, sha in members
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _read_record_locations(path: str) -> Iterator[tuple]:
    with _open(path) as file:

        def read_range(position: int, length: int) -> bytes:
            return file.read_at(length, position)

        members = {
            member.name: member for member in list_members(read_range, file.size())
        }
        data_offsets = {
            name: get_data_offset(read_range, member)
            for name, member in members.items()
        }
        index_names = [
            n
            for n in members
            if n.startswith("indexes/") and n.endswith(_INDEX_SUFFIXES)
        ]
        if not index_names:
            raise ArchiveError(f"{path} has no index")
        for index_name in index_names:
            lines = _iter_index_lines(
                file, members[index_name], data_offsets[index_name]
            )
            for entry in filter(None, map(warc_records.parse_index_line, lines)):
                warc = members.get(f"archive/{entry['filename']}")
                offset, length = int(entry["offset"]), int(entry["length"])
                if (
                    warc is None
                    or warc.method != STORED
                    or not 0 <= offset <= warc.size - length
                ):
                    raise ArchiveError(f"{path}: {entry} is not within a stored member")
                position = data_offsets[warc.name] + offset
                yield path, entry.get("url"), entry.get("digest"), position, length


def _iter_index_lines(
    file: pa.NativeFile, member: ZipMember, start: int
) -> Iterator[bytes]:
    """Stream the lines of an uncompressed, deflated or gzipped index."""
    stream = file.get_stream(start, member.stored_size)
    if member.method == DEFLATED:
        stream = _DeflateReader(stream)
    elif member.method != STORED:
        raise ArchiveError(f"{member.name} has the unknown compression {member.method}")
    return (
        gzip.open(stream) if member.name.endswith(".gz") else io.BufferedReader(stream)
    )


class _DeflateReader(io.RawIOBase):
    def __init__(self, deflated: pa.NativeFile) -> None:
        self._deflated = deflated
        self._state = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._state.eof:
            compressed = self._state.unconsumed_tail or self._deflated.read(
                io.DEFAULT_BUFFER_SIZE
            )
            data = self._state.decompress(compressed, len(buffer))
            if not (compressed or data or self._state.eof):
                raise ArchiveError("a deflated member is cut off")
        buffer[: len(data)] = data
        return len(data)


def _coalesce_byte_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Coalesce sorted (position, length) ranges into size-bounded groups without large gaps."""
    group: list[tuple[int, int]] = []
    for position, length in ranges:
        if group and (
            position - sum(group[-1]) > _MAX_GAP_BYTES
            or position - group[0][0] > CHUNK_BYTES
        ):
            yield group
            group = []
        group.append((position, length))
    if group:
        yield group


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = filesystem.resolve_arrow_filesystem(path)
    return fs.open_input_file(fs_path)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)
