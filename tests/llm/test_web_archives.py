import gzip
import hashlib
import io
import json
import zipfile

import pytest
from pyspark.errors import PythonException

from celltide.llm import queries, sql, web_archives
from celltide.llm.zip_directory import ArchiveError, get_data_offset, list_members
from celltide.runtime import create_small_dataframe, temporary_settings
from tests.comparison import describe_difference
from tests.llm.helpers import make_pages_df, run_sql

BODY = "<p>é\r\n\r\nWARC/1.1</p>" * 10


def read_archive_records(packages_df):
    return web_archives.read_records(web_archives.locate_records(packages_df))


def read_archive_members(data: bytes) -> dict[str, bytes]:
    def read_range(offset, length):
        return data[offset : offset + length]

    members = list_members(read_range, len(data))
    return {
        m.name: read_range(get_data_offset(read_range, m), m.stored_size)
        for m in members
    }


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"a": b"1" * 50, "dir/ü": b"", "c": b"PK\x05\x06" * 9}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06" + b"x" * 40
        for name, data in contents.items():
            archive.writestr(name, data)
    assert (b"PK\x06\x06" in buffer.getvalue()) == (limit == 10)
    assert read_archive_members(buffer.getvalue()) == contents
    with pytest.raises(ArchiveError):
        read_archive_members(buffer.getvalue()[:-50])


def test_round_trip_with_revisits_and_edge_case_rows(spark, root):
    rows = [
        (7, "http://a.example/x y%20\r\n", BODY),
        (3, None, BODY),
        (9, "", BODY),
        (9, "", BODY),
        (None, "u", BODY),
        (4, "u", None),
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (8, "u", "long " * 600_000),
    ]
    packages_df = web_archives.write_packages(
        make_pages_df(spark, rows).coalesce(1), root, records_per_package=2
    )
    assert sum(row.records for row in packages_df.collect()) == len(rows)
    records = read_archive_records(packages_df).collect()
    responses = {rec.record_id: rec for rec in records if rec.record_type == "response"}
    originals = [responses[rec.refers_to_record or rec.record_id] for rec in records]
    actual = [
        (rec.page_id, rec.url, orig.payload.decode())
        for rec, orig in zip(records, originals)
    ]
    assert sorted(actual, key=repr) == sorted(
        ((n, u, h or "") for n, u, h in rows), key=repr
    )
    revisits = [
        (rec.page_id, orig.page_id)
        for rec, orig in zip(records, originals)
        if rec != orig
    ]
    assert sorted(revisits) == [(7, 3), (9, 3), (9, 3)]
    with zipfile.ZipFile(packages_df.first().package.removeprefix("file:")) as package:
        assert package.testzip() is None
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )


def test_reads_third_party_package_using_its_index(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: u\r\n"
    record += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    entry = {
        "url": "u",
        "filename": "a.warc",
        "offset": "7",
        "length": str(len(record)),
    }
    index = gzip.compress(f"!meta 0 {{}}\nu 2020 {json.dumps(entry)}\n".encode())
    for name, compression in (
        ("good", zipfile.ZIP_STORED),
        ("bad", zipfile.ZIP_DEFLATED),
    ):
        with zipfile.ZipFile(tmp_path / name, "w") as package:
            # The corrupt bytes around the record are never read.
            package.writestr(
                "archive/a.warc", b"damaged" + record + b"damaged", compression
            )
            package.writestr("indexes/index.cdx.gz", index)
    stored_df, deflated_df = (
        create_small_dataframe(spark, [(str(tmp_path / n),), (None,)], "package STRING")
        for n in ("good", "bad")
    )
    assert [
        (row.url, row.payload)
        for row in read_archive_records(stored_df.union(stored_df)).collect()
    ] == [("u", b"hi")]
    with pytest.raises(PythonException, match="not within a stored member"):
        read_archive_records(deflated_df).collect()


def test_empty_input_produces_no_packages(spark, root):
    assert (
        read_archive_records(
            web_archives.write_packages(make_pages_df(spark, []), root)
        ).count()
        == 0
    )


def test_archived_pages_matches_sql(spark, dataset):
    actual = queries.archived_pages(spark, dataset).toArrow()
    assert (
        describe_difference(
            actual, run_sql(sql.get_statement("archived_pages"), dataset)
        )
        is None
    )


def test_archived_pages_handles_edge_case_rows(spark, tmp_path):
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "x" * 100,
        "x" * 100,
        BODY * 9_000,
        BODY * 9_000,
    ]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    make_pages_df(spark, [*rows, rows[5]]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in sorted([*rows, rows[5]]):
        data = (html or "").encode()
        original_id = {5: 4, 7: 6}.get(page_id)
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(data),
                hashlib.sha256(data).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert (
        sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )


def test_payload_deduplication_uses_skew_join(spark, monkeypatch, capsys):
    original_stored = web_archives.stored
    captured_dfs = {}
    monkeypatch.setattr(
        web_archives,
        "stored",
        lambda df, label: original_stored(captured_dfs.setdefault(label, df), label),
    )
    pages_df = spark.range(30_000).selectExpr(
        "id AS page_id",
        "'u' AS url",
        "repeat('x', 100) || IF(id % 2 = 0, 0, id) AS html",
    )
    large_crawl_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
    }
    with temporary_settings(spark, large_crawl_settings):
        web_archives._deduplicate_payloads(pages_df, 100)
        assert len(captured_dfs["revisits"].collect()) == 14_999
        captured_dfs["revisits"].explain()
    assert "skew=true" in capsys.readouterr().out
