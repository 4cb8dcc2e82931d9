"""Tests for the content-addressed archive and WARC I/O. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.comparison import assert_matches_sql
from tests.helpers import collect_sorted
from tests.llm.samples import LONG_TEXT, with_conflicting_columns
from wordtide.llm import plans
from wordtide.llm.archive import ContentArchive
from wordtide.llm.warc import field, read_warc, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"
FETCHED_AT = datetime(2024, 3, 1, tzinfo=UTC)
PAGES = [
    (3, "http://a.example/", "<p>é</p>"),
    (-1, "http://b.example/ x\r\nWARC-Type: forged", "<p>é</p>"),
    (5, None, "<p>é</p>"),
    (6, "", None),
    (7, "http://é.example/ ", ""),
    (8, "http://a.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (9, "http://a.example/", LONG_TEXT),
]


def make_warc_record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def iter_gzip_members(data: bytes):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_plan_matches_sql(spark, medium_capture):
    assert_matches_sql(
        plans.warc_archive(spark, medium_capture),
        plans.WARC_ARCHIVE_SQL,
        medium_capture,
    )


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_plan_matches_sql_on_edge_cases(spark, tmp_path, pages):
    with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        plans.warc_archive(spark, str(tmp_path)), plans.WARC_ARCHIVE_SQL, str(tmp_path)
    )


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path
):
    content_type = b"Content-Type: application/http;msgtype=response\r\n"
    body = bytes(range(256))
    records = [
        make_warc_record(
            b"WARC-Type: warcinfo\r\nX-Odd:\t\xff spaced \r\n", b"software: none\r\n"
        ),
        make_warc_record(
            b"WARC-Type: response\r\n" + content_type,
            b"HTTP/1.1 200 OK\r\nDate: one\r\n\r\n" + body,
        ),
        make_warc_record(
            b"WARC-Type: response\r\n" + content_type,
            b"HTTP/1.1 404 No\r\nDate: two\r\n\r\n" + body,
        ),
        make_warc_record(b"WARC-Type: metadata\r\n", b""),
    ]
    (source_dir := tmp_path / "crawl 100%").mkdir()
    (source_dir / "plain.warc").write_bytes(b"".join(records))
    (source_dir / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))

    archive = ContentArchive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        archive.add_records(read_warc(spark, str(source_dir)))
    assert collect_sorted(archive.payloads(), "payload") == [
        (b"",),
        (body,),
        (b"software: none\r\n",),
    ]

    manifest_df = write_warc(archive.records(), str(tmp_path / "the export"))
    exported_files = [
        tmp_path / "the export" / name
        for (name,) in collect_sorted(manifest_df, "file")
    ]
    assert sorted(
        member
        for path in exported_files
        for member in iter_gzip_members(path.read_bytes())
    ) == sorted(records * 4)


def test_revisits_reference_original_response_and_skip_small_payloads(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    pages = [*PAGES[:5], PAGES[0], (None, "http://c.example/", "<p>é</p>")]
    archive.add_pages(
        spark.createDataFrame(pages, PAGE_SCHEMA), FETCHED_AT, min_revisit_bytes=1
    )
    field_names = "Page-ID WARC-Type WARC-Record-ID WARC-Refers-To WARC-Payload-Digest WARC-Target-URI".split()
    rows = collect_sorted(
        archive.records().select(
            *(field(col("header"), name).alias(name) for name in field_names), "payload"
        )
    )
    expected_types = {
        None: "revisit",
        "-1": "response",
        "3": "revisit",
        "5": "revisit",
        "6": "response",
        "7": "response",
    }
    assert [row[:2] for row in rows] == list(expected_types.items())
    assert len({row[2] for row in rows}) == len(rows)

    _, _, original_id, _, digest, target_uri, payload = rows[1]
    assert digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert (target_uri, payload) == (
        "http://b.example/%20x%0D%0AWARC-Type:%20forged",
        "<p>é</p>".encode(),
    )
    assert {(row[3], row[4], row[6]) for row in rows if row[1] == "revisit"} == {
        (original_id, digest, b"")
    }


@pytest.mark.parametrize("stored", [[b"changed"], []], ids=["changed", "lost"])
def test_corrupt_or_missing_payload_raises(spark, tmp_path, stored):
    archive = ContentArchive(spark, str(tmp_path))
    archive.add_records(
        spark.createDataFrame([(b"h", b"original")], "header binary, payload binary")
    )
    (path,) = tmp_path.glob("payloads*/*.parquet")
    table = pq.read_table(path)[: len(stored)]
    pq.write_table(table.set_column(1, "payload", pa.array(stored, pa.binary())), path)
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(PySparkException, match="lost or changed"):
        archive.records().collect()


def test_payloads_are_shuffled_only_for_skewed_keys(
    spark, tmp_path, monkeypatch, capsys
):
    archive = ContentArchive(spark, str(tmp_path / "it's 100% mine"))
    records_df = spark.range(30).selectExpr(
        "binary(string(id)) header", "binary(string(least(id, 9))) payload"
    )
    archive.add_records(records_df)
    archive.records().explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    monkeypatch.setattr("wordtide.llm.archive.MAX_BUCKETED_REFERENCES", 5)
    assert collect_sorted(archive.records()) == collect_sorted(records_df)


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record(b"", b"some payload")[:-8])
    with pytest.raises(PySparkException, match="cut off"):
        read_warc(spark, str(tmp_path)).collect()


def test_export_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_warc(
            spark.createDataFrame([], "header binary, payload binary"), str(tmp_path)
        )
