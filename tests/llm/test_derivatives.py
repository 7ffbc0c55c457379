"""Test WARC read/write round trips and derived record contents. All records are synthetic; some are malformed."""

import gzip
import hashlib
import json
import random
import zlib
from base64 import b32encode

import pytest

from reelmill.llm.derivatives import derive_records
from reelmill.llm.warc import (
    digest,
    format_record,
    parse_record,
    read_archives,
    write_archives,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, physical_plan, settings

PAGE = '<title>Café</title><meta name="author" content="A"><p>Crème <a href="/b?x=1&amp;y">brûlée</a><p>Two'.encode()
TEXT = "Crème brûlée\nTwo"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def make_response_record(body=PAGE, http_headers=(HTML_CONTENT_TYPE,), **warc_headers):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "Type": "response",
        "Record_ID": "<urn:x:1>",
        "Date": "2025-01-02T03:04:05Z",
        **warc_headers,
    }
    return format_record(
        [
            (f"WARC-{name.replace('_', '-')}", value)
            for name, value in headers.items()
            if value
        ],
        block,
    )


def records(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "record binary", [(row,) for row in rows])
    )


def collect_derived_records(spark, *rows, **options):
    return derive_records(records(spark, rows), **options).collect()


def test_derived_records_are_linked_and_preserve_source_metadata(spark):
    source = make_response_record(
        http_headers=[
            HTML_CONTENT_TYPE,
            "set-cookie: a=1",
            "Set-Cookie: b=2;",
            "\tPath=/",
        ],
        Target_URI="http://example.test/é",
        Payload_Digest=digest(PAGE),
    )
    rows = collect_derived_records(spark, source)
    metadata, conversion = (parse_record(bytes(row.record)) for row in rows)
    for row, record, sibling in zip(
        rows, (metadata, conversion), (conversion, metadata)
    ):
        assert record.get("WARC-Type") == row.warc_type and row.problem is None
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:x:1>"
        assert (
            record.get("WARC-Concurrent-To")
            == sibling.get("WARC-Record-ID")
            != row.record_id
        )
        assert (
            record.get("WARC-Block-Digest")
            == "sha1:" + b32encode(hashlib.sha1(record.body).digest()).decode()
        )
        assert record.get("WARC-Source-Payload-Digest") == digest(PAGE)
        assert record.get("WARC-Target-URI") == "http://example.test/é"
        assert record.get("WARC-Date") == "2025-01-02T03:04:05Z"
    assert conversion.body.decode() == TEXT

    metadata_json = json.loads(metadata.body)
    assert metadata_json["warc_headers"] == [*map(list, parse_record(source).headers)]
    assert metadata_json["http"]["headers"][1:] == [
        ["set-cookie", "a=1"],
        ["Set-Cookie", "b=2; Path=/"],
    ]
    assert metadata_json["digests"]["payload"] == {"value": digest(PAGE), "holds": True}
    assert metadata_json["html"] == {
        "title": "Café",
        "meta": [{"name": "author", "content": "A"}],
        "links": [{"tag": "a", "url": "/b?x=1&y"}],
    }


def test_decodes_http_encodings_and_charsets(spark):
    gzipped = gzip.compress(PAGE)
    cp1252_page = PAGE.decode().encode("cp1252")
    chunked = b"9;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:9],
        len(gzipped) - 9,
        gzipped[9:],
    )
    chunked_gzip_headers = [
        HTML_CONTENT_TYPE,
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
    ]
    sources = [
        make_response_record(
            chunked, chunked_gzip_headers, Payload_Digest=digest(gzipped)
        ),
        make_response_record(
            zlib.compress(PAGE)[2:-4], [HTML_CONTENT_TYPE, "Content-Encoding: deflate"]
        ),
        make_response_record(PAGE, [HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"]),
        make_response_record(cp1252_page, [f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"]),
        make_response_record(
            b'<meta charset="windows-1252">' + cp1252_page,
            [f"{HTML_CONTENT_TYPE}; charset=no-such"],
        ),
        make_response_record(
            PAGE.decode().encode("utf-16"), [f"{HTML_CONTENT_TYPE}; charset=utf-8"]
        ),
        make_response_record(
            PAGE,
            [f"{HTML_CONTENT_TYPE}; charset=hex"],
            Payload_Digest=f"sha256:{hashlib.sha256(PAGE).hexdigest()}",
        ),
        make_response_record(PAGE, []),
        make_response_record(TEXT.encode(), ["content-type: TEXT/plain"]),
    ]
    conversions = [
        row
        for row in collect_derived_records(spark, *sources)
        if row.warc_type == "conversion"
    ]
    assert [
        (parse_record(bytes(row.record)).body.decode(), row.problem)
        for row in conversions
    ] == [(TEXT, None)] * 9


@pytest.mark.parametrize(
    ("source", "outcome"),
    [
        (None, [(None, "not a WARC record")]),
        (b"\xff\xfe", [(None, "not a WARC record")]),
        (make_response_record()[:-20], [(None, "record is cut short")]),
        (make_response_record(Type="request"), []),
        (
            make_response_record(b"\x89PNG", ["Content-Type: image/png"]),
            [("metadata", None)],
        ),
        (
            make_response_record(b"", Record_ID=None, Date=None),
            [("metadata", None), ("conversion", None)],
        ),
        (
            make_response_record(PAGE, [HTML_CONTENT_TYPE, "Content-Encoding: br"]),
            [("metadata", "cannot undo content coding br")],
        ),
        (
            make_response_record(
                gzip.compress(b"a" * 5000),
                [HTML_CONTENT_TYPE, "Content-Encoding: gzip"],
            ),
            [("metadata", "payload inflates to more than 1000 bytes")],
        ),
        (
            make_response_record(Block_Digest=digest(b"other")),
            [
                ("metadata", "block digest does not hold"),
                ("conversion", "block digest does not hold"),
            ],
        ),
    ],
    ids=[
        "null",
        "no record",
        "cut",
        "request",
        "image",
        "bare",
        "unknown coding",
        "bomb",
        "false digest",
    ],
)
def test_edge_case_records_yield_expected_types_and_errors(spark, source, outcome):
    assert [
        (row.warc_type, row.problem)
        for row in collect_derived_records(spark, source, max_inflated_bytes=1000)
    ] == outcome


def test_large_page_conversion_is_complete_and_deterministic(spark):
    source = make_response_record(b"<p>word " * 200_000)
    first, second = (
        row
        for row in collect_derived_records(spark, source, source)
        if row.warc_type != "metadata"
    )
    assert (
        first == second
        and parse_record(bytes(first.record)).body.split() == [b"word"] * 200_000
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert collect_derived_records(spark) == []
    assert "Exchange" not in physical_plan(
        derive_records(records(spark, [make_response_record()]))
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archive_round_trip_preserves_records(spark, tmp_path, compression):
    rng = random.Random(1)
    nested = make_response_record(make_response_record() * 3)
    rows = [
        nested,
        *[make_response_record(rng.randbytes(rng.randrange(300))) for _ in range(50)],
        format_record([], b""),
    ]
    rows += [make_response_record(b"ends with\r\n\r\n"), nested]
    write_archives(
        records(spark, [*rows, None]), str(tmp_path / "out"), compression=compression
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = read_archives(spark, str(tmp_path / "out")).collect()
    assert sorted(bytes(row.record) for row in actual) == sorted(rows)


def test_reads_split_uncompressed_files_and_multi_member_gzip(spark, tmp_path):
    rows = [make_response_record(b"page %d" % i) for i in range(200)]
    (tmp_path / "a.warc").write_bytes(b"".join(rows))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, rows)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert sorted(
            bytes(row.record) for row in read_archives(spark, str(tmp_path)).collect()
        ) == sorted(rows * 2)


def test_truncated_record_does_not_affect_subsequent_records(spark, tmp_path):
    nested = format_record([("WARC-Type", "resource")], make_response_record() * 2)
    (tmp_path / "a.warc").write_bytes(
        make_response_record(b"x" * 5000)[:-4000]
        + b"\r\n\r\n"
        + make_response_record()
        + nested
        + make_response_record()
    )
    rows = derive_records(read_archives(spark, str(tmp_path))).collect()
    assert [row.problem for row in rows] == [
        "record is cut short",
        None,
        None,
        None,
        None,
    ]
