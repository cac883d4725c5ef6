"""WARC processing tests. All records and pages, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from caudal.llm.html_text import parse_html
from caudal.llm.warc import derive_records, read_warc, write_warc
from caudal.session import create_small_df
from tests.helpers import get_query_plan, to_sorted_tuples
from tests.llm.corpora import assert_clashing_columns_preserved, with_clashing_columns

PAGE_HTML = """<!DOCTYPE html><html><head><title>Agua &amp; río</title><meta name=lang content='es'>
<script src="/a.js">var p = "</p>";</script><style>p {}</style></head><body><!-- <p>no</p> -->
<h1>Un  <b>tí</b>tulo</h1><P title="a>b">1 < 2<br>see <a href="/x?a=1&amp;b=2">this</a>
<table><tr><td>a<td>b</table>"""
TEXT = "Agua & río\nUn título\n1 < 2\nsee this\na b"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block, warc_type="response", more=""):
    return (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{len(block)}>\r\n"
        "WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://example.org/ñ\r\n"
        f"{more}content-length: {len(block)}\r\n\r\n"
    ).encode() + block


def make_response_record(body, headers="Content-Type: text/html\r\n"):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n".encode() + body
    digest_headers = (
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
    )
    return record(block, more=digest_headers)


def table(spark, records):
    return create_small_df(spark, list(enumerate(records)), "n int, record binary")


def opened(data):
    header, _, block = data.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]),
        block,
    )


def test_derived_records_reference_response_and_preserve_content(spark):
    headers = "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c\r\n"
    source_record = make_response_record(PAGE_HTML.encode(), headers)
    derived_df = derive_records(table(spark, [source_record]))
    rows = derived_df.collect()
    (source_fields, _), (metadata_fields, metadata_json), (conversion_fields, text) = (
        map(opened, [source_record, *(row.record for row in rows)])
    )
    for row, fields, block in zip(
        rows, (metadata_fields, conversion_fields), (metadata_json, text)
    ):
        assert (
            fields["WARC-Refers-To"] == row.refers_to == source_fields["WARC-Record-ID"]
        )
        assert fields["WARC-Block-Digest"] == row.block_digest == sha1(block)
        assert int(fields["Content-Length"]) == len(block) and row.digests_match
        for name in (
            "Date",
            "Target-URI",
            "Source-Block-Digest",
            "Source-Payload-Digest",
        ):
            assert (
                fields[f"WARC-{name}"]
                == source_fields[f"WARC-{name.removeprefix('Source-')}"]
            )
    assert [metadata_fields["WARC-Type"], conversion_fields["WARC-Type"]] == [
        "metadata",
        "conversion",
    ]
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != rows[0].record_id
    )
    assert text.decode() == TEXT

    envelope = json.loads(metadata_json)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert dict(envelope["WARC-Header-Metadata"]) == source_fields
    assert http_metadata["Headers"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a"],
        ["Vary", "b, c"],
    ]
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Agua & río", "Metas": [{"name": "lang", "content": "es"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "/a.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2"},
        ],
    }
    assert "Exchange" not in get_query_plan(derived_df)


def test_bodies_are_dechunked_decompressed_and_decoded(spark):
    gzipped = gzip.compress("<p>año".encode())
    chunked_body = b"5\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    records = [
        make_response_record(
            chunked_body, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"
        ),
        make_response_record(
            "año".encode("latin-1"),
            'Content-Type: text/plain; charset="ISO-8859-1"\r\n',
        ),
        make_response_record("<meta charset=windows-1252>año".encode("cp1252")),
        make_response_record(
            "año".encode(), "Content-Type: text/html; charset=no-such\r\n"
        ),
    ]
    conversion_rows = (
        derive_records(table(spark, records))
        .filter("warc_type = 'conversion'")
        .collect()
    )
    assert [opened(row.record)[1].decode() for row in conversion_rows] == ["año"] * 4


def test_handles_edge_case_and_corrupt_records(spark):
    valid_record = make_response_record(b"<p>fine")
    records = [
        None,
        b"",
        valid_record[:-1],
        valid_record + b"extra",
        record(b"GET /", "request"),
        make_response_record(b""),
    ]
    records += [
        make_response_record(b"\x89PNG", "Content-Type: image/png\r\n"),
        record(b"no http"),
    ]
    records += [
        make_response_record(b"plain", "Content-Encoding: gzip\r\n"),
        valid_record.replace(b"fine", b"fake"),
    ]
    derived_df = derive_records(table(spark, records))
    assert to_sorted_tuples(
        derived_df.select("n", "warc_type", "digests_match", "problem")
    ) == [
        (0, None, None, "no WARC header"),
        (1, None, None, "no WARC header"),
        (2, None, None, "block cut short"),
        (3, None, None, "bytes after the block"),
        (5, "conversion", True, None),
        (5, "metadata", True, None),
        (6, "metadata", True, None),
        (7, "metadata", None, "no HTTP header"),
        (8, "metadata", True, "compressed body is broken or too large"),
        (9, "conversion", False, None),
        (9, "metadata", False, None),
    ]


def test_duplicate_large_pages_empty_input_and_clashing_columns(spark):
    large_record = make_response_record(b"<p>many words</p>" * 200_000)
    records_df = with_clashing_columns(
        table(spark, [large_record, large_record]), "problem", "derived"
    )
    derived_df = derive_records(records_df)
    first, second = derived_df.filter(
        "warc_type = 'conversion' AND problem IS NULL"
    ).collect()
    assert (
        first.record == second.record and first.record.count(b"many words") == 200_000
    )
    assert_clashing_columns_preserved(derived_df)
    assert derive_records(table(spark, [])).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    nested_record = make_response_record(b"inner") + b"\r\n\r\n"
    records = [
        make_response_record(body)
        for body in (bytes(range(256)), nested_record * 3, b"", b"end\r\n")
    ]
    write_warc(table(spark, [*records, None]), str(tmp_path / "out"), compression)
    (part_file,) = (tmp_path / "out").glob("part-*")
    data = (
        gzip.decompress(part_file.read_bytes())
        if compression == "gzip"
        else part_file.read_bytes()
    )
    assert data == b"".join(record_bytes + b"\r\n\r\n" for record_bytes in records)
    assert [
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ] == records


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_response_record(b"first"),
        record(b"x" * 2**24),
        make_response_record(b"last"),
    ]
    write_warc(table(spark, records), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = part_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [
        record_bytes + b"\r\n\r\n" for record_bytes in records
    ]
    assert [row.record for row in read_warc(spark, str(part_file)).collect()] == records


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_empty_archive_round_trip(spark, tmp_path, compression):
    write_warc(table(spark, [None]), str(tmp_path / "out"), compression)
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_reads_multi_member_gzip_file(spark, tmp_path):
    records = [
        record(b"crawler: test", "warcinfo"),
        make_response_record(PAGE_HTML.encode()),
    ]
    members = [gzip.compress(record_bytes + b"\r\n\r\n") for record_bytes in records]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    assert (
        derive_records(read_warc(spark, str(tmp_path))).filter("digests_match").count()
        == 2
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "</title", "&#9", "9"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start = time.process_time()
    parse_html("&#" + piece * 100_000)
    assert time.process_time() - start < 2
