"""All pages and records are made up, and some are damaged on purpose."""

import gzip
import json

import pytest

from hirelake.llm.html_text import parse_html
from hirelake.llm.warc import build_derivatives, read_archives, write_archives
from hirelake.llm.warc_records import digest, parse_record, write_record
from tests.llm.corpus import create_documents_df
from tests.support import assert_rows_equal

SAMPLE_HTML = """<!DOCTYPE html><title>Caf&eacute;</title><META name=author content='A > B'>
<script>var end = "</p>";</script><!-- <p>hidden --><h1>Menu</h1>
<p>Tea &amp;\n <a href="/c?a=1&amp;b">ca<b>ke</b></a><br>1 < 2"""


def make_response_record(
    body, *http_headers, name="a", kind="response", payload_digest=None
):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:example:{name}>"),
        ("WARC-Date", "2024-01-01T00:00:00Z"),
        ("WARC-Target-URI", f"https://example.com/{name}"),
        ("WARC-Payload-Digest", payload_digest or digest(body)),
    ]
    return write_record(headers, block)


def records(spark, *raw_records):
    return create_documents_df(
        spark, *((record,) for record in raw_records), schema="record binary"
    )


def test_parse_html_extracts_visible_text_links_and_metadata():
    text, title, links, meta_tags = parse_html(SAMPLE_HTML)
    assert (text, title) == ("Menu\nTea & cake\n1 < 2", "Café")
    assert links == [{"tag": "a", "url": "/c?a=1&b"}]
    assert meta_tags == [{"name": "author", "content": "A > B"}]


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", "<script>", '<a b="', "<a b= "])
def test_parses_unclosed_markup_in_linear_time(unclosed):
    assert parse_html("kept" + unclosed * 200_000).text == "kept"


def test_empty_payload_digest_matches_known_value():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derivatives_are_linked_and_preserve_source_headers(spark):
    raw = make_response_record(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
    )
    rows = build_derivatives(records(spark, raw)).sort("warc_type").collect()
    source, conversion, metadata = map(
        parse_record, [raw, *(bytes(row.record) for row in rows)]
    )
    for derived in (conversion, metadata):
        assert derived.header("WARC-Refers-To") == "<urn:example:a>"
        assert derived.header("WARC-Block-Digest") == digest(derived.body)
        assert derived.header("WARC-Source-Payload-Digest") == digest(
            SAMPLE_HTML.encode()
        )
        for name in ("WARC-Date", "WARC-Target-URI"):
            assert derived.header(name) == source.header(name)
    assert (
        metadata.header("WARC-Concurrent-To") == rows[0].record_id != rows[1].record_id
    )
    assert conversion.body == b"Menu\nTea & cake\n1 < 2" and all(
        row.source_intact for row in rows
    )
    metadata_payload = json.loads(metadata.body)
    assert metadata_payload["warc_headers"] == list(map(list, source.headers))
    assert metadata_payload["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]


def test_decompresses_and_decodes_http_bodies(spark):
    compressed = gzip.compress("é".encode("latin-1"))
    chunked = b"3\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    encoding_headers = ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]
    raw_records = [
        make_response_record(
            chunked,
            *encoding_headers,
            "content-type: text/html;\r\n charset=ISO-8859-1",
        ),
        make_response_record('<meta charset="koi8-r">да'.encode("koi8-r")),
        make_response_record(b"<b>\xff", "Content-Type: text/plain; charset=nonsense"),
        make_response_record(b"<p>long" * 300_000),
        make_response_record(b""),
    ]
    rows = (
        build_derivatives(records(spark, *raw_records))
        .filter("warc_type = 'conversion'")
        .collect()
    )
    texts = {parse_record(bytes(row.record)).body.decode() for row in rows}
    assert texts == {"é", "да", "<b>�", "\n".join(["long"] * 300_000), ""}


def test_handles_malformed_and_edge_case_records(spark):
    raw_records = [
        None,
        make_response_record(b"cut short")[:-9],
        make_response_record(b"", kind="request"),
        make_response_record(
            b"\x89PNG", "Content-Type: image/png", payload_digest=digest(b"other")
        ),
        *[make_response_record(b"no gzip", "Content-Encoding: gzip")] * 2,
    ]
    derived_df = build_derivatives(records(spark, *raw_records))
    assert_rows_equal(
        derived_df.select("warc_type", "source_intact", "problem"),
        [
            (None, None, "no WARC record"),
            (None, None, "the block does not have its stated length"),
            ("metadata", False, None),
            *[("metadata", True, "damaged or oversized compressed body")] * 2,
        ],
    )
    assert derived_df.select("record_id").dropna().distinct().count() == 2
    assert build_derivatives(records(spark)).count() == 0


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip_byte_for_byte(spark, tmp_path, compression):
    raw_records = [
        make_response_record(bytes(range(256)) * size + b"\r\n" * size, name=size)
        for size in range(9)
    ]
    raw_records.append(
        make_response_record(b"".join(raw_records[:2]), name="an archive in an archive")
    )
    write_archives(
        records(spark, *raw_records, None).coalesce(2), str(tmp_path / "a"), compression
    )
    assert_rows_equal(
        read_archives(spark, str(tmp_path / "a")), [(record,) for record in raw_records]
    )


def test_record_containing_large_nested_archive_is_not_split(spark, tmp_path):
    inner = write_record([("WARC-Type", "resource")], b"x" * 500)
    outer = write_record([("WARC-Type", "resource")], inner * 25_000)
    (tmp_path / "nested.warc.gz").write_bytes(gzip.compress(inner + outer + inner))
    assert_rows_equal(
        read_archives(spark, str(tmp_path)), [(inner,), (outer,), (inner,)]
    )
