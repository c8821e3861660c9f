"""Tests for WARC files and their WAT/WET derivatives, using synthetic valid and malformed records."""

import base64
import gzip
import hashlib
import json
import random
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_tuples
from tillhouse.llm import warc
from tillhouse.llm.derivatives import build_derivatives, derive_records
from tillhouse.llm.pages import ParsedPage, parse_html, read_page

HTML = (
    "<!DOCTYPE html><html><head><title>Tea &amp; cake</title><style>p{}</style><script>t='</p>'</script></head>"
    "<body><!-- <p>no</p> --><h1>Caf&eacute;</h1><p title='a>b'>1 < 2,\n  <b>bo</b>ld<br>next"
    '<li><A class=x HREF="/menu?a=1&amp;copy=2">menu</A></body>'
)


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    record_id,
    payload,
    http_headers="Content-Type: text/html",
    warc_type="response",
    payload_digest=None,
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.org/{record_id}\r\n"
        f"WARC-Payload-Digest: {payload_digest or sha1(payload)}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def collect_derived_records(spark, records):
    df = make_df(spark, "record binary", [(record,) for record in records])
    return derive_records(
        df.withColumns(dict.fromkeys(["problem", "warc_type"], F.lit(1)))
    ).collect()


def test_parse_html_extracts_title_links_and_visible_text():
    assert parse_html(HTML) == ParsedPage(
        "Café\n1 < 2, bold\nnext\nmenu", "Tea & cake", ["/menu?a=1&copy=2"]
    )


@pytest.mark.parametrize(
    "unclosed", ["<!--", "<script>", "<a href='", '<p a="', "<", "<title", "<p a= "]
)
def test_unclosed_markup_parses_in_linear_time(unclosed):
    start_time = time.process_time()
    assert parse_html("seen" + unclosed * 100_000).text.startswith("seen")
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize(
    ("headers", "payload", "text"),
    [
        ("Content-Type: text/html; charset=ISO-8859-1", b"<p>caf\xe9", "café"),
        ("Server: x", b'<meta charset="cp1251">\xe4\xe0', "да"),
        ("Content-Type: text/plain; charset=unheard-of", b"<p> \xff", "<p> �"),
        ("Content-Encoding: gzip", gzip.compress(b"<p>packed", mtime=0), "packed"),
        (
            "Transfer-Encoding: chunked",
            b"3\r\n<p>\r\n4;x=1\r\nbits\r\n0\r\n\r\n",
            "bits",
        ),
        ("Transfer-Encoding: chunked", b"<p>joined already", "joined already"),
    ],
)
def test_payloads_are_decoded_according_to_headers(headers, payload, text):
    assert (
        read_page(
            warc.Message.parse(
                f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
            )
        ).text
        == text
    )


def test_derivatives_reference_source_and_preserve_headers_and_digests(spark):
    http_headers = (
        "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n  Path=/"
    )
    source = response(1, HTML.encode(), http_headers)
    rows = collect_derived_records(spark, [source])
    metadata, conversion = records = [warc.parse_record(row.record) for row in rows]

    for row, record in zip(rows, records):
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:test:1>"
        assert record.get("WARC-Target-URI") == "http://example.org/1"
        assert record.get("WARC-Date") == "2025-01-02T03:04:05Z"
        assert record.get("WARC-Block-Digest") == row.block_digest == sha1(record.body)
        assert (
            record.get("WARC-Refers-To-Payload-Digest")
            == row.source_digest
            == sha1(HTML.encode())
        )
    assert [record.get("WARC-Type") for record in records] == ["metadata", "conversion"]
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    assert conversion.body.decode() == parse_html(HTML).text

    wat_json = json.loads(metadata.body)
    assert wat_json["http"]["headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; Path=/"],
    ]
    assert [
        ": ".join(field) for field in wat_json["warc"]["headers"]
    ] == source.decode().split("\r\n")[1:7]
    assert wat_json["digests"]["payload"] == {
        "value": sha1(HTML.encode()),
        "holds": True,
    }


def test_edge_case_records_produce_expected_derivatives_and_errors(spark):
    records = [
        response(1, b""),
        response(1, b""),
        response(2, b"\x89PNG", "Content-Type: image/png"),
        response(3, b"not gzip", "Content-Encoding: gzip"),
        response(4, b"changed", payload_digest=sha1(b"original")),
        response(5, b"", warc_type="request"),
        response(6, b"<p>word " * 300_000),
        response(7, b"cut short")[:-9],
        None,
    ]
    rows = collect_derived_records(spark, records)
    assert Counter(
        (row.refers_to and row.refers_to[-2], row.warc_type, row.problem)
        for row in rows
    ) == {
        ("1", "metadata", None): 2,
        ("1", "conversion", None): 2,
        ("2", "metadata", None): 1,
        ("3", "metadata", "the gzip payload cannot be inflated"): 1,
        ("4", "metadata", "the payload digest is wrong"): 1,
        ("4", "conversion", "the payload digest is wrong"): 1,
        ("6", "metadata", None): 1,
        ("6", "conversion", None): 1,
        (None, None, "the record is cut short"): 1,
        (None, None, "not a WARC record"): 1,
    }
    assert rows[:2] == rows[2:4]
    assert max(len(row.record or b"") for row in rows) > 5 * 300_000
    assert collect_derived_records(spark, []) == []


def test_warc_files_round_trip_with_warc_like_payloads(spark, tmp_path):
    records = [response(i, response(0, b"\r\n\r\n" * i)) for i in range(40)]
    df = make_df(
        spark, "record binary", [(record,) for record in [*records, None]]
    ).repartition(3)
    warc.write_warc(df, str(tmp_path / "a crawl"))
    assert len(list((tmp_path / "a crawl").glob("*.warc.gz"))) == 3
    assert sorted(
        row.record for row in warc.read_warc(spark, str(tmp_path / "a crawl")).collect()
    ) == sorted(records)


def test_build_derivatives_writes_wat_and_wet_and_reports_corrupt_input(
    spark, tmp_path
):
    (crawl := tmp_path / "crawl").mkdir()
    (crawl / "plain.warc").write_bytes(
        response(1, b"<p>one") + b"stray line\r\n" + response(2, b"<p>two")
    )
    (crawl / "cut.warc.gz").write_bytes(
        gzip.compress(response(3, b"<p>three")) + gzip.compress(response(4, b"x"))[:40]
    )
    index_df = build_derivatives(spark, str(crawl), str(tmp_path / "out"))
    assert dict(collect_tuples(index_df.groupBy("warc_type").count())) == {
        "metadata": 3,
        "conversion": 3,
        None: 2,
    }

    def read_output_records(name):
        return [
            warc.parse_record(row.record)
            for row in warc.read_warc(spark, str(tmp_path / "out" / name)).collect()
        ]

    wet_records = read_output_records("wet")
    assert sorted(record.body for record in wet_records) == [b"one", b"three", b"two"]
    assert {r.get("WARC-Concurrent-To") for r in read_output_records("wat")} == {
        r.get("WARC-Record-ID") for r in wet_records
    }


def read_file_records(path, members):
    path.write_bytes(b"".join(members))
    batches = warc._read_files(iter([pa.record_batch({"path": [f"file:{path}"]})]))
    return [record for batch in batches for record in batch["record"].to_pylist()]


# Synthetic corruptions to apply to a gzip member.
CORRUPTIONS = {
    "header": lambda member: b"??" + member[2:],
    "content": lambda member: member[:30] + bytes(20) + member[50:],
    "checksum": lambda member: member[:-8] + bytes(4) + member[-4:],
    "cut": lambda member: member[: len(member) // 2],
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
@pytest.mark.parametrize("damaged", [0, 3, 6])
def test_corrupt_gzip_member_does_not_affect_other_records(tmp_path, damage, damaged):
    random_bytes = random.Random(0).randbytes
    records = [
        response(i, gzip.compress(random_bytes(40_000 * (i % 3)), mtime=0))
        for i in range(7)
    ]
    members = [gzip.compress(record, mtime=0) for record in records]
    members[damaged] = CORRUPTIONS[damage](members[damaged])
    actual = read_file_records(tmp_path / "crawl.warc.gz", members)
    assert [record for record in actual if record in records] == records[
        :damaged
    ] + records[damaged + 1 :]
    assert any(record not in records for record in actual)


def test_reads_records_across_gzip_member_boundaries_and_padding(tmp_path):
    records = [response(i, b"<p>word " * 30_000) for i in range(3)]
    data = b"".join(records)
    members = [
        gzip.compress(data[:7]),
        gzip.compress(b""),
        bytes(100_000),
        gzip.compress(data[7:]),
        bytes(9),
    ]
    assert read_file_records(tmp_path / "crawl.warc.gz", members) == records
    assert read_file_records(tmp_path / "empty.warc.gz", []) == []


def test_oversized_character_reference_preserves_surrounding_text():
    assert (
        parse_html(f"<p>a &#{'9' * 5000}; b &#{'0' * 5000}65; c").text
        == "a \ufffd b A c"
    )
