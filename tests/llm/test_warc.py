"""The pages in this file are synthetic test data; some deliberately mimic WARC record boundaries."""

from __future__ import annotations

import base64
import gzip
import hashlib
import shutil

import pytest
from pyspark.errors import PythonException

from monthbook.llm import queries
from monthbook.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_index,
    read_warc,
    write_warc,
)
from monthbook.llm.warc_records import parse_record
from tests.llm.texts import index_by_id, generate_text, sample
from tests.support import to_multiset, values

PAGE_SCHEMA = "page_id long, url string, html string, payload string, original string"


def payload_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_warc_record(record_type: str, block: bytes, *extra_headers: str) -> bytes:
    """Build a WARC record as a third-party tool might write it."""
    headers = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        "WARC-Record-ID: <urn:uuid:0>",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_payloads_round_trip_exactly(frame, tmp_path):
    pages = {
        5: "<p>é😀</p>",
        -2: "<p>é😀</p>",
        3: None,
        4: "",
        6: "\r\n\r\nWARC/1.1\r\n\0",
        7: generate_text(1, 900_000),
    }
    urls = [
        None,
        "",
        "http://a.example/é b\r\nWARC-Type: x",
        *["http://a.example/?q=%20"] * 3,
    ]
    rows = [(page_id, url, html) for (page_id, html), url in zip(pages.items(), urls)]
    pages_df = frame(PAGE_SCHEMA, *rows, rows[0], (None, "u", "no id")).repartition(3)
    output_dir = str(tmp_path / "out put")
    records = index_by_id(
        read_warc(write_warc(pages_df, output_dir), output_dir), "page_id"
    )
    assert {
        page_id: row.refers_to for page_id, row in records.items()
    } == dict.fromkeys(pages) | {5: -2, 4: 3}
    for page_id, html in pages.items():
        row, payload = records[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            payload_digest(html),
        )
        assert (row.record_type, row.payload) == (
            ("revisit", None) if row.refers_to else ("response", payload)
        )
    assert [records[page_id].url for page_id in (5, 3, 7)] == [
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x",
        "http://a.example/?q=%20",
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(frame, tmp_path):
    pages_df = frame(PAGE_SCHEMA, *((i, "u", "é" * (i // 2)) for i in range(6)))
    index_df = write_warc(pages_df, str(tmp_path), min_revisit_bytes=4)
    assert values(index_df.filter("record_type = 'revisit'"), "page_id") == [5]


def test_archives_are_valid_gzip_and_fully_covered_by_index(frame, tmp_path):
    pages_df = frame(
        PAGE_SCHEMA, *((i, "u", generate_text(i, 50)) for i in range(20))
    ).coalesce(1)
    index_rows = (
        write_warc(pages_df, tmp_path.as_uri(), file_bytes=2000)
        .orderBy("offset")
        .collect()
    )
    files = list((tmp_path / "archives").iterdir())
    assert len(files) > 2
    for file in files:
        data, entries = file.read_bytes(), [
            entry for entry in index_rows if entry.file == file.name
        ]
        assert (
            b"".join(
                data[entry.offset : entry.offset + entry.length] for entry in entries
            )
            == data
        )
        assert gzip.decompress(data).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) == len(entries)


def test_reads_only_selected_records_and_raises_on_corruption(spark, frame, tmp_path):
    write_warc(
        frame(
            PAGE_SCHEMA, *((i, "u", generate_text(i, 50)) for i in range(9))
        ).coalesce(1),
        str(tmp_path),
    )
    index_df = read_index(spark, str(tmp_path))
    corrupt_entry = index_df.filter("page_id = 4").first()
    with (tmp_path / "archives" / corrupt_entry.file).open("r+b") as file:
        file.seek(corrupt_entry.offset + 50)
        file.write(bytes(9))
    assert to_multiset(
        read_warc(index_df.filter("page_id % 2 = 1"), str(tmp_path)), "page_id"
    ) == to_multiset([1, 3, 5, 7])
    with pytest.raises(PythonException):
        read_warc(index_df, str(tmp_path)).collect()


def test_rebuilt_index_matches_written_index(spark, frame, tmp_path):
    pages_df = frame(
        PAGE_SCHEMA,
        *((i, "<u>", generate_text(i % 7, 9 ** (i % 7))) for i in range(-2, 9)),
    )
    written_index_df = write_warc(pages_df, str(tmp_path / "written"), file_bytes=2000)
    shutil.copytree(tmp_path / "written" / "archives", tmp_path / "copied" / "archives")
    assert to_multiset(index_archives(spark, str(tmp_path / "copied"))) == to_multiset(
        written_index_df
    )


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    url = "http://a.example/"
    body = "<p>a\r\n\r\nb</p>"
    headers = (
        "Content-Type: application/http;msgtype=response",
        f"WARC-Target-URI: <{url}>",
    )
    records = [
        make_warc_record("warcinfo", b"software: made up"),
        make_warc_record(
            "response",
            b"HTTP/1.0 200 OK\nX-Odd: \xe9\n folded\nno colon\n\n" + body.encode(),
            *headers,
        ),
        make_warc_record(
            "revisit",
            b"",
            *headers,
            f"WARC-Payload-Digest: sha1:{payload_digest(body)}",
            "WARC-Refers-To: <urn:uuid:0>",
        ),
    ]
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "crawl 100%.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "archives" / "notes.txt").write_text("no archive")
    assert to_multiset(
        read_warc(index_archives(spark, str(tmp_path)), str(tmp_path))
    ) == to_multiset(
        [
            (
                None,
                None,
                "warcinfo",
                payload_digest("software: made up"),
                17,
                None,
                b"software: made up",
            ),
            (
                None,
                url,
                "response",
                payload_digest(body),
                len(body),
                None,
                body.encode(),
            ),
            (None, url, "revisit", payload_digest(body), None, None, None),
        ]
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "short.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", b"text"))[:-3]
    )
    with pytest.raises(PythonException, match="short.warc.gz cannot be indexed"):
        index_archives(spark, str(tmp_path))


@pytest.mark.parametrize(
    "member",
    [
        b"",
        b"text",
        make_warc_record("resource", b"text") * 2,
        make_warc_record("resource", b"text")[:-6],
    ],
)
def test_gzip_member_must_contain_exactly_one_record(member):
    with pytest.raises(ValueError, match="not exactly one"):
        parse_record(member)


def test_empty_archive_directory_returns_empty_index(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    assert index_archives(spark, str(tmp_path)).collect() == []


def test_coalesces_nearby_ranges_up_to_max_bytes():
    spans = [(0, 10), (12, 20), (30, 40), (40, 70), (70, 200)]
    assert list(coalesce_ranges(spans, max_gap=2, max_bytes=50)) == [
        spans[:2],
        spans[2:4],
        spans[4:],
    ]


def test_empty_input_returns_no_rows(frame, tmp_path):
    assert (
        read_warc(
            write_warc(frame(PAGE_SCHEMA), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )


def test_job_reports_payload_size_and_digest_for_sample_pages(spark, sample_dir):
    pages = sample("pages", "page_id", "html")
    records = to_multiset(
        queries.archived_pages(spark, sample_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert records == to_multiset(
        (page_id, len(html.encode()), payload_digest(html))
        for page_id, html in pages.items()
    )
