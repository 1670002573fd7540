"""Tests for WARC archives: lossless round trips and payloads that look like WARC records."""

import base64
import gzip
import hashlib
from http.client import parse_headers

import pyarrow.parquet as pq
import pytest

from rollcall.llm import queries, warc
from rollcall.llm.warc_format import encode_record
from tests.llm.corpus import (
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# A synthetic, well-formed record to embed in the payloads of other records.
DECOY_RECORD = encode_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", compress=False
)


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip(spark, tmp_path, compress):
    pages = [
        (1, "http://a.example/1", "<p>same ž</p>"),
        (9, "http://a.example/9", "<p>same ž</p>"),
        (None, None, "<p>same ž</p>"),
        (2, "http://a.example/\r\nWARC-Type: forged", None),
        (3, "", ""),
        (
            4,
            "http://a.example/4",
            DECOY_RECORD.decode() * 400 + "WARC/1.1\r\nContent-Length: 0",
        ),
        (5, "http://a.example/5", generate_text("long", 30_000)),
        *[(6, "http://a.example/6", "twice")] * 2,
        *((i, f"http://b.example/{i}", generate_text(i, 300)) for i in range(10, 40)),
    ]
    pages_df = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA))
    archive_dir = f"{tmp_path}/a crawl"
    assert warc.write_archives(pages_df, archive_dir, compress=compress) == len(pages)
    records_df = warc.read_archives(spark, archive_dir, split_bytes=16_000)

    revisits = {1: 9, None: 9, 2: 3}
    assert to_sorted_tuples(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    ) == to_sorted_tuples(
        (page_id, (html or "").encode())
        for page_id, _, html in pages
        if page_id not in revisits
    )
    record_types = {False: "response", True: "revisit"}
    assert to_sorted_tuples(
        warc.describe_captures(records_df).drop("url")
    ) == to_sorted_tuples(
        (
            page_id,
            len((html or "").encode()),
            _digest(html),
            record_types[page_id in revisits],
            revisits.get(page_id),
        )
        for page_id, _, html in pages
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def _read_sequentially(path):
    """Read an archive from start to end, yielding each record's headers and payload."""
    with gzip.open(path) as file:
        while version := file.readline():
            headers = parse_headers(file)
            block = file.read(int(headers["Content-Length"]))
            assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            yield headers, block.split(b"\r\n\r\n", 1)[1]


def test_split_read_matches_sequential_read(spark, tmp_path):
    pages = [
        (i, f"u{i}", DECOY_RECORD.decode() * (i % 3) + generate_text(i % 40, 99))
        for i in range(200)
    ]
    warc.write_archives(table(spark, pages, PAGES_SCHEMA), str(tmp_path))
    expected = [
        (
            int(headers["Page-ID"]),
            headers["WARC-Type"],
            headers["WARC-Record-ID"],
            headers["WARC-Refers-To"],
            payload,
        )
        for path in tmp_path.glob("*.warc.gz")
        for headers, payload in _read_sequentially(path)
    ]
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=20_000)
    columns = "page_id", "record_type", "record_id", "refers_to", "payload"
    assert len(expected) == 200 and to_sorted_tuples(
        records_df, *columns
    ) == to_sorted_tuples(expected)


def test_round_trip_query_matches_sample_pages_grouped_by_html(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    last_id_by_html = {page["html"]: page["page_id"] for page in pages}
    assert to_sorted_tuples(
        queries.archive_round_trip(spark, data_dir).drop("url")
    ) == to_sorted_tuples(
        (page_id, len(html.encode()), _digest(html))
        + (
            ("response", None)
            if last_id_by_html[html] == page_id
            else ("revisit", last_id_by_html[html])
        )
        for page_id, _, html in map(dict.values, pages)
    )


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(i, "u", "ab" if i < 2 else "abc") for i in range(4)], PAGES_SCHEMA
    )
    warc.write_archives(pages_df, str(tmp_path), revisit_from=3)
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        warc_bytes.count(b"WARC-Type: response"),
        warc_bytes.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_reads_nested_archives_as_payload_and_reports_corrupt_records(spark, tmp_path):
    # Synthetic inputs: a nested archive, plus truncated, malformed and empty files.
    inner = gzip.compress(DECOY_RECORD) * 5
    outer = gzip.compress(
        encode_record({"WARC-Type": "resource"}, inner, False), compresslevel=0
    )
    (tmp_path / "nested.warc.gz").write_bytes(outer * 2)
    (tmp_path / "cut.warc").write_bytes((DECOY_RECORD * 5)[:-9])
    (tmp_path / "junk.warc").write_bytes(b"junk" + DECOY_RECORD)
    (tmp_path / "empty.warc").touch()
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=150)
    assert to_sorted_tuples(
        records_df, "record_type", "offset", "payload"
    ) == to_sorted_tuples(
        [("resource", i * len(outer), inner) for i in range(2)]
        + [("response", i * len(DECOY_RECORD), b"decoy") for i in range(4)]
        + [("unreadable", 4 * len(DECOY_RECORD), None), ("unreadable", 0, None)]
    )


def test_empty_table(spark, tmp_path):
    assert warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert (
        warc.describe_captures(warc.read_archives(spark, str(tmp_path))).collect() == []
    )
