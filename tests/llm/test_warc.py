import io
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from sitecast.llm.seekable import CorruptArchiveError, SeekableReader, SeekableWriter
from sitecast.llm.warc import fetch_records, read_warc, resolve_revisits, write_warc
from sitecast.session import small_frame
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

# Synthetic payload that mimics the boundary between two WARC records.
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def pages(spark, rows):
    df = small_frame(spark, rows, "page_id long, url string, html string").repartition(
        3
    )
    return df.selectExpr("*", "1 AS text", "2 AS page", "3 AS sha1", "4 AS original")


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_and_revisit_records_refer_to_last_duplicate(
    spark, tmp_path, min_revisit_bytes
):
    payloads = [
        *EDGE_CASE_TEXTS,
        FAKE_RECORD_HEADER,
        generate_text(random.Random(1), 300_000),
    ] * 2 + ["<p>hot</p>"] * 50
    rows = [(i, f"http://example.com/{i}", html) for i, html in enumerate(payloads)]
    write_warc(
        pages(spark, rows),
        str(tmp_path),
        min_revisit_bytes,
        frame_bytes=2000,
        bundle_bytes=10_000,
    )
    records = {
        row.page_id: row
        for row in resolve_revisits(read_warc(spark, str(tmp_path))).collect()
    }
    assert len(records) == len(rows) == len({row.record_id for row in records.values()})
    last_id_by_html = {html or "": page_id for page_id, _, html in rows}
    for page_id, url, html in rows:
        record = records[page_id]
        payload = (html or "").encode()
        last_id = last_id_by_html[html or ""]
        assert (record.url, record.payload, record.payload_bytes) == (
            url,
            payload,
            len(payload),
        )
        is_revisit = last_id != page_id and len(payload) >= min_revisit_bytes
        assert (record.record_type, record.refers_to) == (
            ("revisit", last_id) if is_revisit else ("response", None)
        )


def test_handles_null_or_duplicate_ids_and_invalid_urls(spark, tmp_path):
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (1, "", "x"),
        (2, "http://example.com/é a\r\nWARC-Type: no", "y"),
    ]
    write_warc(
        pages(spark, [*rows, (2, "http://example.com/", "y")]),
        str(tmp_path / "a folder"),
    )
    records_df = resolve_revisits(read_warc(spark, str(tmp_path / "a folder"))).select(
        "page_id", "url", "refers_to"
    )
    assert sorted(map(tuple, records_df.collect()), key=str) == [
        (1, "about:blank", None),
        (2, "http://example.com/", 2),
        (2, "http://example.com/é%20a%0D%0AWARC-Type:%20no", None),
        (None, "about:blank", 1),
    ]


def test_bundle_is_standard_zstd_compressed_warc(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    entry = write_warc(
        pages(spark, [(1, "http://example.com/", "abc")]),
        str(tmp_path),
        captured_at=captured_at,
    ).first()
    stream = io.BytesIO((tmp_path / "bundles" / entry.bundle).read_bytes())
    assert zstandard.ZstdDecompressor().stream_reader(
        stream, read_across_frames=True
    ).read().decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {entry.record_id}\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n"
        "WARC-Target-URI: http://example.com/\r\nWARC-Page-ID: 1\r\n"
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 81\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )


def test_fetch_records_reads_only_required_frames(spark, tmp_path):
    rows = [(i, None, f"page {i}") for i in range(200)]
    index_df = write_warc(pages(spark, rows), str(tmp_path), frame_bytes=2000)
    # Corrupt the first frame of each bundle so that reading it fails.
    for bundle in (tmp_path / "bundles").iterdir():
        bundle.write_bytes(bytes(40) + bundle.read_bytes()[40:])
    requested_df = index_df.filter("frame > 0 AND page_id % 3 = 0")
    fetched = (
        fetch_records(requested_df.union(requested_df), str(tmp_path))
        .select("page_id", "payload")
        .collect()
    )
    assert (
        sorted(fetched)
        == sorted(
            (row.page_id, f"page {row.page_id}".encode())
            for row in requested_df.collect()
        )
        != []
    )
    with pytest.raises(PythonException, match="Frame 0 is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_raises_on_truncated_archive():
    writer = SeekableWriter(frame_bytes=4, level=1)
    assert [writer.add(record) for record in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    content = b"".join(writer.finish())
    assert SeekableReader(pa.BufferReader(content)).frame(1) == b"f"
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptArchiveError):
            SeekableReader(pa.BufferReader(truncated))


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_warc(pages(spark, []), str(tmp_path)).collect()
        == read_warc(spark, str(tmp_path)).collect()
        == []
    )
