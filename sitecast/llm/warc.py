"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder. ``bundles`` holds ``.warc.zst`` files whose frames each contain complete records, and the
Parquet table ``index`` maps every record id to its bundle, frame and offset within that frame, so reading a record
decompresses only one frame. Payloads are deduplicated: pages with a duplicate payload become revisit records.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sitecast.llm.batches import SLICE_BYTES, prepare_executors, slice_text_batches
from sitecast.llm.expressions import normalize_text
from sitecast.llm.seekable import CorruptArchiveError, SeekableReader, SeekableWriter
from sitecast.llm.storage import (
    commit_index,
    open_file,
    qualify_path,
    read_index,
    write_file,
)
from sitecast.operators.joins import lookup_join
from sitecast.session import checkpoint

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

# The WARC standard's profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**27,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Archive the pages in a new ``folder`` and return its index. Sizes refer to uncompressed records.

    The payload is the UTF-8 encoded HTML, or empty for null HTML. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the greatest (id, URL) becomes the response and the rest become revisits; nulls
    sort first. Each page is one record in one frame, regardless of size. Rows are deduplicated on id, URL and payload.
    A null or empty URL is written as ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Other columns are ignored, and empty input gives an empty index.
    """
    spark = pages.sparkSession
    prepare_executors(spark)
    root = qualify_path(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = SeekableWriter(frame_bytes, level)
        entries = []
        for capture in (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        ):
            fields, record = _format_record(capture, warc_date)
            entries.append(
                (
                    fields["WARC-Record-ID"],
                    capture["page"]["id"],
                    fields["WARC-Type"],
                    *writer.add(record),
                )
            )
            if writer.bytes_added >= bundle_bytes:
                yield _store_bundle(root, writer, entries)
                writer = SeekableWriter(frame_bytes, level)
                entries = []
        if entries:
            yield _store_bundle(root, writer, entries)

    page = struct(
        col(id_column).cast("long").alias("id"),
        col(url_column).cast("string").alias("url"),
    )
    captures = pages.select(
        page.alias("page"), normalize_text(html_column).alias("text")
    )
    return commit_index(
        _mark_revisits(captures, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ),
        root,
    )


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read all records in an archive and verify their digests. Revisits have null ``payload`` and ``payload_bytes``.

    Raises ``CorruptArchiveError`` in any task that reads a corrupt bundle.
    """
    prepare_executors(spark)
    root = qualify_path(spark, folder)
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
            with open_file(f"{root}/bundles/{name}") as file:
                reader = SeekableReader(file)
                for frame in map(reader.frame, range(len(reader))):
                    offset = 0
                    while offset < len(frame):
                        record, offset = _parse_record(frame, offset)
                        yield record

    # Bundle names are tiny, so without an explicit partition count Spark would coalesce them into one task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bundles = (
        read_index(spark, root).select("bundle").distinct().repartition(num_partitions)
    )
    return bundles.mapInArrow(
        lambda batches: _to_record_batches(read_records(batches), schema),
        from_arrow_schema(schema),
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Look up records by ``record_id``, reading only the frames that contain them. Output matches ``read_warc``.

    Requested ids are deduplicated, and unknown ids are ignored.
    """
    spark = record_ids.sparkSession
    prepare_executors(spark)
    root = qualify_path(spark, folder)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for name, bundle_entries in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("bundle"),
        ):
            with open_file(f"{root}/bundles/{name}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    yield from (
                        _parse_record(frame, entry["offset"])[0]
                        for entry in frame_entries
                    )

    locations = read_index(spark, root).join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    sorted_locations = (
        locations.select("bundle", "frame", "offset")
        .repartition("bundle")
        .sortWithinPartitions("bundle", "frame")
    )
    return sorted_locations.mapInArrow(
        lambda batches: _to_record_batches(read_records(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add the response's page id as ``refers_to``."""
    payload_columns = [
        column for column in ("payload_bytes", "payload") if column in records.columns
    ]
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias("source_record"),
        struct("page_id", *payload_columns).alias("source"),
    )
    # Join each response to itself to avoid skew on a null join key.
    keyed = records.withColumn(
        "source_record", coalesce("refers_to_record", "record_id")
    )
    resolved_columns = {column: col(f"source.{column}") for column in payload_columns}
    refers_to = when(col("record_type") == "revisit", col("source.page_id"))
    joined = keyed.join(responses, "source_record", "left")
    return joined.withColumns({**resolved_columns, "refers_to": refers_to}).drop(
        "source_record", "source"
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate payloads, returning ``page``, ``sha1``, and either the ``text`` or a revisit's ``original`` page.

    Map-side aggregation combines duplicates, so each task shuffles a given payload at most once.
    """
    payload = col("text").cast("binary")
    # WARC records SHA-1 digests, but SHA-1 is vulnerable to collisions, so deduplicate on SHA-256.
    keyed = pages.withColumns(
        {
            "sha1": unhex(F.sha1(payload)),
            "content": struct(
                unhex(sha2(payload, 256)).alias("sha256"),
                when(octet_length(payload) < min_revisit_bytes, col("page")).alias(
                    "unshared"
                ),
            ),
        }
    )
    responses = keyed.groupBy("content").agg(
        F.max(struct("page", "sha1", "text")).alias("last")
    )
    visits = checkpoint(keyed.select("content", "page", "sha1").distinct())
    originals = visits.groupBy("content").agg(F.max("page").alias("original"))
    revisits = lookup_join(visits, originals, ["content"]).where(
        col("page") != col("original")
    )
    return responses.select("last.*").unionByName(
        revisits.select("page", "sha1", lit("").alias("text"), "original"),
        allowMissingColumns=True,
    )


def _format_record(capture: dict, warc_date: str) -> tuple[dict, bytes]:
    page = capture["page"]
    original = capture["original"]
    sha1 = capture["sha1"]
    payload = capture["text"].encode()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": None if original else len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, sha1),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, sha1),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return fields, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(page: dict, sha1: bytes) -> str:
    name = f"{page['id']} {sha1.hex()} {page['url']!r}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"] or _NO_URL)


def _store_bundle(
    root: str, writer: SeekableWriter, entries: list[tuple]
) -> pa.RecordBatch:
    chunks = writer.finish()
    digest = xxhash.xxh3_128()
    for chunk in chunks:
        digest.update(chunk)
    name = f"{digest.hexdigest()}.warc.zst"
    write_file(f"{root}/bundles/{name}", chunks)
    record_ids, page_ids, record_types, frames, offsets = map(
        list, zip(*entries, strict=True)
    )
    return pa.record_batch(
        [record_ids, page_ids, record_types, [name] * len(entries), frames, offsets],
        schema=_INDEX_SCHEMA,
    )


def _parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    header_end = frame.find(_BLANK_LINE, offset)
    if header_end < 0 or not frame.startswith(b"WARC/1.", offset):
        raise CorruptArchiveError(f"No record starts at offset {offset} of a frame")
    fields = dict(
        line.split(": ", 1)
        for line in frame[offset:header_end].decode().split("\r\n")[1:]
    )
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        frame[block_start:block_end].partition(_BLANK_LINE)[2]
        if fields["WARC-Type"] == "response"
        else None
    )
    is_digest_valid = (
        payload is None
        or base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
    )
    if not is_digest_valid or not frame.startswith(_BLANK_LINE, block_end):
        raise CorruptArchiveError(
            f"Record {fields['WARC-Record-ID']} does not match its length or digest"
        )
    record = {
        "record_id": fields["WARC-Record-ID"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
    return record, block_end + len(_BLANK_LINE)


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += (
            len(record["url"])
            + len(record["record_id"])
            + (record["payload_bytes"] or 0)
        )
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
