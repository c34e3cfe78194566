"""Read and write web archives (WARC 1.1, ISO 28500), with support for revisits, segments and chunked bodies.

The writer deduplicates payloads, stores each as an HTTP response with chunked transfer encoding, and splits
large records into segments. The reader accepts segments from any file in any order: it groups them by origin
ID, sorts them by segment number, validates the total length and decodes the body. Only segments are
shuffled; unsegmented records are decoded in the task that reads them.

All I/O uses Spark's built-in readers and writers, so any storage backend works and a failed task leaves
no partial archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, repeat
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kinrate.llm.batches import SLICE_SIZE, slice_by_size, text_bytes
from kinrate.operators.joins import lookup_join
from kinrate.runtime import files
from kinrate.runtime.scratch import discard, materialize

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2
# Line separator for Spark's text reader, which decompresses on the fly. A valid archive's last piece is a single LF.
PIECE_END = b"\r"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
INFLATE_BYTES = 1 << 13
ROW_OVERHEAD = 256
RENAMES_AT_ONCE = 32
MAX_MEMBER_BYTES = (1 << 24) - 1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"(?i)\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r")
INTEGER = re.compile("-?[0-9]{1,19}")
CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\b")
CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

RECORD = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "n_segments": pa.int32(),
        "error": pa.string(),
    }
)
SEGMENT = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "head": pa.binary(),
        "block": pa.binary(),
    }
)

# A file that is corrupt from its first byte produces no rows. These sentinels are shuffled with the segments,
# keyed by file ID, so that a file that was listed but never opened is still reported.
LISTED, OPENED = -2, -1


@dataclass(frozen=True)
class WarcSettings:
    """Writer settings: deduplicate payloads of at least ``min_revisit_bytes``; split blocks over ``segment_bytes``."""

    min_revisit_bytes: int = 0
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 20_000
    compression_level: int = 1


class DamagedRecord(ValueError):
    """Raised when a record cannot be parsed. The message is reported in the ``error`` column."""


def write_warc(
    pages: DataFrame, path: str, settings: WarcSettings = WarcSettings()
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` to WARC files in the new directory ``path``.

    Among pages with the same payload, the one with the lowest ID (nulls last, ties broken by record ID) is
    written as a response and the rest as revisits. A null ``html`` becomes an empty payload and a null ``url``
    becomes "about:blank"; spaces and control characters in URLs are percent-encoded. Rows that match on all three
    columns share a record ID and are written once per occurrence. Other columns are ignored, and empty input
    produces no records.

    Output files are named ``part-*.warc.gz`` and contain one gzip member per record.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
        ).alias("url"),
        text_bytes("html").alias("payload"),
        F.sha1(text_bytes("html")).alias("digest"),
    ).withColumn(
        "record_id", _record_id(F.format_string("%s %s %s", "page_id", "digest", "url"))
    )
    first_record_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    originals = materialize(
        captures.where(F.octet_length("payload") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record_id.alias("original_id"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
        .drop("n_pages")
    )

    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch, pc.binary_length(batch["payload"])):
                records = (
                    record
                    for row in rows.to_pylist()
                    for record in _serialize_capture(row, date, settings)
                )
                members = [
                    _gzip_without_last_byte(record, settings) for record in records
                ]
                yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    members = lookup_join(captures, originals, "digest").mapInArrow(
        to_gzip_members, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", settings.records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    discard(originals)
    _rename_archive_files(pages.sparkSession, path)


def read_warc(spark: SparkSession, path: str, salvage: bool = False) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into the ``RECORD`` schema, one row per logical record.

    ``payload`` is the HTTP body with transfer encoding removed, or the whole block for non-HTTP records.
    ``payload_digest`` is its base32 SHA-1. A revisit has a null payload and the digest declared in its header.
    Duplicate records are preserved.

    A record with a missing or conflicting segment, a total length mismatch, invalid chunk framing or a digest
    mismatch has an ``error`` and a null payload. A file that cannot be fully read adds one such error row.

    Files named ``*.gz`` are streamed and have no size limit. Other files are loaded into task memory and must
    be under 2 GB. An interrupted stream fails the task so that Spark retries it. Set ``salvage`` for archives
    known to be corrupt: the records read so far are returned and the file is reported as truncated, even if
    the cause was a transient storage error.
    """
    archives = _read_file_pieces(spark, path, salvage)

    def decode_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, content in _iter_file_streams(batches):
            try:
                for head, block in split_records(content):
                    if "warc-segment-number" not in (fields := _parse_headers(head)):
                        yield _decode_record(fields, [block])
            except DamagedRecord as error:
                yield _row({}, error=str(error))

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_id, content in _iter_file_streams(batches):
            yield str(file_id), OPENED, b"", b""
            # Corrupt files are already reported by decode_unsegmented.
            with suppress(DamagedRecord):
                for head, block in split_records(content):
                    if (
                        b"warc-segment-number" in head.lower()
                        and "warc-segment-number" in (fields := _parse_headers(head))
                    ):
                        origin = fields.get("warc-segment-origin-id") or fields.get(
                            "warc-record-id"
                        )
                        yield origin, max(
                            _number(fields["warc-segment-number"]) or 0, 0
                        ), head, block

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = (
            part
            for batch in batches
            for part in slice_by_size(batch, pc.binary_length(batch["block"]))
        )
        rows = (row for part in parts for row in part.to_pylist())
        for (origin, is_record), group in groupby(
            rows, lambda row: (row["origin"], row["number"] >= 0)
        ):
            if is_record:
                yield from _reassemble(origin, group)
            elif all(sentinel["number"] == LISTED for sentinel in group):
                yield _row({}, error="truncated file")

    listed_files = _read_binary_files(spark, path).select(
        _file_id().cast("string"), F.lit(LISTED), F.lit(b""), F.lit(b"")
    )
    segments = _map_partitions(archives, extract_segments, SEGMENT).union(listed_files)
    segments = segments.repartition("origin").sortWithinPartitions("origin", "number")
    return _map_partitions(archives, decode_unsegmented, RECORD).union(
        _map_partitions(segments, merge_segments, RECORD)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of ``read_warc`` output, replacing ``payload`` with ``payload_bytes`` and ``refers_to``.

    Each revisit gets the payload length and ``page_id`` of the record it references, or nulls if
    that record is missing.
    """
    index = materialize(
        records.withColumn(
            "payload_bytes", F.octet_length("payload").cast("long")
        ).drop("payload")
    )
    originals = (
        index.where(F.col("payload_bytes").isNotNull())
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("original_bytes"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(
        index.where(is_revisit).drop("payload_bytes"), originals, "refers_to_record"
    )
    revisits = revisits.withColumnRenamed("original_bytes", "payload_bytes")
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _rename_archive_files(spark: SparkSession, path: str) -> None:
    """Rename the ``.txt`` output files to ``.warc.gz``, concurrently because remote storage has high latency."""

    def rename(name: str) -> None:
        files.move(
            spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(
            pool.map(
                rename,
                [
                    name
                    for name in files.list_names(spark, path)
                    if name.endswith(".txt")
                ],
            )
        )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path").alias("file")


def _read_file_pieces(
    spark: SparkSession, path: str, salvage: bool = False
) -> DataFrame:
    """Read each file as consecutive (``file``, ``piece``) rows within a single partition.

    Joining a file's pieces with ``PIECE_END`` reconstructs its content.
    """
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    whole_files = (
        _read_binary_files(spark, path)
        .where(~is_gzipped)
        .select(_file_id(), F.col("content").alias("piece"))
    )
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=salvage, lineSep=PIECE_END.decode()
    )
    return whole_files.union(
        reader.text(path)
        .where(is_gzipped)
        .select(_file_id(), F.col("value").cast("binary"))
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_capture(
    capture: dict, date: str, settings: WarcSettings
) -> Iterator[bytes]:
    """Serialize a capture as a revisit, a single response, or a response followed by continuation records."""
    record_id = capture["record_id"]
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": UNSAFE_IN_URI.sub(lambda m: quote(m[0]), capture["url"]),
    }
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id, **common_fields}
    fields["WARC-Payload-Digest"] = "sha1:" + _base32(bytes.fromhex(capture["digest"]))
    fields["Content-Type"] = "application/http; msgtype=response"
    if capture["page_id"] is not None:
        fields["Page-ID"] = capture["page_id"]
    if capture["original_id"] not in (None, record_id):
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": capture["original_id"],
        }
        yield _serialized(fields, HTTP_HEAD)
        return

    chunks = (
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in _split_bytes(capture["payload"], settings.chunk_bytes)
    )
    block = b"".join([HTTP_HEAD, *chunks, b"0", BLANK_LINE])
    segments = _split_bytes(block, settings.segment_bytes)
    for segment_number, segment in enumerate(segments, 1):
        if segment_number > 1:
            continuation_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}{segment_number}').urn}>"
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": continuation_id,
                **common_fields,
            }
            fields["WARC-Segment-Origin-ID"] = record_id
        if len(segments) > 1:
            fields["WARC-Segment-Number"] = segment_number
        if segment_number == len(segments) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield _serialized(fields, segment)


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _serialized(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        head.encode(),
        len(block),
        block,
    )


def _gzip_without_last_byte(record: bytes, settings: WarcSettings) -> bytes:
    """Gzip a record and drop the last byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is zero below
    16 MiB, so larger records are split into multiple members.
    """
    parts = _split_bytes(record, MAX_MEMBER_BYTES)
    return b"".join(
        [zlib.compress(part, settings.compression_level, GZIP_WINDOW) for part in parts]
    )[:-1]


def split_records(
    content: Iterable[bytes | memoryview],
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and block from an archive byte stream, reading lazily one record at a time."""
    buffer, stream = bytearray(), _decompress(content)

    def read_more() -> bool:
        data = next(stream, None)
        buffer.extend(data or b"")
        return data is not None

    while buffer or read_more():
        while (head_end := buffer.find(BLANK_LINE)) < 0 and b"WARC/".startswith(
            buffer[:5]
        ):
            if not read_more():
                raise DamagedRecord("truncated file")
        length_match = CONTENT_LENGTH.search(buffer, 0, head_end + len(CRLF))
        if not buffer.startswith(b"WARC/") or not length_match:
            raise DamagedRecord("not a WARC record")
        start = head_end + len(BLANK_LINE)
        end = start + int(length_match[1])
        while len(buffer) < end + len(BLANK_LINE) and read_more():
            pass
        terminator = buffer[end : end + len(BLANK_LINE)]
        if not BLANK_LINE.startswith(terminator):
            raise DamagedRecord("wrong content length")
        if len(buffer) >= end:
            yield bytes(buffer[:head_end]), bytes(buffer[start:end])
        if terminator != BLANK_LINE:
            raise DamagedRecord("truncated file")
        del buffer[: end + len(BLANK_LINE)]


def _decompress(content: Iterable[bytes | memoryview]) -> Iterator[bytes]:
    """Yield the uncompressed bytes of a plain or gzipped file in non-empty pieces."""
    pieces = (
        part[start : start + INFLATE_BYTES]
        for part in content
        for start in range(0, len(part), INFLATE_BYTES)
    )
    if (first := next(pieces, None)) is None:
        return
    pieces = chain([first], pieces)
    if bytes(first[:2]) != GZIP_MAGIC:
        yield from pieces
        return
    decompressor = None
    for piece in pieces:
        while piece:
            decompressor = decompressor or zlib.decompressobj(GZIP_WINDOW)
            try:
                decompressed = decompressor.decompress(piece)
            except zlib.error as error:
                raise DamagedRecord("bad gzip data") from error
            if decompressed:
                yield decompressed
            piece, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (b"", decompressor)
            )
    if decompressor:
        raise DamagedRecord("truncated file")


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse a record header into a dict keyed by lowercase field name, unfolding multi-line values."""
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in [line.partition(":") for line in lines]
    }


def _reassemble(origin: str | None, segments: Iterable[dict]) -> Iterator[tuple]:
    """Reassemble a record from ``segments`` sorted by number, emitting one row per copy of the first segment."""
    heads = {}
    blocks = {}
    copy_counts = Counter()
    has_conflict = False
    for segment in segments:
        segment_number = segment["number"]
        heads[segment_number] = segment["head"]
        has_conflict |= (
            blocks.setdefault(segment_number, segment["block"]) != segment["block"]
        )
        copy_counts[segment_number] += 1
    fields = _parse_headers(heads[min(heads)]) | {"warc-record-id": origin}
    total_length = _number(
        _parse_headers(heads[max(heads)]).get("warc-segment-total-length")
    )
    if has_conflict:
        row = _row(fields, len(blocks), error="conflicting segments")
    elif list(blocks) != list(range(1, len(blocks) + 1)) or total_length is None:
        row = _row(fields, len(blocks), error="missing segment")
    elif sum(map(len, blocks.values())) != total_length:
        row = _row(fields, len(blocks), error="wrong total length")
    else:
        row = _decode_record(fields, list(blocks.values()))
    return repeat(row, copy_counts[min(copy_counts)])


def _decode_record(fields: dict[str, str], blocks: list[bytes]) -> tuple:
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = declared_digest.upper() if algorithm.lower() == "sha1" else None
    if fields.get("warc-type") == "revisit":
        return _row(fields, len(blocks), digest=declared_digest)
    payload = b"".join(blocks)
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = payload.partition(BLANK_LINE)
        if CHUNKED.search(http_head):
            try:
                payload = decode_chunked_body(payload)
            except DamagedRecord as error:
                return _row(fields, len(blocks), error=str(error))
    digest = hashlib.sha1(payload).digest()
    if declared_digest not in (
        None,
        base32_digest := _base32(digest),
        digest.hex().upper(),
    ):
        return _row(fields, len(blocks), error="wrong payload digest")
    return _row(fields, len(blocks), payload, base32_digest)


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a body with chunked transfer encoding (RFC 9112), ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while head := CHUNK_HEAD.match(body, offset):
        if not (size := int(head[1], 16)):
            return b"".join(chunks)
        offset = head.end() + size + len(CRLF)
        if body[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(body[head.end() : head.end() + size])
    raise DamagedRecord("bad chunk framing")


def _row(
    fields: dict[str, str],
    n_segments: int = 0,
    payload: bytes | None = None,
    digest: str | None = None,
    error: str | None = None,
) -> tuple:
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        _number(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        payload,
        digest,
        n_segments,
        error,
    )


def _number(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(value)
        if value and INTEGER.fullmatch(value) and -(1 << 63) <= int(value) < 1 << 63
        else None
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _iter_file_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes | memoryview]]]:
    """Group the rows from ``_read_file_pieces`` by file and yield each file's ID and byte stream."""

    def iter_runs() -> Iterator[tuple[int, pa.Scalar]]:
        for batch in batches:
            file_ids = batch["file"].to_numpy()
            starts = np.flatnonzero(np.diff(file_ids, prepend=~file_ids[:1]))
            pieces = pa.ListArray.from_arrays(
                [*starts, len(file_ids)], batch["piece"].cast(pa.binary())
            )
            yield from zip(file_ids[starts], pc.binary_join(pieces, PIECE_END))

    def iter_content(
        file_runs: Iterable[tuple[int, pa.Scalar]],
    ) -> Iterator[bytes | memoryview]:
        for index, (_, run) in enumerate(file_runs):
            if index:
                yield PIECE_END
            yield memoryview(run.as_buffer())

    return (
        (file_id, iter_content(file_runs))
        for file_id, file_runs in groupby(iter_runs(), itemgetter(0))
    )


def _map_partitions(
    table: DataFrame, func: Callable[[Iterator], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition and return its rows to Spark in Arrow batches of a few megabytes."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in func(batches):
            rows.append(row)
            batch_bytes += ROW_OVERHEAD + sum(
                [len(value) for value in row if type(value) is bytes]
            )
            if batch_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(schema))
                )
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return table.mapInArrow(map_batches, from_arrow_schema(schema))
