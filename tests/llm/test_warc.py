"""Test lossless WARC round trips and corruption reporting. All pages and records, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from kinrate.llm import warc
from kinrate.llm.queries import archived_pages
from kinrate.llm.tables import SCHEMAS
from kinrate.llm.warc import DamagedRecord, WarcSettings
from tests.llm.corpus import make_edge_case_texts, write_corpus
from tests.support import assert_same_rows, create_dataframe, create_session

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nWARC-Segment-Number: 2\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\x00é"
CHUNKED_HTTP_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;x=y\r\nhello\r\nA\r\n, archive!\r\n0\r\nEnd: 1\r\n\r\n"


def compute_payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block, *headers):
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def segments(record_id, block=CHUNKED_HTTP_RESPONSE, total=None):
    first, *continuations = [
        block[start : start + 8] for start in range(0, len(block), 8)
    ]
    first_headers = [
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type:\r\n application/http",
    ]
    records = [record(first, *first_headers, "WARC-Segment-Number: 1")]
    for segment_number, part in enumerate(continuations, 2):
        headers = [
            "WARC-Type: continuation",
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        headers += [f"WARC-Segment-Total-Length: {total or len(block)}"] * (
            segment_number == len(continuations) + 1
        )
        records.append(record(part, *headers))
    return records


def test_duplicate_payloads_are_stored_as_revisits_of_first_page(cramped, tmp_path):
    texts = (
        [(n, f"<p>{n % 4}</p>" * 3000) for n in range(12, 0, -1)]
        + [(None, "<p>1</p>" * 3000)]
        + make_edge_case_texts()
    )
    payloads = [(page_id, (html or "").encode()) for page_id, html in texts]

    def build_expected_row(page_id, payload):
        first_page_id = min(
            (i for i, other in payloads if other == payload and i is not None),
            default=None,
        )
        stored_as = (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        return page_id, len(payload), compute_payload_digest(payload), *stored_as

    result_df = archived_pages(
        cramped, write_corpus(tmp_path, pages=[(i, None, html) for i, html in texts])
    )
    assert_same_rows(
        result_df.drop("n_segments"),
        [(*build_expected_row(*page), None) for page in payloads],
    )


def test_payloads_round_trip_with_small_segments_chunks_and_files(spark, tmp_path):
    pages = [
        (n, f"https://example.com/{n} \r\nX: é", WARC_LIKE_PAYLOAD * n)
        for n in range(6)
    ] + [(9, "x", ""), (10, "y", WARC_LIKE_PAYLOAD)]
    settings = WarcSettings(
        min_revisit_bytes=1, segment_bytes=17, chunk_bytes=5, records_per_file=7
    )
    pages_df = create_dataframe(spark, pages, SCHEMAS["pages"]).withColumns(
        {"payload": F.lit(1), "digest": F.lit(2)}
    )
    warc.write_warc(pages_df, str(tmp_path / "out"), settings)
    result_df = warc.read_warc(spark, str(tmp_path / "out")).select(
        "page_id", "url", "record_type", "payload"
    )
    responses = [
        (i, url.replace(" \r\nX: ", "%20%0D%0AX:%20"), "response", html.encode())
        for i, url, html in pages
    ]
    assert_same_rows(result_df, [*responses[:-1], (10, "y", "revisit", None)])
    archives = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("part-*.warc.gz")
    ]
    assert len(archives) > 9
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in archives
    )


def test_oversized_record_spans_multiple_gzip_members():
    with patch.object(warc, "MAX_MEMBER_BYTES", 10):
        assert (
            gzip.decompress(
                warc._gzip_without_last_byte(CHUNKED_HTTP_RESPONSE, WarcSettings())
                + b"\0"
            )
            == CHUNKED_HTTP_RESPONSE
        )


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    records = (
        segments("whole")
        + segments("whole")[3:5]
        + segments("short", total=len(CHUNKED_HTTP_RESPONSE) + 1)
    )
    records += (
        segments("headless")[1:]
        + segments("endless")[:-1]
        + segments("gap")[:4]
        + segments("gap")[5:]
    )
    records += (
        segments("two")
        + segments("two", CHUNKED_HTTP_RESPONSE.upper())[1:]
        + segments("frame", CHUNKED_HTTP_RESPONSE.replace(b"A\r", b"B\r"))
    )
    records += [record(b"plain", "WARC-Record-ID: resource")]
    records += [
        record(b"plain", "WARC-Record-ID: forged", "WARC-Payload-Digest: sha1:AAAA")
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::3]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::3])))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"".join(records[2::3])))
    errors = dict.fromkeys(["headless", "endless", "gap"], "missing segment")
    errors |= {"short": "wrong total length", "two": "conflicting segments"}
    errors |= {"frame": "bad chunk framing", "forged": "wrong payload digest"}
    valid_rows = [("whole", b"hello, archive!", None), ("resource", b"plain", None)]
    result_df = warc.read_warc(spark, str(tmp_path)).select(
        "record_id", "payload", "error"
    )
    assert_same_rows(
        result_df,
        valid_rows + [(record_id, None, error) for record_id, error in errors.items()],
    )


def test_corrupt_file_yields_valid_records_and_one_error(spark, tmp_path):
    valid_record = record(b"plain", "WARC-Record-ID: sound")
    corrupt_files = {
        "truncated file": valid_record + valid_record[:-6],
        "not a WARC record": valid_record + b"<html>",
        "wrong content length": valid_record
        + valid_record.replace(b"length: 5", b"length: 4"),
        "bad gzip data": gzip.compress(valid_record) + b"\x1f\x8b garbage",
    }
    for index, content in enumerate([b"", *corrupt_files.values()]):
        (tmp_path / f"{index}.warc").write_bytes(content)
    result_df = warc.read_warc(spark, str(tmp_path)).select("record_id", "error")
    assert_same_rows(
        result_df,
        [("sound", None)] * len(corrupt_files)
        + [(None, error) for error in corrupt_files],
    )


def test_streaming_gzip_read_preserves_payload_bytes(spark, tmp_path):
    rng = random.Random(2)
    blocks = [rng.randbytes(3000) for _ in range(100)] + [
        b"",
        b"\r",
        b"\r\r\n\r",
        b"\xef\xbb\xbf",
    ]
    for index in range(2):
        members = (
            gzip.compress(record(block, "WARC-Type: resource"))
            for block in blocks[index::2]
        )
        (tmp_path / f"{index}.warc.gz").write_bytes(b"".join(members))
    small_batch_session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    assert (
        warc._read_file_pieces(spark, str(tmp_path))
        .agg(F.max(F.length("piece")))
        .first()[0]
        < 3000
    )
    result_df = warc.read_warc(small_batch_session, str(tmp_path)).select(
        "payload", "error"
    )
    assert_same_rows(result_df, [(block, None) for block in blocks])


def test_salvage_mode_reports_corruption_at_any_offset(spark, tmp_path):
    valid_member = gzip.compress(record(b"plain", "WARC-Record-ID: sound"))
    garbage = b"\x1f\x8b garbage, not a member"
    for index, content in enumerate(
        [
            b"",
            valid_member,
            valid_member + garbage,
            valid_member + valid_member[:40],
            garbage,
        ]
    ):
        (tmp_path / f"{index}.warc.gz").write_bytes(content)
    result_df = warc.read_warc(spark, str(tmp_path), salvage=True).select(
        "record_id", "error"
    )
    assert_same_rows(result_df, [("sound", None)] * 3 + [(None, "truncated file")] * 3)


def test_corrupt_stream_fails_without_salvage_and_retry_succeeds_after_repair(
    spark, tmp_path
):
    valid_member = gzip.compress(record(b"plain", "WARC-Record-ID: sound"))
    (tmp_path / "0.warc.gz").write_bytes(valid_member + bytes(reversed(valid_member)))
    result_df = warc.read_warc(spark, str(tmp_path)).select("record_id", "error")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        result_df.count()
    (tmp_path / "0.warc.gz").write_bytes(valid_member * 2)
    assert_same_rows(result_df, [("sound", None)] * 2)


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nhello\r\n", b"5\r\nhell\r\n0\r\n\r\n", b"-5\r\nhello\r\n0\r\n\r\n"],
)
def test_rejects_invalid_chunk_framing(body):
    with pytest.raises(DamagedRecord):
        warc.decode_chunked_body(body)
