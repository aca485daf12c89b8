"""Tests for WARC archives: lossless round trips, record format, bounded memory and task retries."""

import gzip
import io
import random
import tracemalloc
from collections import deque
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from haulbook.catalog import read_job_sql
from haulbook.llm.tables import CORPUS_SCHEMAS
from haulbook.llm.warc import describe_pages, read_warc, warc_round_trip, write_warc
from haulbook.llm.warc_format import WarcError, read_records
from tests.llm.support import run_corpus_sql, make_df, with_clashing_columns
from tests.support import assert_same_rows, records, collect_sorted_rows

SCHEMA = CORPUS_SCHEMAS["pages"]
# Synthetic records that mimic the output of a third-party WARC writer.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n  line\r\nNote: again\r\n"
    b"Content-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http;msgtype=response\r\n"
    b"Content-Length: 33\r\n\r\nHTTP/1.0 200 OK\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n"
)


def test_matches_reference_sql(spark, any_corpus):
    expected = run_corpus_sql(any_corpus, read_job_sql(warc_round_trip))
    assert_same_rows(warc_round_trip(spark, any_corpus), expected)


def test_matches_reference_sql_when_size_limits_are_exceeded(
    cramped_spark, awkward_corpus
):
    expected = run_corpus_sql(awkward_corpus, read_job_sql(warc_round_trip))
    assert_same_rows(warc_round_trip(cramped_spark, awkward_corpus), expected)


@pytest.mark.parametrize("size", [0, 999, 1_000, 25_001])
def test_chunks_reassemble_binary_payloads_with_running_digests(spark, tmp_path, size):
    payload = random.Random(size).randbytes(size)
    output_dir = str(tmp_path / "odd name %41+é")
    pages = make_df(
        spark, "page_id bigint, url string, html binary", [(1, None, payload)]
    )
    write_warc(pages, output_dir, chunk_bytes=700)

    chunks = sorted(
        records(read_warc(spark, output_dir, 1_000)), key=lambda row: row["chunk_no"]
    )

    assert b"".join(row["data"] for row in chunks) == payload
    assert [row["is_last"] for row in chunks] == [False] * (
        max(size - 1, 0) // 1_000
    ) + [True]
    assert chunks[-1]["is_intact"]
    for row in chunks:
        assert row["sha1_so_far"] == sha1(payload[: row["bytes_so_far"]]).hexdigest()


def test_writes_expected_record_format_and_refuses_to_overwrite(spark, tmp_path):
    pages = make_df(spark, SCHEMA, [(7, "http://a.example/é\r\nForged: 1", "hi")])
    write_warc(pages, str(tmp_path), datetime(2025, 1, 14, tzinfo=UTC))

    [archive] = tmp_path.glob("*.warc.gz")
    lines = gzip.decompress(archive.read_bytes()).decode().split("\r\n")

    assert lines.pop(2).startswith("WARC-Record-ID: <urn:uuid:")
    assert lines[:9] == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Date: 2025-01-14T00:00:00Z",
        "WARC-Target-URI: http://a.example/%C3%A9%0D%0AForged:%201",
        "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC",
        "WARC-Page-ID: 7",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len('..'.join(lines[9:-2]))}",
        "",
    ]
    assert lines[-4:] == ["", "hi", "", ""]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, tmp_path):
    rows = [(2, "u", "x" * 1_000)] * 3 + [(None, None, "x" * 1_000), (1, None, None)]
    write_warc(with_clashing_columns(make_df(spark, SCHEMA, rows)), str(tmp_path))
    # Simulate the partial temp file left behind when an executor is lost mid-write.
    (tmp_path / ".part-00000.warc.gz.0123").write_bytes(b"WARC/1.1\r\nWARC-Ty")

    summary_df = describe_pages(read_warc(spark, str(tmp_path)))

    assert collect_sorted_rows(
        summary_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (1, 0, "response", None),
        (2, 1_000, "response", None),
        (None, 1_000, "revisit", 2),
    ]


def test_reads_plain_and_gzipped_external_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(EXTERNAL_WARC)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC))

    rows = records(read_warc(spark, str(tmp_path)))

    assert (
        sorted(row["data"] for row in rows)
        == [b"\r\n\r\nWARC/1.0\r\n"] * 2 + [b"info"] * 2
    )
    assert {dict(row["fields"]).get("note") for row in rows} == {
        None,
        "folded line, again",
    }


def test_reads_large_record_with_bounded_memory():
    size = 200 << 20
    header = gzip.compress(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size)
    stream = gzip.open(io.BytesIO(header + gzip.compress(bytes(1 << 20)) * 200))

    tracemalloc.start()
    [last_chunk] = deque(read_records(stream, 1 << 16), maxlen=1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (last_chunk["chunk_no"], last_chunk["bytes_so_far"]) == (3_199, size)
    assert peak_bytes < 2 << 20


@pytest.mark.parametrize(
    "damaged",
    [EXTERNAL_WARC[:-10], b"<html>", b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"],
)
def test_corrupt_input_raises_warc_error(damaged):
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(damaged), 10))


def test_modified_payload_fails_digest_check():
    header = b"WARC/1.1\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: 2\r\n\r\n"
    header %= sha1(b"hi").hexdigest().encode()
    chunks = read_records(io.BytesIO(header + b"hi" + header + b"ho"), 1)
    assert [chunk.get("is_intact") for chunk in chunks] == [None, True, None, False]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC)[:-12])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()
