"""Serialize and parse WARC 1.1 files (ISO 28500), using one row per payload chunk.

Both reading and writing hold at most one chunk of a record in memory.
"""

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# An extension field, which other readers ignore.
PAGE_ID_HEADER = "WARC-Page-ID"

_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class WarcError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def _hex_to_base32(hex_digest: str) -> str:
    return b32encode(bytes.fromhex(hex_digest)).decode()


def _target_uri(record: dict) -> str:
    return quote(record["url"] or "about:blank", safe=punctuation)


def _build_record_header(chunk: dict) -> bytes:
    """Build the WARC header and HTTP response header that precede the payload."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {chunk['payload_bytes']}\r\n\r\n"
    )
    original = chunk["refers_to"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": chunk["record_id"],
        "WARC-Date": chunk["date"],
        "WARC-Target-URI": _target_uri(chunk),
        "WARC-Payload-Digest": f"sha1:{_hex_to_base32(chunk['sha1'])}",
        "WARC-Profile": original and IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original and original["record_id"],
        "WARC-Refers-To-Target-URI": original and _target_uri(original),
        "WARC-Refers-To-Date": original and chunk["date"],
        PAGE_ID_HEADER: chunk["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if original else chunk["payload_bytes"]),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def write_records(
    chunks: Iterable[dict], stream: BinaryIO, compression_level: int
) -> int:
    """Write consecutive chunks as records, one gzip member each, and return the record count."""
    record_count = 0
    for chunk in chunks:
        if chunk["chunk_no"] == 0:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            stream.write(compressor.compress(_build_record_header(chunk)))
        stream.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            record_count += 1
    return record_count


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `max_bytes`."""
    header = bytearray()
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header) == _MAX_HEADER_BYTES:
        raise WarcError(f"a header is longer than {_MAX_HEADER_BYTES} bytes")
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name, joining folded lines and repeated fields."""
    fields, name = {}, None
    for line in header.decode(errors="replace").rstrip().split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_payload_chunks(
    stream: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[dict]:
    digest = sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        stop = min(size, start + chunk_bytes)
        if len(data := stream.read(stop - start)) < stop - start:
            raise WarcError("a record is shorter than its Content-Length")
        digest.update(data)
        yield {
            "chunk_no": chunk_no,
            "is_last": stop == size,
            "data": data,
            "bytes_so_far": stop,
            "sha1_so_far": digest.hexdigest(),
        }


def _digest_matches(fields: dict[str, str], digest: str) -> bool | None:
    """Check a payload digest against the SHA-1 declared in its record.

    Returns None if no SHA-1 is declared, or for a revisit, which declares the original's digest.
    """
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm != "SHA1" or fields.get("warc-type") == "revisit":
        return None
    return expected in (_hex_to_base32(digest), digest.upper())


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from an uncompressed stream. See `warc.read_warc` for the schema."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"expected a record, but found {line[:20]!r}")
        fields = _parse_fields(_read_header(stream, _MAX_HEADER_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("a record has no valid Content-Length")
        content_length = int(fields["content-length"])
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_header = _read_header(stream, content_length) if is_http else b""
        record = {"record_id": fields.get("warc-record-id"), "fields": fields}
        for chunk in _read_payload_chunks(
            stream, content_length - len(http_header), chunk_bytes
        ):
            if chunk["chunk_no"] == 0:
                chunk["http_head"] = http_header
            if chunk["is_last"]:
                chunk["is_intact"] = _digest_matches(fields, chunk["sha1_so_far"])
            yield record | chunk
