"""Streaming conversion between WARC 1.1 records (ISO 28500) and chunk table rows."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEADER_BYTES = 1 << 20
_GZIP_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +([0-9]{3})\b")


class Chunk(NamedTuple):
    """A slice of a record's payload, with the record's metadata.

    For an HTTP message, the first chunk holds the raw start line and headers in ``http_head``.
    """

    record_id: str
    chunk_no: int
    is_last: bool
    data: bytes
    record_type: str
    page_id: int | None
    url: str | None
    captured_at: str
    content_type: str | None
    payload_bytes: int
    payload_digest: str | None
    refers_to: str | None
    http_status: int | None
    http_head: bytes | None


class WarcError(ValueError):
    """Raised when an archive or a record's chunks are incomplete or corrupt."""


def write_records(chunks: Iterable[Chunk], file: BinaryIO) -> int:
    """Write each record's consecutive chunks as one gzip member. Return the record count."""
    n_records = 0
    chunks = iter(chunks)
    for first_chunk in chunks:
        compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
        file.write(compressor.compress(_serialize_headers(first_chunk)))
        digest, n_bytes = hashlib.sha1(), 0
        for chunk_no in count():
            chunk = next(chunks, None) if chunk_no else first_chunk
            if chunk is None or (chunk.record_id, chunk.chunk_no) != (
                first_chunk.record_id,
                chunk_no,
            ):
                raise WarcError(
                    f"chunk {chunk_no} of {first_chunk.record_id} is missing or misplaced"
                )
            digest.update(chunk.data)
            n_bytes += len(chunk.data)
            file.write(compressor.compress(chunk.data))
            if chunk.is_last:
                break
        _verify_payload(first_chunk, n_bytes, _base32(digest.digest()))
        file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        n_records += 1
    return n_records


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[tuple[Chunk, str]]:
    """Yield each chunk of an uncompressed WARC stream with its running payload digest."""
    while line := file.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record starts with {line[:40]!r}")
        record = _read_headers(file)
        digest = hashlib.sha1()
        remaining_bytes = record.payload_bytes
        for chunk_no in count():
            data = file.read(min(remaining_bytes, chunk_bytes))
            remaining_bytes -= len(data)
            digest.update(data)
            running_digest = _base32(digest.digest())
            if is_last := not (remaining_bytes and data):
                _verify_payload(
                    record, record.payload_bytes - remaining_bytes, running_digest
                )
            yield record._replace(
                chunk_no=chunk_no, is_last=is_last, data=data
            ), running_digest
            if is_last:
                break
            record = record._replace(http_head=None)


def _serialize_headers(record: Chunk) -> bytes:
    """Serialize the WARC header, followed by the HTTP header if present."""
    content_type = record.content_type
    http_head = record.http_head or b""
    if record.http_head is not None:
        message_type = "request" if record.record_type == "request" else "response"
        content_type = f"application/http; msgtype={message_type}"
    url = _INVALID_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), record.url or "about:blank"
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": record.captured_at,
        "WARC-Target-URI": url,
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": record.payload_digest
        and f"sha1:{record.payload_digest}",
        "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>",
        "WARC-Profile": _REVISIT_PROFILE if record.record_type == "revisit" else None,
        "Content-Type": content_type,
        "Content-Length": len(http_head) + record.payload_bytes,
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head


def _read_headers(file: BinaryIO) -> Chunk:
    fields, _ = _read_fields(file, _MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdecimal():
        raise WarcError("a record has no Content-Length")
    n_bytes = int(fields["content-length"])
    content_type = fields.get("content-type")
    http_head = None
    if content_type and content_type.lower().startswith("application/http"):
        http_fields, http_head = _read_fields(file, min(n_bytes, _MAX_HEADER_BYTES))
        n_bytes = n_bytes - len(http_head)
        content_type = http_fields.get("content-type")
    status = _STATUS_LINE_PATTERN.match(http_head or b"")
    page_id = re.fullmatch(r"-?[0-9]{1,19}", fields.get("warc-page-id", ""))
    digest = re.fullmatch(
        r"SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    return Chunk(
        record_id=fields.get("warc-record-id", "").strip("<>"),
        chunk_no=0,
        is_last=False,
        data=b"",
        record_type=fields.get("warc-type", ""),
        page_id=page_id and int(page_id[0]),
        url=fields.get("warc-target-uri", "").strip("<>") or None,
        captured_at=fields.get("warc-date", ""),
        content_type=content_type,
        payload_bytes=n_bytes,
        payload_digest=digest and digest[1],
        refers_to=fields.get("warc-refers-to", "").strip("<>") or None,
        http_status=status and int(status[1]),
        http_head=http_head,
    )


def _read_fields(file: BinaryIO, max_bytes: int) -> tuple[dict[str, str], bytes]:
    """Read to the next blank line. Return header fields by lowercase name, and the raw bytes."""
    fields, name, raw_header = {}, "", bytearray()
    while True:
        line = file.readline(max_bytes - len(raw_header))
        raw_header += line
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return fields, bytes(raw_header)
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t")


def _verify_payload(record: Chunk, n_bytes: int, digest: str) -> None:
    if n_bytes != record.payload_bytes:
        raise WarcError(
            f"{record.record_id} has {n_bytes} of {record.payload_bytes} bytes"
        )
    if record.record_type != "revisit" and record.payload_digest not in (None, digest):
        raise WarcError(f"the payload of {record.record_id} does not match its digest")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
