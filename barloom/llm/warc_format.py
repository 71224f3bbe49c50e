"""Serialise and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")


def record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields set to None and percent-encoding control characters in values."""
    fields = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(
        re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), line) for line in lines
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), BLANK_LINE, block, BLANK_LINE])


def encode_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record if the block fits in ``segment_bytes``, otherwise a first segment and continuation records."""
    if len(block) <= segment_bytes:
        yield encode_record(fields, block)
        return
    yield encode_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{fields['WARC-Record-ID']} {segment_number}"),
            "WARC-Date": fields.get("WARC-Date"),
            "WARC-Target-URI": fields.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield encode_record(continuation, block[start : start + segment_bytes])


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the fields (keyed by lower-case name) and block of each record, skipping any bytes between records."""
    chunks, buffer = iter(chunks), bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        version_match = _VERSION_LINE.search(buffer)
        del buffer[: version_match.start() if version_match else -16]
        header_end = buffer.find(BLANK_LINE) if version_match else -1
        if header_end < 0:
            if read_more():
                continue
            return
        fields = _parse_fields(buffer[:header_end])
        start = header_end + len(BLANK_LINE)
        content_length = fields.get("content-length", "")
        end = start + (
            int(content_length) if re.fullmatch(r"[0-9]{1,18}", content_length) else 0
        )
        while len(buffer) < end and read_more():
            pass
        yield fields, bytes(buffer[start:end])
        del buffer[:end]


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields that follow the first line of a WARC or HTTP header."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def encode_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding, or only its header if ``payload`` is None."""
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
        + BLANK_LINE
    )
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def decode_message(block: bytes) -> tuple[int | None, str | None, bytes | None]:
    """Return an HTTP message's status, content type and body. The body is None if its chunked encoding is malformed."""
    header_end = _HEADER_END.search(block)
    header, body = (
        (block[: header_end.start()], block[header_end.end() :])
        if header_end
        else (block, b"")
    )
    fields = _parse_fields(header)
    status_match = re.match(rb"HTTP/\S+ +(\d{3})", header)
    if fields.get("transfer-encoding", "").lower().endswith("chunked"):
        body = decode_chunks(body)
    return (
        int(status_match[1]) if status_match else None,
        fields.get("content-type"),
        body,
    )


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers. Return None if it is malformed or truncated."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        offset = line_end.end()
    return None
