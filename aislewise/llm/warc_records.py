"""Serialize and parse WARC 1.1 records (ISO 28500): a version line, header fields, a content block and two CRLFs."""

import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    payload_bytes: int,
    digest: str,
    original: int | None,
    captured_at: str,
) -> bytes:
    """Build a response record or, if ``original`` is set, a revisit of that page with HTTP headers but no payload."""
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    if original is None:
        block += payload
    else:
        refers_to = _make_record_id(original, digest)
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
            "Refers-To-Page-ID": original,
        }
    return (
        _format_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _RECORD_TERMINATOR
    )


def stream_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's headers and raw byte chunks. The chunks must be consumed before reading the next record."""
    while version_line := stream.readline(_CHUNK_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline(_CHUNK_BYTES))
        raw_headers = b"".join(lines)
        headers = _parse_headers(raw_headers)
        if not headers.get("content-length", "").isdigit():
            raise ValueError("a record has no length")
        yield headers, _iter_record_chunks(
            raw_headers, stream, int(headers["content-length"])
        )


def parse_record(record: bytes) -> dict:
    """Parse a complete record into ``headers``, ``http_headers`` and ``payload``."""
    raw_headers, rest = _BLANK_LINE.split(record, 1)
    headers = _parse_headers(raw_headers)
    block = rest[: int(headers["content-length"])]
    if not headers.get("content-type", "").startswith("application/http"):
        return {"headers": headers, "http_headers": {}, "payload": block}
    raw_http_headers, *payload = _BLANK_LINE.split(block, 1)
    return {
        "headers": headers,
        "http_headers": _parse_headers(raw_http_headers),
        "payload": b"".join(payload),
    }


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    split_lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip()
        for name, colon, value in split_lines
        if colon
    }


def _iter_record_chunks(
    raw_headers: bytes, stream: BinaryIO, remaining: int
) -> Iterator[bytes]:
    yield raw_headers
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise EOFError("the last record is cut off")
        remaining -= len(chunk)
        yield chunk
    yield _RECORD_TERMINATOR
