"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_WBITS = zlib.MAX_WBITS | 16
# Higher levels are several times slower and only reduce the size by a few percent.
COMPRESSION_LEVEL = 3
READ_CHUNK_BYTES = 1 << 14
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    """Metadata for a single page fetch. ``date`` uses the WARC-Date header format."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return quote(self.url or UNKNOWN_URI, safe=URI_SAFE_CHARS)

    def record_id(self, digest: str) -> str:
        """Return a content-derived id that is stable across reruns and revisit references."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*self, digest))).urn}>"


def encode_record(capture: Capture, payload: bytes, original: Capture | None) -> bytes:
    """Encode a response record, or a revisit record with no payload if ``original`` is given."""
    digest = sha1_base32(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + BLANK_LINE,
        COMPRESSION_LEVEL,
        GZIP_WBITS,
    )


def decode_record(record: bytes) -> dict[str, object]:
    """Parse an uncompressed record. Raise ValueError on a length or digest mismatch."""
    fields, body = _parse_headers(record)
    length = int(fields["Content-Length"])
    if body[length:] != BLANK_LINE:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its declared length"
        )
    http_headers, payload = _parse_headers(body[:length])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and sha1_base32(payload) != digest:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its declared digest"
        )
    return {
        "page_id": _parse_optional_int(fields.get("WARC-Page-ID")),
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("WARC-Refers-To-Page-ID")),
        "payload": payload if is_response else None,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            pending = pending or stream.read(READ_CHUNK_BYTES)
            if not pending:
                raise ValueError(f"the archive ends within the record at byte {offset}")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that identifies a WARC payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = data.partition(BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
