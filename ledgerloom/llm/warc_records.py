"""Parse and serialise individual records in the WARC 1.1 web archive format (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Header fields copied from a response record to its revisit record.
CAPTURE_FIELDS = (
    "WARC-Record-ID",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-IP-Address",
    "WARC-Warcinfo-ID",
    "Content-Type",
)
HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
READ_CHUNK_BYTES = 1 << 24


class Record:
    """A WARC record stored as its raw header (``head``) and content ``block``, so it can be copied byte for byte."""

    def __init__(self, header: bytes, block: bytes = b""):
        self.head, self.block = header, block
        self._fields = _parse_fields(header)

    @classmethod
    def of(cls, fields: Mapping[str, str | None], block: bytes) -> "Record":
        """Build a record from header fields and a content block, omitting fields that are None or empty."""
        fields = {**fields, "Content-Length": str(len(block))}
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items() if value),
            "",
            "",
        ]
        return cls("\r\n".join(lines).encode(), block)

    def __getitem__(self, name: str) -> str | None:
        return self._fields.get(name.lower())

    def __bytes__(self) -> bytes:
        return b"".join([self.head, self.block, b"\r\n\r\n"])

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header and payload. The header is empty if the block is not an HTTP message."""
        separator = (self["Content-Type"] or "").startswith(
            "application/http"
        ) and HEADER_END_PATTERN.search(self.block)
        return (
            (self.block[: separator.end()], self.block[separator.end() :])
            if separator
            else (b"", self.block)
        )

    def full_payload(self) -> tuple[int | None, str | None]:
        """Compute the payload's size and digest. For a revisit record, read them from the HTTP and WARC headers."""
        http_header, payload = self.split_block()
        if self["WARC-Type"] != "revisit":
            return len(payload), sha1_base32(payload)
        size = _parse_fields(http_header).get("content-length", "")
        digest = self["WARC-Payload-Digest"]
        return int(size) if size.isdecimal() else None, digest and digest.removeprefix(
            "sha1:"
        )

    def as_revisit(self, refers_to: str) -> "Record":
        """Return this response as a revisit record that omits the payload and references the original record."""
        http_header, payload = self.split_block()
        fields = {
            "WARC-Type": "revisit",
            **{name: self[name] for name in CAPTURE_FIELDS},
            "WARC-Profile": SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": refers_to,
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        }
        return Record.of(fields, http_header)


def build_html_response(record_id: str, url: str, date: str, payload: bytes) -> Record:
    """Build a response record with ``payload`` as the HTML body of an HTTP 200 response."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return Record.of(fields, http_header.encode() + payload)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ``ValueError`` at the first malformed record."""
    header_lines = []
    for line in iter(stream.readline, b""):
        if not header_lines and line.isspace():
            continue
        if not header_lines and not line.startswith(b"WARC/"):
            raise ValueError("A record does not start with its WARC version")
        header_lines.append(line)
        if line in (b"\r\n", b"\n"):
            record = Record(b"".join(header_lines))
            header_lines = []
            record.block = _read_block(stream, record["Content-Length"] or "")
            yield record
    if header_lines:
        raise ValueError("The archive ends inside the head of a record")


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a block in chunks, so a corrupt Content-Length cannot allocate more memory than the actual data needs."""
    if not content_length.isdecimal():
        raise ValueError("A record has no valid Content-Length")
    chunks, remaining = [], int(content_length)
    while remaining and (chunk := stream.read(min(remaining, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError("The archive ends inside the block of a record")
    return b"".join(chunks)


def _parse_fields(header: bytes) -> dict[str, str]:
    return {
        name.lower(): " ".join(value.split())
        for name, value in HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
    }
