"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable
from typing import NamedTuple

from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

RECORD_END = "\r\n\r\n"
# Maximum size of a body after decompression.
MAX_BODY_BYTES = 256 * 2**20
_BLANK_LINE = re.compile(rb"\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHARSET_SNIFF_BYTES = 1024
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class MalformedDataError(ValueError):
    """Raised when WARC or HTTP data cannot be parsed or decoded."""


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        name = name.lower()
        return next((value for key, value in self.fields if key.lower() == name), None)


def parse_message(data: bytes, protocol: str) -> Message:
    """Parse a `protocol` message, unfolding multiline headers and accepting bare line feeds."""
    separator = _BLANK_LINE.search(data)
    if not separator or not data.startswith(f"{protocol}/".encode()):
        raise MalformedDataError(f"no {protocol} header")
    first_line, *lines = (
        data[: separator.start()].decode(errors="replace").replace("\r", "").split("\n")
    )
    fields = []
    for line in lines:
        if line[:1].isspace() and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return Message(first_line, fields, data[separator.end() :])


def declared_length(record: Message) -> int:
    """Return the block size in bytes from the record's Content-Length header."""
    length = record.get("Content-Length") or ""
    if not re.fullmatch(r"[0-9]{1,18}", length):
        raise MalformedDataError("no content length")
    return int(length)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, validating its length and trimming the body to the content block."""
    record = parse_message(data, "WARC")
    length = declared_length(record)
    if len(record.body) < length:
        raise MalformedDataError("block cut short")
    if record.body[length:].strip():
        raise MalformedDataError("bytes after the block")
    return record._replace(body=record.body[:length])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and the trailing `RECORD_END`."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields if value)]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block
    )


def digest(data: bytes) -> str:
    """Compute the conventional WARC digest: Base32 SHA-1 with an algorithm prefix."""
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check `data` against a Base32 or hex digest; None if it is missing or of an unknown type."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGESTS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        b32encode(actual).decode().lower().rstrip("="),
    )


def decode_body(response: Message) -> str:
    """Dechunk, decompress and decode an HTTP body using its declared charset (default UTF-8)."""
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = _dechunk(body)
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress(body)
    elif content_encoding != "identity":
        raise MalformedDataError(f"unsupported content encoding {content_encoding}")
    charset_match = _CHARSET.search((response.get("Content-Type") or "").encode())
    charset_match = charset_match or _CHARSET.search(body, 0, _CHARSET_SNIFF_BYTES)
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\ufeff")


def _dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers often store a dechunked body with the original header; it is returned unchanged.
    """
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    return body


def _decompress(body: bytes) -> bytes:
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, MAX_BODY_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    raise MalformedDataError("compressed body is broken or too large")
