"""Parse and serialize WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

# Bodies that would decompress to more than this are reported as errors.
_MAX_DECOMPRESSED_BYTES = 256 * 1024**2
_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


class Message(NamedTuple):
    """A WARC record or HTTP response. Header order, case and duplicates are preserved."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def header(self, name: str, default: str | None = None) -> str | None:
        name = name.lower()
        return next(
            (value for key, value in self.headers if key.lower() == name), default
        )


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Compute a digest in the ``algorithm:base32`` format used by WARC headers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def digest_matches(declared_digest: str | None, content: bytes) -> bool | None:
    """Return whether a base32 or hex digest matches the content, or None if it is unverifiable."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def write_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record with Content-Length. Omit null headers and escape CR/LF in the rest."""
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record. Raises ValueError unless the input is exactly one record."""
    if not raw.startswith(b"WARC/"):
        raise ValueError("no WARC record")
    record = _parse_message(raw)
    length = record.header("Content-Length", "")
    if not length.isdecimal():
        raise ValueError("no Content-Length")
    block = record.body[: int(length)]
    trailing = record.body[int(length) :]
    if len(block) < int(length) or trailing.strip(b"\r\n"):
        raise ValueError("the block does not have its stated length")
    return record._replace(body=block)


def parse_response(block: bytes) -> Message:
    """Parse a block as an HTTP response. Raises ValueError if it is not one."""
    if not block.startswith(b"HTTP/"):
        raise ValueError("no HTTP response")
    return _parse_message(block)


def decode_body(response: Message) -> str:
    """Dechunk, decompress and decode the body. Raises ValueError on bad chunking or compression."""
    body = response.body
    if "chunked" in response.header("Transfer-Encoding", "").lower():
        body = _decode_chunked(body)
    encoding = response.header("Content-Encoding", "").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress_body(body)
    elif encoding not in ("", "identity"):
        raise ValueError(f"unknown Content-Encoding {encoding}")
    if body.startswith(codecs.BOM_UTF8):
        return body.decode("utf-8-sig", "replace")
    declarations = response.header("Content-Type", "").encode() + b" " + body[:1024]
    for charset in _CHARSET.finditer(declarations):
        try:
            return body.decode(charset[1].decode(), "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode("utf-8", "replace")


def _parse_message(raw: bytes) -> Message:
    header_bytes, *body = _HEADER_END.split(raw, maxsplit=1)
    first_line, *lines = header_bytes.decode("utf-8", "replace").split("\n")
    headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return Message(first_line.strip(), headers, b"".join(body))


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    raise ValueError("damaged chunks")


def _decompress_body(body: bytes) -> bytes:
    # Try auto-detecting a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    raise ValueError("damaged or oversized compressed body")
