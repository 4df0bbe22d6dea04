"""WARC 1.1 record serialization and Zstandard framing for ``.warc.zst`` files."""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import zstandard

# Magic number of the skippable frame reserved for the dictionary at the start of a file.
DICTIONARY_MAGIC = 0x184D2A5D
_MAGIC_AND_SIZE = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class Capture(NamedTuple):
    """A page to archive. A revisit refers to the page whose response has the same payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    refers_to: int | None = None
    refers_to_url: str | None = None


class Record(NamedTuple):
    """A parsed WARC record. Size and digest describe the full payload, even for a revisit."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_PUNCTUATION)


def _record_id(page_id: int | None, url: str | None, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {url}').urn}>"


def _head(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def serialize(capture: Capture, captured_at: datetime) -> bytes:
    """Serialize a capture as a response record, or as a revisit record with only HTTP headers."""
    page_id, url, payload, refers_to, refers_to_url = capture
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, refers_to_url, date),
            "WARC-Refers-To-Target-URI": _target_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + _BLANK_LINE


def parse(record: bytes) -> Record:
    """Parse ``serialize`` output. Raises ``ValueError`` on a length or payload digest mismatch."""
    fields, body = _split_headers_and_body(record)
    length = int(fields["Content-Length"])
    http_headers, payload = _split_headers_and_body(body[:length])
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if body[length:] != _BLANK_LINE or (
        record_type == "response" and _digest(payload) != digest
    ):
        raise ValueError(f"damaged WARC record {fields['WARC-Record-ID']}")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    size = int(http_headers["Content-Length"])
    stored_payload = payload if record_type == "response" else None
    return Record(
        page_id,
        fields["WARC-Target-URI"],
        record_type,
        refers_to,
        size,
        digest,
        stored_payload,
    )


def train_dictionary(records: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most 10% of the sample bytes; empty if the sample is too small."""
    size = min(max_bytes, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def build_file_header(dictionary: bytes) -> bytes:
    """Return a skippable frame with the compressed dictionary, or empty bytes if there is none."""
    if not dictionary:
        return b""
    compressed = zstandard.compress(dictionary)
    return struct.pack(_MAGIC_AND_SIZE, DICTIONARY_MAGIC, len(compressed)) + compressed


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose per-record frames include the size, checksum and dictionary id."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)


def iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed record of each frame in a file."""
    magic, size = struct.unpack_from(_MAGIC_AND_SIZE, archive)
    position, dictionary = 0, None
    if magic == DICTIONARY_MAGIC:
        position = struct.calcsize(_MAGIC_AND_SIZE) + size
        dict_data = bytes(archive[position - size : position])
        if dict_data.startswith(zstandard.FRAME_HEADER):
            dict_data = zstandard.decompress(dict_data)
        dictionary = zstandard.ZstdCompressionDict(dict_data)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while position < len(archive):
        offset = position
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            chunk = archive[position : position + _READ_BYTES]
            if not len(chunk):
                raise ValueError("the archive ends within a record")
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield offset, position - offset, b"".join(parts)
