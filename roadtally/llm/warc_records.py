"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt files."""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):([^\r\n]*)\r\n")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid record. If it is compressed, ``offset`` and ``length`` refer to its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """An unreadable byte range between valid records, with its first validation error as ``reason``."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def encode_record(
    headers: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record, adding its content length and block digest.

    The result is a gzip member unless ``level`` is None. Headers whose value is None are omitted.
    """
    integrity_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    fields = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, **integrity_headers}.items()
        if value is not None
    )
    record = b"".join(
        [_VERSION_LINES[-1], fields.encode(), b"\r\n", block, _BLANK_LINE]
    )
    return record if level is None else zlib.compress(record, level, _GZIP_WBITS)


def scan_records(
    stream: BinaryIO, max_record_bytes: int, start: int = 0, stop: float = math.inf
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable file in order. Together they cover every byte.

    After a validation error, reading resumes at the next gzip magic number or version line that starts a valid
    record. The search begins one byte after the corrupt record's start, so an incorrect length cannot cause later
    records to be skipped. A partial scan runs from ``start`` up to the first valid record at or after ``stop``.
    """
    size, position, gap = stream.seek(0, io.SEEK_END), start, None
    while position < size:
        try:
            records, end = _read_records_at(stream, position, max_record_bytes)
        except _CorruptRecordError as error:
            gap = gap or Gap(position, 0, str(error))
            position = _find_next_record_start(stream, position + 1, size)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        if position >= stop:
            return
        yield from (Record(position, end - position, *record) for record in records)
        position, gap = end, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def find_first_record_offset(
    stream: BinaryIO, max_record_bytes: int, start: int, stop: int
) -> int | None:
    """Return the offset of the first valid record that starts in ``[start, stop)``, or None if there is none."""
    stop = min(stop, stream.seek(0, io.SEEK_END))
    while (start := _find_next_record_start(stream, start, stop)) < stop:
        try:
            _read_records_at(stream, start, max_record_bytes)
            return start
        except _CorruptRecordError:
            start += 1
    return None


def _find_next_record_start(stream: BinaryIO, position: int, size: int) -> int:
    for start in range(position, size, _READ_BYTES):
        stream.seek(start)
        if match := _RECORD_START.search(
            stream.read(_READ_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return size


def _read_records_at(
    stream: BinaryIO, position: int, max_record_bytes: int
) -> tuple[list[tuple[dict, bytes]], int]:
    """Read the uncompressed record or gzip member at ``position``, returning the records and the end offset."""
    stream.seek(position)
    is_gzip = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(position)
    if not is_gzip:
        return [_read_record(stream, max_record_bytes)], stream.tell()
    content = io.BytesIO()
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if content.tell() > max_record_bytes + _MAX_HEADER_BYTES:
            raise _CorruptRecordError("record too large")
    size, records = content.tell(), []
    content.seek(0)
    while content.tell() < size or not records:
        records.append(_read_record(content, max_record_bytes))
    return records, stream.tell() - len(decompressor.unused_data)


def _read_record(
    stream: BinaryIO, max_record_bytes: int
) -> tuple[dict[str, str], bytes]:
    headers = _read_headers(stream)
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("invalid content length")
    if (length := int(headers["content-length"])) > max_record_bytes:
        raise _CorruptRecordError("record too large")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("record does not end at its length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif "warc-payload-digest" in headers and headers["warc-type"] != "revisit":
        _check_digest(headers["warc-payload-digest"], payload)
    return headers, payload


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the WARC header fields into a dict keyed by lowercase name."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    headers, name, remaining_bytes = {}, None, _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if name and line.startswith((b" ", b"\t")):
            headers[name] += " " + line.strip().decode(errors="replace")
            continue
        if not (field := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise _CorruptRecordError("malformed header")
        name = field[1].decode().lower()
        if name in headers and name in _REQUIRED_HEADERS:
            raise _CorruptRecordError("header runs into another record")
        headers[name] = field[2].strip().decode(errors="replace")
    if not all(name in headers for name in _REQUIRED_HEADERS):
        raise _CorruptRecordError("mandatory header missing")
    return headers


def _check_digest(digest_header: str, content: bytes) -> None:
    """Verify ``content`` against a hex or base32 digest. Digests with an unknown algorithm are accepted unchecked."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise _CorruptRecordError("digest mismatch")
