"""Executor-side WARC (ISO 28500) serializer, and a parser that recovers every intact record from a corrupt archive."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# Longer gaps are split into parts of roughly this size.
GAP_PART_BYTES = 2**23

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_START_MARKER = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.10\r\n")
_HEADER_LINES = re.compile(
    rb"(?:(?:[\w!#$%&'*+.^`|~-]++:|[ \t])[^\x00-\x08\x0a-\x1f]*+\r\n)*+"
)
_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0a-\x1f]")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_INFLATE_CHUNK_BYTES = 2**13


class Record(NamedTuple):
    """An intact record with lowercase field names. If compressed, ``start`` and ``end`` are its gzip member's offsets.

    If a member contains several entries, its byte range is divided among them, accurate to a few kilobytes.
    """

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range outside any intact record, with the first validation failure as its ``reason``."""

    start: int
    end: int
    reason: str
    content: bytes


_EMPTY_MEMBER = Gap(0, 0, "", b"")


class _CorruptRecordError(ValueError):
    """Raised when a record fails validation. No valid record can start before the ``resume`` offset."""

    def __init__(self, reason: str, resume: int = 0) -> None:
        super().__init__(reason)
        self.reason, self.resume = reason, resume


class _BufferedStream:
    """An offset-addressed byte stream that reads ``chunks`` lazily and buffers them until released."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._start = 0

    def reach(self, end: int) -> int:
        """Fill the buffer up to ``end`` and return the offset reached, which is smaller at EOF."""
        while (
            self._start + len(self._held) < end
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return min(end, self._start + len(self._held))

    def between(self, start: int, end: int) -> bytes:
        """Return the bytes in ``[start, end)``. Short reads occur only at EOF."""
        self.reach(end)
        return bytes(self._held[start - self._start : end - self._start])

    def find(self, pattern: re.Pattern, start: int, within: int) -> int:
        """Return the offset of a short ``pattern``, or where the search stopped (EOF or about ``within`` bytes on)."""
        limit = start + within
        while not (match := pattern.search(self._held, start - self._start)):
            end = self._start + len(self._held)
            start = max(start, end - _MAX_START_MARKER_BYTES)
            if start >= limit:
                return start
            if self.reach(end + 1) == end:
                return end
        return self._start + match.start()

    def past(self, pattern: re.Pattern, start: int) -> int:
        """Match ``pattern`` at ``start`` against the buffered bytes only, and return the end offset."""
        return self._start + pattern.match(self._held, start - self._start).end()

    def release(self, end: int) -> None:
        """Discard buffered bytes before ``end``."""
        del self._held[: end - self._start]
        self._start = end


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _BLANK_LINE])


def parse_archive(
    chunks: Iterable[bytes], in_member: bool = False
) -> Iterator[Record | Gap]:
    """Parse an archive from ``chunks`` and yield its records and gaps in order. Together they cover every byte.

    Records may be uncompressed or in gzip members, of any size. After a validation failure, the parser resyncs at
    the next gzip header or version line that passes all checks. A corrupt record's declared length is never trusted.
    Memory use is bounded by the current record's actual or declared size.
    """
    stream = _BufferedStream(chunks)
    position = 0
    gap_start = 0
    reason = None
    while magic := stream.between(position, position + len(_GZIP_MAGIC)):
        try:
            is_member = magic == _GZIP_MAGIC and not in_member
            for entry in (
                _read_gzip_member(stream, position)
                if is_member
                else [_read_record(stream, position)]
            ):
                if gap_start < position:
                    yield Gap(
                        gap_start, position, reason, stream.between(gap_start, position)
                    )
                if isinstance(entry, Record) or entry.content:
                    yield entry
                position, gap_start, reason = entry.end, entry.end, None
                stream.release(position)
        except _CorruptRecordError as error:
            reason = reason or error.reason
            position = stream.find(
                _START_MARKER, max(position + 1, error.resume), GAP_PART_BYTES
            )
            if position - gap_start >= GAP_PART_BYTES:
                yield Gap(
                    gap_start, position, reason, stream.between(gap_start, position)
                )
                stream.release(gap_start := position)
    if gap_start < position:
        yield Gap(gap_start, position, reason, stream.between(gap_start, position))


def _read_gzip_member(stream: _BufferedStream, start: int) -> Iterator[Record | Gap]:
    """Stream the entries of a gzip member with one entry of lookahead, because the checksum comes last.

    A single-record member therefore yields nothing if its checksum fails. In a member that is only truncated, all
    complete records are intact. In a corrupt member, records before the last are verified only by their own digests.
    """
    decompressor, chunk_start, chunk_end, error_reason = (
        zlib.decompressobj(wbits=31),
        start,
        start,
        None,
    )

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal chunk_start, chunk_end, error_reason
        while not decompressor.eof and (
            chunk := stream.between(chunk_end, chunk_end + _INFLATE_CHUNK_BYTES)
        ):
            chunk_start, chunk_end = chunk_end, chunk_end + len(chunk)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                error_reason = "bad_gzip"
                return
        error_reason = None if decompressor.eof else "truncated"

    pending = None
    for entry in parse_archive(decompress_chunks(), in_member=True):
        if pending:
            yield pending._replace(start=start, end=chunk_start)
            start = chunk_start
        pending = entry
    if not error_reason:
        end = chunk_end - len(decompressor.unused_data)
        yield (pending or _EMPTY_MEMBER)._replace(start=start, end=end)
        return
    if error_reason == "truncated" and isinstance(pending, Record):
        yield pending._replace(start=start, end=start)
    raise _CorruptRecordError(error_reason)


def _read_record(stream: _BufferedStream, start: int) -> Record:
    if not (
        version := _VERSION_LINE.match(
            stream.between(start, start + _MAX_START_MARKER_BYTES)
        )
    ):
        raise _CorruptRecordError("no_version_line")
    header_end = _find_header_end(stream, start + version.end())
    fields = _parse_header_fields(
        stream.between(start + version.end(), header_end).decode(errors="replace"),
        header_end,
    )
    block_start = header_end + 2
    block_end = block_start + int(fields["content-length"])
    if (
        terminator := stream.between(block_end, block_end + len(_BLANK_LINE))
    ) != _BLANK_LINE:
        raise _CorruptRecordError(
            "truncated" if len(terminator) < len(_BLANK_LINE) else "bad_length"
        )

    block = stream.between(block_start, block_end)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], payload)
    return Record(start, block_end + len(_BLANK_LINE), fields, payload)


def _find_header_end(stream: _BufferedStream, position: int) -> int:
    """Return the offset of the blank line that ends the header.

    On error, parsing resumes near the failing line, since any header starting inside this one would fail there too.
    """
    while True:
        position = stream.past(_HEADER_LINES, position)
        if stream.between(position, position + 2) == b"\r\n":
            return position
        line_end = stream.find(_CONTROL_BYTE, position, within=2**63) + 2
        if stream.reach(line_end) < line_end:
            raise _CorruptRecordError("truncated", position - _MAX_START_MARKER_BYTES)
        if stream.past(_HEADER_LINES, position) == position:
            raise _CorruptRecordError("bad_header", position - _MAX_START_MARKER_BYTES)


def _parse_header_fields(header: str, header_end: int) -> dict[str, str]:
    """Parse and validate header fields. A duplicate required field means a truncated header ran into the next one."""
    fields = {}
    for line in _HEADER_FOLD.sub(" ", header).split("\r\n")[:-1]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("bad_header")
        fields.setdefault(name, []).append(value)
    if not (
        _REQUIRED_FIELDS <= fields.keys()
        and re.fullmatch("[0-9]{1,15}", fields["content-length"][0])
    ):
        raise _CorruptRecordError("bad_header", header_end)
    return {name: ", ".join(values) for name, values in fields.items()}


def _check_digest(expected: str, content: bytes) -> None:
    """Verify ``content`` against a base32 or hex digest. Unknown algorithms cannot be verified and are accepted."""
    algorithm, _, value = expected.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise _CorruptRecordError("bad_digest")
