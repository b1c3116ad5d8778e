"""Serialize WARC records (ISO 28500) and recover valid records from corrupt files."""

import base64
import gzip
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import chain, takewhile
from typing import NamedTuple

from edgeframe.llm.files import ReadAheadBuffer
from edgeframe.llm.gzip_members import GzipMember

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(
    r"([\w!#$%&'*+.^`|~-]+):[ \t]*([^\x00-\x08\x0a-\x1f]*)", re.ASCII
)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 16 * 1024


@dataclass(frozen=True)
class ArchiveSpan:
    """A byte range of a file, holding either a valid record or corrupt data.

    A record has ``fields`` keyed by lower-case name; a corrupt range has its error in ``damage``.
    All spans in a gzip member share that member's file offset and length. ``inflated_offset`` and
    ``inflated_length`` locate each span within the decompressed content.
    """

    offset: int
    length: int
    fields: dict[str, str] | None = None
    http_head: bytes | None = None
    payload: bytes | None = None
    damage: str | None = None
    inflated_offset: int | None = None
    inflated_length: int | None = None


class _ParseResult(NamedTuple):
    """The spans parsed at one offset, their end offset, and any known corruption after them."""

    stretches: Iterable[ArchiveSpan]
    end: int
    damage: str | None = None


class _CorruptRecordError(Exception):
    """Raised when no valid record starts at the given offset."""


def serialize_record(
    fields: dict[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, as its own gzip member unless the level is None. Omits null fields."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = fields | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return record if gzip_level is None else gzip.compress(record, gzip_level, mtime=0)


def recover_records(
    data: bytes | ReadAheadBuffer, max_record_bytes: int
) -> Iterator[ArchiveSpan]:
    """Yield a span for each valid record and for each contiguous range of corrupt bytes.

    After a validation failure, scanning resumes at the next byte because a corrupt record's
    declared length cannot be trusted. Plain and gzipped records may be mixed.
    """
    return _scan_spans(data, _parse_gzip_or_plain, max_record_bytes)


def _scan_spans(
    data: bytes | ReadAheadBuffer, parse: Callable[..., _ParseResult], max_bytes: int
) -> Iterator[ArchiveSpan]:
    offset, size, gap = 0, len(data), None
    while offset < size:
        try:
            parsed = parse(data, offset, max_bytes)
        except _CorruptRecordError as error:
            gap = gap or ArchiveSpan(offset, 0, damage=str(error))
            offset = _find_next_start(data, offset + 1)
            continue
        if gap:
            yield replace(gap, length=offset - gap.offset)
        yield from parsed.stretches
        offset = parsed.end
        gap = (
            ArchiveSpan(parsed.end, 0, damage=parsed.damage) if parsed.damage else None
        )
    if gap:
        yield replace(gap, length=size - gap.offset)


def _find_next_start(data: bytes | ReadAheadBuffer, at: int) -> int:
    for offset in range(at, len(data), _READ_BYTES):
        if match := _RECORD_START_PATTERN.search(
            data[offset : offset + _READ_BYTES + _MAX_START_MARKER_BYTES]
        ):
            return offset + match.start()
    return len(data)


def _parse_gzip_or_plain(
    data: bytes | ReadAheadBuffer, at: int, max_bytes: int
) -> _ParseResult:
    is_gzip = data[at : at + len(_GZIP_MAGIC)] == _GZIP_MAGIC
    return (_parse_gzip_member if is_gzip else _parse_plain_record)(data, at, max_bytes)


def _parse_gzip_member(
    data: bytes | ReadAheadBuffer, at: int, max_bytes: int
) -> _ParseResult:
    """Scan an intact gzip member like a plain file, or only the verified prefix if corrupt."""
    member = GzipMember(data, at)
    content = member.content()
    n_bytes = (
        _verified_prefix_length(content, max_bytes) if member.damage else len(content)
    )
    if not n_bytes:
        raise _CorruptRecordError(member.damage or "no version line")
    spans = takewhile(
        lambda span: span.offset < n_bytes,
        _scan_spans(content, _parse_plain_record, max_bytes),
    )
    first = next(spans)
    if first.damage and first.length == n_bytes:
        raise _CorruptRecordError(first.damage)
    end = member.end_of(n_bytes) if member.damage else member.end

    def with_file_offsets(span: ArchiveSpan) -> ArchiveSpan:
        return replace(
            span,
            offset=at,
            length=end - at,
            inflated_offset=span.offset,
            inflated_length=span.length,
        )

    return _ParseResult(
        map(with_file_offsets, chain([first], spans)), end, member.damage
    )


def _verified_prefix_length(content: bytes | ReadAheadBuffer, max_bytes: int) -> int:
    """Return the byte length of the leading records that each have a digest and a next record."""
    n_bytes = 0
    with suppress(_CorruptRecordError):
        while True:
            (record,), end, _ = _parse_plain_record(content, n_bytes, max_bytes)
            digests = [
                record.fields.get(f"warc-{part}-digest", "")
                for part in ("block", "payload")
            ]
            has_digest = any(
                digest.lower().partition(":")[0] in _DIGEST_ALGORITHMS
                for digest in digests
            )
            if not has_digest or not _VERSION_LINE.match(
                content[end : end + _MAX_START_MARKER_BYTES]
            ):
                break
            n_bytes = end
    return n_bytes


def _parse_plain_record(
    data: bytes | ReadAheadBuffer, at: int, max_bytes: int
) -> _ParseResult:
    fields, header_bytes = _parse_header(data, at, max_bytes)
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _CorruptRecordError("oversized record")
    end = at + header_bytes + length
    if end + len(_BLANK_LINE) > len(data):
        raise _CorruptRecordError("truncated record")
    if data[end : end + len(_BLANK_LINE)] != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    block = data[at + header_bytes : end]
    _check_digest(fields.get("warc-block-digest"), block)
    http_head, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # A block digest already covers the payload. Revisit and truncated records declare the digest
    # of the full payload, which they do not contain.
    is_partial = fields["warc-type"] == "revisit" or "warc-truncated" in fields
    if "warc-block-digest" not in fields and not is_partial:
        _check_digest(fields.get("warc-payload-digest"), payload)
    end += len(_BLANK_LINE)
    return _ParseResult([ArchiveSpan(at, end - at, fields, http_head, payload)], end)


def _find_header_end(data: bytes | ReadAheadBuffer, at: int) -> int:
    """Return the offset of the blank line ending the header at ``at``, with no size limit."""
    for offset in range(at + 1, len(data), _READ_BYTES):
        chunk = data[offset : offset + _READ_BYTES + _MAX_START_MARKER_BYTES]
        header_part, blank_line, _ = chunk.partition(_BLANK_LINE)
        # If another record starts before the blank line, this header is truncated.
        if _GZIP_MAGIC in header_part or _VERSION_LINE.search(header_part):
            break
        if blank_line:
            return offset + len(header_part)
    raise _CorruptRecordError("malformed header")


def _parse_header(
    data: bytes | ReadAheadBuffer, at: int, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Return the fields of the header at ``at`` and its byte length, including the blank line."""
    if not _VERSION_LINE.match(data[at : at + _MAX_START_MARKER_BYTES]):
        raise _CorruptRecordError("no version line")
    end = _find_header_end(data, at)
    if end - at > max_bytes:
        raise _CorruptRecordError("oversized record")
    header = data[at:end]
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    matches = [
        _HEADER_FIELD_PATTERN.fullmatch(line) for line in unfolded.split("\r\n")[1:]
    ]
    if not all(matches):
        raise _CorruptRecordError("malformed header")
    fields = {match[1].lower(): match[2].rstrip(" \t") for match in matches}
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    return fields, len(header) + len(_BLANK_LINE)


def _check_digest(expected_digest: str | None, data: bytes) -> None:
    """Verify an "algorithm:value" digest in hex or base32. Unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if value != digest.hex() and value.rstrip("=") != _base32(digest):
            raise _CorruptRecordError("digest mismatch")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
