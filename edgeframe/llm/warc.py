"""A WARC writer that deduplicates payloads, and a reader that recovers from corrupt data."""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from edgeframe.errors import InvalidInputError
from edgeframe.llm.files import (
    ReadAheadBuffer,
    split_into_files,
    chunk_by_size,
    create_output_folder,
    open_file,
    whole_file,
)
from edgeframe.llm.texts import null_to_empty
from edgeframe.llm.warc_records import ArchiveSpan, serialize_record, recover_records
from edgeframe.plans.checkpoints import checkpoint, materialize, temporary_checkpoints
from edgeframe.plans.skew import find_hot_keys, lookup

# WARC extension fields for the ``page_id`` of a record and of the response a revisit refers to.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# URL characters that would break a header line or make its end look like the start of a record.
_UNSAFE_IN_ADDRESS = re.compile(r"[\x00-\x20\x7f]|(?<=WARC)/")
_STRETCH = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "inflated_offset": pa.int64(),
        "inflated_length": pa.int64(),
    }
)
_BATCH_BYTES = 8 * 1024 * 1024
_LARGEST_SPARK_VALUE = 2**31 - 1


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    gzip_level: int | None = 3,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to ``folder``, which must not exist.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes a response
    record and the others become revisit records. Null IDs sort last, ties are broken by the
    smallest URL, and exact duplicates of the response row are also written as responses. A null URL
    becomes ``about:blank``, and whitespace in URLs is percent-encoded. URLs and payloads are never
    truncated. Extra columns are ignored, and empty input produces an empty folder.

    Each record is a separate gzip member, or uncompressed if ``gzip_level`` is None.
    ``captured_at`` defaults to the current time.
    """
    output_path = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            serialize_record(*_build_record(**row, date=date), gzip_level)
            for row in rows
        )
        for name, file_records in split_into_files(records, len, file_bytes):
            with whole_file(f"{output_path}/{name}{suffix}") as stream:
                stream.writelines(file_records)
            yield pa.record_batch({"name": [name]})

    with temporary_checkpoints():
        # Sort deterministically so that a retried task writes identical files.
        sorted_pages = _attach_revisit_originals(
            pages, min_revisit_bytes
        ).sortWithinPartitions("page", "digest")
        checkpoint(sorted_pages.mapInArrow(write_partition, "name string"))


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    max_record_bytes: int = _LARGEST_SPARK_VALUE,
) -> DataFrame:
    """Read the WARC files at ``path``, returning one row per span (a record or an unreadable gap).

    The columns are ``file``, ``offset``, ``length``, ``damage``, ``fields`` (keyed by lowercase
    name), ``http_head`` and ``payload``. A valid record passes the gzip checksum, has a version
    line and a well-formed header, and matches its declared length and digest. After an invalid
    record, reading resumes at the next gzip member or version line that starts a valid one. The
    skipped bytes are quarantined as a single row with the first error in ``damage``, which is null
    for valid records. Every byte of a file is therefore accounted for. Corruption fails the job
    only if ``strict`` is set.

    A gzip member may contain multiple records, or even a whole archive. All spans in a member share
    its ``offset`` and ``length``, while ``inflated_offset`` and ``inflated_length`` locate them in
    the decompressed data. If such a member is truncated or corrupt, records before the first error
    are recovered if they declare a digest. As in an uncompressed file, their headers then have no
    integrity check.

    Each task streams one file at a time. A header or block larger than ``max_record_bytes`` is also
    reported as a gap. The default exceeds what a Spark row can hold, so all output of
    :func:`write_archives` can be read back.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    read_partition = partial(
        _read_files, strict=strict, max_record_bytes=max_record_bytes
    )
    return files.mapInArrow(read_partition, from_arrow_schema(_STRETCH))


def get_quarantined_gaps(spans: DataFrame) -> DataFrame:
    """Return ``(file, offset, length, damage)`` for each span skipped by :func:`read_archives`."""
    return spans.where(F.col("damage").isNotNull()).select(
        "file", "offset", "length", "damage"
    )


def extract_pages(spans: DataFrame) -> DataFrame:
    """Extract the response and revisit records from archive spans.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for
    revisits), and the ``stated_bytes`` and ``stated_digest`` of the full payload.
    """

    def get_field(name: str) -> Column:
        return F.col("fields")[name.lower()]

    record_type = get_field("WARC-Type")
    http_head = F.decode("http_head", "ISO-8859-1")
    content_length = F.regexp_extract(http_head, r"(?im)^Content-Length:\s*(\d+)", 1)
    return spans.where(record_type.isin("response", "revisit")).select(
        get_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        get_field("WARC-Target-URI").alias("url"),
        record_type.alias("record_type"),
        get_field(REFERS_TO_PAGE_FIELD).try_cast("long").alias("refers_to"),
        F.when(record_type == "response", F.col("payload")).alias("payload"),
        content_length.try_cast("long").alias("stated_bytes"),
        F.substring_index(get_field("WARC-Payload-Digest"), ":", -1).alias(
            "stated_digest"
        ),
    )


def restore_payloads(pages: DataFrame) -> DataFrame:
    """Fill in revisit payloads in the output of :func:`extract_pages` from matching responses.

    Records are joined on digest, so any intact copy in any file can supply the payload. Unmatched
    revisits keep a null payload. ``pages`` is scanned more than once, so materialize it first.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = pages.where(is_revisit).drop("payload")
    responses = pages.where(~is_revisit)
    revisit_digests = revisits.select("stated_digest").distinct()
    matched_responses = lookup(responses, revisit_digests, "stated_digest", "left_semi")
    payloads = matched_responses.groupBy("stated_digest").agg(
        F.min("payload").alias("payload")
    )
    return responses.unionByName(lookup(revisits, payloads, "stated_digest", "left"))


def _attach_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page, payload, digest, original)`` for each page.

    ``original`` is null unless the payload is duplicated and at least ``min_bytes`` long.
    """
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.struct(F.col("page_id").isNull().alias("is_unnamed"), "page_id", "url").alias(
            "page"
        ),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    digests = checkpoint(
        hashed_pages.select("page", "digest", F.length("payload").alias("n_bytes"))
    )
    originals = materialize(
        digests.frame.where(F.col("n_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
        .drop("n_pages")
    )
    hot_digests = find_hot_keys(digests.frame, "digest", n_rows=digests.rows)
    return lookup(hashed_pages, originals, "digest", "left", hot_digests)


def _build_record(
    page: dict, payload: bytes, digest: str, original: dict | None, date: str
) -> tuple[dict[str, object], bytes]:
    """Build the header fields and content block of a page's WARC record."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if original in (None, page):
        return fields, _HTTP_HEAD % len(payload) + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_FIELD: original["page_id"],
    }
    return fields | revisit_fields, _HTTP_HEAD % len(payload)


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_ADDRESS.sub(
        lambda match: quote(match[0], ""), page["url"] or "about:blank"
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    def estimate_size(span: ArchiveSpan) -> int:
        return (span.inflated_length or span.length) + 1024

    def to_row(span: ArchiveSpan, path: str) -> dict:
        if strict and span.damage:
            raise InvalidInputError(f"{span.damage} at byte {span.offset} of {path}")
        return vars(span) | {"file": path}

    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            spans = recover_records(ReadAheadBuffer(file), max_record_bytes)
            for chunk in chunk_by_size(spans, estimate_size, _BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(
                    [to_row(span, path) for span in chunk], _STRETCH
                )
