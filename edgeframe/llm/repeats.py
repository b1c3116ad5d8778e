"""Exact substring deduplication: remove all repeated passages using sharded suffix arrays.

A *window* is a substring of the minimum length that counts as a repeat. A suffix array of the
whole corpus would not fit in one task, so windows are partitioned by content, which sends equal
windows to the same shard:

1. Split texts into segments of windows that share an anchor (:mod:`.anchors`). Windows whose
   anchor occurs only once are filtered out before any text is shuffled.
2. Count and deduplicate the segments, so only one copy is shuffled to its anchor's shard.
3. Sort each shard's suffixes in two stages (:mod:`.suffix_array`). A window is repeated if its
   suffix shares a prefix of at least the window length with an adjacent suffix.
4. Split skewed anchors whose distinct segments exceed a shard, such as a line found on every page.
   Their segments are processed recursively with longer n-grams, up to the full window length.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.anchors import split_into_segments
from edgeframe.llm.expressions import let
from edgeframe.llm.rows import row_key
from edgeframe.llm.suffix_array import sort_suffixes
from edgeframe.llm.texts import (
    null_to_empty,
    size_bounded_ranges,
    get_bytes_and_offsets,
)
from edgeframe.plans.checkpoints import Checkpoint, checkpoint, keeps_only_result
from edgeframe.plans.settings import (
    HOT_KEY_ROWS,
    default_settings,
    max_tasks,
    eager_shuffle_cleanup,
)
from edgeframe.plans.skew import HotKeys, find_hot_keys, lookup, lookup_with_size_hint

_SEGMENT = "first long, n_bytes long, anchor long, recurs boolean, digest binary"
_CUT_BYTES = 2 * 1024 * 1024
_DIGEST_BYTES = 16
# The initial n-gram length is the window length divided by this factor. Each split reduces the
# number of candidate n-grams per window by the same factor.
_GRAM_STEP = 6


def remove_repeats(
    docs: DataFrame, min_bytes: int, *, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove repeats from ``(doc_id, text)`` rows, giving ``(doc_id, n_bytes, spans, kept, text)``.

    A UTF-8 byte is removed if it is part of a ``min_bytes``-byte substring that also starts
    elsewhere, in the same text or another. All occurrences are removed, including overlapping
    ones. Substrings never cross texts and are matched against the original input. ``spans`` holds
    the maximal removed ranges as zero-based, end-exclusive ``(start, end)`` byte offsets. ``kept``
    holds the remaining bytes, and ``text`` decodes them with U+FFFD for partly removed characters.

    A null text is treated as empty. Each row is a separate text regardless of id, so duplicate rows
    lose their entire text if it has at least ``min_bytes`` bytes. Extra columns are ignored.
    ``shard_bytes`` limits how much a task sorts at once and does not affect the result. ``docs``
    is scanned three times, so pass a materialized table.
    """
    if min_bytes < 2 or shard_bytes < 1:
        raise ValueError("a repeat must have at least two bytes, and a shard one")
    docs = docs.select("doc_id", "text")
    texts = docs.select(
        row_key(docs), null_to_empty("text").cast("binary").alias("text")
    )
    spans = F.coalesce("spans", F.array())
    cleaned = texts.join(
        _find_spans_by_key(texts, min_bytes, shard_bytes), "key", "left"
    ).select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(F.col("text"), spans).alias("kept"),
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


@keeps_only_result
def _find_spans_by_key(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    candidates = texts.filter(F.length("text") >= window).withColumn("copies", F.lit(1))
    # An anchor with more segments than a shard can hold is a hot key.
    spark = texts.sparkSession
    settings = {HOT_KEY_ROWS: math.ceil(shard_bytes / window)}
    with default_settings(spark, settings), eager_shuffle_cleanup(spark):
        return _find_repeated_spans(
            candidates, window, math.ceil(window / _GRAM_STEP), shard_bytes
        )


def _find_repeated_spans(
    texts: DataFrame, window: int, gram: int, shard_bytes: int
) -> DataFrame:
    """Return ``(key, spans)`` for the ``(key, text, copies)`` rows that contain a repeat."""
    locations, hot_anchors = _find_shared_anchor_segments(texts, window, gram)
    needs_split = F.col("is_crowded") & F.lit(gram < window)
    segments = checkpoint(
        _deduplicate_segments(locations.frame, texts, shard_bytes),
        crowded=F.count_if(needs_split),
        to_sort=F.zeroifnull(
            F.sum(F.when(~needs_split, F.length("text") * F.col("copies")))
        ),
    )
    n_shards = segments.metrics["to_sort"] // shard_bytes + 1
    repeats = _find_spans_in_shards(
        segments.frame.filter(~needs_split), window, n_shards
    )
    if segments.metrics["crowded"]:
        longer_gram = window - (window - gram) // _GRAM_STEP
        skewed = segments.frame.filter(needs_split)
        repeats = repeats.union(
            _find_repeated_spans(skewed, window, longer_gram, shard_bytes)
        )

    hot_segments = (
        find_hot_keys(locations.frame, "digest") if hot_anchors else HotKeys()
    )
    joined = lookup(
        locations.frame, repeats.toDF("digest", "spans"), "digest", hot=hot_segments
    )
    text_span = F.struct(
        *[(F.col("first") + F.col(name)).alias(name) for name in ("start", "end")]
    )
    exploded = joined.select("key", "first", F.inline("spans"))
    grouped = exploded.groupBy("key").agg(
        F.sort_array(F.collect_set(text_span)).alias("spans")
    )
    return grouped.withColumn("spans", _merge_spans(F.col("spans")))


def _find_shared_anchor_segments(
    texts: DataFrame, window: int, gram: int
) -> tuple[Checkpoint, HotKeys]:
    """Return the locations of segments whose anchor occurs more than once, and the hot anchors."""
    rows = texts.select("key", "copies", "text")
    schema = f"{rows.drop('text').schema.toDDL()}, {_SEGMENT}"
    segments = checkpoint(
        rows.mapInArrow(partial(_segment_batches, window=window, gram=gram), schema)
    )
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int")).alias(
        "occurrences"
    )
    shared = segments.frame.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
    hot_anchors = find_hot_keys(segments.frame, "anchor", n_rows=segments.rows)
    locations = checkpoint(
        lookup(
            segments.frame.drop("recurs"), shared, "anchor", "left_semi", hot_anchors
        )
    )
    segments.drop()
    return locations, hot_anchors


def _segment_batches(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for begin, end in size_bounded_ranges(
            get_bytes_and_offsets(batch["text"])[1], _CUT_BYTES
        ):
            rows = batch[begin:end]
            data, offsets = get_bytes_and_offsets(rows["text"])
            starts, n_windows, anchors, recurs = split_into_segments(
                data, offsets, window, gram
            )
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            n_bytes = n_windows + window - 1
            view, ranges = data.data, zip(starts.tolist(), (starts + n_bytes).tolist())
            digests = [
                sha256(view[start:stop]).digest()[:_DIGEST_BYTES]
                for start, stop in ranges
            ]
            yield pa.record_batch(
                {
                    "key": rows["key"].take(row_idx),
                    "copies": rows["copies"].take(row_idx),
                    "first": starts - offsets[row_idx],
                    "n_bytes": n_bytes,
                    "anchor": anchors,
                    "recurs": recurs,
                    "digest": digests,
                }
            )
    pa.default_memory_pool().release_unused()


def _deduplicate_segments(
    locations: DataFrame, texts: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return ``(key, anchor, is_crowded, copies, text)`` for each distinct segment.

    ``copies`` is capped at 2, since further copies produce no additional repeats.
    """
    copies = F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
    location = F.min(F.struct("key", "first")).alias("place")
    deduped = checkpoint(
        locations.groupBy("anchor", "digest", "n_bytes").agg(copies, location)
    ).frame
    is_skewed = (F.sum(F.col("n_bytes") * F.col("copies")) > shard_bytes).alias(
        "is_crowded"
    )
    skewed = checkpoint(deduped.groupBy("anchor").agg(is_skewed).filter("is_crowded"))
    flagged = lookup_with_size_hint(
        deduped, skewed.frame, skewed.rows, "anchor", "left"
    ).fillna(False)
    fields = ["anchor", "is_crowded", "copies"]
    refs = F.collect_list(F.struct("place.first", "n_bytes", "digest", *fields)).alias(
        "wanted"
    )

    def extract_segments(text: Column) -> Column:
        def build_segment(ref: Column) -> Column:
            content = F.substring(text, ref["first"] + 1, ref["n_bytes"]).alias("text")
            return F.struct(
                ref["digest"].alias("key"), *[ref[x].alias(x) for x in fields], content
            )

        return F.transform("wanted", build_segment)

    texts_with_refs = texts.join(flagged.groupBy("place.key").agg(refs), "key")
    return texts_with_refs.select(F.inline(let(F.col("text"), extract_segments)))


def _find_spans_in_shards(segments: DataFrame, window: int, n_shards: int) -> DataFrame:
    def process_shard(shard: pa.Table) -> pa.Table:
        return _spans_in_shard(shard.combine_chunks(), window)

    shard_id = F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    sharded = segments.select("key", "text", "copies", shard_id.alias("shard"))
    grouped = sharded.repartition(max_tasks(sharded.sparkSession), "shard").groupBy(
        "shard"
    )
    return grouped.applyInArrow(
        process_shard, "key binary, spans array<struct<start: long, end: long>>"
    )


def _spans_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find each segment's repeated byte ranges. Second copies go at the end of the sort buffer."""
    row_idx = np.append(
        np.arange(len(shard)), np.flatnonzero(shard["copies"].to_numpy() > 1)
    )
    data, offsets = get_bytes_and_offsets(shard["text"].chunk(0).take(row_idx))
    is_window_start = np.arange(len(data)) <= (offsets[1:] - window).repeat(
        np.diff(offsets)
    )
    suffix_array, lcp = sort_suffixes(data, is_window_start, window)

    is_repeated = np.zeros(len(data), bool)
    matches = np.flatnonzero(lcp >= window)
    is_repeated[suffix_array[matches]] = is_repeated[suffix_array[matches - 1]] = True
    edges = np.diff(is_repeated[: offsets[len(shard)]], prepend=False, append=False)
    starts, stops = np.flatnonzero(edges).reshape(-1, 2).T
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    span_bounds = [
        starts - offsets[segment_idx],
        stops + window - 1 - offsets[segment_idx],
    ]
    matched_segments, list_offsets = np.unique(segment_idx, return_index=True)
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    span_lists = pa.ListArray.from_arrays(np.append(list_offsets, len(spans)), spans)
    return pa.table({"key": shard["key"].take(matched_segments), "spans": span_lists})


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans, joined in one pass as strings even if invalid UTF-8."""

    def concat_gaps(text_bytes: Column) -> Column:
        def extract_gap(begin: Column, end: Column) -> Column:
            return F.substring(text_bytes, begin + 1, end - begin).cast("string")

        gap_starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        gap_ends = F.array_append(spans["start"], F.length(text_bytes).cast("long"))
        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), "").cast(
            "binary"
        )

    return let(text, concat_gaps)
