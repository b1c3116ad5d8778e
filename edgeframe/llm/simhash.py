"""Near-duplicate detection using SimHash fingerprints and pigeonring similarity search.

Split a fingerprint into m segments arranged in a ring. If two fingerprints differ in at most t
bits, there is a starting segment from which every chain of l segments differs in at most
``l * t / m`` bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search", VLDB 2018). Chains with a threshold below one bit must match exactly, so the longest such
chain is the shuffle key. Longer chains prune the candidate pairs that share a key, and only the
remaining pairs get the full Hamming distance check. The search has no false negatives.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from edgeframe.functions.blocks import min_component_labels
from edgeframe.llm.buckets import compare_in_buckets
from edgeframe.llm.rows import row_key, replicate_rows
from edgeframe.llm.texts import map_texts
from edgeframe.operators.components import label_vertices
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result, materialize
from edgeframe.plans.skew import find_hot_keys, lookup

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


@keeps_only_result
def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Group ``(doc_id, text)`` rows into connected components of near-duplicates.

    Returns ``(key, doc_id, fingerprint, component_id, is_first)`` for each input row. Two rows are
    connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the component, and ``is_first`` flags that representative row and its
    exact duplicates. ``key`` is the row's :func:`~edgeframe.llm.rows.row_key`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero and is
    matched like any other. Rows with the same ID are separate documents, and null IDs sort last.
    Extra columns are ignored. Fingerprints are deduplicated before the search.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    ring = PigeonringScheme(max_distance)
    hash_texts = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = checkpoint(
        map_texts(docs.select(row_key(docs), "text"), hash_texts, "print long")
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("is_unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.frame.groupBy("print").agg(F.min(sort_key).alias("first"))
    )

    # Materialize so that search and labelling do not need two concurrent Python workers per task.
    edges = materialize(_find_spanning_edges(distinct_fingerprints, ring, bucket_rows))
    labels = label_vertices(edges).toDF("print", "group")
    labeled = checkpoint(distinct_fingerprints.join(labels, "print"))
    group_minimums = labeled.frame.groupBy("group").agg(
        F.min("first").alias("group_first")
    )
    hot_groups = find_hot_keys(labeled.frame, "group", n_rows=labeled.rows)
    group_members = lookup(
        labeled.frame.select("print", "group"), group_minimums, "group", hot=hot_groups
    )
    representatives = distinct_fingerprints.join(group_members, "print", "left").select(
        "print", F.coalesce("group_first", "first")["key"].alias("winner")
    )
    hot_fingerprints = find_hot_keys(
        fingerprints.frame, "print", n_rows=fingerprints.rows
    )
    return lookup(
        fingerprints.frame, materialize(representatives), "print", hot=hot_fingerprints
    ).select(
        "key",
        "key.doc_id",
        F.col("print").alias("fingerprint"),
        F.col("winner.doc_id").alias("component_id"),
        (F.col("key") == F.col("winner")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` component, preserving all columns."""
    representatives = simhash_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    return replicate_rows(
        docs, representatives.select("key").distinct().withColumn("n_copies", F.lit(1))
    )


def as_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), _BITS // 4, "0"))


@dataclass(frozen=True)
class PigeonringScheme:
    """Fingerprint segmentation and the Hamming distance threshold for each chain of segments."""

    max_distance: int

    def __post_init__(self):
        if not 0 < self.n_segments <= _BITS:
            raise ValueError(
                f"the distance must lie between 0 and 21, not {self.max_distance}"
            )

    @property
    def n_segments(self) -> int:
        """The minimum segment count that guarantees an exact match on a chain of three."""
        return 3 * self.max_distance + 1

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks, threshold)`` for the longest chain at each threshold, from zero up.

        ``masks`` holds one bit mask per starting segment.
        """
        n = self.n_segments
        segment_masks = [
            2 ** ((s + 1) * _BITS // n) - 2 ** (s * _BITS // n) for s in range(n)
        ]
        max_lengths = {
            length * self.max_distance // n: length for length in range(1, n + 1)
        }
        return [
            (
                np.array(
                    [sum((2 * segment_masks)[s : s + length]) for s in range(n)],
                    np.uint64,
                ),
                threshold,
            )
            for threshold, length in max_lengths.items()
        ]


def _find_spanning_edges(
    fingerprints: DataFrame, ring: PigeonringScheme, bucket_rows: int
) -> DataFrame:
    """Return sparse ``(src, dst)`` edges with the same components as the full similarity graph."""
    exact_match_masks = F.lit(ring.chains()[0][0].view(np.int64).tolist())
    bucketed = fingerprints.select(
        "print", F.posexplode(exact_match_masks).alias("start", "mask")
    ).select(
        F.xxhash64("start", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"),
        "start",
        "print",
    )
    compare = partial(_find_block_edges, ring=ring)
    return compare_in_buckets(
        bucketed, "print", compare, "src long, dst long", bucket_rows
    )


def _find_block_edges(block: pa.Table, ring: PigeonringScheme) -> pa.RecordBatch:
    """Find spanning edges by comparing all pairs in each bucket, at increasing row offsets."""
    bucket, start, fingerprints = (
        block[name].to_numpy() for name in ("bucket", "start", "print")
    )
    bits = fingerprints.view(np.uint64)
    chains = ring.chains()
    bucket_end = np.searchsorted(bucket, bucket, side="right")
    root = rows = np.arange(len(block))
    offset = 1
    while len(rows := rows[rows + offset < bucket_end[rows]]):
        left = rows
        diff_bits = bits[rows] ^ bits[rows + offset]
        # The last chain covers every segment, so it checks the full Hamming distance.
        for masks, threshold in chains:
            is_candidate = np.bitwise_count(diff_bits & masks[start[left]]) <= threshold
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        if (root[left] != root[left + offset]).any():
            root = min_component_labels(root[left], root[left + offset], len(block))[
                root
            ]
        offset += 1
    is_non_root = fingerprints != fingerprints[root]
    return pa.record_batch(
        {"src": fingerprints[is_non_root], "dst": fingerprints[root][is_non_root]}
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    encoded = texts.cast(pa.large_binary()).to_pylist()
    fingerprint_bits = [
        _majority_bits(text.lower().split(), shingle_words) for text in encoded
    ]
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, _BITS).sum(0, np.int32)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles
