import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from edgeframe.llm.buckets import compare_in_buckets
from edgeframe.llm.simhash import (
    PigeonringScheme,
    as_hex,
    drop_near_duplicates,
    simhash_groups,
)
from tests.helpers import bag
from tests.llm.corpus import (
    WORD_PATTERN,
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def fingerprint(text) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingle_starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def deduplicate_brute_force(rows, max_distance: int) -> list[tuple]:
    """Return ``(doc_id, fingerprint, component_id, group_label)`` for each row."""
    fingerprints = np.array([fingerprint(row[1]) for row in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(rows))
    while (
        (min_labels := np.where(adjacency, labels, len(rows)).min(1)) < labels
    ).any():
        labels = min_labels
    doc_labels = sorted(
        ((row[0], label) for row, label in zip(rows, labels) if row[0] is not None)
    )
    min_doc_ids = {label: doc_id for doc_id, label in reversed(doc_labels)}
    return [
        (row[0], f"{fp:016x}", min_doc_ids.get(label), label)
        for row, fp, label in zip(rows, fingerprints, labels)
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_every_difference_within_max_distance_has_viable_chain(max_distance):
    bit_combinations = combinations(range(64), max_distance)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    chains = PigeonringScheme(max_distance).chains()
    within_threshold = [
        np.bitwise_count(differences[:, None] & masks) <= threshold
        for masks, threshold in chains
    ]
    assert np.all(within_threshold, axis=0).any(axis=1).all()
    assert set(chains[-1][0].tolist()) == {2**64 - 1} and chains[-1][1] == max_distance


@pytest.mark.parametrize(("max_distance", "bucket_rows"), [(2, 2048), (3, 8)])
def test_near_duplicates_and_edge_cases_match_brute_force(
    spark, max_distance, bucket_rows
):
    rng = random.Random(5)
    originals = [generate_text(rng, n_words).split(" ") for n_words in (100, 300, 900)]
    near_duplicates = [
        " ".join(
            "edit" if rng.random() < 0.006 else word for word in rng.choice(originals)
        )
        for _ in range(500)
    ]
    rows = make_edge_case_rows() + [
        (1000 + row[0], *row[1:]) for row in make_document_rows(near_duplicates)
    ]
    expected = deduplicate_brute_force(rows, max_distance)
    assert len({row[1] for row in expected}) > len({row[3] for row in expected}) + 50
    groups = simhash_groups(documents(spark, rows), 3, max_distance, bucket_rows)
    actual_df = groups.select("doc_id", as_hex("fingerprint"), "component_id")
    assert bag(actual_df) == bag(row[:3] for row in expected)


def test_keeps_exactly_one_row_per_group(spark, tiny_limits):
    rows = make_edge_case_rows()
    uppercase_text = rows[30][1].encode().upper().decode()
    rows += [(500 + i, uppercase_text, *rows[30][2:]) for i in range(30)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    deduplicated_rows = [row[:5] for row in deduplicated_df.collect()]
    min_doc_ids = {
        group: (min_doc_id,)
        for *_, min_doc_id, group in deduplicate_brute_force(rows, 2)
    }
    assert bag(row[:1] for row in deduplicated_rows) == bag(min_doc_ids.values())
    assert bag(deduplicated_rows) <= bag(rows)


def test_splitting_skewed_bucket_preserves_all_pairs(spark):
    skewed_df = spark.range(300).select(
        "id", F.greatest(F.col("id") - 199, F.lit(0)).alias("bucket")
    )

    def collect_ids_by_bucket(block):
        grouped = block.group_by("bucket").aggregate([("id", "list")])
        return pa.record_batch({"ids": grouped["id_list"].combine_chunks()})

    buckets = compare_in_buckets(
        skewed_df, "id", collect_ids_by_bucket, "ids array<long>", bucket_rows=32
    )
    bucket_members = [row.ids for row in buckets.collect()]
    assert max(map(len, bucket_members)) < 64
    assert {
        pair for ids in bucket_members for pair in combinations(sorted(ids), 2)
    } == set(combinations(range(200), 2))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
