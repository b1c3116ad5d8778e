import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeframe.llm import anchors, repeats, suffix_array
from edgeframe.llm.anchors import split_into_segments
from edgeframe.llm.queries import repeated_passages
from edgeframe.llm.repeats import remove_repeats
from edgeframe.llm.suffix_array import sort_suffixes
from edgeframe.sources.tables import load_table
from tests.helpers import bag
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SHORT_BYTES_STRATEGY = st.lists(st.sampled_from(b"\0\1aab\xff"), max_size=80).map(bytes)


def remove_repeats_brute_force(rows, window: int):
    """Count all windows, then yield each row's ID, byte length, removed spans and remaining bytes."""

    def hash_windows(text: bytes):
        return (hash(text[pos : pos + window]) for pos in range(len(text) - window + 1))

    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removal_mask[pos : pos + window] = b"x" * window
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        remaining = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        yield row[0], len(text), spans, remaining


def assert_repeats_removed(spark, rows, window: int, **options):
    actual_df = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), window, **options
    )
    expected = [
        (*row, row[-1].decode(errors="replace"))
        for row in remove_repeats_brute_force(rows, window)
    ]
    assert bag(actual_df) == bag(expected)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    SHORT_BYTES_STRATEGY, st.sampled_from([1, 3, 20, 100]), st.sets(st.integers(0, 79))
)
def test_sort_suffixes_returns_suffix_and_lcp_arrays(text, depth, excluded_positions):
    is_included = ~np.isin(np.arange(len(text)), list(excluded_positions))
    order, lcp = sort_suffixes(np.frombuffer(text, np.uint8), is_included, depth)
    prefixes = [(text + bytes(depth))[pos : pos + depth] for pos in order]
    assert sorted(order) == np.flatnonzero(is_included).tolist() and prefixes == sorted(
        prefixes
    )
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]


def test_only_s_type_suffixes_are_sorted_directly(monkeypatch):
    text = b"mississippi"
    original_sort = suffix_array._sort_directly
    recorded_starts = []

    def record_and_sort(data, starts, depth):
        recorded_starts.extend(starts[starts < len(text)])
        return original_sort(data, starts, depth)

    monkeypatch.setattr(suffix_array, "_sort_directly", record_and_sort)
    order, lcp = sort_suffixes(np.frombuffer(text, np.uint8), np.ones(11, bool), 11)
    assert recorded_starts == [pos for pos in range(11) if text[pos:] < text[pos + 1 :]]
    assert order.tolist() == [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]
    assert lcp.tolist() == [0, 1, 1, 4, 0, 0, 1, 0, 2, 1, 3]


def test_duplicate_windows_share_an_anchor_counted_as_repeated(monkeypatch):
    monkeypatch.setattr(anchors, "_TILE_WINDOWS", 37)
    monkeypatch.setattr(anchors, "_MOST_WINDOWS", 11)
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(b"aaabc"[: rng.randint(1, 5)], k=n % 90)) for n in range(400)
    ]
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    expected_starts = [
        pos for start, stop in pairwise(bounds) for pos in range(start, stop - 19)
    ]
    for ngram_size in (1, 13, 20):
        anchors_by_window, anchor_counts, covered_starts = (
            defaultdict(list),
            Counter(),
            [],
        )
        segments = split_into_segments(
            np.frombuffer(data, np.uint8), bounds, 20, ngram_size
        )
        for start, n_windows, anchor, is_repeated in zip(*segments):
            anchor_counts[anchor] += 1 + is_repeated
            covered_starts += range(start, start + n_windows)
            for pos in range(start, start + n_windows):
                anchors_by_window[data[pos : pos + 20]].append(anchor)
        assert covered_starts == expected_starts
        duplicate_groups = [
            group for group in anchors_by_window.values() if len(group) > 1
        ]
        assert all(
            len(set(group)) == 1 and anchor_counts[group[0]] > 1
            for group in duplicate_groups
        )


def test_handles_edge_case_rows_and_injected_repeats(spark):
    rng = random.Random(2)
    exact, short, split, self_repeat = (rng.randbytes(200).hex() for _ in range(4))
    injected_texts = [
        *[f"<{exact}>", f"[{exact}]", f"<{short[1:]}>", f"[{short[1:]}]"],
        *[
            generate_text(rng, 90) + split[:200],
            split[200:] + generate_text(rng, 90),
            split,
        ],
        *[
            f"{self_repeat}, {self_repeat}",
            f"{exact}{exact}|{exact}",
            "z" * 400,
            "y" * 401,
            "ab" * 100_000,
        ],
        *[
            "é" + self_repeat + "é",
            "©" + self_repeat + "è",
            make_edge_case_rows()[8][1][300_000:301_000],
        ],
    ]
    assert_repeats_removed(
        spark, make_edge_case_rows() + make_document_rows(injected_texts), 400
    )


def test_skewed_anchors_are_split_without_missing_repeats(
    spark, tiny_limits, monkeypatch
):
    rng = random.Random(3)
    original_spans_in_shard = repeats._spans_in_shard

    def find_spans_with_size_check(shard, window):
        assert shard["text"].nbytes < 4 * 3000
        return original_spans_in_shard(shard, window)

    def generate_noise() -> str:
        return "".join(rng.choices("abcd", k=30))

    monkeypatch.setattr(repeats, "_spans_in_shard", find_spans_with_size_check)
    boilerplate = "All rights reserved here."
    passage = generate_text(rng, 12)
    texts = [
        generate_noise() + shared_text + generate_noise()
        for shared_text in (boilerplate, passage)
        for _ in range(600)
    ]
    assert_repeats_removed(
        spark, make_document_rows([*texts, *[texts[0]] * 600]), 30, shard_bytes=3000
    )


def test_repeated_passages_matches_brute_force_on_sample_table(spark, data_root):
    rows = load_table(spark, f"{data_root}/sf0.01", "documents").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in remove_repeats_brute_force(rows, 400)
    ]
    assert bag(repeated_passages(spark, f"{data_root}/sf0.01")) == bag(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), 400).collect() == []


def test_repeat_length_is_measured_in_bytes_not_words(spark):
    # Two synthetic passages of 60 random words each, 299 and 479 bytes long.
    rng = random.Random(7)
    short, long = (
        " ".join("".join(rng.choices("abcdefgh", k=n_letters)) for _ in range(60))
        for n_letters in (4, 7)
    )
    texts = [f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]", long[::-1]]
    deduplicated_df = remove_repeats(documents(spark, make_document_rows(texts)), 400)
    sizes_df = deduplicated_df.selectExpr("n_bytes", "n_bytes - length(kept)")
    assert bag(sizes_df) == bag([(301, 0), (301, 0), (481, 479), (481, 479), (479, 0)])
