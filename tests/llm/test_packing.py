import math
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeframe.errors import InvalidInputError
from edgeframe.llm.bins import best_fit_decreasing, swap_until_stable
from edgeframe.llm.packing import assemble_sequences, chunk_documents, pack
from edgeframe.llm.tokens import tokenize, resolve_tokenizer_path
from edgeframe.sources.tables import literal_table
from tests.helpers import bag
from tests.llm.corpus import (
    WORD_BPE,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    unpack_token_ids,
    with_conflicting_columns,
)


def validate_and_group_sequences(packed_rows, capacity: int) -> dict:
    """Group rows by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(prev.length for prev in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25), st.booleans())
def test_swaps_reach_local_maximum_of_squared_bin_loads(
    lengths, start_in_separate_bins
):
    lengths = np.array(lengths)
    initial_bins = (
        np.arange(len(lengths))
        if start_in_separate_bins
        else best_fit_decreasing(lengths, 30)
    )
    final_bins = swap_until_stable(lengths, initial_bins, 30)
    assert set(final_bins) <= set(initial_bins)
    bin_contents = [
        lengths[final_bins == bin_id].tolist() for bin_id in set(final_bins)
    ]
    assert all(sum(items) <= 30 for items in bin_contents)
    for bin_a, bin_b in combinations(bin_contents, 2):
        swap_sizes = [
            {sum(pair) for pair in combinations([0, 0, *items], 2)}
            for items in (bin_a, bin_b)
        ]
        for outgoing, incoming in product(*swap_sizes):
            delta = incoming - outgoing
            max_load = max(sum(bin_a) + delta, sum(bin_b) - delta)
            assert not max(sum(bin_a), sum(bin_b)) < max_load <= 30


def test_swaps_reduce_bin_count_after_best_fit():
    lengths = np.random.default_rng(0).integers(400, 900, 3000)
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = math.ceil(lengths.sum() / 2048)
    final_bins = swap_until_stable(lengths, initial_bins, 2048)
    assert len(set(final_bins)) - lower_bound < 0.5 * (
        len(set(initial_bins)) - lower_bound
    )


def test_merges_underfilled_sequences_across_groups(spark):
    lengths = np.random.default_rng(1).integers(1, 70, 1500).tolist()
    rows = [(length, None, "replaced") for length in lengths]
    chunks_df = literal_table(spark, rows, "length int, row_no int, offset string")
    packed_rows = pack(chunks_df, 100, group_rows=60).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert (
        len(validate_and_group_sequences(packed_rows, 100))
        <= math.ceil(sum(lengths) / 100) + 2
    )


def test_packs_and_assembles_edge_case_documents_without_token_loss(spark):
    rows = make_edge_case_rows() + [
        (90 + n, "a " * n, "en", "web", 0) for n in (510, 511, 512, 1023)
    ]
    tokens_df = tokenize(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(WORD_BPE),
        0,
    )
    packed_df = pack(chunk_documents(tokens_df, 512), 512)
    chunks = packed_df.collect()

    expected = [
        (
            row[0],
            start // 512,
            start,
            len(ids[start : start + 512]),
            ids[start : start + 512],
        )
        for row, ids in zip(
            rows, get_reference_token_ids(WORD_BPE, [row[1] for row in rows], 0)
        )
        for start in range(0, len(ids), 512)
    ]
    assert bag((*chunk[:4], unpack_token_ids(chunk.ids)) for chunk in chunks) == bag(
        expected
    )
    sequences = validate_and_group_sequences(chunks, 512)
    assert len(sequences) <= math.ceil(sum(chunk.length for chunk in chunks) / 512) + 2
    assert bag(assemble_sequences(packed_df)) == bag(
        (
            i,
            b"".join(p.ids for p in parts),
            [p.doc_id for p in parts],
            [p.offset for p in parts],
        )
        for i, parts in sequences.items()
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_length(spark, length):
    with pytest.raises(InvalidInputError):
        pack(literal_table(spark, [(5,), (length,)], "length long"), 10)


def test_empty_input_returns_no_rows(spark):
    tokens_df = tokenize(documents(spark, []), resolve_tokenizer_path(WORD_BPE), 0)
    assert pack(chunk_documents(tokens_df, 512), 512).collect() == []
