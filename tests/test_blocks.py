import tracemalloc
from collections import deque

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from edgeframe.functions.blocks import (
    encode,
    equals_next,
    iter_blocks,
    min_component_labels,
)
from edgeframe.operators import contraction
from tests import brute_force

CODE_STRATEGY = st.integers(0, 29)
ID_LIST_STRATEGY = st.one_of(
    st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1),
    st.lists(st.text(max_size=2), min_size=1),
    st.lists(st.tuples(st.text(max_size=1), st.integers(-2, 2)), min_size=1),
)


def to_arrow_column(ids):
    is_struct = isinstance(ids[0], tuple)
    id_type = (
        pa.struct({"name": pa.string(), "number": pa.int64()}) if is_struct else None
    )
    return pa.chunked_array([pa.array(ids, id_type)])


@given(st.lists(st.tuples(CODE_STRATEGY, CODE_STRATEGY), min_size=1))
def test_min_component_labels_match_brute_force(pairs):
    left, right = np.array(pairs).T
    expected = brute_force.labels(pairs)
    assert list(min_component_labels(left, right, 30)) == [
        expected.get(n, n) for n in range(30)
    ]


@given(ID_LIST_STRATEGY)
def test_encode_returns_dense_ranks(ids):
    (codes,), distinct_ids = encode(to_arrow_column(ids))
    assert list(codes) == [sorted(set(ids)).index(value) for value in ids]
    assert distinct_ids.take(codes).to_pylist() == to_arrow_column(ids).to_pylist()


@given(ID_LIST_STRATEGY)
def test_equals_next(ids):
    assert list(equals_next(to_arrow_column(ids))) == [
        a == b for a, b in zip(ids, ids[1:])
    ]


@given(st.lists(st.lists(CODE_STRATEGY, max_size=9)), st.integers(1, 7))
def test_blocks_respect_row_limit_and_preserve_all_rows(batches, max_rows):
    arrow_batches = [
        pa.record_batch({"n": pa.array(batch, pa.int64())}) for batch in batches
    ]
    blocks = list(iter_blocks(arrow_batches, max_rows))
    assert all(0 < len(block) <= max_rows for block in blocks)
    assert [n for block in blocks for n in block["n"].to_pylist()] == sum(batches, [])


def test_merged_block_is_freed_before_next_is_read():
    n_rows, allocated_bytes = 100_000, []

    def generate_batches():
        for start in range(0, 3 * n_rows, n_rows):
            allocated_bytes.append(pa.total_allocated_bytes())
            ids = np.arange(start, start + n_rows)
            yield pa.record_batch({"member": ids, "anchor": ids}).take(
                np.arange(n_rows)
            )

    deque(contraction._merge_anchors(map(pa.table, generate_batches())), maxlen=0)
    assert max(allocated_bytes) - allocated_bytes[0] < 10_000


def test_encoding_duplicate_ids_has_low_memory_overhead():
    column = pa.chunked_array([np.arange(1_000_000) * 7 % 20_000])
    tracemalloc.start()
    try:
        (codes,), ids = encode(column)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(codes, column) and np.array_equal(ids, np.arange(20_000))
    assert peak_bytes < 2 * column.nbytes


def test_large_string_batch_is_split_at_byte_limit():
    keys = [f"{number:0{10 if number < 900 else 500}}" for number in range(1_000)]
    blocks = list(iter_blocks([pa.record_batch({"key": keys})], 1_000, 4_000))
    assert max(block.nbytes for block in blocks) < 4_600
    assert [key for block in blocks for key in block["key"].to_pylist()] == keys


def test_output_batch_size_is_bounded_for_long_root_id():
    root = " " * 10_000
    spokes = sorted(map(str, range(3_000)))
    block = pa.table({"src": [root, *spokes[1:]], "dst": [spokes[0]] * len(spokes)})
    batches = list(contraction._merge_edges(block))
    assert max(batch.nbytes for batch in batches) < 2_000_000
    pairs = pa.Table.from_batches(batches).to_pydict()
    assert pairs["member"] == [root, *spokes] and set(pairs["anchor"]) == {root}
    assert pairs["starts_block"] == [True] + [False] * len(spokes)
