import io
import math
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from edgeframe.llm import texts
from edgeframe.llm.elias_fano import EliasFano
from edgeframe.llm.token_store import read_token_store, write_token_store
from edgeframe.llm.tokens import resolve_tokenizer_path
from tests.helpers import bag, session_settings
from tests.llm.corpus import (
    BYTE_BPE,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    unpack_token_ids,
    with_conflicting_columns,
)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9))
    | st.lists(st.integers(0, 9))
)
def test_elias_fano_round_trips_sorted_sequences(values):
    values.sort()
    sequence = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert list(sequence) == values


def test_encoded_offsets_have_near_optimal_size():
    gaps = np.random.default_rng(0).lognormal(6, 1.5, 50_000).astype(np.int64)
    sequence = EliasFano.encode(gaps.cumsum())
    assert (sequence.select(np.arange(len(gaps))) == gaps.cumsum()).all()
    assert 8 * len(sequence.to_bytes()) / len(gaps) < math.log2(gaps.mean()) + 2.25
    with pytest.raises(ValueError):
        EliasFano.encode(gaps)


@pytest.mark.parametrize(("end_id", "width"), [(2, 2), (70_000, 4)])
def test_edge_case_documents_round_trip_across_shards(
    spark, tmp_path, monkeypatch, end_id, width
):
    monkeypatch.setattr(texts, "_BLOCK_BYTES", 5000)
    rows = make_edge_case_rows()
    store_dir = tmp_path / "my store"
    docs = with_conflicting_columns(documents(spark, rows))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            docs,
            str(store_dir),
            resolve_tokenizer_path(BYTE_BPE),
            end_id,
            shard_tokens=4000,
        )

    stored = sorted(
        read_token_store(spark, str(store_dir)).collect(), key=lambda row: row.start
    )
    expected = get_reference_token_ids(BYTE_BPE, [row[1] for row in rows], end_id)
    doc_ids = [row[0] for row in rows]
    assert bag((row.doc_id, unpack_token_ids(row.ids)) for row in stored) == bag(
        zip(doc_ids, expected)
    )
    assert [row.doc_id for row in stored] == sorted(
        doc_ids, key=lambda i: (i is None, i or 0)
    )
    assert [row.n_tokens for row in stored] == [len(row.ids) // 4 for row in stored]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    shards = sorted(store_dir.glob("shards/*.ids"))
    ids_on_disk = np.concatenate([np.fromfile(shard, f"<u{width}") for shard in shards])
    assert len(shards) > 8
    assert ids_on_disk.tolist() == unpack_token_ids(b"".join(row.ids for row in stored))
    rows_in_range = [row for row in stored if row.doc_id in range(19, 34)]
    assert bag(read_token_store(spark, str(store_dir), (19, 33))) == bag(rows_in_range)


def test_truncated_shard_raises(spark, tmp_path):
    store_dir = tmp_path / "store"
    write_token_store(
        documents(spark, make_edge_case_rows()[:8]),
        str(store_dir),
        resolve_tokenizer_path(BYTE_BPE),
        2,
    )
    shard = next(store_dir.glob("shards/*.ids"))
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(PythonException, match="length that its index states"):
        read_token_store(spark, str(store_dir)).collect()


def test_empty_input(spark, tmp_path):
    write_token_store(
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(BYTE_BPE),
        2,
    )
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []
