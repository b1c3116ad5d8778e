"""Validate the built-in queries' checksums against the tokenizer library and reference SQL."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from edgeframe.llm import queries
from edgeframe.sources.tables import load_table
from tests.helpers import assert_matches_sql, bag
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
)

ROWS = sorted(
    {row[0]: row for row in make_edge_case_rows() if row[0] is not None}.values()
)
DOC_IDS, TEXTS, *_ = zip(*ROWS)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).repartition(3).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


def test_packed_sequences(spark, data_dir):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(chunk := ids[start : start + 2048]),
            checksum(chunk),
        )
        for doc_id, ids in zip(DOC_IDS, get_reference_token_ids(WORD_BPE, TEXTS, 0))
        for start in range(0, len(ids), 2048)
    ]
    chunks_df = queries.packed_sequences(spark, data_dir).drop("sequence_id", "offset")
    assert bag(chunks_df) == bag(expected)


def test_token_store_round_trip(spark, data_dir):
    encoded = get_reference_token_ids(BYTE_BPE, TEXTS, 2)
    offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(DOC_IDS, offsets, map(len, encoded), map(checksum, encoded))
    assert bag(queries.token_store_round_trip(spark, data_dir)) == bag(expected)


def test_chat_digests(spark, data_root):
    sample_dir = f"{data_root}/sf0.01"
    digests_df = queries.chat_digests(load_table(spark, sample_dir, "conversations"))
    actual_df = digests_df.drop("formatted_chars", "n_examples")
    assert_matches_sql(actual_df, sample_dir, queries.CHAT_DIGESTS_SQL)
