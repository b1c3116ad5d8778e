"""Verify that each row is written exactly once when tasks fail mid-file and are retried."""

import random
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from edgeframe.llm import token_store, warc
from edgeframe.llm.tokens import tokenize, resolve_tokenizer_path
from edgeframe.sources.tables import literal_table
from tests.helpers import bag, session_settings
from tests.llm.corpus import generate_text

TEXTS = [(doc_id, generate_text(random.Random(doc_id), 60)) for doc_id in range(120)]


@pytest.fixture(autouse=True)
def second_attempts(spark):
    if "," not in spark.sparkContext.master:
        pytest.skip("this session does not run failed tasks again")


def test_archive_write_recovers_from_task_failure(spark, tmp_path, monkeypatch):
    original_whole_file = warc.whole_file

    @contextmanager
    def fail_on_second_file(path):
        with original_whole_file(path) as stream:
            yield stream
            if "-000001." in path and not TaskContext.get().attemptNumber():
                raise OSError("the executor is gone")

    monkeypatch.setattr(warc, "whole_file", fail_on_second_file)
    rows = [(page_id, "https://a.example/", text) for page_id, text in TEXTS]
    pages_df = literal_table(spark, rows, "page_id long, url string, html string")
    output_dir = tmp_path / "crawl"
    warc.write_archives(pages_df, str(output_dir), file_bytes=2_000)

    assert list(output_dir.glob(".part-*"))
    segments_df = warc.read_archives(spark, str(output_dir))
    assert warc.get_quarantined_gaps(segments_df).collect() == []
    actual_df = warc.extract_pages(segments_df).select("page_id", "payload")
    assert bag(actual_df) == bag((page_id, text.encode()) for page_id, text in TEXTS)


def test_token_store_write_recovers_from_task_failure(spark, tmp_path, monkeypatch):
    original_write_shard = token_store._write_shard
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")

    def fail_on_second_shard(batches, shards_dir, name, width):
        def iter_batches_with_failure():
            yield from batches
            if name.endswith("-000001") and not TaskContext.get().attemptNumber():
                raise OSError("the executor is gone")

        return original_write_shard(
            iter_batches_with_failure(), shards_dir, name, width
        )

    monkeypatch.setattr(token_store, "_write_shard", fail_on_second_shard)
    docs_df = literal_table(spark, TEXTS, "doc_id long, text string")
    output_dir = tmp_path / "store"
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 2_000}):
        token_store.write_token_store(
            docs_df, str(output_dir), tokenizer_path, end_id=2, shard_tokens=1_000
        )

    assert list(output_dir.glob("shards/.part-*"))
    actual_df = token_store.read_token_store(spark, str(output_dir)).select(
        "doc_id", "ids"
    )
    assert bag(actual_df) == bag(
        tokenize(docs_df, tokenizer_path, end_id=2).select("doc_id", "ids")
    )
