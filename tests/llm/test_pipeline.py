"""End-to-end corpus pipeline tests. The low-quality text and credentials are synthetic."""

import random
import string
from collections import Counter

import corpus_pipeline
from edgeframe.plans.checkpoints import materialize
from edgeframe.sources.tables import literal_table
from tests.llm.corpus import (
    WORD_PATTERN,
    WORD_BPE,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = literal_table(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    injected_texts = {
        100 + i: "### ".join(generate_text(rng, 90).split()) for i in range(20)
    }
    injected_texts |= {200: rows[30][1], 201: rows[8][1] + " Appended."}
    high_entropy_secret = "".join(
        rng.choices(string.ascii_letters + string.digits, k=40)
    )
    credentials = f"password: hunter2222 or {high_entropy_secret}"
    injected_texts |= {
        202: f"{generate_text(rng, 300)} {credentials} {generate_text(rng, 300)}"
    }
    rows += [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in injected_texts.items()
    ]
    labels = [(i, 1) for i in range(8, 45)] + [(100 + i, 0) for i in range(12)]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    docs_df = with_conflicting_columns(documents(spark, rows))
    stage_outputs = []
    dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, chunks = stage_outputs

    def count_ids(stage_rows) -> Counter:
        return Counter(row.doc_id for row in stage_rows)

    def count_words(stage_rows) -> int:
        return sum(len(WORD_PATTERN.findall(row.text or "")) for row in stage_rows)

    assert {*range(8, 49), 200, 201, 202} <= set(count_ids(filtered))
    assert not set(range(100, 120)) & set(count_ids(filtered))
    assert {200, 201, 20} <= set(count_ids(filtered) - count_ids(deduplicated)) and set(
        range(8, 49)
    ) <= set(count_ids(deduplicated))
    assert count_ids(redacted) == count_ids(deduplicated)
    (changed_row,) = [
        row
        for row in redacted
        if row.text not in {original.text for original in deduplicated}
    ]
    assert changed_row.text == injected_texts[202].replace(
        credentials, "[REDACTED] or [REDACTED]"
    )
    assert changed_row.n_chars == len(changed_row.text)
    assert count_ids(mixed) <= count_ids(redacted * 2) and count_words(
        redacted
    ) < count_words(mixed) <= 2 * count_words(redacted)
    assert count_ids(chunk for chunk in chunks if chunk.piece == 0) == count_ids(mixed)
    encoded = get_reference_token_ids(WORD_BPE, [row.text for row in mixed], 0)
    assert sum(chunk.length for chunk in chunks) == sum(map(len, encoded))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
