import math
import random
from collections import Counter, defaultdict

import pytest

from edgeframe.llm.mixing import mix_sources
from edgeframe.llm.queries import source_mix, build_training_mix
from edgeframe.sources.tables import literal_table
from tests.helpers import bag, session_settings
from tests.llm.corpus import (
    WORD_PATTERN,
    make_document_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

WEIGHTS = [("hot", 1.0), ("mid", 3.0), ("rare", 0.5), ("absent", 9.0), ("off", 0.0)]


def size(text) -> int:
    return len(WORD_PATTERN.findall(text or ""))


def compute_expected_targets(
    sizes: dict, weights: dict, word_budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (word_budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if scale * uncapped[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def run_weighted_mix(spark, n_partitions: int, **options):
    rng = random.Random(2)
    texts = ["w " * rng.randint(1, 60) for _ in range(600)]
    rows = make_document_rows(
        texts, ("hot", "mid", "hot", "rare", "hot", "mid", "off", "unlisted")
    )
    weights_df = literal_table(spark, WEIGHTS, "source string, weight double")
    docs_df = documents(spark, rows).repartition(n_partitions)
    return rows, mix_sources(
        docs_df, weights_df, max_epochs=3, block_words=16, **options
    )


def test_edge_case_mix_meets_targets_and_document_counts_match_usage(
    spark, tiny_limits
):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = build_training_mix(docs_df)
    usage = mix.usage().collect()

    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert bag((row.doc_id, row["size"]) for row in usage) == bag(
        (r[0], size(r[1])) for r in rows
    )
    sampled_words = Counter()
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row["size"]
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )

    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter()
    for row in usage:
        expected_counts[row.doc_id] += math.floor(row.taken / max(row["size"], 1) + 0.5)
    assert Counter(row.doc_id for row in mixed_df.collect()) == +expected_counts


def test_mix_follows_weights_in_every_prefix_and_is_independent_of_partitioning(spark):
    rows, mix = run_weighted_mix(spark, 1)
    spans = sorted(mix.spans.drop("row_no").collect())
    slots = defaultdict(list)
    for span in spans:
        assert span.offset == sum(prev.n_words for prev in slots[span.slot])
        slots[span.slot].append(span)
    assert list(slots) == list(range(len(slots)))
    assert (
        sum(sum(span.n_words for span in block) != 16 for block in slots.values()) <= 3
    )

    slot_counts = Counter()
    for n_slots, block in enumerate(slots.values(), 1):
        slot_counts[block[0].source] += 1
        for source, weight in WEIGHTS[:3]:
            assert abs(slot_counts[source] - n_slots * weight / 4.5) < 5
    assert set(+slot_counts) == {"hot", "mid", "rare"}

    words_read = Counter()
    for span in spans:
        assert span.first_word == words_read[span.doc_id, span.epoch]
        words_read[span.doc_id, span.epoch] += span.n_words
    assert (
        sum(
            n_words != size(rows[doc_id][1])
            for (doc_id, _), n_words in words_read.items()
        )
        <= 3
    )
    epoch0_ids, epoch1_ids = (
        [i for i, e in words_read if e == epoch and rows[i][3] == "mid"]
        for epoch in (0, 1)
    )
    assert (
        sorted(epoch0_ids) == sorted(epoch1_ids)
        and sorted(epoch0_ids) != epoch0_ids != epoch1_ids
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": 19}):
        assert (
            sorted(run_weighted_mix(spark, 5)[1].spans.drop("row_no").collect())
            == spans
        )


def test_source_mix_query_interleaves_sources(spark, tmp_path):
    rows = make_document_rows(["w " * 1024] * 600, "aaabcc")
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    schedule = sorted(
        source_mix(spark, str(tmp_path)).select("first_slot", "source").collect()
    )
    assert [slot for slot, _ in schedule[:580]] == list(range(580))
    slot_counts = Counter()
    for n_slots, (_, source) in enumerate(schedule, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - n_slots * "aaabcc".count(name) / 6) < 5
            for name in "abc"
        )


def test_scheduled_documents_start_at_their_first_span(spark):
    _, mix = run_weighted_mix(spark, 3)
    scheduled = mix.scheduled_documents().collect()
    assert bag(entry.row for entry in scheduled) == bag(mix.documents())
    first_spans_df = mix.spans.filter("first_word = 0").select(
        "slot", "offset", "epoch", "doc_id"
    )
    assert bag((*entry[:3], entry.row.doc_id) for entry in scheduled) <= bag(
        first_spans_df
    )


def test_excess_budget_caps_every_weighted_source_at_max_epochs(spark):
    _, mix = run_weighted_mix(spark, 2, total=50)
    for row in mix.usage().collect():
        assert row.taken == (
            0 if row.source in ("off", "unlisted") else 3 * row["size"]
        )


def test_empty_input_returns_no_rows(spark):
    assert build_training_mix(documents(spark, [])).usage().collect() == []
