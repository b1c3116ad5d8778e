import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgeframe.llm.quality import drop_low_quality, score_quality, parse_site
from edgeframe.llm.queries import document_site
from edgeframe.llm.signals import SIGNALS, text_signals
from edgeframe.sources.tables import literal_table, load_table
from tests.helpers import bag
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    # Synthetic text, deliberately corrupted for testing.
    return "!! ".join(generate_text(rng, 80).upper().split())


def test_text_signals_match_expected_values_and_are_finite():
    signals = text_signals(pa.array(["", "Go go go 42!\nlonger\nlonger"])).to_pylist()
    assert signals[0] == [0] * len(SIGNALS)
    expected = {
        "upper_case": 1 / 26,
        "digits": 2 / 26,
        "short_words": 4 / 6,
        "commonest_word": 1 / 6,
        "stuttered_words": 2 / 6,
        "repeated_word_pairs": 0,
        "repeated_lines": 1 / 3,
    }
    assert {
        name: signals[1][SIGNALS.index(name)] for name in expected
    } == pytest.approx(expected)
    for text in EDGE_CASE_TEXTS:
        assert np.isfinite(text_signals(pa.array([text or ""])).to_pylist()).all()


def test_held_out_accuracy(spark, data_root):
    docs_df, labels_df = (
        load_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id") % 4 == 0
    scores_df = score_quality(docs_df, labels_df.filter(~is_held_out), *document_site())
    confusion_matrix = bag(
        scores_df.join(labels_df.filter(is_held_out), "doc_id").select(
            "quality", "keep"
        )
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_site_priors_resolve_ambiguous_text_with_shrinkage_for_sparse_sites(
    spark, tiny_limits
):
    rng = random.Random(3)
    sites = {
        "https://good.example/a": (60, 0),
        "https://bad.example/a": (0, 60),
        "https://mixed.example/articles": (40, 0),
        "https://mixed.example/ads": (0, 40),
        "https://sparse.example/a": (0, 1),
    }
    rows = [
        (
            f"{url}/page",
            generate_text(rng, 80) if is_good else generate_low_quality_text(rng),
            is_good,
        )
        for url, (n_good, n_bad) in sites.items()
        for is_good in [1] * n_good + [0] * n_bad
    ]
    ambiguous_text = "12 34 56 78 90"
    rows += [(f"https://h{i}.example/a/page", ambiguous_text, i % 2) for i in range(40)]
    eval_urls = [
        *sites,
        "https://good.example/new",
        "https://bad.example/new",
        "https://new.example/a",
    ]
    rows += [(f"{url}/page", ambiguous_text, None) for url in eval_urls]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    docs_df = literal_table(
        spark, rows_with_ids, "doc_id long, url string, text string, quality int"
    )

    scores_df = score_quality(
        docs_df, docs_df, *parse_site("url"), max_training_rows=230
    )
    results_by_url = dict(
        zip(eval_urls, sorted(scores_df.drop("key").collect())[-len(eval_urls) :])
    )
    scores = {
        url.removeprefix("https://"): row.score for url, row in results_by_url.items()
    }
    assert all(0.35 < row.text_score < 0.65 for row in results_by_url.values())
    assert scores["good.example/a"] > 0.9 and scores["bad.example/a"] < 0.1
    assert scores["mixed.example/articles"] > 0.8 and scores["mixed.example/ads"] < 0.2
    assert scores["good.example/new"] > 0.8 and scores["bad.example/new"] < 0.2
    assert 0.15 < scores["sparse.example/a"] < scores["new.example/a"] < 0.65


def estimate_prior_strength(sites) -> float:
    """Estimate prior strength from within-site pairwise correlation, given (scores, prior) per site."""
    sites = [(scores, prior) for scores, prior in sites if len(scores) > 1]
    covariance_sum = sum(
        (score_a - prior) * (score_b - prior) / (len(scores) - 1)
        for scores, prior in sites
        for score_a, score_b in permutations(scores, 2)
    )
    return (
        sum(len(scores) * prior * (1 - prior) for scores, prior in sites)
        / covariance_sum
        - 1
    )


def test_priors_and_scores_match_reference_implementation(spark):
    rng, rows, labels = random.Random(5), [], []
    for host in range(24):
        host_good_rate = rng.betavariate(2, 2)
        for path in range(rng.randint(1, 4)):
            path_good_rate = rng.betavariate(6 * host_good_rate, 6 - 6 * host_good_rate)
            for is_good in [
                rng.random() < path_good_rate for _ in range(rng.choice([1, 4, 20]))
            ]:
                text = (
                    generate_text(rng, 80)
                    if is_good
                    else generate_low_quality_text(rng)
                )
                labels.append((len(rows), int(is_good != (rng.random() < 0.1))))
                rows.append((len(rows), text, f"path{path}", f"host{host}", 0))
    docs_df = documents(spark, rows)
    labels_df = literal_table(spark, labels, LABEL_SCHEMA)
    results = sorted(
        score_quality(docs_df, labels_df, *document_site()).drop("key").collect()
    )

    scores_by_host = defaultdict(list)
    scores_by_site = defaultdict(list)
    for (_, _, path, host, _), result in zip(rows, results):
        scores_by_host[host].append(result.text_score)
        scores_by_site[host, path].append(result.text_score)
    global_prior = (sum(result.text_score for result in results) + 1) / (
        len(results) + 2
    )
    host_strength = estimate_prior_strength(
        (scores, global_prior) for scores in scores_by_host.values()
    )
    priors = {
        (host, path): (
            sum(scores_by_host[host]) - sum(site_scores) + host_strength * global_prior
        )
        / (len(scores_by_host[host]) - len(site_scores) + host_strength)
        for (host, path), site_scores in scores_by_site.items()
    }
    path_strength = estimate_prior_strength(
        (site_scores, priors[site]) for site, site_scores in scores_by_site.items()
    )
    assert 2 < host_strength < 100 and 2 < path_strength < 100

    n_good = sum(label for _, label in labels)
    base_odds = (n_good + 1) / (len(labels) - n_good + 1)
    for (_, _, path, host, _), result in zip(rows, results):
        site_scores, host_prior, text_score = (
            scores_by_site[host, path],
            priors[host, path],
            result.text_score,
        )
        site_prior = (sum(site_scores) - text_score + path_strength * host_prior) / (
            len(site_scores) - 1 + path_strength
        )
        score = (
            site_prior
            * text_score
            / (
                site_prior * text_score
                + (1 - site_prior) * (1 - text_score) * base_odds
            )
        )
        expected = pytest.approx((host_prior, site_prior, score), abs=1e-4)
        assert (result.host_prior, result.site_prior, result.score) == expected
    assert any(result.keep != (result.text_score >= 0.5) for result in results)


def test_drop_low_quality_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(4)
    low_quality_rows = [
        (1000 + i, generate_low_quality_text(rng), "en", "web", 0) for i in range(20)
    ]
    rows = make_edge_case_rows()
    labels = [(i, 1) for i in range(8, 45)] + [(1000 + i, 0) for i in range(12)]
    labels += [(None, 1), (0, None), (9, 1), (77_777, 0)]
    docs_df = with_conflicting_columns(documents(spark, rows + low_quality_rows))
    filtered_df = drop_low_quality(
        docs_df, literal_table(spark, labels, LABEL_SCHEMA), *document_site()
    )
    assert filtered_df.columns == docs_df.columns
    filtered_rows = bag(row[:5] for row in filtered_df.collect())
    assert bag(rows[8:50]) <= filtered_rows <= bag(rows)


@pytest.mark.parametrize(("n_rows", "labels"), [(0, []), (8, [(3, 0), (4, 0)])])
def test_keeps_all_rows_when_a_label_class_is_missing(spark, n_rows, labels):
    docs_df = documents(spark, make_edge_case_rows()[:n_rows])
    scores_df = score_quality(
        docs_df, literal_table(spark, labels, LABEL_SCHEMA), *document_site()
    )
    assert [row.keep for row in scores_df.collect()] == [True] * n_rows
