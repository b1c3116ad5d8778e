import random

import pytest

from edgeframe.learning.matching import predict_clusters
from edgeframe.learning.spam import compute_spam_scores
from edgeframe.queries.learning import learned_match_clusters, spam_page_scores
from edgeframe.sources.tables import literal_table, load_table
from tests import brute_force
from tests.graphs import EDGE_CASE_ROWS, to_string_ids, clique, random_edges
from tests.helpers import bag, create_edge_df

PAIR_SCHEMA = """match_id long, src string, dst string, score int,
evidence struct<name_sim: double, address_sim: double, same_phone: boolean>, verdict boolean"""


def make_candidate_pairs():
    """Generate pairs whose features are high for true matches and often null, NaN or infinite."""
    rng, rows = random.Random(0), []
    for match_id, keys in enumerate(
        to_string_ids(random_edges(300, 300, 2) + EDGE_CASE_ROWS), start=-100
    ):
        is_match = rng.random() < 0.5
        score, name_sim, address_sim = (
            rng.gauss(0.75 if is_match else 0.4, 0.1) for _ in range(3)
        )
        name_sim = rng.choice([name_sim] * 7 + [None, float("nan"), float("inf")])
        evidence = rng.choice(
            [(name_sim, address_sim, rng.choice([is_match, None]))] * 9 + [None]
        )
        score = rng.choice([int(100 * score)] * 9 + [None])
        rows.append(
            (match_id, *keys, score, evidence, rng.choice([is_match, is_match, None]))
        )
    return rows


def compute_holdout_auc(predictions, labels, join_key, score_col, label_col):
    holdout = predictions.join(labels, join_key).filter(
        f"held_out AND {label_col} IS NOT NULL"
    )
    return brute_force.compute_roc_auc(holdout.select(score_col, label_col).collect())


def test_clusters_use_predicted_matches_and_ignore_holdout_labels(spark):
    rows = make_candidate_pairs()
    pairs = literal_table(spark, rows, PAIR_SCHEMA)
    result = predict_clusters(pairs)
    assert (
        compute_holdout_auc(result, pairs, "match_id", "match_probability", "verdict")
        > 0.9
    )

    keys = {row[0]: row[1:3] for row in rows if None not in row[1:3]}
    predictions = result.collect()
    assert sorted(row.match_id for row in predictions) == sorted(keys)
    assert all(0 <= row.match_probability <= 1 for row in predictions)
    roots = brute_force.labels(
        keys[row.match_id] for row in predictions if row.match_probability >= 0.5
    )
    for row in predictions:
        expected = [roots.get(key, key) for key in keys[row.match_id]]
        assert [row.left_cluster, row.right_cluster] == expected

    flipped = [(*row[:-1], not row[-1]) if row[0] % 5 == 0 else row for row in rows]
    assert bag(predict_clusters(literal_table(spark, flipped, PAIR_SCHEMA))) == bag(
        predictions
    )


@pytest.mark.parametrize(
    ("verdict", "cluster"), [(None, "b"), (False, "b"), (True, "a")]
)
def test_falls_back_to_observed_labels_with_fewer_than_two_classes(
    spark, verdict, cluster
):
    rows = [(match_id, "a", "b", 50, None, verdict) for match_id in (1, 2)]
    result = predict_clusters(literal_table(spark, rows, PAIR_SCHEMA))
    assert {row.right_cluster for row in result.collect()} == {cluster}


def test_spam_scores_rank_link_farms_higher_and_ignore_holdout_labels(spark):
    link_farms = [
        edge
        for start in range(1_000, 1_060, 6)
        for edge in clique(range(start, start + 6))
    ]
    pairs = (
        random_edges(200, 400, 4)
        + link_farms
        + [edge[::-1] for edge in link_farms]
        + EDGE_CASE_ROWS
    )
    ids = [*range(-300, 300), 902, 903, *range(1_000, 1_060)]
    pages = literal_table(
        spark, [(n, n >= 1_000) for n in ids], "node_id long, is_spam boolean"
    )
    mislabeled_pages = pages.selectExpr(
        "node_id", "is_spam <> (node_id % 5 = 0) AS is_spam"
    )

    scores = compute_spam_scores(create_edge_df(spark, pairs), mislabeled_pages)
    assert compute_holdout_auc(scores, pages, "node_id", "spam_score", "is_spam") > 0.95
    assert bag(scores) == bag(compute_spam_scores(create_edge_df(spark, pairs), pages))
    roots = brute_force.labels(pairs)
    sizes = brute_force.sizes(pairs)
    expected = [(node, sizes.get(roots.get(node), 1)) for node in ids]
    assert bag(scores.select("node_id", "component_size")) == bag(expected)


def test_holdout_auc_on_sample_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pages, matches = (
        load_table(spark, data_dir, name) for name in ("web_nodes", "record_matches")
    )
    scores = spam_page_scores(spark, data_dir)
    clusters = learned_match_clusters(spark, data_dir)
    assert compute_holdout_auc(scores, pages, "node_id", "spam_score", "is_spam") >= 0.8
    assert (
        compute_holdout_auc(
            clusters, matches, "match_id", "match_probability", "verdict"
        )
        >= 0.88
    )
