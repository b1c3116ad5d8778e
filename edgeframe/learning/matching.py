"""Entity resolution: classify candidate record pairs and cluster the predicted matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.learning.classifier import is_held_out, fit_probability_column
from edgeframe.operators.components import label_endpoints, label_vertices
from edgeframe.operators.edges import drop_incomplete_edges


def predict_clusters(pairs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Score each complete pair and assign both of its records to clusters.

    Returns ``(match_id, held_out, match_probability, left_cluster, right_cluster)``.

    ``pairs`` has ``match_id``, the keys ``src`` and ``dst``, a ``score`` from 0 to 100, an
    ``evidence`` struct, and a ``verdict`` that is null for unlabelled pairs. Held-out verdicts are
    excluded from training. A cluster's id is its smallest key.
    """
    pairs = drop_incomplete_edges(pairs)
    held_out = is_held_out("match_id")
    probability = fit_probability_column(
        pairs, _build_features(), F.when(~held_out, F.col("verdict"))
    )
    scored_pairs = pairs.select(
        "match_id", "src", "dst", probability.alias("match_probability")
    )
    labels = label_vertices(
        scored_pairs.filter(F.col("match_probability") >= min_probability)
    )
    return label_endpoints(scored_pairs, labels).select(
        "match_id",
        held_out.alias("held_out"),
        "match_probability",
        F.col("src_component").alias("left_cluster"),
        F.col("dst_component").alias("right_cluster"),
    )


def _build_features() -> list[Column]:
    """Return each signal scaled and clamped to [0, 1], along with its missing-value indicator."""
    signals = [
        F.col("score") / 100,
        F.col("evidence.name_sim"),
        F.col("evidence.address_sim"),
        F.col("evidence.same_phone").cast("double"),
    ]
    features = []
    for signal in signals:
        is_missing = signal.isNull() | F.isnan(signal)
        clamped = F.least(F.greatest(signal, F.lit(0.0)), F.lit(1.0))
        features += [
            F.when(is_missing, 0.0).otherwise(clamped),
            is_missing.cast("double"),
        ]
    return features
