"""Document quality scoring with hierarchical empirical Bayes.

A classifier trained on labelled documents scores each text. The prior comes from the document's
site: the corpus-wide fraction of good documents is the prior for each host, and a host's posterior
is the prior for its paths. The prior strength at each level is estimated from the variance between
the sites at that level. Sites with few documents therefore shrink towards the corpus mean, while
for sites with many, the prior decides the texts that the classifier is uncertain about.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.rows import filter_by_row_keys, row_key
from edgeframe.llm.signals import SIGNALS, text_signals
from edgeframe.llm.texts import map_texts, null_to_empty
from edgeframe.plans.checkpoints import Checkpoint, checkpoint, keeps_only_result
from edgeframe.plans.skew import find_hot_keys, lookup

# Signal effects are piecewise linear between these quantiles, so both extremes can be penalised.
_KNOT_QUANTILES = [0, 0.02, 0.1, 0.5, 0.9, 0.95, 0.98, 1]
_RIDGE = 0.1
_MAX_NEWTON_STEPS = 100
# Bounds on the prior strength, in documents, so a site's data is never fully trusted or ignored.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e6
_MIN_PROBABILITY = 1e-3
# Round scores for reproducibility: floating-point sums over partitions vary slightly between runs.
_SCORE_DIGITS = 6


@keeps_only_result
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Return ``(key, doc_id, text_score, host_prior, site_prior, score, keep)`` for each row.

    ``docs`` needs ``doc_id``, ``text`` and the columns that ``host`` and ``path`` reference (see
    :func:`parse_site`). ``labels`` has ``doc_id`` and ``quality`` (1 or 0). The classifier is
    fitted on a hash sample of at most ``max_training_rows`` labelled rows; other steps use all
    rows. A document's own text is excluded from its prior. ``keep`` is ``score >= threshold``.

    A null text, host or path is treated as empty. Labels with a null are ignored, and multiple
    labels for an id are averaged. Every row is kept unless the training data has both classes.
    Duplicate rows and rows with a null id are scored normally. Extra columns are ignored.
    """
    host = null_to_empty(host.cast("string"))
    path = null_to_empty(path.cast("string"))
    texts = docs.select(row_key(docs), host.alias("host"), path.alias("path"), "text")
    features = checkpoint(map_texts(texts, text_signals, "signals array<float>"))
    model = _TextModel.fit(
        *_collect_training_examples(features.frame, labels, max_training_rows)
    )
    predictions = features.frame.select(
        "key", "host", "path", model.log_odds().alias("log_odds")
    )
    predictions = predictions.withColumn("good", _sigmoid(F.col("log_odds")))

    paths, strength = _compute_path_priors(predictions)
    hot_keys = find_hot_keys(predictions, "host", "path", n_rows=features.rows)
    n_other_good = F.col("n_good") - F.col("good")
    n_other = F.col("n") - 1
    site_prior = _posterior_mean(n_other_good, n_other, F.col("prior"), strength)
    log_likelihood_ratio = F.col("log_odds") - model.base_log_odds
    scores = {
        "text_score": F.col("good"),
        "host_prior": F.col("prior"),
        "site_prior": site_prior,
        "score": _sigmoid(_log_odds(site_prior) + log_likelihood_ratio),
    }
    scored = lookup(predictions, paths, ["host", "path"], hot=hot_keys).select(
        "key",
        "key.doc_id",
        *[F.round(x, _SCORE_DIGITS).alias(name) for name, x in scores.items()],
    )
    return scored.withColumn(
        "keep", F.col("score") >= threshold if model.ramps else F.lit(True)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``keep``, with all their columns."""
    scores = score_quality(docs, labels, host, path, threshold=threshold)
    return filter_by_row_keys(docs, scores.filter("keep").select("key"))


def parse_site(url: str | Column) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory. Both are null if the URL is malformed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def _collect_training_examples(
    features: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the signals and labels of at most ``limit`` labelled rows to the driver."""
    is_good = (F.col("quality").cast("double") > 0).cast("double")
    mean_labels = labels.groupBy("doc_id").agg(F.avg(is_good).alias("label")).dropna()
    labelled = features.select("key", "key.doc_id", "signals").join(
        mean_labels, "doc_id"
    )
    hashed = checkpoint(
        labelled.select(F.xxhash64("key").alias("draw"), "signals", "label")
    )
    # Downsample first so that each task does not send ``limit`` rows to the final task.
    fraction = 2 * limit / max(hashed.rows, 1)
    downsampled = hashed.frame.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
    sample = downsampled.orderBy("draw").limit(limit).toArrow()
    signals = sample["signals"].combine_chunks().flatten().to_numpy().astype(float)
    return signals.reshape(-1, len(SIGNALS)), sample["label"].to_numpy()


@dataclass(frozen=True)
class _TextModel:
    """Logistic regression on ramp features ``(signal, low, high)``, each rising from 0 to 1."""

    ramps: list[tuple[int, float, float]]
    weights: list[float]
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(cls, signals: np.ndarray, labels: np.ndarray) -> "_TextModel":
        base_log_odds = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        if not 0 < labels.sum() < len(labels):
            return cls([], [], base_log_odds, base_log_odds)
        knots = np.quantile(signals, _KNOT_QUANTILES, axis=0).T.tolist()
        ramps = [
            (i, a, b)
            for i, row in enumerate(knots)
            for a, b in zip(row, row[1:])
            if a < b
        ]
        columns = [
            np.interp(signals[:, i], (low, high), (0, 1)) for i, low, high in ramps
        ]
        design = np.column_stack([np.ones(len(labels)), *columns])
        ridge = np.diag([0.0] + [_RIDGE] * len(ramps))
        weights = np.zeros(len(ridge))
        for _ in range(_MAX_NEWTON_STEPS):
            fitted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
            hessian = (design.T * (fitted * (1 - fitted))) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (labels - fitted) - ridge @ weights
            )
            weights += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        return cls(ramps, weights[1:].tolist(), float(weights[0]), base_log_odds)

    def log_odds(self) -> Column:
        terms = [
            f"{weight / (high - low)}D * (least(greatest(signals[{i}], {low}D), {high}D) - {low}D)"
            for (i, low, high), weight in zip(self.ramps, self.weights)
        ]
        return F.expr(" + ".join([f"{self.intercept}D", *terms]))


def _compute_path_priors(predictions: DataFrame) -> tuple[DataFrame, float]:
    """Return ``(host, path, n, n_good, prior)`` rows and the path-level prior strength.

    A path's prior is the posterior of its host, given the host's other paths.
    """
    paths = checkpoint(
        predictions.groupBy("host", "path").agg(
            F.count("*").alias("n"),
            F.sum("good").alias("n_good"),
            F.sum(F.col("good") ** 2).alias("squares"),
        ),
        n=F.sum("n"),
        n_good=F.sum("n_good"),
    )
    corpus_prior = F.lit(
        ((paths.metrics["n_good"] or 0) + 1) / ((paths.metrics["n"] or 0) + 2)
    )
    sums = [F.sum(name).alias(name) for name in ("n", "n_good", "squares")]
    hosts, host_strength = _fit_level_prior(
        paths.frame.groupBy("host").agg(*sums, corpus_prior.alias("prior"))
    )
    totals = hosts.frame.select(
        "host", F.col("n").alias("all"), F.col("n_good").alias("all_good")
    )
    hot_keys = find_hot_keys(paths.frame, "host", n_rows=paths.rows)
    n_other_good = F.col("all_good") - F.col("n_good")
    n_other = F.col("all") - F.col("n")
    prior = _posterior_mean(n_other_good, n_other, corpus_prior, host_strength)
    with_priors = lookup(paths.frame, totals, "host", hot=hot_keys).withColumn(
        "prior", prior
    )
    path_priors, path_strength = _fit_level_prior(with_priors.drop("all", "all_good"))
    return path_priors.frame, path_strength


def _fit_level_prior(sites: DataFrame) -> tuple[Checkpoint, float]:
    """Checkpoint one level's sites and estimate the beta prior strength by the method of moments.

    The within-site correlation is ``1 / (strength + 1)``. The sum of pairwise residual products
    is derived from each site's aggregates. Sites are weighted by document count.
    """
    n, prior = F.col("n"), F.col("prior")
    residuals = F.col("n_good") - n * prior
    squared_residuals = F.col("squares") - 2 * prior * F.col("n_good") + n * prior**2
    site_stats = checkpoint(
        sites,
        shared=F.sum(F.when(n > 1, (residuals**2 - squared_residuals) / (n - 1))),
        possible=F.sum(F.when(n > 1, n * prior * (1 - prior))),
    )
    covariance = site_stats.metrics["shared"] or 0
    variance = site_stats.metrics["possible"]
    strength = variance / covariance - 1 if covariance > 0 else _MOST_STRENGTH
    return site_stats, min(max(strength, _LEAST_STRENGTH), _MOST_STRENGTH)


def _posterior_mean(
    n_good: Column, n: Column, prior: Column, strength: float
) -> Column:
    """Return the mean of the beta posterior."""
    return (n_good + strength * prior) / (n + strength)


def _log_odds(prob: Column) -> Column:
    clipped = F.least(
        F.greatest(prob, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
