"""Score rows with a logistic regression trained on the labelled subset."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.plans.checkpoints import checkpoint

_REGULARIZATION = 1e-3
_TOLERANCE = 1e-5
# Floating-point sums across partitions vary slightly between runs; round for reproducible scores.
_SCORE_DIGITS = 6


def is_held_out(id_column: str) -> Column:
    """Return a predicate for the 20% holdout set, whose labels are reserved for evaluation."""
    return F.col(id_column) % 5 == 0


def fit_probability_column(
    df: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a model on rows with a non-null boolean ``label`` and return its probability expression.

    Features must be finite. Unless the training data contains both classes, no model is fitted and
    every row gets the smoothed positive rate.
    """
    examples = checkpoint(
        df.filter(label.isNotNull()).select(
            F.array(*features).cast("array<double>").alias("features"),
            label.cast("double").alias("label"),
        ),
        n_true=F.count_if(F.col("label") == 1),
    )
    n_positive = examples.metrics["n_true"]
    if 0 < n_positive < examples.rows:
        training_df = examples.frame.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=_REGULARIZATION, tol=_TOLERANCE).fit(
            training_df
        )
        weights = model.coefficients.toArray().tolist()
        terms = [
            weight * feature.cast("double")
            for weight, feature in zip(weights, features)
        ]
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        probability = F.lit((n_positive + 1) / (examples.rows + 3))
    examples.drop()
    return F.round(probability, _SCORE_DIGITS)
