"""Entity resolution constrained by review verdicts, with a report of conflicts to re-review."""

from pyspark.sql import DataFrame

from edgeframe.operators.verdicts import (
    confirmed_groups,
    find_conflicting_rejections,
    reviewed_clusters,
)
from edgeframe.plans.checkpoints import temporary_checkpoints
from edgeframe.sources.published import publish


def resolve_entities(
    matches: DataFrame, min_score: float, output: str, report: str
) -> DataFrame:
    """Publish each record's cluster to ``output`` and the overridden rejections to ``report``.

    The report columns are ``(match_id, src, dst, confirmed_key)``.
    """
    matches = matches.select("match_id", "src", "dst", "score", "verdict")
    with temporary_checkpoints():
        confirmed = confirmed_groups(matches)
        clusters = reviewed_clusters(matches, confirmed, min_score)
        publish(
            find_conflicting_rejections(matches, confirmed).drop("score", "verdict"),
            report,
        )
        return publish(clusters, output)
