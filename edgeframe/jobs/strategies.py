"""Run the label propagation strategies on the same graph and verify that they agree."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.errors import StrategyMismatchError
from edgeframe.operators.propagation import STRATEGIES, PropagationRun, propagate_labels

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StrategyComparison:
    """Propagation runs verified to produce the same mapping."""

    runs: list[PropagationRun]

    @property
    def seconds(self) -> dict[str, float]:
        """Elapsed time per strategy, reported separately to keep the summary reproducible."""
        return {run.strategy: run.seconds for run in self.runs}

    def summary(self) -> DataFrame:
        """Return one row per strategy with ``n_iterations``, ``new_pairs`` and ``n_components``."""
        return reduce(DataFrame.unionByName, [run.summary() for run in self.runs])


def compare_strategies(
    edges: DataFrame, strategies: Sequence[str] = STRATEGIES
) -> StrategyComparison:
    """Run the strategies sequentially, for comparable timings, and verify their mappings match."""
    runs = [propagate_labels(edges, strategy) for strategy in strategies]
    for run in runs:
        logger.info(
            "%s: %d iterations in %.2f s", run.strategy, len(run.new_pairs), run.seconds
        )
    require_same_mapping([run.mapping for run in runs])
    return StrategyComparison(runs)


def require_same_mapping(mappings: Sequence[DataFrame]) -> None:
    """Raise ``StrategyMismatchError`` unless all mappings have the same rows."""
    row_counts = (
        reduce(DataFrame.unionByName, mappings).groupBy("node", "component").count()
    )
    n_mismatches = row_counts.filter(F.col("count") != len(mappings)).count()
    if n_mismatches:
        raise StrategyMismatchError(f"the strategies disagree on {n_mismatches} rows")
