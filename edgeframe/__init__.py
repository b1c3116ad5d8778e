"""Connected components of very large graphs, as Spark DataFrame jobs."""

import sys

from pyspark import cloudpickle

from edgeframe.errors import EdgeframeError, NotConvergedError
from edgeframe.operators.components import (
    component_sizes,
    connected_components,
    label_vertices,
)
from edgeframe.operators.diagnosis import graph_nature
from edgeframe.operators.edges import to_undirected
from edgeframe.operators.propagation import propagate_labels
from edgeframe.operators.reports import component_members
from edgeframe.plans.checkpoints import temporary_checkpoints
from edgeframe.sources.edge_lines import parse_lines, read_lines, scan_lines
from edgeframe.sources.published import publish, read_published
from edgeframe.sources.tables import edges_from_pairs

__all__ = [
    "EdgeframeError",
    "NotConvergedError",
    "component_members",
    "component_sizes",
    "connected_components",
    "edges_from_pairs",
    "graph_nature",
    "label_vertices",
    "parse_lines",
    "propagate_labels",
    "publish",
    "read_lines",
    "read_published",
    "scan_lines",
    "temporary_checkpoints",
    "to_undirected",
]

# Pickle executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
