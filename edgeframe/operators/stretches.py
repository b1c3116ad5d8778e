"""Network simplification by contracting every unbranched chain into one edge between junctions.

``segments`` has a unique ``segment_id``, the points ``src`` and ``dst``, and a ``length_m``. A
*through point* has degree two, and every other point is a *junction*. Segments connected by through
points form a *stretch*. Stretches are therefore the connected components of a graph of segments,
and contracting a chain takes a number of steps logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import explode_endpoints
from edgeframe.operators.components import label_vertices
from edgeframe.operators.edges import drop_incomplete_edges
from edgeframe.plans.checkpoints import keeps_only_result, materialize


@keeps_only_result
def assign_stretches(segments: DataFrame) -> DataFrame:
    """Return each complete segment with its ``stretch_id`` and the ``junctions`` at its endpoints.

    A stretch is identified by its smallest segment id. Direction is ignored, parallel segments
    count separately, and a self-loop adds two to the degree of its point.
    """
    segments = drop_incomplete_edges(segments).select(
        "segment_id", "src", "dst", "length_m"
    )
    # Points are counted on the map side and all joins are by segment, so no junction is a hot key.
    through_points = materialize(
        segments.select("segment_id", explode_endpoints())
        .groupBy(F.col("node").alias("point"))
        .agg(F.min("segment_id"), F.max("segment_id"), F.count("*"))
        .toDF("point", "src", "dst", "n_ends")
        .filter("n_ends = 2")
    )
    points_by_segment = (
        through_points.select(explode_endpoints(), "point")
        .groupBy("node")
        .agg(F.collect_list("point"))
    )
    chain_labels = (
        label_vertices(through_points)
        .join(points_by_segment, "node")
        .toDF("segment_id", "chain", "through")
    )
    junctions = F.array_except(F.array("src", "dst"), F.coalesce("through", F.array()))
    return segments.join(chain_labels, "segment_id", "left").select(
        *segments.columns,
        F.coalesce("chain", "segment_id").alias("stretch_id"),
        junctions.alias("junctions"),
    )


def stretch_edges(assigned_segments: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`assign_stretches` into one edge per stretch.

    Returns ``(stretch_id, src, dst, n_segments, length_m)``. The endpoints are the stretch's
    junctions, smaller first. A cycle without junctions uses its smallest point for both. The length
    is null if any segment's length is null.
    """
    min_point = F.min(F.least("src", "dst"))
    return assigned_segments.groupBy("stretch_id").agg(
        F.coalesce(F.min(F.array_min("junctions")), min_point).alias("src"),
        F.coalesce(F.max(F.array_max("junctions")), min_point).alias("dst"),
        F.count("*").alias("n_segments"),
        F.when(F.count("length_m") == F.count("*"), F.sum("length_m")).alias(
            "length_m"
        ),
    )
