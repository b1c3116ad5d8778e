"""Embedding deduplication by cosine similarity, with LSH candidates and exact verification.

1. Dense groups of near-duplicates form *microclusters* (``bunches``), each with a centroid and an
   angular radius. Every other vector is a singleton cluster. Later stages then need one row per
   microcluster for a dense group, rather than one per pair.
2. Each microcluster is assigned to the random-hyperplane LSH buckets of all its members. Only its
   binary code is shuffled, never a vector. Larger tables need more bands, so bands are processed
   in *passes* of a few each, and only one pass's shuffle is on disk at a time.
3. Within a bucket, the codes give unbiased cosine estimates (:mod:`.binary_codes`). A pair remains
   a candidate only if the confidence bound of its estimate allows a link.
4. Candidate centroids are compared exactly. This resolves singleton pairs and, by the triangle
   inequality, most microcluster pairs. Members of the remaining pairs are compared pairwise.
"""

import math
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import distinct, iter_blocks, min_component_labels
from edgeframe.llm.binary_codes import Quantizer
from edgeframe.llm.buckets import compare_in_buckets
from edgeframe.llm.texts import from_bytes_and_offsets, get_bytes_and_offsets
from edgeframe.llm.vectors import (
    to_list_array,
    l2_normalize,
    rowwise_dot,
    to_scaled_matrix,
    filter_valid_vectors,
)
from edgeframe.operators.components import label_vertices
from edgeframe.operators.edges import vertices
from edgeframe.plans.checkpoints import (
    Checkpoint,
    checkpoint,
    keeps_only_result,
    materialize,
)
from edgeframe.plans.settings import eager_shuffle_cleanup
from edgeframe.plans.skew import HotKeys, find_hubs, lookup, lookup_ends

# Microcluster schema. Vectors and centroids keep the input precision; buckets has a field per pass.
_BUNCH = (
    "node long, members array<long>, vectors array<{0}>, centre array<{0}>, norm double, "
    "radius double, code binary, buckets struct<{1}>"
)
_LINKS = "vec_id long, n_links long, anchor long"
_ENDS = ("src", "dst")
_LEAST_BAND_BITS = 4
# A cell hash uses this many more hyperplanes than a bucket hash.
_EXTRA_CELL_BITS = 10
# (maximum angle to the leader as a fraction of the threshold angle, minimum cluster size).
# Tight microclusters are built first, then loose ones, which must be larger to be worthwhile.
_KINDS_OF_BUNCH = ((0.5, 8), (1.0, 24))
# Tolerance added to a microcluster's radius, well above the rounding error of any angle.
_ANGLE_SLACK = 1e-6
_LONGEST_OVER_MEDIAN = 8


@keeps_only_result
def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    miss_rate: float = 1e-5,
    bucket_rows: int = 2048,
    bunch_rows: int = 1024,
    bands_per_pass: int = 16,
    max_dims: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each id in ``(vec_id, embedding)``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives. A pair exactly at the threshold is missed with a probability of
    about ``miss_rate``, and more similar pairs far less often. ``component_id`` is the smallest id
    in the connected component, and that vector is marked as kept.

    Null, zero and non-finite vectors have no links. Short vectors are zero-padded. Rows are
    deduplicated by id and rows with a null id are dropped (see
    :func:`~.vectors.filter_valid_vectors`). Extra columns are ignored. ``bucket_rows`` and
    ``bunch_rows`` limit how many rows a task compares at once; larger groups are split without
    losing pairs. ``bands_per_pass`` limits how many copies of a code are shuffled at once and does
    not affect the result.

    All vectors are padded to the largest dimension, and the rotation matrix grows quadratically
    with it. A vector with over eight times the median dimension is therefore assumed to come from
    another model: it stays in the output, has no links and triggers a warning. ``max_dims``
    overrides this limit.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError(
            "the threshold and the miss rate must lie strictly between 0 and 1"
        )
    if bands_per_pass < 1:
        raise ValueError(f"a pass must have at least one band, not {bands_per_pass}")
    vectors = filter_valid_vectors(embeddings)
    # Target an average bucket size of a quarter of the limit, so few buckets need splitting.
    band_bits = max(_LEAST_BAND_BITS, (4 * vectors.rows // bucket_rows).bit_length())
    comparable, dims = _filter_by_max_dims(vectors, max_dims)
    quantizer = Quantizer(dims, seed)
    search = _SearchConfig(
        quantizer, threshold, miss_rate / 2, band_bits, bands_per_pass, bunch_rows
    )
    with eager_shuffle_cleanup(embeddings.sparkSession):
        clusters = materialize(_build_microclusters(comparable, search))
        vectors.drop()
        candidates = _find_candidate_pairs(clusters, search, bucket_rows)
        self_pairs = clusters.filter(F.size("members") > 1).select("node", "node")
        links = materialize(
            _verified_links(candidates.union(self_pairs), clusters, search)
        )

    labels = label_vertices(links.select("vec_id", "anchor").toDF("src", "dst"))
    ids = embeddings.select(F.col("vec_id").cast("long")).dropna()
    combined = ids.unionByName(links, allowMissingColumns=True).unionByName(
        labels.toDF("vec_id", "component"), allowMissingColumns=True
    )
    per_vector = combined.groupBy("vec_id").agg(
        F.zeroifnull(F.sum("n_links")).alias("n_links"),
        F.coalesce(F.min("component"), "vec_id").alias("component_id"),
    )
    return per_vector.withColumn("kept", F.col("vec_id") == F.col("component_id"))


@dataclass(frozen=True)
class _SearchConfig:
    """Search parameters. LSH and the code filter each miss a link with probability ``risk``."""

    quantizer: Quantizer
    threshold: float
    risk: float
    band_bits: int
    bands_per_pass: int
    bunch_rows: int

    @property
    def angle(self) -> float:
        return math.acos(self.threshold)

    @property
    def n_bands(self) -> int:
        """Number of bands needed to keep the LSH false negative rate within ``risk``."""
        collision_prob = (1 - self.angle / math.pi) ** self.band_bits
        return math.ceil(math.log(self.risk, 1 - collision_prob))

    @property
    def passes(self) -> list[str]:
        """Names of the passes. Bands are assigned to them round-robin."""
        return [
            f"pass{pass_idx}"
            for pass_idx in range(math.ceil(self.n_bands / self.bands_per_pass))
        ]

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Hash each vector to one bucket per band. Bits above ``band_bits`` hold the band index."""
        return self._sides(unit_vectors, self.n_bands, self.band_bits)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Hash each vector to a cell so fine-grained that most collisions are near-duplicates."""
        return self._sides(unit_vectors, 1, self.band_bits + _EXTRA_CELL_BITS)[:, 0]

    def _sides(self, unit_vectors: np.ndarray, n_bands: int, n_bits: int) -> np.ndarray:
        rng = np.random.default_rng([self.quantizer.seed, n_bits])
        bands = rng.standard_normal((n_bands, self.quantizer.dims, n_bits))
        hashes = [
            (unit_vectors @ planes > 0) @ (1 << np.arange(n_bits)) for planes in bands
        ]
        return np.column_stack(hashes) + (np.arange(n_bands) << n_bits)


def _filter_by_max_dims(
    vectors: Checkpoint, max_dims: int | None
) -> tuple[DataFrame, int]:
    """Return the vectors within the dimension limit and their largest dimension."""
    max_dims = max_dims or _LONGEST_OVER_MEDIAN * vectors.metrics["median"]
    if vectors.metrics["longest"] <= max_dims:
        return vectors.frame, vectors.metrics["longest"]
    comparable = vectors.frame.filter(F.size("embedding") <= max_dims)
    n_rows, dims = comparable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    warnings.warn(
        f"{vectors.rows - n_rows} vectors longer than {max_dims} link with nothing"
    )
    return comparable, dims or 1


def _build_microclusters(vectors: DataFrame, search: _SearchConfig) -> DataFrame:
    dims = search.quantizer.dims
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    dtype, spark_type = (np.float32, "float") if is_float32 else (np.float64, "double")

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = search.cells(to_scaled_matrix(batch["embedding"], dims))
            yield batch.append_column("cell", pa.array(cells))

    def cluster_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, search.bunch_rows):
            matrix = to_scaled_matrix(block["embedding"], dims)
            leaders = _assign_leaders(
                block["cell"].to_numpy(), l2_normalize(matrix), search.angle
            )
            yield _summarize_microclusters(
                block["vec_id"].to_numpy(), matrix.astype(dtype), leaders, search
            )

    # Unlike hash partitioning, range partitioning spreads a skewed cell over enough tasks.
    with_cells = vectors.mapInArrow(
        assign_cells, vectors.withColumn("cell", F.col("vec_id")).schema
    )
    by_cell = with_cells.repartitionByRange("cell", "vec_id").sortWithinPartitions(
        "cell", "vec_id"
    )
    pass_fields = ", ".join(f"{name}: array<long>" for name in search.passes)
    return by_cell.mapInArrow(cluster_partition, _BUNCH.format(spark_type, pass_fields))


def _assign_leaders(
    cells: np.ndarray, unit_vectors: np.ndarray, angle: float
) -> np.ndarray:
    """Return each row's cluster leader index. The assignment affects performance, not correctness.

    Each round tries a random unassigned row per cell as leader, then coarsens the cells by one bit.
    """
    leaders = np.arange(len(cells))
    is_assigned = np.zeros(len(cells), bool)
    rng = np.random.default_rng(0)
    for angle_fraction, min_size in _KINDS_OF_BUNCH:
        unassigned = np.flatnonzero(~is_assigned)
        for dropped_bits in range(_EXTRA_CELL_BITS + _LEAST_BAND_BITS + 1):
            _, starts, cell_idx, sizes = np.unique_all(
                cells[unassigned] >> dropped_bits
            )
            candidates = unassigned[(starts + rng.integers(sizes))[cell_idx]]
            is_near = rowwise_dot(
                unit_vectors[unassigned], unit_vectors[candidates]
            ) >= math.cos(angle_fraction * angle)
            is_member = is_near & (
                np.bincount(candidates, is_near)[candidates] >= min_size
            )
            leaders[unassigned[is_member]], is_assigned[unassigned[is_member]] = (
                candidates[is_member],
                True,
            )
            unassigned = unassigned[~is_member]
    return leaders


def _summarize_microclusters(
    ids: np.ndarray, matrix: np.ndarray, leaders: np.ndarray, search: _SearchConfig
) -> pa.RecordBatch:
    """Return one row per microcluster.

    A singleton is its own centroid, with zero radius and an empty ``vectors`` array.
    """
    order = np.argsort(leaders, kind="stable")
    ids, matrix = ids[order], matrix[order]
    _, starts, cluster_idx, sizes = np.unique_all(leaders[order])
    offsets = np.append(starts, len(ids))
    is_multi_member = sizes > 1
    unit_vectors = l2_normalize(matrix.astype(float))
    centroids = matrix[starts]
    centroids[is_multi_member] = np.add.reduceat(unit_vectors, starts)[is_multi_member]
    norms = np.linalg.norm(centroids.astype(float), axis=1)
    directions = centroids / norms[:, None]
    angles = (
        np.arccos(np.minimum(rowwise_dot(unit_vectors, directions[cluster_idx]), 1))
        + _ANGLE_SLACK
    )
    codes = search.quantizer.encode(directions)
    buckets = search.buckets(unit_vectors)
    base = buckets.max() + 1
    bucket_cluster_idx, buckets = np.divmod(
        distinct((cluster_idx[:, None] * base + buckets).ravel()), base
    )
    vector_offsets = np.append(0, np.cumsum(sizes * is_multi_member)) * matrix.shape[1]
    return pa.record_batch(
        {
            "node": ids[starts],
            "members": pa.ListArray.from_arrays(offsets, ids),
            "vectors": pa.ListArray.from_arrays(
                vector_offsets, matrix[is_multi_member[cluster_idx]].ravel()
            ),
            "centre": to_list_array(centroids),
            "norm": norms,
            "radius": np.maximum.reduceat(angles, starts) * is_multi_member,
            "code": from_bytes_and_offsets(
                codes, np.arange(len(offsets)) * codes.itemsize, pa.binary()
            ),
            "buckets": _group_buckets_by_pass(bucket_cluster_idx, buckets, search),
        }
    )


def _group_buckets_by_pass(
    cluster_idx: np.ndarray, buckets: np.ndarray, search: _SearchConfig
) -> pa.StructArray:
    """Group each microcluster's buckets into one field per pass, for Parquet column pruning."""
    bucket_pass_idx = (buckets >> search.band_bits) % len(search.passes)

    def get_pass_buckets(pass_idx: int) -> pa.ListArray:
        in_pass = bucket_pass_idx == pass_idx
        offsets = np.append(0, np.bincount(cluster_idx[in_pass]).cumsum())
        return pa.ListArray.from_arrays(offsets, buckets[in_pass])

    return pa.StructArray.from_arrays(
        list(map(get_pass_buckets, range(len(search.passes)))), search.passes
    )


def _find_candidate_pairs(
    bunches: DataFrame, search: _SearchConfig, bucket_rows: int
) -> DataFrame:
    """Return distinct ``(src, dst)`` cluster pairs that share a bucket and pass the code filter."""

    def find_pass_candidates(pass_name: str) -> DataFrame:
        bucket = F.explode(F.col("buckets")[pass_name]).alias("bucket")
        entries = bunches.select("node", "radius", "code", bucket)
        filter_pairs = partial(_filter_bucket_pairs, search=search)
        return compare_in_buckets(
            entries, "node", filter_pairs, "src long, dst long", bucket_rows
        )

    first_pass, *remaining_passes = search.passes
    candidates = checkpoint(find_pass_candidates(first_pass).distinct())
    for pass_name in remaining_passes:
        # Every pass finds the closest pairs again, so deduplicate each time to limit growth.
        previous = candidates
        candidates = checkpoint(
            find_pass_candidates(pass_name).union(candidates.frame).distinct()
        )
        previous.drop()
    return candidates.frame


def _filter_bucket_pairs(block: pa.Table, search: _SearchConfig) -> pa.RecordBatch:
    """Return the microcluster pairs in each bucket whose binary codes cannot rule out a link."""
    bucket, node, radius = (
        block[name].to_numpy() for name in ("bucket", "node", "radius")
    )
    quantizer = search.quantizer
    codes = get_bytes_and_offsets(block["code"].combine_chunks())[0].view(
        quantizer.code_type
    )

    def compute_cutoff(radii, left_error, right_error):
        min_cosine = np.cos(np.minimum(search.angle + radii, np.pi))
        margin = quantizer.margin(
            np.maximum(min_cosine, 0), left_error, right_error, search.risk
        )
        return min_cosine - margin

    pairs = [np.empty((0, 2), np.int64)]
    for start, stop in pairwise(
        [0, *np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(block)]
    ):
        ids, radii = node[start:stop], radius[start:stop]
        left, left_error = quantizer.decode(codes[start:stop], 0)
        right, right_error = quantizer.decode(codes[start:stop], 1)
        estimates = left @ right.T
        # A per-row cutoff using the bucket's largest radius and error prunes most pairs cheaply.
        row_cutoffs = compute_cutoff(radii + radii.max(), left_error, right_error.max())
        i, j = np.divmod(
            np.flatnonzero(estimates >= np.float32(row_cutoffs)[:, None]), len(ids)
        )
        pair_cutoffs = compute_cutoff(
            radii[i] + radii[j], left_error[i], right_error[j]
        )
        pairs.append(
            np.c_[ids[i], ids[j]][(ids[i] < ids[j]) & (estimates[i, j] >= pair_cutoffs)]
        )
    return pa.record_batch(list(np.concatenate(pairs).T), names=["src", "dst"])


def _verified_links(
    candidates: DataFrame, bunches: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Verify candidate pairs and return ``(vec_id, n_links, anchor)``.

    Each row holds a partial link count for a vector and an id in the same connected component.
    """
    checkpointed = checkpoint(candidates)
    hubs = find_hubs(checkpointed.frame, checkpointed.rows)
    # Most vectors are in no pair. Drop them with one shuffle so the joins below can skip them.
    candidate_clusters = bunches.drop("code", "buckets").join(
        vertices(checkpointed.frame), "node", "left_semi"
    )
    bunches = materialize(candidate_clusters)
    summaries = bunches.select(
        "node", "centre", "norm", "radius", F.size("members").alias("size")
    )
    terms = F.zip_with(
        "src_centre", "dst_centre", lambda left, right: left.cast("double") * right
    )
    dot_product = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    cosine = F.col("cosine")
    radius_sum = F.col("spread")
    pairs = materialize(
        lookup_ends(checkpointed.frame, summaries, hubs=hubs).select(
            "src",
            "dst",
            "src_size",
            "dst_size",
            (dot_product / (F.col("src_norm") * F.col("dst_norm"))).alias("cosine"),
            (F.col("src_radius") + F.col("dst_radius")).alias("spread"),
        )
    )
    centroid_angle = F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))
    is_fully_linked = F.when(radius_sum == 0, cosine >= search.threshold).otherwise(
        centroid_angle + radius_sum <= search.angle
    )
    is_ambiguous = (
        (radius_sum > 0)
        & ~is_fully_linked
        & (centroid_angle - radius_sum <= search.angle)
    )

    member_links = _verify_ambiguous_pairs(
        pairs.filter(is_ambiguous), bunches, search, hubs
    )
    return member_links.union(
        _count_fully_linked_pairs(pairs.filter(is_fully_linked), bunches)
    )


def _count_fully_linked_pairs(pairs: DataFrame, bunches: DataFrame) -> DataFrame:
    """Count the links of fully linked microcluster pairs from their sizes, without comparisons."""
    is_self_pair = F.col("src") == F.col("dst")
    link_counts = (
        pairs.select("src", F.col("dst_size") - is_self_pair.cast("int"))
        .union(pairs.filter(~is_self_pair).select("dst", "src_size"))
        .toDF("node", "n_links")
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    members = bunches.join(link_counts, "node").select(
        F.explode("members"), "n_links", "node"
    )
    return members.union(pairs.select("src", F.lit(0), "dst"))


def _verify_ambiguous_pairs(
    pairs: DataFrame, bunches: DataFrame, search: _SearchConfig, hubs: HotKeys
) -> DataFrame:
    """Find the links of ambiguous microcluster pairs by comparing their members.

    Pairs are grouped by their larger cluster, which is replicated only once per batch of about
    ``bunch_rows`` partner vectors. This keeps a large cluster with many nearby singletons cheap.
    """
    endpoints = [
        F.struct(F.col(f"{end}_size").alias("size"), F.col(end).alias("id"))
        for end in _ENDS
    ]
    larger = F.greatest(*endpoints)
    smaller = F.least(*endpoints)
    oriented = pairs.select(larger["id"], smaller["id"], smaller["size"]).toDF(
        *_ENDS, "size"
    )
    n_batches = F.ceil(F.sum("size") / search.bunch_rows).alias("n_loads")
    batch_id = F.when(
        F.col("src") != F.col("dst"), F.pmod(F.xxhash64("dst"), "n_loads")
    )
    vectors = F.when(F.size("vectors") > 0, F.col("vectors")).otherwise(F.col("centre"))
    cluster_members = bunches.select(
        "node", F.struct("members", vectors.alias("vectors"))
    )

    with_batch_counts = lookup(
        oriented, oriented.groupBy("src").agg(n_batches), "src", hot=hubs
    )
    partner_batches = (
        lookup(
            with_batch_counts, cluster_members.toDF("dst", "partner"), "dst", hot=hubs
        )
        .groupBy("src", batch_id)
        .agg(F.collect_list("partner").alias("partners"))
    )
    tiles = lookup(
        partner_batches, cluster_members.toDF("src", "own"), "src", hot=hubs
    ).select(
        "own.*",
        *[
            F.flatten(f"partners.{x}").alias(f"other_{x}")
            for x in ("members", "vectors")
        ],
    )
    return tiles.mapInArrow(
        partial(_compare_members, threshold=search.threshold), _LINKS
    )


def _compare_members(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in zip(*batch.columns):
            left_ids, left_vectors, right_ids, right_vectors = (
                column.values.to_numpy() for column in tile
            )
            ids = np.append(left_ids, right_ids)
            unit_vectors = l2_normalize(
                np.append(left_vectors, right_vectors)
                .reshape(len(ids), -1)
                .astype(float)
            )
            is_link = (
                unit_vectors[: len(left_ids)] @ unit_vectors[len(left_ids) :].T
                >= threshold
            )
            i, j = np.nonzero(
                np.triu(is_link, 1) if left_ids[0] == right_ids[0] else is_link
            )
            if len(i):
                j += len(left_ids)
                n_links = np.bincount(np.append(i, j), minlength=len(ids))
                anchors = ids[min_component_labels(i, j, len(ids))]
                links = pa.record_batch(
                    {"vec_id": ids, "n_links": n_links, "anchor": anchors}
                )
                yield links.filter(n_links > 0)
