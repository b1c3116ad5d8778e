"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned into shards of bounded size, so even large clusters of near-duplicates
are distributed evenly. Each task builds one shard's graph (:mod:`edgeframe.llm.hnsw`). The index is
a regular table that can be saved and reloaded. A search task holds one bounded block of queries in
memory and streams through the shards. It scores the candidates exactly and keeps a running top k,
so queries and results are shuffled once per task, regardless of the number of shards.

The required beam width depends on the data. Each shard's recall is therefore first measured against
an exact scan on a fixed sample of queries, and the beam is widened until it meets the target.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.llm.buckets import iter_buckets
from edgeframe.llm.hnsw import BATCH_SIZE, NO_NODE, Graph
from edgeframe.llm.vectors import rowwise_dot, to_unit_vectors, filter_valid_vectors
from edgeframe.plans.checkpoints import keeps_only_result
from edgeframe.plans.settings import max_tasks

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Number of vector components per query block: 64 MB as float32.
_BLOCK_COMPONENTS = 1 << 24
_SCORED_COMPONENTS = 1 << 18
# Scores within this tolerance count as ties, since they may differ only by floating-point error.
_TIE_TOLERANCE = 1e-12


@keeps_only_result
def build_index(
    embeddings: DataFrame,
    *,
    shard_rows: int = 10_000,
    degree: int = 16,
    beam_width: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build the index: ``(shard, node, vec_id, embedding, degree, links)`` per valid embedding.

    ``links`` is the node's slice of the shard's flat adjacency array. Vectors with the same
    direction share a node so that duplicates cannot fill up the neighbour lists; the links are
    stored on the row with the smallest id.

    Null, zero and non-finite vectors are dropped, and short vectors are zero-padded. Dimensions
    within a shard differ by less than a factor of two, so an oversized vector is indexed in full
    without inflating the others. Rows are deduplicated by id, and rows with null ids are dropped
    (see :func:`~.vectors.filter_valid_vectors`). Other columns are ignored.
    """
    if degree < 2 or beam_width < 1 or shard_rows < 1:
        raise ValueError(
            "the degree must be at least 2, and the beam and the shards not empty"
        )
    vectors = filter_valid_vectors(embeddings)
    schema = f"shard long, node int, {vectors.frame.schema.toDDL()}, degree int, links array<int>"

    def build_shard_index(shard: pa.Table) -> pa.Table:
        return _build_shard(shard.sort_by("vec_id"), degree, beam_width, seed)

    n_shards = math.ceil(vectors.rows / shard_rows)
    dim_bucket = F.floor(F.log2(F.size("embedding") / vectors.metrics["shortest"]))
    sharded = vectors.frame.withColumn(
        "shard", dim_bucket * n_shards + _id_hash_bucket(n_shards)
    )
    repartitioned = sharded.repartition(max_tasks(sharded.sparkSession), "shard")
    return repartitioned.groupBy("shard").applyInArrow(build_shard_index, schema)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    exact: bool = False,
    min_recall: float = 0.95,
    probe_rows: int = 128,
    beam_width: int = 128,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` neighbours found per valid query as ``(query_id, rank, vec_id, score)``.

    ``queries`` must have ``vec_id`` and ``embedding`` and is validated like the indexed vectors.
    Ranks start at 1, with ties broken by ascending id. A small index may return fewer than ``k``
    results. ``score`` is the cosine similarity of the original vectors in double precision.

    For each shard, the beam starts at ``beam_width`` and doubles until a sample of ``probe_rows``
    queries reaches ``min_recall``, falling back to a full scan if the beam would cover the shard.
    With ``exact``, every shard is scanned and the true nearest neighbours are returned.
    ``block_rows`` is the number of queries a task holds in memory. Its default is derived from the
    query dimension, and it does not affect the results.
    """
    if k < 1 or probe_rows < 1:
        raise ValueError(
            "at least one neighbour must be asked for, and one query be a probe"
        )
    valid_queries = filter_valid_vectors(queries)
    block_rows = block_rows or math.ceil(
        _BLOCK_COMPONENTS / valid_queries.metrics["median"]
    )
    tiles = _build_search_tiles(
        index, valid_queries.frame, max(1, math.ceil(valid_queries.rows / block_rows))
    )
    probes = (
        valid_queries.frame.orderBy(F.xxhash64("vec_id")).limit(probe_rows).toArrow()
    )
    search = _SearchConfig(
        k, skip_own_id, None if exact else max(beam_width, k + 1), min_recall, probes
    )
    candidates = tiles.mapInArrow(
        search.in_tiles, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_search_tiles(
    index: DataFrame, queries: DataFrame, n_blocks: int
) -> DataFrame:
    """Build sorted partitions where each ``tile`` is a query block followed by a group of shards.

    Uses just enough shard groups (``lane``) to keep all tasks busy. Queries have a null ``shard``.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_tasks = min(max_tasks(index.sparkSession), n_shards * n_blocks)
    n_groups = math.ceil(n_tasks / n_blocks)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    with_shard_group = index.withColumn("lane", F.col("shard") % n_groups)
    shards = with_shard_group.withColumn("block", explode_range(n_blocks))
    blocks = queries.withColumn("block", _id_hash_bucket(n_blocks)).withColumn(
        "lane", explode_range(n_groups)
    )
    combined = shards.unionByName(blocks, allowMissingColumns=True)
    tile = F.col("block") * n_groups + F.col("lane")
    bucket = tile * (n_shards + 1) + F.zeroifnull(F.col("shard") + 1)
    tiled = combined.withColumns({"tile": tile.cast("int"), "bucket": bucket}).drop(
        "block", "lane"
    )
    return tiled.repartitionById(n_tasks, "tile").sortWithinPartitions("bucket")


class _Shard:
    """An in-memory shard with vectors truncated to ``dims``, the maximum query dimension."""

    def __init__(self, rows: pa.Table, dims: int):
        rows = rows.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        self.dims = min(dims, _max_dims(rows))
        self.ids, self.units = rows["vec_id"].to_numpy(), to_unit_vectors(
            rows["embedding"], self.dims
        )
        _, self._first_row, _, self._n_rows = np.unique_all(rows["node"].to_numpy())
        links = rows["links"].take(self._first_row).combine_chunks()
        self.graph = Graph(
            self.units[self._first_row].astype(np.float32),
            links.values.to_numpy(),
            links.offsets.to_numpy(),
            rows["degree"][0].as_py(),
        )

    def walk(
        self, queries: np.ndarray, k: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search the graph for top-``k`` candidates and return their (query, row) index pairs."""
        nodes = self.graph.search(queries.astype(np.float32), beam_width)
        query_idx, beam_idx = np.nonzero(nodes != NO_NODE)
        node_ids = nodes[query_idx, beam_idx]
        # Duplicate vectors tie on score, so only a node's k smallest ids can be in the top k.
        candidate_idx, duplicate_idx = np.nonzero(
            np.arange(k) < self._n_rows[node_ids, None]
        )
        return (
            query_idx[candidate_idx],
            self._first_row[node_ids[candidate_idx]] + duplicate_idx,
        )

    def scan(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top-``k`` (query, row) index pairs by brute force, including ties."""
        scores = queries @ self.units.T
        kth = -min(k, len(self.ids))
        return np.nonzero(
            scores >= np.partition(scores, kth)[:, kth, None] - _TIE_TOLERANCE
        )


@dataclass(frozen=True)
class _SearchConfig:
    """Search parameters sent to each task. A beam width of None means an exact scan."""

    k: int
    skip_own_id: bool
    first_width: int | None
    min_recall: float
    probes: pa.Table

    def in_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            iter_buckets(batches), lambda rows: rows["tile"][0].as_py()
        ):
            query_block = next(tile)
            top_k = _RESULT_SCHEMA.empty_table()
            if query_block["shard"].null_count:
                for rows in tile:
                    shard = _Shard(
                        rows, max(_max_dims(query_block), _max_dims(self.probes))
                    )
                    candidates = self._in_shard(
                        shard, query_block, self._sufficient_width(shard)
                    )
                    top_k = _top_k_per_query(
                        pa.concat_tables([top_k, candidates]), self.k
                    )
                yield from top_k.to_batches()

    def _sufficient_width(self, shard: _Shard) -> int | None:
        if (beam_width := self.first_width) is None:
            return None
        ground_truth = self._in_shard(shard, self.probes, None)
        while (
            _compute_recall(
                self._in_shard(shard, self.probes, beam_width), ground_truth
            )
            < self.min_recall
        ):
            beam_width *= 2
            if beam_width * 2 * shard.graph.degree >= len(shard.graph.units):
                return None
        return beam_width

    def _in_shard(
        self, shard: _Shard, query_table: pa.Table, beam_width: int | None
    ) -> pa.Table:
        results, fetch_k = [], self.k + 1
        batch_rows = min(BATCH_SIZE, math.ceil(_BLOCK_COMPONENTS / 8 / shard.dims))
        for batch in query_table.combine_chunks().to_batches(batch_rows):
            query_ids, queries = batch["vec_id"].to_numpy(), to_unit_vectors(
                batch["embedding"], shard.dims
            )
            query_idx, row_idx = (
                shard.walk(queries, fetch_k, beam_width)
                if beam_width
                else shard.scan(queries, fetch_k)
            )
            if self.skip_own_id:
                is_not_self = shard.ids[row_idx] != query_ids[query_idx]
                query_idx = query_idx[is_not_self]
                row_idx = row_idx[is_not_self]
            n_chunks = len(row_idx) * shard.dims // _SCORED_COMPONENTS + 1
            chunks = zip(
                np.array_split(query_idx, n_chunks), np.array_split(row_idx, n_chunks)
            )
            scores = np.concatenate(
                [rowwise_dot(queries[q], shard.units[r]) for q, r in chunks]
            )
            scored = pa.table(
                [query_ids[query_idx], shard.ids[row_idx], scores],
                schema=_RESULT_SCHEMA,
            )
            results.append(_top_k_per_query(scored, self.k))
        return pa.concat_tables(results)


def _compute_recall(results: pa.Table, ground_truth: pa.Table) -> float:
    """Compute recall against the exact neighbours, counting rows with tied scores as hits."""
    joined = results.join(
        ground_truth.group_by("query_id").aggregate([("score", "min")]), "query_id"
    )
    n_hits = np.count_nonzero(
        joined["score"].to_numpy() >= joined["score_min"].to_numpy() - _TIE_TOLERANCE
    )
    return n_hits / len(ground_truth) if len(ground_truth) else 1.0


def _top_k_per_query(candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` highest-scoring candidates for each query."""
    query_ids, vec_ids, scores = (column.to_numpy() for column in candidates.columns)
    order = np.lexsort((vec_ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return candidates.take(order[ranks < k])


def _id_hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(n_buckets, 1)))


def _max_dims(vectors: pa.Table) -> int:
    return pc.max(pc.list_value_length(vectors["embedding"])).as_py()


def _build_shard(shard: pa.Table, degree: int, beam_width: int, seed: int) -> pa.Table:
    unit_vectors = to_unit_vectors(shard["embedding"], _max_dims(shard)).astype(
        np.float32
    )
    vector_bytes = unit_vectors.view(f"V{unit_vectors[0].nbytes}")[:, 0]
    _, first_row, inverse_idx = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    permutation = np.random.default_rng(seed).permutation(len(first_row))
    graph = Graph.build(unit_vectors[first_row[permutation]], degree, beam_width, seed)
    node_ids = np.argsort(permutation)[inverse_idx].astype(np.int32)
    is_duplicate = first_row[inverse_idx] != np.arange(len(shard))
    links = pa.ListArray.from_arrays(graph.offsets, graph.links)
    return pa.table(
        {
            "shard": shard["shard"],
            "node": node_ids,
            "vec_id": shard["vec_id"],
            "embedding": shard["embedding"],
            "degree": np.full(len(shard), degree, np.int32),
            "links": links.take(pa.array(node_ids, mask=is_duplicate)),
        }
    )
