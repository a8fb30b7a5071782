"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. The number of leaves
to probe per query is calibrated against a brute-force search. Leaves are partitioned into evenly
sized shards, and each query is routed only to the shards containing the leaves it probes.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.batches import sizes_to_offsets, numpy_lists
from marketframe.llm.kmeans_tree import KMeansTree
from marketframe.llm.steps import write_step

log = logging.getLogger(__name__)

_CANDIDATES_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# Maximum number of vector component pairs that a task compares at once.
_MAX_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for building and searching the index.

    The tree is fitted on at most `sample_size` vectors, with about `leaf_size` per leaf. The probe
    count is increased until a sample of up to `calibration_queries` queries reaches
    `target_recall`. Each task compares about `shard_size` vectors with `query_block` queries.
    """

    neighbours: int = 10
    target_recall: float = 0.96
    sample_size: int = 32_768
    branching: int = 16
    leaf_size: int = 48
    calibration_queries: int = 256
    shard_size: int = 1024
    query_block: int = 4096


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return approximate nearest neighbours as `query_id`, `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties
    go to the smaller id. If there are fewer candidates than requested, all are returned.

    Rows are dropped if the id is null, or if the vector is null, all zeros, has a null or
    non-finite component, or differs from the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    vectors = write_step(_select_valid_vectors(vectors))
    queries = _select_valid_vectors(queries)
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    has_valid_dim = F.size("embedding") == most_common["length"]
    vectors = vectors.filter(has_valid_dim)
    queries = write_step(queries.filter(has_valid_dim))

    sample = _to_embedding_matrix(_sample_by_id_hash(vectors, settings.sample_size))
    tree = spark.sparkContext.broadcast(
        KMeansTree(sample, settings.branching, settings.leaf_size)
    )
    indexed_vectors = write_step(_with_leaves(vectors, tree))
    num_probes = _calibrate_probe_count(indexed_vectors, queries, tree.value, settings)
    candidates = _search_shards(indexed_vectors, queries, tree, num_probes, settings)
    return _select_top_k(candidates, settings.neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(vector).alias("embedding"))


def _sample_by_id_hash(df: DataFrame, size: int) -> pa.Table:
    """Sample at most `size` rows by id hash, prefiltering so that tasks don't sort every row."""
    unit_hash = F.pmod(F.xxhash64("vec_id"), F.lit(2**53)) / 2**53
    prefiltered = df.filter(unit_hash < 2 * size / max(df.count(), 1))
    return prefiltered.orderBy(unit_hash, "vec_id").limit(size).toArrow()


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(float)
    )


def _with_leaves(vectors: DataFrame, tree: Broadcast) -> DataFrame:
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            tree.value.leaves_of(
                _to_embedding_matrix(pa.table({"embedding": embeddings}))
            )
        )

    return vectors.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("embedding"))


def _calibrate_probe_count(
    indexed_vectors: DataFrame,
    queries: DataFrame,
    tree: KMeansTree,
    settings: SearchSettings,
) -> int:
    """Increase the probe count until sampled queries reach the target recall against brute force."""
    sample = _sample_by_id_hash(queries, settings.calibration_queries)
    if not len(sample):
        return tree.leaves
    broadcast_sample = indexed_vectors.sparkSession.sparkContext.broadcast(sample)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_candidates(
                broadcast_sample.value, batch, settings.neighbours
            )

    ground_truth = _select_top_k(
        indexed_vectors.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA),
        settings.neighbours,
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaf_ids = ground_truth["leaf"].to_numpy()
    leaf_ranks = np.concatenate(
        [
            np.argsort(list(tree.best_bins(query)))[leaf_ids[query_ids == query_id]]
            for query_id, query in zip(
                sample["vec_id"].to_numpy(), _to_embedding_matrix(sample), strict=True
            )
        ]
    )
    num_probes = 1
    while num_probes < tree.leaves and np.sum(
        leaf_ranks < num_probes
    ) < settings.target_recall * len(leaf_ranks):
        num_probes = math.ceil(num_probes * 1.1)
    message = "Visiting %d of %d leaves finds %d of %d true neighbours."
    log.info(
        message,
        num_probes,
        tree.leaves,
        np.sum(leaf_ranks < num_probes),
        len(leaf_ranks),
    )
    return num_probes


def _search_shards(
    indexed_vectors: DataFrame,
    queries: DataFrame,
    tree: Broadcast,
    num_probes: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's nearest vectors within every shard it is routed to."""
    leaf_sizes = np.zeros(tree.value.leaves, np.int64)
    for leaf, size in indexed_vectors.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    # Shard by cumulative offset to handle skew: small leaves share a shard, hot ones span many.
    leaf_offsets = sizes_to_offsets(leaf_sizes)

    def assign_shards(leaf: pa.Array, id_hash: pa.Array) -> pa.Array:
        leaf_ids = leaf.to_numpy()
        return pa.array(
            (leaf_offsets[leaf_ids] + id_hash.to_numpy() % leaf_sizes[leaf_ids])
            // settings.shard_size
        )

    def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves_by_shard: dict[int, list[int]] = {}
        num_candidates = 0
        for leaf_rank, leaf in enumerate(tree.value.best_bins(query)):
            if leaf_rank >= num_probes and num_candidates > settings.neighbours:
                break
            start, end = leaf_offsets[leaf : leaf + 2].tolist()
            num_candidates += end - start
            for shard in range(
                start // settings.shard_size, -(-end // settings.shard_size)
            ):
                leaves_by_shard.setdefault(shard, []).append(leaf)
        return list(leaves_by_shard.items())

    def route_queries(embeddings: pa.Array) -> pa.Array:
        route_type = pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})
        query_vectors = _to_embedding_matrix(pa.table({"embedding": embeddings}))
        return pa.array(
            map(route_query, query_vectors),
            pa.list_(route_type),
            size=len(query_vectors),
        )

    def search_shard(shard_queries: pa.Table, shard_vectors: pa.Table) -> pa.Table:
        leaf_ids = shard_vectors["leaf"].to_numpy()
        probed_leaves = numpy_lists(shard_queries["leaves"].combine_chunks())
        mask = np.array(
            [np.isin(leaf_ids, leaves, kind="table") for leaves in probed_leaves]
        )
        return pa.Table.from_batches(
            _find_nearest_candidates(
                shard_queries, shard_vectors, settings.neighbours, mask
            )
        )

    routes = F.arrow_udf(
        route_queries, "array<struct<shard: long, leaves: array<int>>>"
    )("embedding")
    shard_queries = write_step(queries.select("vec_id", "embedding", F.inline(routes)))
    num_blocks = F.ceil(F.count("*") / settings.query_block).alias("blocks")
    block_counts = write_step(shard_queries.groupBy("shard").agg(num_blocks))
    shard_queries = shard_queries.join(block_counts, "shard")
    shard_queries = shard_queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    shard = F.arrow_udf(assign_shards, "long")("leaf", F.xxhash64("vec_id"))
    shard_vectors = indexed_vectors.withColumn("shard", shard).join(
        block_counts.toDF("shard", "blocks"), "shard"
    )
    shard_vectors = shard_vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cogrouped = shard_queries.groupBy("shard", "block").cogroup(
        shard_vectors.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, _CANDIDATES_SCHEMA)


def _find_nearest_candidates(
    queries: pa.Table,
    candidates: pa.Table | pa.RecordBatch,
    k: int,
    mask: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest candidates, restricted by its row of `mask` if given."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    leaf_ids = candidates["leaf"].to_numpy()

    def build_batch(
        query_idx: np.ndarray, vec_idx: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        columns = [query_ids[query_idx], vec_ids[vec_idx], leaf_ids[vec_idx], scores]
        return pa.record_batch(columns, names=["query_id", "vec_id", "leaf", "score"])

    if not len(vec_ids) or not len(query_ids):
        yield build_batch(np.empty(0, int), np.empty(0, int), np.empty(0))
        return
    query_vectors = _to_embedding_matrix(queries)
    vectors = _to_embedding_matrix(candidates)
    sq_norms = np.square(vectors).sum(axis=1)
    kth = min(k, len(vec_ids)) - 1
    chunk_size = max(_MAX_CELLS_PER_BATCH // vectors.size, 1)
    for start in range(0, len(query_vectors), chunk_size):
        chunk = slice(start, start + chunk_size)
        is_eligible = (query_ids[chunk, None] != vec_ids) & (
            True if mask is None else mask[chunk]
        )
        # Shortlist with a matrix product, allowing for rounding error, then rank by exact distance.
        scale = np.square(query_vectors[chunk]).sum(axis=1, keepdims=True) + sq_norms
        approx_sq_dists = np.where(
            is_eligible, scale - 2 * query_vectors[chunk] @ vectors.T, np.inf
        )
        cutoff = np.partition(approx_sq_dists + 1e-12 * scale, kth, axis=1)[
            :, kth, None
        ]
        query_idx, vec_idx = np.nonzero(
            is_eligible & (approx_sq_dists - 1e-12 * scale <= cutoff)
        )
        scores = np.linalg.norm(
            query_vectors[start + query_idx] - vectors[vec_idx], axis=1
        )
        order = np.lexsort((vec_ids[vec_idx], scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield build_batch(start + query_idx[top_k], vec_idx[top_k], scores[top_k])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
