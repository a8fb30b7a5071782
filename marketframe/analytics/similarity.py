"""Correlation and cosine similarity search over symbols' daily returns.

Correlation over only the dates two symbols share has no bound that an exact search could use to
prune pairs. The exact jobs therefore compare all pairs within a group, split evenly into tiles that
each emit a few rows per symbol. The market-wide search uses locality-sensitive hashing (LSH)
instead, and may miss some pairs.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketframe.functions.series import (
    build_calendar,
    split_batches,
    align_to_calendar,
)
from marketframe.operators.components import connected_components
from marketframe.operators.facts import join_dimension
from marketframe.operators.skew import salted_join
from marketframe.operators.tiles import (
    BLOCK_SIZE,
    compare_in_tiles,
    collect_return_series,
)
from marketframe.schemas import BIGINT, DOUBLE, TEXT, struct
from marketframe.scratch import materialize

MIN_DAYS = 60

# Correlations that are equal when rounded to this many decimal places rank as ties.
_RANKING_DECIMALS = 9

_PEERS_SCHEMA = struct(
    symbol=TEXT, peer_symbol=TEXT, shared_days=BIGINT, correlation=DOUBLE, score=DOUBLE
)
_EDGES_SCHEMA = struct(node=TEXT, parent=TEXT)
_PAIRS_SCHEMA = struct(symbol_a=TEXT, symbol_b=TEXT, similarity=DOUBLE)
_SIGNATURES_SCHEMA = struct(
    symbol=TEXT, bits=ArrayType(BIGINT), buckets=ArrayType(BIGINT)
)

# Hamming distance cutoff, in standard deviations above the expected distance. The signatures of a
# similar pair exceed it with a probability of about one in a million.
_HAMMING_DEVIATIONS = 5


def find_correlated_peers(
    returns: DataFrame,
    dimension: DataFrame,
    peers: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each symbol's most correlated peers within its sector and exchange."""
    group_cols = ["sector", "exchange"]
    series = materialize(
        join_dimension(collect_return_series(returns, MIN_DAYS), dimension, *group_cols)
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("score"), "peer_symbol")
    )
    return (
        compare_in_tiles(
            series,
            group_cols,
            partial(_find_top_peers_in_tile, peers),
            _PEERS_SCHEMA,
            block_size,
        )
        .select(
            "symbol", rank.alias("rank_no"), "peer_symbol", "shared_days", "correlation"
        )
        .filter(F.col("rank_no") <= peers)
    )


def cluster_by_correlation(
    returns: DataFrame,
    dimension: DataFrame,
    threshold: float = 0.9,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each tracked symbol to a cluster within its sector.

    Clusters are the connected components of the pairs with a correlation of at least `threshold`.
    """
    series = materialize(
        join_dimension(collect_return_series(returns, MIN_DAYS), dimension, "sector")
    )
    find_edges = partial(_find_edges_in_tile, threshold)
    child_nodes = connected_components(
        compare_in_tiles(series, ["sector"], find_edges, _EDGES_SCHEMA, block_size)
    )
    roots = child_nodes.groupBy("parent").agg((F.count("*") + 1).alias("group_size"))
    members = salted_join(child_nodes, roots, "parent", "node").unionByName(
        roots.withColumn("node", F.col("parent"))
    )
    return dimension.join(
        members.withColumnRenamed("node", "symbol"), "symbol", "left"
    ).select(
        "symbol",
        F.coalesce("parent", "symbol").alias("group_symbol"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_similar_pairs(
    returns: DataFrame, threshold: float = 0.9, planes: int = 12, bands: int = 32
) -> DataFrame:
    """Find symbol pairs across the market whose return vectors have high cosine similarity.

    Uses random-hyperplane LSH (Charikar, STOC 2002): two symbols are a candidate pair if they lie
    on the same side of all `planes` hyperplanes in any of the `bands`. The candidate join shuffles
    only bit signatures, and the full series are joined once per pair within the Hamming distance
    cutoff. Reported similarities are exact. A pair at angle a is missed with probability
    (1 - (1 - a / pi) ** planes) ** bands, regardless of the other symbols: at most 0.5% with the
    defaults. For millions of symbols, use 20 planes and 115 bands.
    """
    has_nonzero_return = F.exists("values", lambda value: value != 0)
    series = materialize(
        collect_return_series(returns, MIN_DAYS).filter(has_nonzero_return)
    )
    signatures = materialize(
        series.mapInArrow(
            partial(_compute_lsh_signatures, bands, planes), _SIGNATURES_SCHEMA
        )
    )
    band_buckets = signatures.select("symbol", "bits", F.posexplode("buckets"))
    left, right = (
        band_buckets.toDF(f"symbol_{suffix}", f"bits_{suffix}", "band", "bucket")
        for suffix in "ab"
    )

    num_bits = bands * planes
    flip_prob = math.acos(threshold) / math.pi
    max_distance = num_bits * flip_prob + _HAMMING_DEVIATIONS * math.sqrt(
        num_bits * flip_prob * (1 - flip_prob)
    )
    word_indices = range(math.ceil(num_bits / 64))
    hamming_distance = F.expr(
        " + ".join(f"bit_count(bits_a[{i}] ^ bits_b[{i}])" for i in word_indices)
    )
    is_candidate = (F.col("symbol_a") < F.col("symbol_b")) & (
        hamming_distance <= max_distance
    )
    pairs = salted_join(left, right, ["band", "bucket"], "symbol_a", where=is_candidate)
    pairs = pairs.select("symbol_a", "symbol_b").distinct()
    for suffix in "ab":
        pairs = pairs.join(
            series.toDF(f"symbol_{suffix}", f"days_{suffix}", f"values_{suffix}"),
            f"symbol_{suffix}",
        )
    return pairs.mapInArrow(_compute_cosine_similarities, _PAIRS_SCHEMA).filter(
        F.col("similarity") >= threshold
    )


def _compute_correlations(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's number of shared days and its Pearson correlation over those days.

    Self-pairs and pairs with too few shared days or zero variance get a correlation of -inf. The
    values are integers, so the sums are exact and a constant series has exactly zero variance.
    """
    calendar = build_calendar(left, right)
    (x, has_x), (y, has_y) = align_to_calendar(left, calendar), align_to_calendar(
        right, calendar
    )
    shared_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    scaled_var_x = shared_days * (x**2 @ has_y.T) - sum_x**2
    scaled_var_y = shared_days * (has_x @ (y**2).T) - sum_y**2
    is_valid = (shared_days >= MIN_DAYS) & (scaled_var_x > 0) & (scaled_var_y > 0)
    if left is right:
        np.fill_diagonal(is_valid, False)
    denominator = np.sqrt(np.where(is_valid, scaled_var_x * scaled_var_y, 1))
    correlation = np.clip(
        (shared_days * (x @ y.T) - sum_x * sum_y) / denominator, -1, 1
    )
    return shared_days.astype(np.int64), np.where(is_valid, correlation, -np.inf)


def _find_top_peers_in_tile(peers: int, left: pa.Table, right: pa.Table) -> Sequence:
    """Return each symbol's top peers from the opposite block. Ties resolve to the first symbol."""
    shared_days, correlation = _compute_correlations(left, right)
    directions = [(_get_symbols(left), _get_symbols(right), shared_days, correlation)]
    if left is not right:
        directions.append(
            (_get_symbols(right), _get_symbols(left), shared_days.T, correlation.T)
        )
    top_peers = []
    for symbols, peer_symbols, day_counts, corr_matrix in directions:
        scores = np.ascontiguousarray(corr_matrix).round(_RANKING_DECIMALS)
        for _ in range(peers):
            rows = np.flatnonzero(scores.max(axis=1) > -np.inf)
            idx = rows, scores.argmax(axis=1)[rows]
            top_peers.append(
                (
                    symbols[rows],
                    peer_symbols[idx[1]],
                    day_counts[idx],
                    corr_matrix[idx],
                    scores[idx],
                )
            )
            scores[idx] = -np.inf
    return [np.concatenate(column) for column in zip(*top_peers, strict=True)]


def _find_edges_in_tile(threshold: float, left: pa.Table, right: pa.Table) -> Sequence:
    """Return edges from each symbol to the smallest symbol of its connected component in the tile.

    This emits at most one edge per symbol, even for a clique.
    """
    rows, columns = np.nonzero(_compute_correlations(left, right)[1] >= threshold)
    all_symbols = np.concatenate([_get_symbols(left), _get_symbols(right)])
    symbols, node_ids = np.unique(all_symbols, return_inverse=True)
    src = node_ids[rows]
    dst = node_ids[left.num_rows + columns]
    labels = np.arange(len(symbols))
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    child_ids = np.flatnonzero(labels != np.arange(len(symbols)))
    return symbols[child_ids], symbols[labels[child_ids]]


def _compute_lsh_signatures(
    bands: int, planes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each series' bit signature (one bit per hyperplane) and its bucket in each band.

    The hyperplane coefficients are seeded by date, so every task generates the same hyperplanes.
    """
    for batch in split_batches(batches, 8 * BLOCK_SIZE):
        calendar = build_calendar(batch)
        seeds = calendar.astype(np.uint32)
        normals = np.array(
            [np.random.default_rng(seed).normal(size=bands * planes) for seed in seeds]
        )
        sign_bits = align_to_calendar(batch, calendar)[0] @ normals > 0
        buckets = sign_bits.reshape(-1, bands, planes) @ (1 << np.arange(planes))
        packed_bits = np.packbits(
            np.pad(sign_bits, [(0, 0), (0, -bands * planes % 64)]), axis=1
        )
        columns = [batch["symbol"], list(packed_bits.view(np.int64)), list(buckets)]
        yield pa.record_batch(columns, _SIGNATURES_SCHEMA.names)


def _compute_cosine_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pairs in split_batches(batches, BLOCK_SIZE):
        series_tables = [
            pa.table({c: pairs[f"{c}_{suffix}"] for c in ("days", "values")})
            for suffix in "ab"
        ]
        calendar = build_calendar(*series_tables)
        x, y = (align_to_calendar(table, calendar)[0] for table in series_tables)
        cosine = (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
        columns = [pairs["symbol_a"], pairs["symbol_b"], np.minimum(cosine, 1)]
        yield pa.record_batch(columns, _PAIRS_SCHEMA.names)


def _get_symbols(block: pa.Table) -> np.ndarray:
    return block["symbol"].to_numpy()
