"""Exact clustering of bucketed near-duplicate candidates, avoiding all-pairs comparisons."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.steps import join_with_salting, workspace, write_step
from marketframe.operators.components import connected_components
from marketframe.operators.skew import salted_join

# Large buckets are distributed across tasks in blocks of about this many members.
BLOCK_MEMBERS = 256


def aggregate_nodes(docs: DataFrame) -> DataFrame:
    """Group documents by `node`, returning their `count` and minimum `doc_id` as `first_id`."""
    return docs.groupBy("node").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("first_id")
    )


def cluster_linked_nodes(
    nodes: DataFrame,
    postings: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    pivot_by: Column | None = None,
) -> DataFrame:
    """Compute connected components over the edges between nodes that share a bucket.

    `nodes` is the output of `aggregate_nodes`. `postings` has a `bucket` and a `member` struct with
    a `node` field. Two members share an edge if `is_candidate` is true for their structs and
    `verify` retains their (`node`, `parent`) row. The result contains each `node` with its `count`,
    its component's `root` and the component's minimum document ID as `class_id`.

    Each member is first compared with its bucket's pivot, the minimum by `pivot_by`, which clusters
    a group of near duplicates in linear time. Then only the members outside a bucket's largest
    cluster are compared with the rest of the bucket, so no edge that could merge two clusters is
    missed. In large buckets they are first compared with a single block, which merges those that
    have many edges to the rest.
    """

    def find_edges(
        members: DataFrame, others: DataFrame, condition: Column
    ) -> DataFrame:
        joined = members.join(others, ["bucket", "block"])
        pairs = joined.filter(condition & is_candidate(F.col("member"), F.col("other")))
        return verify(_orient_edges(pairs, "member.node", "other.node").distinct())

    def with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
        members = members.withColumn("root", F.col("member.node"))
        return write_step(_map_to_roots(members, "root", roots))

    with workspace(nodes.sparkSession) as persist_result:
        members = write_step(_get_shared_bucket_members(postings))
        tie_breaker = F.xxhash64("bucket", "member.node")
        pivot = F.min_by(
            "member",
            tie_breaker if pivot_by is None else F.struct(pivot_by, tie_breaker),
        )
        pivots = _replicate_across_blocks(
            members.groupBy("bucket", "count").agg(pivot.alias("other"))
        )
        roots = connected_components(
            find_edges(members, pivots, F.expr("member.node != other.node"))
        )

        is_cross_cluster = F.expr(
            "root != other_root and (root = largest or member.node < other.node)"
        )
        if not (large_buckets := members.filter(_block_count() > 1)).isEmpty():
            large_buckets = with_roots(large_buckets, roots)
            first_block_probes = (
                _exclude_largest_class(large_buckets)
                .drop("count")
                .withColumn("block", F.lit(0))
            )
            roots = connected_components(
                roots.unionByName(
                    find_edges(large_buckets, first_block_probes, is_cross_cluster)
                )
            )

        unresolved = with_roots(members.filter("count > 2"), roots)
        cross_edges = write_step(
            find_edges(
                unresolved,
                _replicate_across_blocks(_exclude_largest_class(unresolved)),
                is_cross_cluster,
            )
        )

        assignments = _map_to_roots(
            nodes.withColumn("root", F.col("node")), "root", roots
        )
        if not cross_edges.isEmpty():
            cross_edges = _map_to_roots(
                _map_to_roots(cross_edges, "node", roots), "parent", roots
            )
            assignments = _map_to_roots(
                assignments,
                "root",
                connected_components(_orient_edges(cross_edges, "node", "parent")),
            )
        assignments = write_step(assignments)
        class_ids = assignments.groupBy("root").agg(F.min("first_id").alias("class_id"))
        return persist_result(
            salted_join(assignments.drop("first_id"), class_ids, "root", "node")
        )


def _block_count() -> Column:
    return F.ceil(F.col("count") / BLOCK_MEMBERS)


def _get_shared_bucket_members(postings: DataFrame) -> DataFrame:
    bucket_sizes = write_step(postings.groupBy("bucket").count().filter("count > 1"))
    members = join_with_salting(postings, bucket_sizes, "bucket", "member")
    return members.withColumn(
        "block", F.pmod(F.xxhash64("member.node"), _block_count())
    )


def _replicate_across_blocks(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), _block_count() - 1))
    ).drop("count")


def _orient_edges(pairs: DataFrame, *endpoint_cols: str) -> DataFrame:
    return pairs.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )


def _map_to_roots(rows: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with the root of its component."""
    joined = rows.join(
        roots.select("node", "parent").toDF(node_col, "its_root"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("its_root", node_col)).drop(
        "its_root"
    )


def _exclude_largest_class(members: DataFrame) -> DataFrame:
    """Return the members outside their bucket's `largest` cluster, renaming `member` to `other`."""
    cluster_sizes = members.groupBy("bucket", "count", "root").agg(
        F.count("*").alias("size")
    )
    largest_root = F.max_by("root", F.struct("size", "root")).alias("largest")
    multi_cluster_buckets = (
        cluster_sizes.filter("size < count")
        .groupBy("bucket", "count")
        .agg(largest_root)
    )
    remaining = members.join(
        _replicate_across_blocks(multi_cluster_buckets), ["bucket", "block"]
    ).filter("root != largest")
    return remaining.drop("block").withColumnsRenamed(
        {"member": "other", "root": "other_root"}
    )
