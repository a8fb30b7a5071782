"""Joins and running aggregates that stay parallel under heavy key skew."""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketframe.scratch import materialize
from marketframe.session import shuffle_partitions

# A hot key has more than 1 / MAX_HOT_KEYS of the rows, which also bounds the number of hot keys.
# Milder skew is left to adaptive query execution (AQE).
MAX_HOT_KEYS = 256

# Per-task sketches are merged into this many, each tracking enough keys to keep its error well
# below the hot key threshold.
_SKETCHES = 64
_SKETCHED_KEYS = 16 * MAX_HOT_KEYS

# Inputs below this fraction of the broadcast threshold aren't worth profiling and salting.
_NEGLIGIBLE_FRACTION = 1 / 32

# Maximum number of rows in a group that a single task may process.
ROWS_PER_TASK = 2**15

# Sorting or grouping rows takes many times more memory than their size on disk.
_FILE_BYTES_PER_TASK = 8 << 20


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
    where: Column | None = None,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` with few rows per key.

    A lookup within the session's broadcast threshold is left for Spark to broadcast, avoiding a
    shuffle. Otherwise hot keys are salted, and only their lookup rows are replicated. `how` is an
    inner or left join type, `where` an additional join condition, and `hot` a precomputed result of
    `find_hot_keys`. The two sides must not share column names other than `key`.
    """
    key = [key] if isinstance(key, str) else list(key)
    if hot is None:
        hot = {} if is_broadcastable(lookup) else find_hot_keys(rows, *key)
    if hot:
        may_be_broadcast = is_broadcastable(rows)
        salt_counts = F.map_from_arrays(
            F.lit([*hot]).cast("array<long>"), F.lit([*hot.values()])
        )
        num_salts = F.coalesce(
            F.try_element_at(salt_counts, F.xxhash64(*key)), F.lit(1)
        )
        # The partition ID spreads even exact duplicates and, unlike a random salt, is retry-safe.
        rows = rows.withColumn(
            "_salt", F.pmod(F.hash(salt_by, F.spark_partition_id()), num_salts)
        )
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        key.append("_salt")
        if may_be_broadcast:
            # Otherwise the single task holding a hot key's lookup rows would emit all its matches.
            lookup = lookup.repartition(*key)
    key_aliases = {name: f"_their_{name}" for name in key}
    conditions = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        "_salt", *key_aliases.values()
    )


def find_hot_keys(rows: DataFrame, *key: str) -> dict[int, int]:
    """Map each hot key's hash to its salt count, in one pass that shuffles only top-k sketches.

    Each salt gets about a quarter of an average partition, since several salts may hash to the
    same partition. The estimates affect how evenly a join is distributed, never its result.
    """
    if is_broadcastable(rows, _NEGLIGIBLE_FRACTION):
        return {}
    key_hash = F.xxhash64(*key)
    top_k = F.call_function(
        "approx_top_k", key_hash, F.lit(MAX_HOT_KEYS), F.lit(_SKETCHED_KEYS)
    )
    grouped = rows.withColumn("_sketch", F.spark_partition_id() % _SKETCHES).groupBy(
        "_sketch"
    )
    total, counts = 0, Counter()
    for _, row_count, top_keys in grouped.agg(F.count("*"), top_k).collect():
        total += row_count
        counts.update(dict(top_keys))

    num_buckets = 4 * shuffle_partitions(rows.sparkSession)
    threshold = total / min(MAX_HOT_KEYS, num_buckets)
    return {
        k: math.ceil(num_buckets * n / total)
        for k, n in counts.most_common()
        if n > threshold
    }


def is_broadcastable(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Check if Spark's file-based size estimate is within `fraction` of the broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= fraction * threshold
    )


def repartition_for_parallelism(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores, for rows that cost far more to process than to shuffle.

    The partition count is explicit because AQE would coalesce partitions based on size alone.
    """
    spark = rows.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_broadcastable(rows)
        else shuffle_partitions(spark)
    )
    return rows.repartition(num_partitions, *key)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the tasks needed to bound input bytes per task, ignoring inputs of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return math.ceil(
        sum(size for size in sizes if size < unknown_size) / _FILE_BYTES_PER_TASK
    )


def repartition_for_memory(rows: DataFrame, num_tasks: int, *key: str) -> DataFrame:
    """Repartition over at least `num_tasks` tasks, so partition size doesn't grow with the table.

    AQE only coalesces the session's shuffle partitions. Small tables are left for it to size.
    """
    spark = rows.sparkSession
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        return rows.repartition(*key)
    return rows.repartition(max(num_tasks, shuffle_partitions(spark)), *key)


def apply_by_group_size(
    rows: DataFrame,
    group: Sequence[str],
    salt_by: str,
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
    threshold: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply `transform_small` to groups of up to `threshold` rows and `transform_large` to others.

    Most groups fit in one task and can skip the extra passes needed to distribute a skewed group.
    """
    large_keys = materialize(
        rows.groupBy(*group).count().filter(F.col("count") > threshold).select(*group)
    )
    if large_keys.isEmpty():
        return transform_small(rows)
    large_groups = materialize(
        salted_join(rows, large_keys, group, salt_by, "left_semi")
    )
    small_groups = salted_join(rows, large_keys, group, salt_by, "left_anti")
    return transform_small(small_groups).unionByName(transform_large(large_groups))


def with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    group: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    total_col: str | None = None,
) -> DataFrame:
    """Add the `F.sum` or `F.max` of `value` over a group's preceding rows; null for its first row.

    A plain window would sort each group in one task. Instead `slice_by`, which must be
    non-decreasing along `order`, splits a group into slices that are scanned independently, and
    only one subtotal per slice is combined across the group. If `total_col` is given, the aggregate
    of the whole group is added too. The group columns and `slice_by` must not be null.
    """
    combine = {F.sum: _null_safe_add, F.max: F.greatest}[agg_func]
    slice_key = [*group, "_slice"]
    sliced = rows.withColumn("_slice", slice_by)

    group_window = Window.partitionBy(*group).orderBy("_slice")
    group_aggs = [
        agg_func("_total").over(_preceding_rows_frame(group_window)).alias("_carried")
    ]
    if total_col:
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        group_aggs.append(agg_func("_total").over(full_window).alias(total_col))
    slices = (
        sliced.groupBy(*slice_key)
        .agg(agg_func(value).alias("_total"))
        .select(*slice_key, *group_aggs)
    )

    slice_agg = agg_func(value).over(
        _preceding_rows_frame(Window.partitionBy(*slice_key).orderBy(*order))
    )
    return (
        sliced.repartition(*slice_key)
        .withColumn("_within", slice_agg)
        .join(slices, slice_key)
        .withColumn(output_col, combine(F.col("_carried"), F.col("_within")))
        .drop("_slice", "_carried", "_within")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
