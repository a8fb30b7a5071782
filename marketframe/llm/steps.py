"""Helpers for multi-step jobs that tolerate executor loss and keep disk usage low."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import configure_arrow_batch_size
from marketframe.operators.skew import MAX_HOT_KEYS, salted_join
from marketframe.scratch import coalesce_small_output, scratch_path, scratch_scope
from marketframe.session import shuffle_partitions

_STEP_SETTINGS = {
    # Once a step is written, nothing reads its shuffle files, which can be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_OBJECT_HASH_AGG_CONF = "spark.sql.execution.useObjectHashAggregateExec"

# Salt buckets with fewer rows than this are not worth the overhead.
_MIN_ROWS_PER_SALT = 64


def write_step(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared scratch storage and read them back to truncate lineage."""
    return _write(rows, scratch_path(rows.sparkSession, "step"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the block's step outputs on exit. Yield a writer for results that must outlive it."""
    results_dir = scratch_path(spark, "results")
    with scratch_scope(spark):
        yield lambda rows: _write(rows, f"{results_dir}/{uuid4().hex}")


@contextmanager
def lists_by_sorting(spark: SparkSession) -> Iterator[None]:
    """Use sort-based aggregation in the block, so collecting lists for many groups takes one sort.

    By default, Spark hashes a task's first 128 groups and then falls back to several sorters at once.
    """
    previous_value = spark.conf.get(_OBJECT_HASH_AGG_CONF)
    spark.conf.set(_OBJECT_HASH_AGG_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(_OBJECT_HASH_AGG_CONF, previous_value)


def join_with_salting(
    rows: DataFrame, counts_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner-join `rows` to their materialized aggregate, salting keys with a high `count`."""
    total_rows, max_count = counts_df.agg(F.sum("count"), F.max("count")).first()
    target_buckets = 4 * shuffle_partitions(rows.sparkSession)
    rows_per_salt = max((total_rows or 0) / target_buckets, _MIN_ROWS_PER_SALT)
    salt_counts = {}
    if total_rows and max_count > rows_per_salt:
        hot_keys_df = counts_df.filter(F.col("count") > rows_per_salt).orderBy(
            F.desc("count"), key
        )
        hot_key_counts = (
            hot_keys_df.limit(MAX_HOT_KEYS).select(F.xxhash64(key), "count").collect()
        )
        salt_counts = {
            key_hash: math.ceil(count / rows_per_salt)
            for key_hash, count in hot_key_counts
        }
    return salted_join(
        rows, hint_shuffle_hash(counts_df), key, salt_by, hot=salt_counts
    )


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow build side that grows with the corpus but has no hot key.

    The table is hashed per partition regardless of its size. This avoids sorting the wide side and
    prevents broadcasting a table that only looks small because its files compress well.
    """
    return lookup_df.hint("shuffle_hash")


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    configure_arrow_batch_size(spark)
    previous_settings = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        coalesce_small_output(rows).write.parquet(path)
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path)
