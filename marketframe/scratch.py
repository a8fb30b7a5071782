"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketframe.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SMALL_FILE_BYTES = 16 << 20

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def runs_locally(spark: SparkSession) -> bool:
    """Return True if Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not runs_locally(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketframe-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the application or the enclosing `scratch_scope` ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Required in long-running applications."""
    with Folder(spark, _application_folder(spark)).child_for_block("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Writing Parquet instead of calling `checkpoint()` enables column pruning and gives Spark
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    coalesce_small_output(df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def coalesce_small_output(df: DataFrame) -> DataFrame:
    """Repartition `df` if its inputs are small, to avoid writing a tiny file per shuffle partition.

    This is a no-op when adaptive query execution (AQE) already coalesces shuffle partitions.
    """
    spark = df.sparkSession
    if (
        spark._jconf.adaptiveExecutionEnabled()
        and spark._jconf.coalesceShufflePartitionsEnabled()
    ):
        return df
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if input_bytes <= parallelism * _SMALL_FILE_BYTES
        else df
    )


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        shared_root = Folder(spark, shared_folder(spark))
        _application_folders[app_id] = shared_root.child_until_exit("marketframe")
    return _application_folders[app_id]
