"""Helpers for reading file streams and running micro-batch jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketframe.operators.keys import span_of
from marketframe.scratch import scratch_scope
from marketframe.store import Store


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    # The file source only accepts folders and globs. Braces turn either kind of path into a glob.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def append_new_deliveries(
    store: Store, table_name: str, df: DataFrame, id_col: str
) -> int:
    """Append distinct rows whose `id_col` value is not yet in the table and return their count.

    Rows with the same ID are assumed to be exact duplicates. A replayed micro-batch adds nothing.
    """
    table = store.table(table_name, df.schema)
    new_rows = df.distinct()
    if table.exists():
        new_rows = new_rows.join(
            table.read().filter(span_of(df, id_col)), id_col, "left_anti"
        )
    return table.append(new_rows).count


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler, checkpointed in the store.

    If `rereads` is true, each micro-batch is cached so multiple actions don't rescan the source.
    """

    name: str
    store: Store
    rows: DataFrame
    apply: Callable[[DataFrame], object]
    rereads: bool = True

    def catch_up(self) -> StreamingQuery:
        """Process all new data since the last checkpoint and stop. Suitable for scheduled runs."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def keep_running(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Process new data in the background until the query is stopped."""
        return self._start(processingTime=trigger_interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_streams/{self.name}")
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self.rereads:
            batch.persist()
        try:
            with scratch_scope(self.store.spark):
                self.apply(batch)
        finally:
            batch.unpersist()
