"""The landing table: one row per symbol and trade date, with an ID and an ingestion timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.ranking import with_row_number
from marketframe.schemas import BAR_KEY
from marketframe.session import run_concurrently
from marketframe.store.table import Table, Written, trade_month


class LandingTable(Table):
    """A table of bars that keeps the first record received for each symbol and date."""

    def last_id(self) -> int:
        """Return the ID high-water mark. Each load records it so the next can skip a table scan."""
        high_water_mark = self.version().measures.get("last_id")
        return high_water_mark or self.read().agg(F.max("id")).first()[0] or 0

    def land(
        self, bars_df: DataFrame, ingested_at: datetime, is_new: Column | None = None
    ) -> Written:
        """Atomically append bars whose keys are known to be new.

        IDs continue from the high-water mark without gaps. If `is_new` is given, upsert instead:
        bars for which it is false replace the existing row with the same key.
        """
        audit_cols = {
            "id": F.col("id") + self.last_id(),
            "ingested_at": F.lit(ingested_at),
        }
        landing_df = with_row_number(bars_df, "id").withColumns(audit_cols)
        if is_new is None:
            return self.append(landing_df, last_id=F.max("id"))
        return self.merge(landing_df, is_new, last_id=F.max("id"))

    def insert_new(self, bars_df: DataFrame, ingested_at: datetime) -> Written:
        """Idempotently insert bars with new keys. `bars_df` must have one row per key."""
        return self.land(
            bars_df.join(self.read_near(bars_df), BAR_KEY, "left_anti"), ingested_at
        )

    def compact(self) -> Written:
        """Compact the daily appends into one partition per month, sorted by symbol and date.

        Range partitioning splits large months across tasks and combines small ones, producing a
        few evenly sized files. Readers see the new version only after its row count and checksum
        are verified against the input.
        """
        table = self.widened().unguarded()
        source_df = table.read()

        def verify_checksum(compacted_df: DataFrame) -> None:
            before, after = run_concurrently(
                self.spark,
                _table_checksum(source_df).first,
                _table_checksum(compacted_df).first,
            )
            if before != after:
                raise RuntimeError(
                    f"Compaction changed {self.path}: {before} became {after}"
                )

        partitioned_df = (
            source_df.withColumn("month", trade_month())
            .repartitionByRange("month", "symbol")
            .sortWithinPartitions("month", *BAR_KEY)
        )
        write_result = table.replace(
            partitioned_df, verify_checksum, split_by=F.col("month")
        )
        self.free_unused()
        return write_result


def monthly_manifest(prices_df: DataFrame) -> DataFrame:
    """Aggregate landed rows into counts, ID ranges and exact sums per calendar month."""
    return prices_df.groupBy(F.trunc("trade_date", "month").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.col("close").cast("decimal(28,4)")).alias("close_sum"),
        F.sum("volume").alias("volume_sum"),
    )


def _table_checksum(df: DataFrame) -> DataFrame:
    """Compute the row count and an order-independent checksum over all columns."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
    return df.agg(F.count("*").alias("rows"), checksum.alias("checksum"))
