"""Jobs that load price bars into the landing table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators import ingestion
from marketframe.scratch import materialize
from marketframe.settings import RunSettings
from marketframe.sources.price_sources import PriceSource, with_trade_date
from marketframe.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for a load, plus `outcomes` with one row per symbol."""

    symbols_listed: int
    symbols_failed: int
    rows_inserted: int
    outcomes: DataFrame

    def failures(self) -> DataFrame:
        return self.outcomes.filter(F.col("status") == "failed").select(
            "symbol", "error_text"
        )


def load_new_prices(
    store: Store, symbols: DataFrame, source: PriceSource, run: RunSettings
) -> LoadReport:
    """Fetch each symbol's missing date range and append the bars in one atomic write.

    A symbol with invalid data writes no bars, does not block other symbols, and is retried on the
    next load. Every symbol's outcome is appended to the `load_outcomes` table.
    """
    plan = materialize(ingestion.missing_ranges(symbols, store.landing.read(), run))
    ranges_to_fetch = plan.filter(~F.col("skipped"))
    deliveries = ingestion.filter_to_plan(source(ranges_to_fetch), ranges_to_fetch)
    fetched = materialize(ingestion.symbol_outcomes(plan, deliveries))
    inserted = store.landing.unguarded().land(
        ingestion.explode_outcome_bars(fetched), run.run_time
    )
    outcomes = store.table("load_outcomes").append(
        fetched.drop("bars").withColumn("run_time", F.lit(run.run_time)),
        failed=F.count_if(F.col("status") == "failed"),
    )
    failed = outcomes.measures["failed"]
    log.info(
        "Landed %d bars; %d of %d symbols failed.",
        inserted.count,
        failed,
        outcomes.count,
    )
    return LoadReport(
        outcomes.count, failed, inserted.count, outcomes.read().drop("run_time")
    )


def land_batches(store: Store, batches: DataFrame, ingested_at: datetime) -> int:
    """Insert price batches and return the number of new rows. Existing keys are never overwritten.

    A batch with any invalid row is rejected entirely and recorded in `rejected_batches`.
    """
    rejected = store.table("rejected_batches", key=["batch_id"]).merge(
        ingestion.rejected_batches(batches)
    )
    accepted = materialize(ingestion.accepted_bars(batches, rejected.read()))
    inserted = store.landing.unguarded().insert_new(accepted, ingested_at)
    log.info(
        "Inserted %d rows and rejected %d batches.", inserted.count, rejected.count
    )
    return inserted.count


def backfill_gaps(store: Store, feed: DataFrame, ingested_at: datetime) -> DataFrame:
    """Backfill missing dates within each symbol's history from the feed and return the new bars."""
    stored = store.landing.read()
    gap_bars = materialize(
        ingestion.find_gap_bars(with_trade_date(feed), stored, "bar_id")
    )
    inserted = store.landing.unguarded().land(gap_bars, ingested_at)
    log.info("Filled %d holes.", inserted.count)
    return gap_bars
