"""Interchangeable sources of daily bars.

A source is a function that maps a fetch plan (`symbol`, `start_date`, `end_date`) to deliveries, as
described in `marketframe.operators.ingestion`. It may return rows outside the plan.
"""

from collections.abc import Callable
from datetime import UTC, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.bars import is_complete
from marketframe.functions.dates import local_date
from marketframe.operators.ingestion import (
    as_deliveries,
    with_request_bounds,
    filter_to_plan,
)
from marketframe.operators.keys import first_per_key
from marketframe.schemas import BAR_KEY
from marketframe.scratch import materialize
from marketframe.sources.vendor_calls import CallPolicy, VendorClient, call_vendor
from marketframe.sources.vendor_frames import response_deliveries
from marketframe.store import Table

PriceSource = Callable[[DataFrame], DataFrame]


def with_trade_date(feed_df: DataFrame) -> DataFrame:
    """Add each bar's exchange-local date as `trade_date`."""
    return feed_df.withColumn("trade_date", local_date())


def feed_source(feed_df: DataFrame) -> PriceSource:
    """Create a source from a table of the primary vendor's recorded deliveries."""

    def fetch(plan_df: DataFrame) -> DataFrame:
        earliest = plan_df.orderBy("start_date").first()
        if earliest is None:
            return as_deliveries(with_trade_date(feed_df.limit(0)), "bar_id")
        # The local date is derived, so only a filter on the stored columns can prune the scan.
        lower_bound = datetime.combine(
            earliest.start_date - timedelta(days=1), time.min, UTC
        )
        recent_df = feed_df.filter(
            (F.col("bar_time") >= lower_bound) | (F.col("utc_offset_min") > 24 * 60)
        )
        return as_deliveries(with_trade_date(recent_df), "bar_id")

    return fetch


def batch_source(batches_df: DataFrame) -> PriceSource:
    """Create a source backed by a table of price batches from plug-in sources or imported files."""
    return lambda plan_df: as_deliveries(batches_df, "row_id")


def vendor_source(
    client: VendorClient, policy: CallPolicy, archive: Table
) -> PriceSource:
    """Create a remote vendor source that writes raw responses to `archive` before parsing them."""
    return lambda plan_df: response_deliveries(
        fetch_and_archive_responses(plan_df, client, policy, archive)
    )


def fetch_and_archive_responses(
    plan_df: DataFrame, client: VendorClient, policy: CallPolicy, archive: Table
) -> DataFrame:
    """Fetch each planned date range once, append the responses to `archive` and read them back."""
    requests_df = with_request_bounds(plan_df).filter(~F.col("skipped"))
    return archive.append(call_vendor(requests_df, client, policy)).read()


def fallback_source(**sources: PriceSource) -> PriceSource:
    """Chain named sources in priority order, querying each only for the symbols still missing.

    A symbol uses the first source with any valid bar in its date range. Sources adjust prices
    differently, so they are never mixed for one symbol. `served_by` records the source used.
    """

    def fetch(plan_df: DataFrame) -> DataFrame:
        result_dfs: list[DataFrame] = []
        for name, source in sources.items():
            if result_dfs:
                plan_df = plan_df.join(result_dfs[-1], "symbol", "left_anti")
            valid_df = filter_to_plan(source(plan_df), plan_df).filter(
                is_complete() & F.col("defect").isNull()
            )
            deduplicated_df = first_per_key(valid_df, BAR_KEY, "delivery_no")
            result_dfs.append(
                materialize(deduplicated_df.withColumn("served_by", F.lit(name)))
            )
        return reduce(DataFrame.unionByName, result_dfs)

    return fetch
