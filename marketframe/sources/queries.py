"""Predefined queries over instrument lists and vendor data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.dataset import DEFAULT_RUN, Dataset
from marketframe.functions.bars import cast_to_storage_types
from marketframe.operators.ingestion import with_request_bounds
from marketframe.schemas import BAR_COLUMNS
from marketframe.scratch import materialize
from marketframe.settings import RunSettings
from marketframe.sources import vendor_calls
from marketframe.sources.baskets import basket_entries
from marketframe.sources.price_sources import batch_source, fallback_source, feed_source
from marketframe.sources.vendor_frames import inspect_responses, response_report

# A replay makes no real vendor calls, so it tracks backoff time without sleeping.
REPLAY_POLICY = vendor_calls.CallPolicy(connections=None, sleep=lambda seconds: None)


def load_basket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entries of hand-edited YAML lists, flagging invalid files and entries."""
    return basket_entries(Dataset(spark, data_dir).table("basket_files"))


def fetch_plan(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the date range to request for each listed symbol, without fetching any data."""
    return with_request_bounds(Dataset(spark, data_dir).fetch_plan(run)).drop(
        "end_date"
    )


def fetch_with_retry(
    spark: SparkSession, data_dir: str, policy: vendor_calls.CallPolicy = REPLAY_POLICY
) -> DataFrame:
    """Replay recorded vendor responses under a retry policy and return each symbol's outcome."""
    responses_df = Dataset(spark, data_dir).table("vendor_responses")
    requests_df = vendor_calls.recorded_requests(responses_df, policy.max_attempts)
    results_df = vendor_calls.call_vendor(requests_df, vendor_calls.replay, policy)
    return vendor_calls.summarize_responses(results_df).drop(
        "first_date", "last_date", "error_text"
    )


def fallback_source_fetch(
    spark: SparkSession, data_dir: str, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Fetch each symbol's missing bars from the primary feed, falling back to plug-in sources."""
    dataset = Dataset(spark, data_dir)
    source = fallback_source(
        feed=feed_source(dataset.table("feed_bars")),
        fallback=batch_source(dataset.table("price_batches")),
    )
    plan_df = materialize(dataset.fetch_plan(run).filter(~F.col("skipped")))
    return (
        source(plan_df)
        .withColumns(cast_to_storage_types())
        .select(*BAR_COLUMNS, "served_by")
    )


def vendor_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bar counts of each raw vendor response, and the reason if it yields no bars."""
    return response_report(
        inspect_responses(Dataset(spark, data_dir).table("vendor_responses"))
    )
