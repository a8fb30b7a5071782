"""Parse raw vendor responses into validated bars.

Each response is a single row containing its own header and bars, so it is processed with array
expressions and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.bars import any_of, is_missing, to_volume
from marketframe.functions.dates import parse_date_prefix
from marketframe.functions.text import true_condition_names
from marketframe.operators.ingestion import as_deliveries
from marketframe.schemas import BAR_COLUMNS, PRICE_COLUMNS

# Maps each OHLCV column to its vendor field name.
VENDOR_NAMES = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}


def inspect_responses(responses_df: DataFrame) -> DataFrame:
    """Validate each response and return its `status`, `reason`, valid `bars` and dropped bar count.

    Responses with status `error`, `empty` or `missing_columns` yield no bars but don't count as
    failures. Bars with a missing price are dropped individually. A complete bar with an invalid
    date or volume marks the whole response as `failed`.
    """
    complete_bars = F.filter("quoted", _has_all_prices)
    has_invalid_date = F.exists("complete.trade_date", F.isnull)
    has_invalid_volume = F.exists("complete.volume", F.isnull)
    failure_reason = F.when(has_invalid_date, "no valid trade date").when(
        has_invalid_volume, "no valid volume"
    )
    dropped_count = F.coalesce(
        F.array_size("frame") - F.array_size("complete"), F.lit(0)
    )
    validated_df = (
        _with_parsed_bars(responses_df)
        .withColumn("complete", complete_bars)
        .withColumn("fault", failure_reason)
    )
    has_failed = F.col("fault").isNotNull()
    missing_columns = F.when(
        F.col("unread") == "missing_columns", F.array_join("lacking", ", ")
    )
    return validated_df.select(
        "response_id",
        "symbol",
        F.coalesce("unread", F.when(has_failed, "failed").otherwise("ok")).alias(
            "status"
        ),
        F.coalesce("error_text", missing_columns, "fault").alias("reason"),
        dropped_count.alias("dropped_bars"),
        F.when(~has_failed, F.col("complete")).alias("bars"),
    )


def response_report(inspected_df: DataFrame) -> DataFrame:
    """Replace `bars` in the output of `inspect_responses` with a `kept_bars` count."""
    valid_count = F.coalesce(F.array_size("bars"), F.lit(0))
    return inspected_df.withColumn("kept_bars", valid_count).drop("bars")


def clean_bars(inspected_df: DataFrame) -> DataFrame:
    """Return one row per valid bar. `bar_no` is its position in the original response."""
    exploded_df = inspected_df.select("response_id", "symbol", F.inline("bars"))
    return exploded_df.select("response_id", "bar_no", *BAR_COLUMNS)


def response_deliveries(responses_df: DataFrame) -> DataFrame:
    """Convert all parsed bars to deliveries.

    The downstream load drops incomplete bars and fails on invalid ones.
    """
    return as_deliveries(
        _with_parsed_bars(responses_df).select("symbol", F.inline("quoted")), "bar_no"
    )


def _with_parsed_bars(responses_df: DataFrame) -> DataFrame:
    """Parse bars into `quoted` using the header, or record in `unread` why parsing was skipped."""
    column_indices = {
        name: (F.array_position(F.col("header.field"), vendor_name) - 1).cast("int")
        for name, vendor_name in VENDOR_NAMES.items()
    }
    missing_flags = {
        VENDOR_NAMES[name]: F.coalesce(index < 0, F.lit(True))
        for name, index in column_indices.items()
    }
    skip_reason = (
        F.when(F.col("error_text").isNotNull(), "error")
        .when(F.coalesce(F.array_size("frame"), F.lit(0)) == 0, "empty")
        .when(F.size("lacking") > 0, "missing_columns")
    )
    return (
        responses_df.withColumns(
            {f"{name}_at": index for name, index in column_indices.items()}
        )
        .withColumn("lacking", true_condition_names(**missing_flags))
        .withColumn("unread", skip_reason)
        .withColumn(
            "quoted", F.when(F.col("unread").isNull(), F.transform("frame", _parse_bar))
        )
    )


def _parse_bar(bar: Column, index: Column) -> Column:
    values = {name: F.get(bar["cells"], F.col(f"{name}_at")) for name in VENDOR_NAMES}
    return F.struct(
        (index + 1).alias("bar_no"),
        parse_date_prefix(bar["stamp"]).alias("trade_date"),
        *(values[name].alias(name) for name in PRICE_COLUMNS),
        to_volume(values["volume"]).alias("volume"),
    )


def _has_all_prices(bar: Column) -> Column:
    return ~any_of(is_missing(bar[name]) for name in PRICE_COLUMNS)
