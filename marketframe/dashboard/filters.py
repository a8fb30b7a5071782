"""Build the dashboard's filter options and resolve each request's filters to instruments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.text import instrument_label, name_sort_keys
from marketframe.operators.facts import date_bounds
from marketframe.operators.ranking import with_global_row_number
from marketframe.operators.skew import salted_join
from marketframe.schemas import INSTRUMENT_COLUMNS, INSTRUMENT_DETAILS
from marketframe.scratch import materialize

# Number of instruments shown when the user hasn't selected any.
DEFAULT_SELECTION_SIZE = 5


def get_sector_options(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the sorted sectors with instrument counts and the date range of all tracked prices."""
    sector_counts = dimension.groupBy("sector").agg(F.count("*").alias("instruments"))
    return (
        with_global_row_number(sector_counts, "seq_no", ["sector"])
        .withColumn("bounds", date_bounds(prices, dimension))
        .select("sector", "seq_no", "instruments", "bounds.*")
    )


def get_instrument_options(dimension: DataFrame) -> DataFrame:
    """Return all instruments numbered in name order, with labels and a default-selection flag."""
    return with_global_row_number(
        dimension.select(INSTRUMENT_COLUMNS), "seq_no", name_sort_keys()
    ).select(
        "symbol",
        "seq_no",
        instrument_label().alias("label"),
        *INSTRUMENT_DETAILS,
        (F.col("seq_no") <= DEFAULT_SELECTION_SIZE).alias("is_default"),
    )


def resolve_picked_labels(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Explode each request's `picked_labels` into one row per matching `symbol`, with `sector`."""
    request_labels = requests.withColumn(
        "label", F.explode(F.array_distinct("picked_labels"))
    )
    label_lookup = dimension.select(
        instrument_label().alias("label"), "symbol", "sector"
    )
    return salted_join(
        request_labels.drop("picked_labels"), label_lookup, "label", "request_id"
    )


def select_instruments(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the selection used by all panels: `request_id`, `symbol` and the date range.

    Null `sectors` selects all sectors, and null `picked_labels` selects the first five instruments
    in the selected sectors. If either date is null, both are returned as null, meaning all dates.
    """
    in_sectors = F.col("sectors").isNull() | F.array_contains(
        "sectors", F.col("sector")
    )
    user_selection = resolve_picked_labels(requests, dimension).filter(in_sectors)
    default_selection = _select_default_instruments(
        requests.filter(F.col("picked_labels").isNull()), dimension
    )
    has_date_range = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    date_cols = [
        F.when(has_date_range, F.col(name)).alias(name)
        for name in ("start_date", "end_date")
    ]
    columns = ["request_id", "symbol", *date_cols]
    return materialize(
        user_selection.select(columns).unionByName(default_selection.select(columns))
    )


def _select_default_instruments(requests: DataFrame, dimension: DataFrame) -> DataFrame:
    """Select the first five instruments by name across each request's sectors.

    Only the first five of each sector can qualify, so the rest are dropped before the join. The
    whole market is an additional scope, and sector scopes are prefixed to avoid colliding with it.
    """

    def to_scope_keys(sectors: Column) -> Column:
        return F.transform(
            F.array_distinct(sectors), lambda name: F.concat(F.lit("sector "), name)
        )

    market_scope = F.array(F.lit("market"))
    scope_col = F.explode(
        F.concat(to_scope_keys(F.array("sector")), market_scope)
    ).alias("scope")
    candidates = _take_first_by_name(
        dimension.select("company_name", "symbol", scope_col), "scope"
    )
    request_scopes = requests.withColumn(
        "scope", F.explode(F.coalesce(to_scope_keys(F.col("sectors")), market_scope))
    )
    return _take_first_by_name(
        salted_join(request_scopes, candidates, "scope", "request_id"), "request_id"
    )


def _take_first_by_name(df: DataFrame, group_col: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*name_sort_keys())
    )
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= DEFAULT_SELECTION_SIZE)
        .drop("_place")
    )
