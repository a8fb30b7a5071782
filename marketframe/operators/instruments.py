"""The manually maintained instrument list and the dimension table derived from it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.text import true_condition_names
from marketframe.operators.keys import last_per_key
from marketframe.schemas import INSTRUMENT_COLUMNS, INSTRUMENT_DETAILS


def missing_fields() -> Column:
    """Return the names of an entry's null fields. Empty strings don't count as missing."""
    return true_condition_names(
        **{name: F.col(name).isNull() for name in INSTRUMENT_COLUMNS}
    )


def complete_entries(entries: DataFrame) -> DataFrame:
    return entries.dropna(subset=INSTRUMENT_COLUMNS)


def incomplete_entries(entries: DataFrame) -> DataFrame:
    """Return the entries with a null required field, along with their `missing_fields`."""
    annotated = entries.withColumn("missing_fields", missing_fields())
    return annotated.filter(F.size("missing_fields") > 0)


def listed_symbols(entries: DataFrame) -> DataFrame:
    """Return the distinct symbols to fetch."""
    return complete_entries(entries).select("symbol").distinct()


def listed_instruments(entries: DataFrame) -> DataFrame:
    """Deduplicate complete entries by symbol, keeping the last one in the list."""
    return last_per_key(complete_entries(entries), ["symbol"], "entry_id").drop(
        "entry_id"
    )


def upsert_dimension(
    dimension: DataFrame, entries: DataFrame, updated_at: datetime
) -> DataFrame:
    """Return the dimension with the listed symbols upserted.

    Unlisted symbols are retained, so removing one from the list stops its fetches but keeps its
    history.
    """
    unlisted = dimension.join(listed_symbols(entries), "symbol", "left_anti")
    return unlisted.unionByName(
        listed_instruments(entries).withColumn("updated_at", F.lit(updated_at))
    )


def diff_instrument_list(
    entries: DataFrame, dimension: DataFrame, prices: DataFrame
) -> DataFrame:
    """Diff the list against the dimension, returning each symbol's changes and stored row count."""
    details = F.struct(*INSTRUMENT_DETAILS)
    new, old = F.col("new"), F.col("old")
    changed_fields = true_condition_names(
        **{name: new[name] != old[name] for name in INSTRUMENT_DETAILS}
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "unlisted")
        .when(new != old, "changed")
        .otherwise("unchanged")
    )
    return (
        listed_instruments(entries)
        .select("symbol", details.alias("new"))
        .join(dimension.select("symbol", details.alias("old")), "symbol", "full")
        .join(prices.groupBy("symbol").count(), "symbol", "left")
        .select(
            "symbol",
            change_type.alias("change_type"),
            F.when(new != old, F.array_join(changed_fields, ",")).alias(
                "changed_fields"
            ),
            F.coalesce("count", F.lit(0)).alias("stored_rows"),
        )
    )
