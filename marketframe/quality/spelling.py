"""Typo detection. The store matches strings exactly, so `banking` and `Banking` are distinct."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.keys import first_per_key

CHECKED_FIELDS = ["symbol", "sector", "exchange"]


def misspelled_values(entries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find listed values that differ from a more common spelling only in case or whitespace.

    `usual_value` is the canonical spelling: the most frequent one in the dimension, with ties
    broken by frequency in `entries` and then by sort order.
    """

    def unpivot_fields(df: DataFrame, listed: bool) -> DataFrame:
        values = df.unpivot([], CHECKED_FIELDS, "field", "value").dropna()
        return values.withColumn("listed", F.lit(listed))

    spellings = (
        unpivot_fields(entries, listed=True)
        .unionByName(unpivot_fields(dimension, listed=False))
        .groupBy("field", "value")
        .agg(
            F.count_if("listed").alias("entries"),
            F.count_if(~F.col("listed")).alias("stored"),
        )
        .withColumn("folded", F.lower(F.regexp_replace("value", r"[\s\p{Z}]", "")))
    )
    frequency_order = F.struct(-F.col("stored"), -F.col("entries"), "value")
    canonical = first_per_key(spellings, ["field", "folded"], frequency_order).select(
        "field", "folded", F.col("value").alias("usual_value")
    )
    return (
        spellings.join(canonical, ["field", "folded"])
        .filter((F.col("entries") > 0) & (F.col("value") != F.col("usual_value")))
        .select("field", "value", "usual_value", "entries")
    )
