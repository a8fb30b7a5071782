"""Parse vendor CSV exports, one symbol per file.

Spark's CSV reader applies one schema to all files by position. Column order varies between these
files, so they are parsed here with built-in expressions and without a shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.bars import any_of
from marketframe.functions.dates import parse_date_prefix
from marketframe.functions.text import true_condition_names
from marketframe.schemas import BAR_KEY, PRICE, PRICE_COLUMNS
from marketframe.sources.vendor_frames import VENDOR_NAMES

# Maps each required column to its CSV header.
CSV_HEADERS = {"trade_date": "Date", **VENDOR_NAMES}

# Values that represent a missing price in exports.
NULL_MARKERS = ["", "null", "NaN"]

_PLAIN_NUMBER = r"\A-?\d+(\.\d+)?\z"


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its `line_text` and a status.

    An `ok` line has all six typed values. An `incomplete` line is missing a price, which is normal
    during a trading session. All other lines are `malformed`. Files missing a required column
    produce no rows.
    """
    file_name = F.substring_index("file_path", "/", -1)
    lines_df = (
        _with_header_metadata(files_df)
        .filter(F.size("missing_columns") == 0)
        .withColumn("symbol", F.regexp_replace(file_name, r"\.csv\z", ""))
        .select(
            "*", F.posexplode(F.split("body", r"\r?\n")).alias("index", "line_text")
        )
        .filter((F.col("index") > 0) & (F.col("line_text") != ""))
        .withColumn("fields", F.split("line_text", ","))
    )
    raw_cols = {name: F.get("fields", F.col("places")[name]) for name in CSV_HEADERS}
    typed_cols = {
        "trade_date": parse_date_prefix(raw_cols["trade_date"]),
        **{
            name: _plain_number_or_null(raw_cols[name]).try_cast(PRICE)
            for name in PRICE_COLUMNS
        },
        "volume": F.substring_index(
            _plain_number_or_null(raw_cols["volume"]), ".", 1
        ).try_cast("long"),
    }
    status = (
        F.when(F.size("fields") != F.col("width"), "malformed")
        .when(
            any_of(raw_cols[name].isin(NULL_MARKERS) for name in PRICE_COLUMNS),
            "incomplete",
        )
        .when(any_of(F.isnull(name) for name in typed_cols), "malformed")
        .otherwise("ok")
    )
    return (
        lines_df.withColumns(typed_cols)
        .withColumn("status", status)
        .select(
            "file_id",
            (F.col("index") + 1).alias("line_no"),
            "status",
            "symbol",
            *(
                F.when(F.col("status") == "ok", F.col(name)).alias(name)
                for name in typed_cols
            ),
            "line_text",
        )
    )


def unusable_files(files_df: DataFrame) -> DataFrame:
    """Return the files that lack required columns, along with their `missing_columns`."""
    invalid_df = _with_header_metadata(files_df).filter(F.size("missing_columns") > 0)
    return invalid_df.select("file_id", "file_path", "missing_columns")


def as_price_batches(
    lines_df: DataFrame, source_name: str, delivered_at: datetime
) -> DataFrame:
    """Convert `ok` lines to price batches, one per file, with row IDs in file and line order."""
    sorted_df = lines_df.filter(F.col("status") == "ok").orderBy("file_id", "line_no")
    return sorted_df.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("file_id").alias("batch_id"),
        F.lit(source_name).alias("source_name"),
        *BAR_KEY,
        *(F.col(name).cast("double") for name in PRICE_COLUMNS),
        "volume",
        F.lit(delivered_at).alias("delivered_at"),
    )


def _with_header_metadata(files_df: DataFrame) -> DataFrame:
    """Add the column count (`width`), required column indices (`places`) and `missing_columns`."""
    first_line = F.substring_index(F.coalesce("body", F.lit("")), "\n", 1)
    header_names = F.split(F.regexp_replace(first_line, r"\A\ufeff|\r\z", ""), ",")
    column_indices = {
        name: (F.array_position("names", header) - 1).cast("int")
        for name, header in CSV_HEADERS.items()
    }
    return files_df.withColumn("names", header_names).withColumns(
        {
            "width": F.size("names"),
            "places": F.struct(
                *(index.alias(name) for name, index in column_indices.items())
            ),
            "missing_columns": true_condition_names(
                **{
                    CSV_HEADERS[name]: index < 0
                    for name, index in column_indices.items()
                }
            ),
        }
    )


def _plain_number_or_null(text: Column) -> Column:
    """Return the text if it is a plain decimal, else null. A cast would accept `1e3` or ` 7`."""
    return F.when(text.rlike(_PLAIN_NUMBER), text)
