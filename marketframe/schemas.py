"""Explicit schemas for the stored tables and all inputs. Reads never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
INT = IntegerType()
TEXT = StringType()
PRICE = DecimalType(14, 4)
RETURN = DecimalType(10, 4)

BAR_KEY = ["symbol", "trade_date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUES = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUES]
METRIC_COLUMNS = ["daily_return_pct", "ma_7"]
INSTRUMENT_DETAILS = ["company_name", "sector", "exchange"]
INSTRUMENT_COLUMNS = ["symbol", *INSTRUMENT_DETAILS]


def struct(**fields: DataType) -> StructType:
    """Build a schema from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with the given fields appended."""
    return StructType([*schema.fields, *struct(**fields).fields])


_STORED_PRICES = dict.fromkeys(PRICE_COLUMNS, PRICE)
_QUOTED_PRICES = dict.fromkeys(PRICE_COLUMNS, DOUBLE)
_INSTRUMENT = dict.fromkeys(INSTRUMENT_COLUMNS, TEXT)

# Store schemas: the landing, dimension and fact tables.

RAW_PRICES = struct(
    id=BIGINT,
    symbol=TEXT,
    trade_date=DATE,
    **_STORED_PRICES,
    volume=BIGINT,
    ingested_at=INSTANT,
)
DIM_STOCK = struct(**_INSTRUMENT, updated_at=INSTANT)
FACT_DAILY_PRICES = struct(
    symbol=TEXT,
    trade_date=DATE,
    **_STORED_PRICES,
    volume=BIGINT,
    daily_return_pct=RETURN,
    ma_7=PRICE,
)

# Input schemas: data from users and price sources.

INSTRUMENT_LIST = struct(entry_id=BIGINT, **_INSTRUMENT)
TEXT_FILES = struct(file_id=BIGINT, file_path=TEXT, body=TEXT)
FEED_BARS = struct(
    bar_id=BIGINT,
    symbol=TEXT,
    bar_time=INSTANT,
    utc_offset_min=INT,
    **_QUOTED_PRICES,
    volume=DOUBLE,
    dividend=DOUBLE,
    split_ratio=DOUBLE,
    received_at=INSTANT,
)
PRICE_BATCHES = struct(
    row_id=BIGINT,
    batch_id=BIGINT,
    source_name=TEXT,
    symbol=TEXT,
    trade_date=DATE,
    **_QUOTED_PRICES,
    volume=BIGINT,
    delivered_at=INSTANT,
)
VENDOR_RESPONSES = struct(
    response_id=BIGINT,
    symbol=TEXT,
    received_at=INSTANT,
    error_text=TEXT,
    header=ArrayType(struct(field=TEXT, ticker=TEXT)),
    frame=ArrayType(struct(stamp=TEXT, cells=ArrayType(DOUBLE))),
)
DASHBOARD_REQUESTS = struct(
    request_id=BIGINT,
    requested_at=INSTANT,
    sectors=ArrayType(TEXT),
    picked_labels=ArrayType(TEXT),
    start_date=DATE,
    end_date=DATE,
)
