"""Factory helpers for test data. All companies and prices are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.dataset import TABLE_SCHEMAS
from marketframe.schemas import PRICE_COLUMNS
from marketframe.settings import RunSettings

FIRST_DAY = date(2024, 1, 1)

_ids = count(1)


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return FIRST_DAY + timedelta(days=day_number - 1)


def at(day_number: int, hour: int = 0) -> datetime:
    return datetime.combine(day(day_number), time(hour), UTC)


def make_run_settings(day_number: int, **settings: int) -> RunSettings:
    return RunSettings(at(day_number, 14), **settings)


def exact(*values: object) -> list[Decimal | None]:
    return [None if value is None else Decimal(str(value)) for value in values]


def instrument(symbol: str | None, **changes: object) -> dict:
    """Build a `dim_stock` or `instrument_list` row."""
    details = {"company_name": f"{symbol} Ltd", "sector": "Tools", "exchange": "EAST"}
    return {
        "entry_id": next(_ids),
        "symbol": symbol,
        **details,
        "updated_at": at(1),
        **changes,
    }


def stored(symbol: str, day_number: int, close: object, **changes: object) -> dict:
    """Build a `raw_prices` row with all four OHLC prices set to `close`."""
    prices = dict.fromkeys(PRICE_COLUMNS, exact(close)[0])
    key = {"id": next(_ids), "symbol": symbol, "trade_date": day(day_number)}
    return {
        **key,
        **prices,
        "volume": 100,
        "ingested_at": at(day_number, 14),
        **changes,
    }


def make_price_history(
    symbol: str, closes: Iterable[object], start_day: int = 1
) -> list[dict]:
    return [
        stored(symbol, day_number, close)
        for day_number, close in enumerate(closes, start_day)
    ]


def make_feed_row(
    symbol: str, day_number: int, price: float | None, **changes: object
) -> dict:
    """Build a `feed_bars` row. `bar_id` increases with each call, setting the delivery order."""
    key = {
        "bar_id": next(_ids),
        "symbol": symbol,
        "bar_time": at(day_number),
        "utc_offset_min": 0,
    }
    prices = dict.fromkeys(PRICE_COLUMNS, price)
    return {
        **key,
        **prices,
        "volume": 100.0,
        "received_at": at(day_number, 12),
        **changes,
    }


def make_batch_row(
    batch_id: int, symbol: str | None, day_number: int, price: float, **changes: object
) -> dict:
    """Build a `price_batches` row. `row_id` increases with each call, setting the delivery order."""
    metadata = {"row_id": next(_ids), "batch_id": batch_id, "source_name": "relay"}
    bar = {
        "symbol": symbol,
        "trade_date": day(day_number),
        **dict.fromkeys(PRICE_COLUMNS, price),
    }
    return {
        **metadata,
        **bar,
        "volume": 100,
        "delivered_at": at(day_number, 12),
        **changes,
    }


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
