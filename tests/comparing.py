"""Helpers for running reference SQL on DuckDB and comparing the results with Spark's."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marketframe.dataset import TABLE_SCHEMAS
from marketframe.ready_made import (
    reference_sql,
    partial_reference_sql,
    with_shared_ctes,
)

SQL = partial_reference_sql()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return conn.sql(query).to_arrow_table()


def select(query: str, data_dir: str) -> pa.Table:
    """Run a query that can reference the shared CTEs, such as `facts` or `daily_returns`."""
    return run_sql(with_shared_ctes(query), data_dir)


def build_return_matrix(data_dir: str, source: str = "facts") -> pd.DataFrame:
    """Pivot daily returns to one row per date and one column per symbol, with NaN if missing."""
    query = (
        f"SELECT symbol, trade_date, daily_return_pct::DOUBLE AS value FROM {source}"
    )
    returns_pdf = select(query, data_dir).to_pandas()
    return returns_pdf.pivot(index="trade_date", columns="symbol", values="value")


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorting by float columns last so rounding doesn't affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in fields
        if not pa.types.is_nested(field.type)
    ]
    return list(
        zip(
            *(column.to_pylist() for column in table.sort_by(sort_keys).columns),
            strict=True,
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> int:
    """Assert equal column names, types and values (floats within 1e-9). Return the row count."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _describe_columns(actual) == _describe_columns(expected), (
        _describe_columns(actual),
        _describe_columns(expected),
    )
    for row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    return actual.num_rows


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str
) -> int:
    return assert_same_rows(actual, run_sql(reference_sql()[query_name], data_dir))


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
