"""A catalog of named tables under one root directory."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketframe.files import Folder
from marketframe.schemas import BAR_KEY, DIM_STOCK, FACT_DAILY_PRICES, RAW_PRICES
from marketframe.store.landing import LandingTable
from marketframe.store.rules import TableConstraints
from marketframe.store.table import Table

_LANDING_CONSTRAINTS = TableConstraints(BAR_KEY, ["id", "ingested_at"])
_DIMENSION_CONSTRAINTS = TableConstraints(["symbol"], DIM_STOCK.names)


class Store:
    """A catalog of the landing, dimension and fact tables, plus job report tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.landing = LandingTable(
            spark, f"{self.root}/raw_prices", RAW_PRICES, BAR_KEY, _LANDING_CONSTRAINTS
        )
        self.dimension = Table(
            spark,
            f"{self.root}/dim_stock",
            DIM_STOCK,
            ["symbol"],
            _DIMENSION_CONSTRAINTS,
        )
        fact_constraints = TableConstraints(BAR_KEY, parent=self.dimension.read)
        self.facts = Table(
            spark,
            f"{self.root}/fact_daily_prices",
            FACT_DAILY_PRICES,
            BAR_KEY,
            fact_constraints,
        )

    def table(
        self, name: str, schema: StructType | None = None, key: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a table name")
        return Table(self.spark, f"{self.root}/{name}", schema, key)

    def create_tables(self) -> None:
        """Create the landing, dimension and fact tables if they don't exist."""
        for table in (self.landing, self.dimension, self.facts):
            table.create()

    def table_names(self) -> list[str]:
        version_dirs = Folder(self.spark, self.root).matching("*/versions")
        names = (path.split("/")[-2] for path in version_dirs)
        return [name for name in names if self.table(name).exists()]

    def select(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a parameterized SELECT against the store's tables.

        `:name` binds a value from `parameters` and is never interpolated as SQL; a missing
        parameter is an error. Lists bind as arrays, so use `array_contains(:symbols, symbol)`.
        Table names are scoped to this statement, and anything other than a query is a syntax error.
        Filters on `trade_date` prune the monthly partitions.
        """
        tokens = set(re.findall(r"\w+", statement.lower()))
        referenced_names = (
            name for name in self.table_names() if name.lower() in tokens
        )
        tables = {
            name: self.table(name).read_for_any_filter() for name in referenced_names
        }
        format_args = {f"table_{name}": df for name, df in tables.items()}
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables
        )
        query = f"(\n{statement.strip().rstrip(';')}\n)"
        if tables:
            query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(query, dict(parameters or {}), **format_args)
