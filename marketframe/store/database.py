"""Copy tables to and from a relational database over parallel JDBC connections."""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from marketframe.quality.constraints import dimension_constraints, landing_constraints
from marketframe.scratch import runs_locally, scratch_path
from marketframe.store.catalog import Store

log = logging.getLogger(__name__)

URL_SETTING = "spark.marketframe.database.url"
CONNECTIONS_SETTING = "spark.marketframe.database.connections"
DEFAULT_CONNECTIONS = 8

# Candidate partition columns for parallel JDBC reads, in order of preference.
_RANGE_COLUMNS = ("id", "trade_date")

_EXPORT_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database identified by JDBC URL. `options` (e.g. `user`) go to Spark's JDBC source."""

    url: str | None = field(repr=False)
    connections: int = DEFAULT_CONNECTIONS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.url:
            raise ValueError(
                f"No database is named. Give a JDBC URL, or set {URL_SETTING} to one."
            )

    def write(self, name: str, df: DataFrame) -> int:
        """Atomically replace a database table with `df` and return the row count.

        Rows are loaded into a staging table, so a failed export leaves the existing table intact.
        A task lost just after its commit is retried and writes duplicates, so the staging row count
        is checked against the input and the load is retried on a mismatch.
        """
        spark = df.sparkSession
        staging_table = f"{name}_staging"
        expected_count = df.count()
        writer = df.repartition(self.connections).write.format("jdbc")
        writer.options(
            **{"batchsize": "10000", **self.options},
            url=self.url,
            dbtable=staging_table,
        )
        for _ in range(_EXPORT_ATTEMPTS):
            writer.mode("overwrite").save()
            (actual_count,) = self._ask(
                spark, f"SELECT COUNT(*) AS n FROM {staging_table}"
            )
            if actual_count == expected_count:
                self._put_in_place(spark, staging_table, name)
                return expected_count
        raise RuntimeError(
            f"The database has {actual_count:,} rows in {staging_table} instead of {expected_count:,}"
        )

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Read a table with the given schema, partitioned by its ID or date column if present."""
        df = self._reader(spark).option("dbtable", name).load()
        if partition_col := next(
            (col for col in _RANGE_COLUMNS if col in df.columns), None
        ):
            bounds_query = f'SELECT MIN("{partition_col}") AS a, MAX("{partition_col}") AS b FROM {name}'
            lower_bound, upper_bound = self._ask(spark, bounds_query)
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": partition_col,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
                reader = self._reader(spark).options(
                    numPartitions=self.connections, **partition_options
                )
                df = reader.load(dbtable=name)
        return df.to(schema)

    def _put_in_place(self, spark: SparkSession, staging_table: str, name: str) -> None:
        """Swap in the staging table, atomically if the database supports transactional DDL."""
        properties = spark._jvm.java.util.Properties()
        for option in self.options.items():
            properties.setProperty(*option)
        rename_sql = f"ALTER TABLE {staging_table} RENAME TO {name}"
        if self.url.startswith(("jdbc:derby:", "jdbc:db2:")):
            rename_sql = f"RENAME TABLE {staging_table} TO {name}"
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            name_variants = {name, name.upper()}
            exists = any(
                metadata.getTables(None, schema, variant, None).next()
                for variant in name_variants
            )
            connection.setAutoCommit(False)
            try:
                for statement in (
                    [f"DROP TABLE {name}", rename_sql] if exists else [rename_sql]
                ):
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _ask(self, spark: SparkSession, statement: str) -> tuple:
        """Push a query down to the database and return its single result row."""
        return self._reader(spark).load(query=statement).first()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options}
        return spark.read.format("jdbc").options(**options, url=self.url)


def configured_database(
    spark: SparkSession, url: str | None = None, connections: int | None = None
) -> Database:
    """Create a `Database`, defaulting to the URL and connection count in the session config."""
    connections = connections or int(
        spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))
    )
    return Database(url or spark.conf.get(URL_SETTING, None), connections)


def embedded_database_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL for a new embedded scratch database.

    Return None unless Spark runs in local mode and the scratch path is on the local file system.
    """
    db_path = scratch_path(spark, "database")
    if not (runs_locally(spark) and db_path.startswith("file:")):
        return None
    db_path = db_path.removeprefix("file:")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
    return f"jdbc:derby:{db_path};create=true"


def export_store(store: Store, database: Database) -> dict[str, int]:
    """Overwrite the database's landing and dimension tables and return their row counts."""
    counts = {
        "dim_stock": database.write("dim_stock", store.dimension.read()),
        "raw_prices": database.write("raw_prices", store.landing.read()),
    }
    log.info(
        "Exported %(raw_prices)d landed rows and %(dim_stock)d instruments.", counts
    )
    return counts


def publish_facts(store: Store, database: Database) -> dict[str, int]:
    """Overwrite the database's dimension and fact tables and return their row counts."""
    counts = {
        "dim_stock": database.write("dim_stock", store.dimension.read()),
        "fact_daily_prices": database.write("fact_daily_prices", store.facts.read()),
    }
    log.info(
        "Published %(fact_daily_prices)d fact rows and %(dim_stock)d instruments.",
        counts,
    )
    return counts


def import_store(database: Database, store: Store) -> dict[str, int]:
    """Overwrite the store's landing and dimension tables, unless either violates a constraint."""
    counts = {}

    def validate_prices_and_import_dimension(staged_df: DataFrame) -> None:
        for constraints in landing_constraints():
            constraints.enforce(staged_df)
        dimension_df = database.read(store.spark, "dim_stock", store.dimension.schema)
        write_result = store.dimension.unguarded().replace(
            dimension_df, dimension_constraints().enforce
        )
        counts["dim_stock"] = write_result.count

    prices_df = database.read(store.spark, "raw_prices", store.landing.schema)
    landing_table = store.landing.unguarded()
    counts["raw_prices"] = landing_table.replace(
        prices_df, validate_prices_and_import_dimension
    ).count
    log.info(
        "Imported %(raw_prices)d landed rows and %(dim_stock)d instruments.", counts
    )
    return counts
