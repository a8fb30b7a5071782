"""Tests for atomic table writes and for querying, importing and exporting a store."""

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketframe.dataset import Dataset
from marketframe.schemas import FACT_DAILY_PRICES, RAW_PRICES
from marketframe.scratch import materialize, scratch_scope, shared_folder
from marketframe.session import run_concurrently
from marketframe.store import Store, database, landing
from marketframe.store.modes import TableExistsError, write_table
from marketframe.store.table import MAX_CORRECTION_FOLDERS
from tests.building import at, day, frame, make_price_history, instrument, stored
from tests.comparing import assert_same_rows, to_sorted_rows


def numbers(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).withColumn("label", F.lit(label))


def test_create_tables_is_idempotent(spark, store):
    store.create_tables()
    assert store.facts.read().schema == FACT_DAILY_PRICES
    store.landing.append(frame(spark, "raw_prices", [stored("A", 1, 10)]))
    store.create_tables()
    assert store.landing.read().count() == 1
    assert store.table_names() == ["dim_stock", "fact_daily_prices", "raw_prices"]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers")
    table.append(spark.range(3))
    failing_df = spark.range(0, 80, numPartitions=8).filter(
        F.assert_true(F.col("id") < 79).isNull()
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)
    assert table.read().count() == 3


def test_retried_tasks_write_rows_exactly_once(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    bars = frame(spark, "raw_prices", make_price_history("A", range(50)))
    assert (
        store.landing.land(
            bars.mapInArrow(fail_first_attempt, bars.schema), at(60)
        ).count
        == 50
    )
    ingested_bars = store.landing.read()
    assert ingested_bars.count() == ingested_bars.select("id").distinct().count() == 50


def test_reads_have_snapshot_isolation(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(3))
    snapshot = table.read()
    table.replace(snapshot.filter("id > 0"))
    assert (snapshot.count(), store.table("numbers").read().count()) == (3, 2)


def test_concurrent_write_conflict_rejects_second_commit(spark, store):
    table = store.table("numbers")
    with pytest.raises(FileExistsError):
        table.append(
            spark.range(3),
            audit=lambda _: store.table("numbers").append(spark.range(5)),
        )
    assert table.read().count() == 5


def test_rejects_schema_mismatch_and_invalid_table_name(spark, store):
    with pytest.raises(TypeError, match="symbol:string"):
        store.dimension.append(spark.range(1))
    with pytest.raises(ValueError, match="not a table name"):
        store.table("../elsewhere")


def test_merge_upserts_rows_and_limits_correction_folders(spark, store):
    table = store.table("numbers", key=["id"])
    table.merge(numbers(spark, 0, 20, -1), is_new=True)
    last_step = MAX_CORRECTION_FOLDERS + 1
    for step in range(last_step + 1):
        table.merge(numbers(spark, step, step + 2, step))
    expected = [
        (key, min(key, last_step) if key <= last_step + 1 else -1) for key in range(20)
    ]
    assert to_sorted_rows(store.table("numbers").read()) == expected
    assert len(table.version().corrections) <= MAX_CORRECTION_FOLDERS
    table.compact()
    assert to_sorted_rows(table.scan(table.version().folders)) == expected


def test_write_modes(spark, store):
    table = store.table("numbers")
    assert write_table(table, spark.range(0), "replace") == 0
    assert not table.exists()
    assert write_table(table, spark.range(2), "fail") == 2
    assert write_table(table, spark.range(0), "fail") == 0
    with pytest.raises(TableExistsError):
        write_table(table, spark.range(2), "fail")
    with pytest.raises(ValueError, match="mode must be"):
        write_table(table, spark.range(2), "upsert")
    write_table(table, spark.range(5, 6), "replace")
    assert to_sorted_rows(table.read()) == [(5,)]


def test_compaction_preserves_rows_and_enables_partition_pruning(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    table = dataset.store().landing
    table.compact()
    table.compact()
    assert_same_rows(table.read(), dataset.prices())

    start, end = date(2025, 4, 30), date(2025, 5, 1)
    prices_in_range = table.read_between(start, end)
    assert {Path(f).parent.name for f in prices_in_range.inputFiles()} == {
        "part=2025-04",
        "part=2025-05",
    }
    assert_same_rows(
        prices_in_range,
        dataset.prices().filter(F.col("trade_date").between(start, end)),
    )


def test_compaction_with_data_loss_is_not_committed(spark, store, monkeypatch):
    store.landing.append(frame(spark, "raw_prices", make_price_history("A", [1, 2, 3])))
    version = store.landing.version()
    original_read = landing.Written.read
    monkeypatch.setattr(
        landing.Written,
        "read",
        lambda written: original_read(written).filter("close > 1"),
    )
    with pytest.raises(RuntimeError, match="Compaction changed"):
        store.landing.compact()
    assert store.landing.version() == version


def test_select_binds_parameters_as_values(spark, store):
    # Synthetic symbols containing SQL injection payloads or placeholder syntax.
    names = ["x' OR '1'='1", "\\' OR 1=1 --", "{dim_stock} :one"]
    entries = [instrument(name) for name in [*names, "other"]]
    store.dimension.replace(frame(spark, "dim_stock", entries))
    for name in names:
        result = store.select(
            "SELECT symbol FROM dim_stock WHERE symbol = :one;", {"one": name}
        )
        assert to_sorted_rows(result) == [(name,)]

    statement = """
        WITH chosen AS (SELECT * FROM dim_stock WHERE array_contains(:names, symbol))
        SELECT count(*) AS n, :day AS day, '{}' AS braces FROM chosen -- a closing remark"""
    assert to_sorted_rows(store.select(statement, {"names": names, "day": day(2)})) == [
        (3, day(2), "{}")
    ]
    assert store.select(statement, {"names": [], "day": day(2)}).first().n == 0
    assert not spark.catalog.tableExists("dim_stock")


@pytest.mark.parametrize(
    "statement", ["SELECT :absent FROM dim_stock", "DROP TABLE dim_stock"]
)
def test_select_rejects_unbound_parameters_and_non_select_statements(store, statement):
    store.create_tables()
    with pytest.raises(AnalysisException):
        store.select(statement)


def test_missing_database_config_raises(spark):
    with pytest.raises(ValueError, match="No database is named"):
        database.configured_database(spark)


def test_export_is_idempotent(spark, store, tmp_path):
    long_name_row = instrument("A", company_name="Ж\U0001d400" * 30_000 + "  ")
    microsecond_timestamp = at(1).replace(microsecond=999_999)
    row = stored(
        "A", 1, "9999999999.9999", volume=2**63 - 1, ingested_at=microsecond_timestamp
    )
    store.dimension.replace(frame(spark, "dim_stock", [long_name_row]))
    store.landing.append(
        frame(spark, "raw_prices", [row, stored("A ", 1, None, volume=None)])
    )
    target_db = database.Database(database.embedded_database_url(spark))
    for _ in range(2):
        assert database.export_store(store, target_db) == {
            "dim_stock": 1,
            "raw_prices": 2,
        }

    imported_store = Store(spark, str(tmp_path / "copy"))
    database.import_store(target_db, imported_store)
    assert_same_rows(imported_store.landing.read(), store.landing.read())
    assert_same_rows(imported_store.dimension.read(), store.dimension.read())


def test_materialize_writes_to_shared_folder(spark):
    scratch_dir = shared_folder(spark).removeprefix("file:")
    assert all(scratch_dir in path for path in materialize(spark.range(5)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: materialize(outer_df).inputFiles()[0]
        )
    assert not Path(scoped_path.removeprefix("file:")).exists()
    assert outer_df.count() == 5
