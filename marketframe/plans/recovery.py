"""Fault injection on the real file system to verify that an interrupted load is safe to rerun."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame

from marketframe.plans.loading import load_new_prices
from marketframe.settings import RunSettings
from marketframe.sources.price_sources import PriceSource
from marketframe.store import LandingTable, Store, Written
from marketframe.store.table import Audit


class LoadInterrupted(RuntimeError):
    """A simulated job failure, such as a lost node, a timeout or a manual kill."""


class _FaultInjectingTable(LandingTable):
    """A landing table whose appends fail after the files are written but before the commit."""

    def append(
        self, rows: DataFrame, audit: Audit | None = None, **measures: Column
    ) -> Written:
        def inject_failure(staged: DataFrame) -> None:
            raise LoadInterrupted(self.path)

        return super().append(rows, inject_failure, **measures)


def simulate_interrupted_load(
    store: Store, symbols: DataFrame, source: PriceSource, run: RunSettings
) -> None:
    """Load existing symbols incrementally, then interrupt the backfill of new symbols."""
    existing = symbols.join(
        store.landing.read().select("symbol").distinct(), "symbol", "left_semi"
    )
    load_new_prices(store, existing, source, run)

    failing_store = Store(store.spark, store.root)
    failing_store.landing = _FaultInjectingTable(
        store.spark, store.landing.path, store.landing.schema
    )
    with suppress(LoadInterrupted):
        load_new_prices(failing_store, symbols, source, run)


def verify_recovery(
    store: Store, symbols: DataFrame, source: PriceSource, run: RunSettings
) -> None:
    """Interrupt a load, restart it from persisted state only, and verify a rerun adds no bars."""
    simulate_interrupted_load(store, symbols, source, run)
    load_new_prices(Store(store.spark, store.root), symbols, source, run)
    rerun = load_new_prices(Store(store.spark, store.root), symbols, source, run)
    if rerun.rows_inserted:
        raise RuntimeError(f"The restart left {rerun.rows_inserted} bars unlanded")
