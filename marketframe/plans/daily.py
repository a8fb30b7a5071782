"""The scheduled daily pipeline, from syncing the instrument list to data quality checks."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.instruments import listed_symbols
from marketframe.plans.dimension import require_entries, sync_dimension
from marketframe.plans.facts import rebuild_facts, update_facts
from marketframe.plans.loading import LoadReport, load_new_prices
from marketframe.quality.checks import Check, QualityReport, run_checks, standard_checks
from marketframe.session import run_concurrently
from marketframe.settings import RunSettings
from marketframe.sources.price_sources import PriceSource
from marketframe.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    load: LoadReport
    quality: QualityReport

    @property
    def exit_code(self) -> int:
        """1 if a symbol or a check failed, so that a scheduler shows the run as failed."""
        return int(self.load.symbols_failed > 0 or not self.quality.passed)


def run_daily(
    store: Store,
    entries: DataFrame,
    source: PriceSource,
    settings: RunSettings,
    extra_checks: Sequence[Check] = (),
) -> RunReport:
    """Sync the dimension, load new bars, publish the fact table and run quality checks.

    The fact table is published even if symbols failed or no new bars arrived: failures shouldn't
    block valid data, and the instrument list may have changed. The first run on an empty store is
    a backfill.
    """
    store.create_tables()
    require_entries(entries)
    _, load_report = run_concurrently(
        store.spark,
        lambda: sync_dimension(store, entries, settings.run_time),
        lambda: load_new_prices(store, listed_symbols(entries), source, settings),
    )
    if settings.incremental:
        update_facts(store)
    else:
        rebuild_facts(store)
    report = RunReport(load_report, check_store(store, settings, extra_checks))
    _log_summary(report)
    return report


def check_store(
    store: Store, settings: RunSettings, extra_checks: Sequence[Check] = ()
) -> QualityReport:
    """Run quality checks on the published fact table and append the results to `check_results`.

    Symbols flagged by a check are also appended to `flagged_symbols`, one per row.
    """
    checks = [*standard_checks(settings), *extra_checks]
    report = run_checks(store.facts.read(), store.dimension.read(), checks)
    results = report.to_frame(store.spark).withColumn(
        "run_time", F.lit(settings.run_time)
    )
    store.table("check_results").append(results.coalesce(1))
    for check_name, symbols in report.symbols.items():
        audit_cols = {
            "check_name": F.lit(check_name),
            "run_time": F.lit(settings.run_time),
        }
        store.table("flagged_symbols").append(
            symbols.select("symbol").withColumns(audit_cols)
        )
    return report


def weekday_runs(start: datetime, end: datetime) -> Iterator[datetime]:
    """Yield run times from `start` through `end` at the same time of day, Monday to Friday."""
    for offset in range((end - start).days + 1):
        run_time = start + timedelta(days=offset)
        if run_time.weekday() < 5:
            yield run_time


def _log_summary(report: RunReport) -> None:
    if report.load.symbols_failed:
        for symbol, error in report.load.failures().toLocalIterator():
            log.error("Symbol %s failed: %s", symbol, error)
    log.info(
        "Run finished: %d rows inserted, %d symbols failed, %d checks failed.",
        report.load.rows_inserted,
        report.load.symbols_failed,
        report.quality.failures,
    )
