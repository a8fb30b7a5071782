"""Data quality gate: named checks on the fact table and an overall pass/fail result.

These checks keep the dashboard from silently serving stale or incorrect data.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.bars import any_price, nan_prices_to_null
from marketframe.functions.dates import age_in_days
from marketframe.schemas import BAR_KEY
from marketframe.scratch import materialize
from marketframe.session import create_report_df, run_concurrently
from marketframe.settings import RunSettings

log = logging.getLogger(__name__)

_NAMES_PER_LOG_LINE = 100


class Finding(NamedTuple):
    """The outcome of a check. The affected `symbols` stay in a DataFrame, as there may be many."""

    passed: bool
    observed: int | None
    message: str
    symbols: DataFrame | None = None


class TableCheck(NamedTuple):
    """A check that runs its own query via `inspect(facts, dimension)`.

    If `on_summary` is set, it receives the much smaller `symbol_summary` instead of the fact table.
    """

    name: str
    inspect: Callable[[DataFrame, DataFrame], Finding]
    on_summary: bool = False


class AggregateCheck(NamedTuple):
    """A check that calls `assess` on one aggregate of the fact table, or of its `symbol_summary`
    if `on_summary` is set. All aggregate checks on the same table share one scan.
    """

    name: str
    measure: Column
    assess: Callable[[int | None], Finding]
    on_summary: bool = False


Check = TableCheck | AggregateCheck


class CheckResult(NamedTuple):
    check_name: str
    status: str
    observed: int | None
    message: str


@dataclass(frozen=True)
class QualityReport:
    """The status of every check: `PASS`, `FAIL`, or `ERROR` if the check raised an exception."""

    results: Sequence[CheckResult]
    symbols: Mapping[str, DataFrame]

    @property
    def failures(self) -> int:
        return sum(result.status != "PASS" for result in self.results)

    @property
    def passed(self) -> bool:
        return self.failures == 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, appending its comma-separated symbols to the message."""
        message = F.col("message")
        for name, symbols in self.symbols.items():
            sorted_symbols = F.sort_array(F.collect_list("symbol"))
            symbols_text = symbols.agg(F.array_join(sorted_symbols, ", ")).scalar()
            message = F.concat_ws(
                " ", message, F.when(F.col("check_name") == name, symbols_text)
            )
        return create_report_df(
            spark,
            [(*result, self.passed) for result in self.results],
            "check_name string, status string, observed bigint, message string, all_passed boolean",
        ).withColumn("message", message)


def null_price_rows() -> Column:
    return F.count_if(any_price(F.isnull))


def inverted_rows() -> Column:
    return F.count_if(F.col("high") < F.col("low"))


def days_since_latest(today: date) -> Column:
    return age_in_days(F.max("trade_date"), today)


def symbol_summary(bars: DataFrame, *group_cols: str) -> DataFrame:
    """Return `row_count`, `null_prices`, `inverted`, `repeated_keys` and the max date per symbol.

    Counts are pre-aggregated by bar key, so no single task processes all of a symbol's rows.
    """
    counts = {
        "row_count": F.count("*"),
        "null_prices": null_price_rows(),
        "inverted": inverted_rows(),
    }
    key_counts = bars.groupBy(*group_cols, *BAR_KEY).agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    return key_counts.groupBy(*group_cols, "symbol").agg(
        *map(_total, counts),
        F.count_if(F.col("row_count") > 1).alias("repeated_keys"),
        F.max("trade_date").alias("trade_date"),
    )


def standard_checks(run: RunSettings) -> list[Check]:
    """Return the six checks applied after every run. They share one scan of the fact table."""
    assess_duplicates = _expect_zero(
        "Pairs of symbol and date that occur more than once"
    )
    checks = [
        AggregateCheck("fact_table_not_empty", _total("row_count"), _assess_row_count),
        TableCheck("every_ticker_has_data", _inspect_coverage),
        AggregateCheck(
            "freshness",
            days_since_latest(run.run_date),
            partial(_assess_freshness, run),
        ),
        AggregateCheck(
            "no_null_ohlc",
            _total("null_prices"),
            _expect_zero("Rows with a null price"),
        ),
        AggregateCheck(
            "high_low_sanity",
            _total("inverted"),
            _expect_zero("Rows with high below low"),
        ),
        AggregateCheck("no_duplicate_rows", _total("repeated_keys"), assess_duplicates),
    ]
    return [check._replace(on_summary=True) for check in checks]


def run_checks(
    facts: DataFrame, dimension: DataFrame, checks: Sequence[Check]
) -> QualityReport:
    """Run all checks and log the results. A check that fails or raises does not stop the others."""
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("Checks need distinct names")

    symbols_by_check = {}
    summary = (
        _try_materialize_summary(facts)
        if any(check.on_summary for check in checks)
        else None
    )

    def get_input(check: Check) -> DataFrame:
        if not check.on_summary:
            return facts
        return symbol_summary(facts) if summary is None else summary

    def run_single(check: Check) -> list[CheckResult]:
        try:
            if isinstance(check, TableCheck):
                finding = check.inspect(get_input(check), dimension)
                if finding.symbols is not None:
                    symbols_by_check[check.name] = finding.symbols
                return [_to_check_result(check, finding)]
            return [
                _to_check_result(
                    check, check.assess(get_input(check).agg(check.measure).first()[0])
                )
            ]
        except Exception as error:
            return [
                CheckResult(
                    check.name, "ERROR", None, f"{type(error).__name__}: {error}"
                )
            ]

    def run_batch(batch: Sequence[AggregateCheck]) -> list[CheckResult]:
        try:
            values = (
                get_input(batch[0]).agg(*(check.measure for check in batch)).first()
            )
            return [
                _to_check_result(c, c.assess(value))
                for c, value in zip(batch, values, strict=True)
            ]
        except Exception:
            # One broken check fails the shared scan. Retry individually so only it reports ERROR.
            return [result for check in batch for result in run_single(check)]

    jobs = [
        partial(run_single, check) for check in checks if isinstance(check, TableCheck)
    ]
    agg_checks = [check for check in checks if isinstance(check, AggregateCheck)]
    for on_summary in {check.on_summary for check in agg_checks}:
        jobs.append(
            partial(run_batch, [c for c in agg_checks if c.on_summary == on_summary])
        )
    results_by_name = {
        r.check_name: r
        for job in run_concurrently(facts.sparkSession, *jobs)
        for r in job
    }
    results = [results_by_name[check.name] for check in checks]
    for result in results:
        level = logging.INFO if result.status == "PASS" else logging.ERROR
        log.log(level, "[%s] %s: %s", result.status, result.check_name, result.message)
        if result.check_name in symbols_by_check:
            rows = symbols_by_check[result.check_name].toLocalIterator()
            while names := [row.symbol for row in islice(rows, _NAMES_PER_LOG_LINE)]:
                log.log(level, "    %s", ", ".join(names))
    return QualityReport(results, symbols_by_check)


def checks_per_source(
    batches: DataFrame, dimension: DataFrame, run: RunSettings
) -> DataFrame:
    """Apply the six standard fact table checks to each source's raw rows.

    Counts are aggregated by key, then symbol, then source, so no task processes an entire source.
    """
    symbol_stats = symbol_summary(
        batches.withColumns(nan_prices_to_null()), "source_name"
    )
    source_stats = (
        symbol_stats.join(
            dimension.select("symbol", F.lit(True).alias("tracked")), "symbol", "left"
        )
        .groupBy("source_name")
        .agg(
            *map(_total, ["row_count", "null_prices", "inverted", "repeated_keys"]),
            days_since_latest(run.run_date).cast("long").alias("age"),
            F.count("tracked").alias("covered"),
        )
        .withColumn(
            "uncovered", dimension.agg(F.count("*")).scalar() - F.col("covered")
        )
    )

    def build_result(
        name: str, observed_col: str, passed: Column | None = None
    ) -> Column:
        passed = F.col(observed_col) == 0 if passed is None else passed
        return F.struct(
            F.lit(name).alias("check_name"),
            F.when(passed, "PASS").otherwise("FAIL").alias("status"),
            F.col(observed_col).alias("observed"),
        )

    results = F.array(
        build_result("fact_table_not_empty", "row_count", F.col("row_count") > 0),
        build_result("every_ticker_has_data", "uncovered"),
        build_result("freshness", "age", F.col("age") <= run.freshness_days),
        build_result("no_null_ohlc", "null_prices"),
        build_result("high_low_sanity", "inverted"),
        build_result("no_duplicate_rows", "repeated_keys"),
    )
    return source_stats.select("source_name", F.inline(results))


def _try_materialize_summary(facts: DataFrame) -> DataFrame | None:
    """Materialize the symbol summary, or return None on failure.

    After a failure, each check reads only the columns it needs and reports its own error.
    """
    try:
        return materialize(symbol_summary(facts))
    except Exception:
        log.warning(
            "The shared scan of the fact table failed; checking apart.", exc_info=True
        )
        return None


def _total(count: str) -> Column:
    return F.coalesce(F.sum(count), F.lit(0)).alias(count)


def _to_check_result(check: Check, finding: Finding) -> CheckResult:
    status = "PASS" if finding.passed else "FAIL"
    return CheckResult(check.name, status, finding.observed, finding.message)


def _expect_zero(description: str) -> Callable[[int], Finding]:
    return lambda count: Finding(count == 0, count, f"{description}: {count:,}.")


def _assess_row_count(rows: int) -> Finding:
    return Finding(rows > 0, rows, f"The fact table has {rows:,} rows.")


def _assess_freshness(run: RunSettings, age: int | None) -> Finding:
    if age is None:
        return Finding(False, None, "The fact table has no trade date at all.")
    latest = run.run_date - timedelta(days=age)
    message = f"The newest bar, of {latest}, is {age} days old; {run.freshness_days} are allowed."
    return Finding(age <= run.freshness_days, age, message)


def _inspect_coverage(summary: DataFrame, dimension: DataFrame) -> Finding:
    missing = materialize(
        dimension.select("symbol").join(summary, "symbol", "left_anti")
    )
    if not (count := missing.count()):
        return Finding(True, 0, "Every tracked symbol has prices.")
    return Finding(
        False, count, f"Tracked symbols without prices ({count:,}):", missing
    )
