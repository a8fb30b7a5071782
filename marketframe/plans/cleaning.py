"""Jobs that separate valid rows from invalid ones and retain both."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.quality.stored import with_rule_violations
from marketframe.schemas import PRICE_BATCHES
from marketframe.scratch import materialize
from marketframe.session import run_concurrently
from marketframe.sources import price_files, vendor_frames
from marketframe.store import Store

log = logging.getLogger(__name__)


def normalize_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Return the clean bars from raw vendor responses.

    Each response's status, reason and dropped bar count are merged into `response_reports`.
    """
    inspected = materialize(vendor_frames.inspect_responses(responses))
    merge_result = store.table("response_reports", key=["response_id"]).merge(
        vendor_frames.response_report(inspected),
        failed=F.count_if(F.col("status") == "failed"),
        lacking=F.count_if(F.col("status") == "missing_columns"),
        dropped=F.sum("dropped_bars"),
    )
    log.info(
        "Of %(rows)s responses %(failed)s failed and %(lacking)s lack a column; "
        "%(dropped)s partial bars were dropped.",
        merge_result.measures,
    )
    return vendor_frames.clean_bars(inspected)


def import_files(store: Store, files: DataFrame, delivered_at: datetime) -> DataFrame:
    """Read vendor CSV files and return every data line with its status.

    Overwrites three tables: `imported_batches` (ready for `land_batches`), `malformed_lines` (with
    their raw text) and `unusable_files` (with their missing columns).
    """
    is_malformed = F.col("status") == "malformed"
    text_if_malformed = F.when(is_malformed, F.col("line_text"))
    lines = materialize(
        price_files.parse_lines(files).withColumn("line_text", text_if_malformed)
    )
    batches = price_files.as_price_batches(lines, "price_files", delivered_at)
    malformed_lines = lines.filter(is_malformed).select(
        "file_id", "line_no", "symbol", "line_text"
    )
    write_results = run_concurrently(
        store.spark,
        lambda: store.table("imported_batches", PRICE_BATCHES).replace(batches),
        lambda: store.table("malformed_lines").replace(malformed_lines),
        lambda: store.table("unusable_files").replace(
            price_files.unusable_files(files)
        ),
    )
    log.info(
        "Read %d bars; %d lines and %d files are unusable.",
        *(w.count for w in write_results)
    )
    return lines.drop("line_text")


def quarantine_bars(store: Store) -> DataFrame:
    """Split the landing table into `clean_prices` and `quarantined_prices`; return the latter.

    Both are partitions of a single write, so every row is in exactly one of them. The landing
    table is not modified.
    """
    validated = with_rule_violations(store.landing.read(), store.dimension.read())
    is_invalid = F.size("reasons") > 0
    write_result = store.table("screened_prices").replace(
        validated,
        split_by=F.when(is_invalid, "bad").otherwise("clean"),
        bad=F.count_if(is_invalid),
    )
    quarantine = store.table("quarantined_prices", validated.schema)
    quarantine.adopt(*write_result.part("bad"))
    store.table("clean_prices", store.landing.schema).adopt(*write_result.part("clean"))
    log.info("Quarantined %(bad)d of %(rows)d bars.", write_result.measures)
    return quarantine.read()
