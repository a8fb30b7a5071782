"""Build a single user's dashboard page for a front end to render."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.dashboard import panels
from marketframe.dashboard.filters import select_instruments
from marketframe.session import create_report_df
from marketframe.store import Store

_REQUEST_SCHEMA = (
    "request_id bigint, sectors array<string>, picked_labels array<string>, "
    "start_date date, end_date date"
)


class Page(NamedTuple):
    figures: DataFrame
    snapshot: DataFrame
    boxes: DataFrame
    history: DataFrame


def build_page(
    store: Store,
    sectors: Sequence[str] | None = None,
    picked_labels: Sequence[str] | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> Page:
    """Build the panels for the given filters, in display order. None uses a filter's default.

    A single user selects few symbols, so the symbol and date filters are pushed down to the fact
    table scan.
    """
    request_row = (0, sectors, picked_labels, start_date, end_date)
    request = create_report_df(store.spark, [request_row], _REQUEST_SCHEMA)
    selection = select_instruments(request, store.dimension.read())
    is_selected = F.col("symbol").isin([row.symbol for row in selection.collect()])
    facts, dimension = (
        table.read().filter(is_selected) for table in (store.facts, store.dimension)
    )
    if start_date and end_date:
        facts = facts.filter(F.col("trade_date").between(start_date, end_date))

    snapshot = panels.get_latest_snapshot(selection, facts, dimension).orderBy("symbol")
    panel_dfs = (
        panels.compute_kpis(selection, facts),
        panels.with_display_headings(snapshot),
        panels.compute_return_box_plots(selection, facts, dimension).orderBy(
            "company_name"
        ),
        panels.get_price_history(selection, facts, dimension).orderBy("seq_no"),
    )
    return Page(*(panel.drop("request_id") for panel in panel_dfs))
