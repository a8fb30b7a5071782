"""The job that syncs the dimension table with the instrument list."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from marketframe.operators.instruments import incomplete_entries, upsert_dimension
from marketframe.session import run_concurrently
from marketframe.store import Store

log = logging.getLogger(__name__)


class EmptyInstrumentList(ValueError):
    """Raised when the instrument list is empty, which is assumed to be an editing mistake."""


def require_entries(entries: DataFrame) -> None:
    if entries.isEmpty():
        raise EmptyInstrumentList("The instrument list has no entries.")


def sync_dimension(store: Store, entries: DataFrame, run_time: datetime) -> int:
    """Upsert the instrument list into the dimension and return the number of entries applied.

    Entries with a null field are written to the `set_aside_entries` table instead.
    """
    require_entries(entries)
    dimension = upsert_dimension(store.dimension.read(), entries, run_time)
    table = store.dimension.widened().unguarded()
    if extra_cols := [
        name for name in table.schema.names if name not in dimension.columns
    ]:
        dimension = dimension.join(
            table.read().select("symbol", *extra_cols), "symbol", "left"
        )
    num_entries, _, rejected = run_concurrently(
        store.spark,
        entries.count,
        lambda: table.replace(dimension),
        lambda: store.table("set_aside_entries").replace(incomplete_entries(entries)),
    )
    num_applied = num_entries - rejected.count
    log.info(
        "Applied %d list entries to the dimension and set %d aside.",
        num_applied,
        rejected.count,
    )
    return num_applied
