"""Storage layer: Parquet tables with atomic writes."""

from marketframe.store.catalog import Store
from marketframe.store.landing import LandingTable
from marketframe.store.table import Table, Written

__all__ = ["LandingTable", "Store", "Table", "Written"]
