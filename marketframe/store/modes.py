"""Table writes with a save mode that controls what happens if the table already exists."""

from pyspark.sql import DataFrame

from marketframe.store.table import Table

WRITE_MODES = ("append", "replace", "fail")


class TableExistsError(RuntimeError):
    """Raised when a write in `fail` mode targets an existing table."""


def write_table(table: Table, df: DataFrame, mode: str = "append") -> int:
    """Write `df` as is, without validation, and return the row count.

    Empty input is a no-op, so a source that returns no rows can't truncate the table.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}")
    if df.isEmpty():
        return 0
    if mode == "fail" and table.exists():
        raise TableExistsError(f"There is already a table at {table.path}")
    write = table.replace if mode == "replace" else table.append
    return write(df).count
