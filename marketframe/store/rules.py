"""Database-style constraints enforced on every write to a store's main tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.bars import any_of


class ConstraintViolations(NamedTuple):
    """The number of incoming rows that violate each constraint."""

    null_rows: int = 0
    repeated_key_rows: int = 0
    orphan_rows: int = 0


class ConstraintViolationError(ValueError):
    """Raised when a write violates table constraints. No rows are committed."""

    def __init__(self, path: str, violations: ConstraintViolations) -> None:
        counts = zip(
            ("not null", "primary key", "foreign key"), violations, strict=True
        )
        summary = ", ".join(
            f"{name} ({count:,} rows)" for name, count in counts if count
        )
        super().__init__(f"Refused a write to {path}. Broken rules: {summary}")
        self.breaches = violations


@dataclass(frozen=True)
class TableConstraints:
    """A primary `key`, which must include the symbol, and additional non-nullable columns.

    `parent`, if given, reads the table referenced by the foreign key on `symbol`.
    """

    key: Sequence[str]
    not_null: Sequence[str] = ()
    parent: Callable[[], DataFrame] | None = None

    def breaches(
        self, df: DataFrame, existing_keys: DataFrame | None = None
    ) -> ConstraintViolations:
        """Count violations in `df` only, checking uniqueness within it and against `existing_keys`."""
        key, row_count = list(self.key), F.col("size")
        has_null = any_of(map(F.isnull, [*key, *self.not_null]))
        null_count = F.count_if(has_null).alias("nulls")
        key_stats = df.groupBy(key).agg(F.count("*").alias("size"), null_count)
        is_duplicate = row_count > 1
        if existing_keys is not None:
            key_stats = key_stats.join(
                _distinct_keys_with_flag(existing_keys, key, "taken"), key, "left"
            )
            is_duplicate |= F.col("taken")
        duplicate_count = F.when(is_duplicate & ~any_of(map(F.isnull, key)), row_count)
        key_stats = key_stats.withColumn("repeated", duplicate_count)
        orphan_count = F.lit(0)
        if self.parent:
            sums = (F.sum(name).alias(name) for name in ("size", "nulls", "repeated"))
            key_stats = key_stats.groupBy("symbol").agg(*sums)
            key_stats = key_stats.join(
                _distinct_keys_with_flag(self.parent(), ["symbol"], "known"),
                "symbol",
                "left",
            )
            orphan_count = F.when(F.isnotnull("symbol") & F.isnull("known"), row_count)
        totals = key_stats.agg(
            F.sum("nulls"), F.sum("repeated"), F.sum(orphan_count)
        ).first()
        return ConstraintViolations(*(total or 0 for total in totals))


def _distinct_keys_with_flag(df: DataFrame, key: list[str], flag_col: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag_col, F.lit(True))
