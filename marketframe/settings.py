"""Settings for a scheduled run."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

BACKFILL_DAYS = 365

# Long enough to cover a weekend plus consecutive exchange holidays.
FRESHNESS_DAYS = 7


@dataclass(frozen=True)
class RunSettings:
    """Batch job settings. Jobs use `run_time` instead of the clock, so runs are reproducible."""

    run_time: datetime
    backfill_days: int = BACKFILL_DAYS
    freshness_days: int = FRESHNESS_DAYS
    # Merge new bars into the fact table instead of rebuilding it. Both modes produce the same rows.
    incremental: bool = False

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @property
    def run_date(self) -> date:
        """The UTC date of the run, which is the latest trade date to request."""
        return self.run_time.astimezone(UTC).date()
