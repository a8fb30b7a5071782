"""Sliding-window maximum of event values around points in time, without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import period_index
from marketframe.operators.skew import with_preceding_aggregate

# Number of slices per time block, which sets the parallelism available to a hot key.
_SLICES_PER_BLOCK = 4096


def max_within_time_range(
    probes: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: int,
) -> DataFrame:
    """Return the maximum event value within `tolerance` of each distinct probe key and time.

    Both sides have `key_cols` and an integer `time_col`. A range join would produce a row for every
    probe-event pair of a hot key. Instead, time is split into blocks as long as a probe's window,
    so each window is a suffix of one block plus a prefix of the next (van Herk 1992). These are
    covered by a backward and a forward running maximum, so the cost is that of a sort.
    """
    block_length = 2 * tolerance

    def explode_scans(forward_end: Column, backward_end: Column) -> Column:
        def build_scan_key(direction: int, time: Column) -> Column:
            return F.struct(
                F.lit(direction).alias("_direction"),
                period_index(time, block_length).alias("_block"),
                (time * direction).alias("_position"),
            )

        return F.inline(
            F.array(build_scan_key(1, forward_end), build_scan_key(-1, backward_end))
        )

    time = F.col(time_col)
    distinct_probes = probes.select(
        *key_cols, time_col, F.lit(True).alias("_is_probe")
    ).distinct()
    event_maxima = events.groupBy(*key_cols, time_col).agg(
        F.max(value_col).alias(value_col), F.lit(False).alias("_is_probe")
    )
    probe_rows = distinct_probes.select(
        "*", explode_scans(time + tolerance, time - tolerance)
    )
    event_rows = event_maxima.select("*", explode_scans(time, time))
    running_max = with_preceding_aggregate(
        probe_rows.unionByName(event_rows, allowMissingColumns=True),
        "_greatest",
        F.max,
        value_col,
        group=[*key_cols, "_direction", "_block"],
        order=["_position", "_is_probe"],
        slice_by=period_index(
            F.col("_position"), max(block_length // _SLICES_PER_BLOCK, 1)
        ),
    )
    return (
        running_max.filter("_is_probe")
        .groupBy(*key_cols, time_col)
        .agg(F.max("_greatest").alias(value_col))
    )
