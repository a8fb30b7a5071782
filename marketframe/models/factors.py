"""Extract the leading market factor: the first principal component of all symbols' returns.

The returns matrix has an unbounded number of symbol columns but only one row per date, so the
eigendecomposition runs on the date-by-date Gram matrix. Spark aggregates it in blocks, in a single
pass that is exact for any calendar. Only that matrix is collected to the driver, regardless of the
number of symbols.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.series import split_batches, align_to_calendar
from marketframe.operators.tiles import BLOCK_SIZE, collect_return_series
from marketframe.scratch import materialize
from marketframe.session import create_report_df

_CELLS_PER_BATCH = 1 << 22


def leading_factor(
    returns: DataFrame, min_days: int = 60, block_days: int = 256
) -> DataFrame:
    """Compute each symbol's factor `loading` and the factor's explained variance ratio.

    Returns are standardised per symbol, with missing values set to 0. The loadings have unit norm
    and a positive sum.
    """
    has_variance = F.array_min("values") < F.array_max("values")
    series = materialize(collect_return_series(returns, min_days).filter(has_variance))
    calendar = np.sort(
        series.select(F.explode("days")).distinct().toArrow()[0].to_numpy()
    )
    if not len(calendar):
        schema = "symbol string, loading double, explained_share double"
        return create_report_df(series.sparkSession, [], schema)
    eigenvalues, eigenvectors = np.linalg.eigh(
        _gram_matrix(series, calendar, block_days), "L"
    )
    eigenvector = eigenvectors[:, -1].copy()
    eigenvalue = float(eigenvalues[-1])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BLOCK_SIZE):
            z_scores = _standardise(batch, calendar)
            loading = z_scores @ eigenvector / np.sqrt(eigenvalue)
            sum_sq = (z_scores**2).sum(axis=1)
            yield pa.record_batch(
                [batch["symbol"], loading, sum_sq], ["symbol", "raw", "own"]
            )

    loadings = materialize(
        series.mapInArrow(project, "symbol string, raw double, own double")
    )
    loading_sum, total_sum_sq = loadings.agg(F.sum("raw"), F.sum("own")).first()
    return loadings.select(
        "symbol",
        (F.col("raw") * (1 if loading_sum >= 0 else -1)).alias("loading"),
        F.lit(eigenvalue / total_sum_sq).alias("explained_share"),
    )


def _gram_matrix(
    series: DataFrame, calendar: np.ndarray, block_days: int
) -> np.ndarray:
    """Compute the standardised returns' Gram matrix, filling only the lower block triangle."""
    blocks = [
        slice(start, start + block_days)
        for start in range(0, len(calendar), block_days)
    ]
    tiles = list(combinations_with_replacement(blocks, 2))

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max(_CELLS_PER_BATCH // len(calendar), 1)):
            z_scores = _standardise(batch, calendar)
            for tile_id, (columns, rows) in enumerate(tiles):
                cells = z_scores[:, rows].T @ z_scores[:, columns]
                yield pa.record_batch({"tile": [tile_id], "cells": [cells.ravel()]})

    def sum_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = sum(
            partial.values.to_numpy() for batch in batches for partial in batch["cells"]
        )
        yield pa.record_batch({"tile": [key[0].as_py()], "cells": [cells]})

    schema = "tile bigint, cells array<double>"
    summed = (
        series.mapInArrow(compute_partials, schema)
        .groupBy("tile")
        .applyInArrow(sum_partials, schema)
    )
    gram = np.zeros((len(calendar), len(calendar)))
    for (columns, rows), cells in zip(
        tiles, summed.toArrow().sort_by("tile")[1], strict=True
    ):
        gram[rows, columns].flat = cells.values.to_numpy()
    return gram


def _standardise(series: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    values, present = align_to_calendar(series, calendar)
    counts = present.sum(axis=1, keepdims=True)
    centred = present * (values - values.sum(axis=1, keepdims=True) / counts)
    return centred / np.sqrt((centred**2).sum(axis=1, keepdims=True) / (counts - 1))
