"""Per-symbol GARCH(1,1) with variance targeting (Bollerslev 1986; Engle and Mezrich 1996)."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.decimals import TICKS_PER_UNIT
from marketframe.functions.series import (
    flat,
    split_batches,
    get_list_lengths,
    iter_time_step_indices,
)
from marketframe.operators.tiles import collect_return_series
from marketframe.schemas import BIGINT, DOUBLE, TEXT, struct

MAX_PERSISTENCE = 0.999

_FIT_SCHEMA = struct(
    symbol=TEXT,
    return_count=BIGINT,
    base_variance=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_volatility_pct=DOUBLE,
)
_GRID_STEP = 0.05
_REFINEMENTS = 5

# Sized so that a batch's candidate parameters fit in the CPU cache.
_SYMBOLS_PER_BATCH = 128


def fit_garch(returns: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit each symbol's `alpha` and `beta` by maximum likelihood and forecast next-day volatility.

    A single bad tick makes the likelihood multimodal, so a full grid search runs before the best
    point is refined. Symbols with constant returns are skipped, as they have no variance to model.
    """
    has_variance = F.array_min("values") < F.array_max("values")
    series = collect_return_series(returns, min_returns).filter(has_variance)
    return series.select("symbol", "values").mapInArrow(_fit_batches, _FIT_SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_fit, split_batches(batches, _SYMBOLS_PER_BATCH))


def _fit(series: pa.RecordBatch) -> pa.RecordBatch:
    series = series.take(np.argsort(-get_list_lengths(series["values"]), kind="stable"))
    values = flat(series["values"]) / TICKS_PER_UNIT
    counts = get_list_lengths(series["values"])
    symbol_idx = np.repeat(np.arange(len(counts)), counts)
    squares = (values - (np.bincount(symbol_idx, values) / counts)[symbol_idx]) ** 2
    base_var = np.bincount(symbol_idx, squares) / counts
    shocks = [
        (squares[idx] / base_var[: len(idx)])[:, None]
        for idx in iter_time_step_indices(counts)
    ]

    grid_axis = np.arange(0, 1, _GRID_STEP)
    grid = np.array(
        [pair for pair in product(grid_axis, repeat=2) if sum(pair) <= MAX_PERSISTENCE]
    )
    best, cost, next_var = _select_best_params(
        np.tile(grid, (len(base_var), 1, 1)), shocks
    )
    offsets = np.array(list(product((0, -1, 1), repeat=2)))
    for level in range(1, _REFINEMENTS + 1):
        candidates = np.maximum(best[:, None] + offsets * _GRID_STEP / 2**level, 0)
        is_feasible = candidates.sum(axis=2, keepdims=True) <= MAX_PERSISTENCE
        best, cost, next_var = _select_best_params(
            np.where(is_feasible, candidates, best[:, None]), shocks
        )

    log_likelihood = -0.5 * (cost + counts * np.log(2 * np.pi * base_var))
    columns = [
        series["symbol"],
        counts,
        base_var,
        *best.T,
        log_likelihood,
        np.sqrt(next_var * base_var),
    ]
    return pa.record_batch(columns, names=_FIT_SCHEMA.names)


def _select_best_params(
    candidates: np.ndarray, shocks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each symbol's lowest-cost (alpha, beta), its cost and the next-day variance.

    `shocks` holds the squared shocks per time step. Symbols are sorted by descending history
    length, so each step covers a prefix of them. Shocks and variances are normalised by the
    symbol's base variance.
    """
    alpha, beta = np.ascontiguousarray(np.moveaxis(candidates, 2, 0))
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    cost = np.zeros_like(alpha)
    for shock in shocks:
        active = slice(len(shock))
        cost[active] += np.log(variance[active]) + shock / variance[active]
        variance[active] = (
            omega[active] + alpha[active] * shock + beta[active] * variance[active]
        )
    best_idx = np.arange(len(cost)), cost.argmin(axis=1)
    return candidates[best_idx], cost[best_idx], variance[best_idx]
