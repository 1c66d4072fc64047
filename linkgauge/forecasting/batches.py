"""Accumulate sufficient statistics and fit models in one pass over Arrow batches in a Spark task.

A task holds only one batch and one device's running sums, regardless of series count or length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type

from linkgauge.forecasting import solver
from linkgauge.forecasting.cycles import FREQUENCIES, PHASES

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_SOLVED_ARROW_TYPE = pa.struct(
    {
        "offset": pa.float64(),
        "slope": pa.float64(),
        "changepoints": _FLOAT_LIST_TYPE,
        "slope_changes": _FLOAT_LIST_TYPE,
        "cycle_weights": _FLOAT_LIST_TYPE,
        "scaled_mean": pa.float64(),
        "scaled_rmse": pa.float64(),
    }
)
SOLVED_SCHEMA = from_arrow_type(_SOLVED_ARROW_TYPE)
POINT_FIELDS = ("minute", "weight", "mean")
# Spark puts up to 10,000 rows in an Arrow batch, so small rows limit it to about 10 MB.
POINTS_PER_ROW = 32
# Limit each solver call's stacked equations, and the sums buffered for it, to a few megabytes.
_SERIES_PER_SOLVE = 256
_BLOCKS_PER_STEP = 1024


class Block(NamedTuple):
    """A contiguous segment of a time series, with the series-level statistics needed for fitting.

    ``line`` holds the scaled offset and slope of the line from the series' first mean to its last.
    ``cycle_terms`` is ``None`` if the series is too short to fit.
    """

    minute: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    scatter: float
    rows_before: int
    point_count: int
    first_minute: int
    last_minute: int
    value_scale: float
    line: np.ndarray
    cycle_terms: int | None


def fit_series(
    batches: Iterable[pa.RecordBatch], kept: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Fit each series and yield its ``kept`` columns along with the ``fitted`` model.

    Each input row holds the :class:`Block` fields and a chunk of the block's points. A block's rows
    must be contiguous, with ``ends_block`` set on the last. A device's blocks must also be
    contiguous, with ``ends_series`` set on the last block of each ``metric``.
    """
    running_sums: dict[str, np.ndarray] = {}
    for blocks in _reassemble_blocks(batches):
        series_sums = []
        columns = blocks.select(["metric", "ends_series", *Block._fields]).columns
        for metric, ends_series, *fields in zip(*map(_iter_row_values, columns)):
            block = Block(*fields)
            if block.cycle_terms is not None:
                running_sums[metric] = running_sums.get(
                    metric, 0
                ) + _compute_block_sums(block)
            if ends_series:
                series_sums.append(running_sums.pop(metric, None))
        if series_sums:
            series = blocks.drop_columns(POINT_FIELDS).filter(blocks["ends_series"])
            fitted = _solve_series(
                _to_list_array(series_sums), series["line"], series["cycle_terms"]
            )
            yield series.select(kept).append_column("fitted", fitted)


def _reassemble_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each block's chunks into one row. A block may span batch boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        end_indices = np.flatnonzero(
            chunks["ends_block"].to_numpy(zero_copy_only=False)
        )
        boundaries = np.append(0, end_indices + 1)
        blocks = chunks.drop_columns(POINT_FIELDS).take(end_indices)
        pending = [chunks[boundaries[-1] :]]
        for name in POINT_FIELDS:
            points = pa.ListArray.from_arrays(
                chunks[name].offsets.take(boundaries), chunks[name].values
            )
            blocks = blocks.append_column(name, points)
        for start in range(0, len(end_indices), _BLOCKS_PER_STEP):
            yield blocks[start : start + _BLOCKS_PER_STEP]


def _solve_series(
    sums: pa.Array, baselines: pa.Array, cycle_terms: pa.Array
) -> pa.Array:
    """Fit each series from its sums, batching series with the same number of Fourier terms."""
    term_counts = cycle_terms.fill_null(-1).to_numpy()
    indices = [np.flatnonzero(term_counts < 0)]
    results = [pa.nulls(cycle_terms.null_count, _SOLVED_ARROW_TYPE)]
    for term_count in np.unique(term_counts[term_counts >= 0]):
        group_indices = np.flatnonzero(term_counts == term_count)
        for start in range(0, len(group_indices), _SERIES_PER_SOLVE):
            indices.append(group_indices[start : start + _SERIES_PER_SOLVE])
            results.append(
                _solve(sums.take(indices[-1]), baselines.take(indices[-1]), term_count)
            )
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(indices)))


def _solve(sums: pa.Array, baselines: pa.Array, term_count: int) -> pa.Array:
    matrices = (
        list_array.flatten().to_numpy().reshape(len(list_array), -1)
        for list_array in (sums, baselines)
    )
    fitted = solver.fit(*matrices, term_count)
    columns = [
        values if values.ndim == 1 else _to_list_array(values)
        for values in fitted.values()
    ]
    return pa.StructArray.from_arrays(columns, list(fitted))


def _compute_block_sums(block: Block) -> np.ndarray:
    is_observed = block.weight > 0
    term_count = block.cycle_terms
    scale = block.value_scale
    elapsed = block.minute[is_observed] - block.first_minute
    scaled_time = elapsed / (block.last_minute - block.first_minute)
    augmented_matrix = np.column_stack(
        [
            np.ones(len(elapsed)),
            scaled_time,
            np.sin(np.outer(elapsed, FREQUENCIES[:term_count]) + PHASES[:term_count]),
            block.mean[is_observed] / scale
            - block.line[0]
            - block.line[1] * scaled_time,
        ]
    )
    weight = block.weight[is_observed]
    scatter = block.scatter / scale / scale
    return solver.compute_block_sums(
        augmented_matrix, weight, scatter, block.rows_before, block.point_count
    )


def _iter_row_values(column: pa.Array) -> Iterable:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def _to_list_array(vectors: Iterable[np.ndarray | None]) -> pa.Array:
    return pa.array(list(vectors), _FLOAT_LIST_TYPE)
