"""Map-side partial aggregates over many pairs of columns, for ``mapInArrow``.

With 100 columns there are 4,950 pairs, and emitting a row per pair would multiply the row count by
that factor. Instead, each task reduces bounded blocks of rows to partial sums, which Spark merges.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 << 20
SLICE_VALUES = 1 << 17
MAX_DENSE_TABLE_CELLS = 1 << 16

CELL_SCHEMA = "pair int, level_a string, level_b string, observed bigint"
MOMENT_SCHEMA = (
    "pair int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, "
    "products double, min_a double, max_a double, min_b double, max_b double"
)

Pairs = Sequence[tuple[int, int]]
ValueRange = tuple[float, float]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _count_nonzero_cells(a: np.ndarray, b: np.ndarray, height: int, width: int):
    if height * width >= MAX_DENSE_TABLE_CELLS:
        return np.unique(a.astype(np.int64) * width + b, return_counts=True)
    counts = np.bincount(a * np.uint16(width) + b)
    cells = counts.nonzero()[0]
    return cells, counts[cells]


def _encode(
    column: pa.ChunkedArray, bounds: ValueRange | None, bins: int
) -> tuple[np.ndarray, pa.Array]:
    """Encode a column as compact integers. Return the codes and each code's level, which may be null."""
    if bounds is None:
        encoded = column.combine_chunks().dictionary_encode("encode")
        levels = encoded.dictionary.cast(pa.string())
        return (
            encoded.indices.to_numpy().astype(np.min_scalar_type(len(levels))),
            levels,
        )
    values, (low, high) = column.to_numpy().astype(float, copy=False), bounds
    scaled = bins * (values - low) / (high - low) if low != high else 0 * values
    codes = np.where(np.isnan(scaled), bins, np.clip(scaled, 0, bins - 1))
    return codes.astype(np.min_scalar_type(bins)), pa.array(
        [*map(str, range(bins)), None]
    )


def count_cells(
    batches: Iterable[pa.RecordBatch],
    pairs: Pairs,
    spans: Sequence[ValueRange | None],
    bins: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero cells of each pair's contingency table per block, excluding missing values.

    Columns with a range in ``spans`` are split into ``bins`` equal-width bins. The rest are categorical.
    """
    left, right = np.array(pairs).T
    for block in _coalesce_batches(batches):
        codes, column_levels = zip(
            *(
                _encode(column, bounds, bins)
                for column, bounds in zip(block.columns, spans)
            )
        )
        sizes = [len(levels) for levels in column_levels]
        levels, level_offsets = pa.concat_arrays(column_levels), np.cumsum([0, *sizes])

        cells, counts = zip(
            *(
                _count_nonzero_cells(codes[a], codes[b], sizes[a], sizes[b])
                for a, b in pairs
            )
        )
        pair_ids = np.repeat(
            np.arange(len(pairs), dtype=np.int32),
            [len(pair_cells) for pair_cells in cells],
        )
        code_a, code_b = np.divmod(
            np.concatenate(cells), np.take(sizes, right[pair_ids])
        )
        partial_agg = {
            "pair": pair_ids,
            "level_a": levels.take(level_offsets[left[pair_ids]] + code_a),
            "level_b": levels.take(level_offsets[right[pair_ids]] + code_b),
            "observed": np.concatenate(counts),
        }
        yield pa.record_batch(partial_agg).drop_null()


def _pairwise_extremes(reducer: np.ufunc, values: np.ndarray, is_valid: np.ndarray):
    """Return a matrix whose entry (a, b) is the min or max of column a over rows where b is not missing."""
    overall = reducer.reduce(values, axis=1, initial=np.nan)
    return np.column_stack(
        [
            (
                overall
                if row_mask.all()
                else reducer.reduce(values, axis=1, where=row_mask, initial=np.nan)
            )
            for row_mask in is_valid
        ]
    )


def _iter_array_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield arrays of shape (columns, rows) with at most ``SLICE_VALUES`` elements each."""
    for batch in batches:
        n_rows = max(SLICE_VALUES // batch.num_columns, 1)
        for start in range(0, batch.num_rows, n_rows):
            yield np.stack(
                [
                    column.to_numpy(zero_copy_only=False)
                    for column in batch.slice(start, n_rows).columns
                ]
            )


class _Moments:
    """Running pairwise moments. Entry (a, b) describes column a over rows where both a and b have a value."""

    def __init__(self, width: int):
        self.counts, self.origins, self.offsets, self.squares, self.products = np.zeros(
            (5, width, width)
        )
        self.lowest, self.highest = np.full((2, width, width), np.nan)

    def add(self, values: np.ndarray) -> None:
        is_valid = ~np.isnan(values)
        # Shift by the median to keep the sums small, even with a large offset or outliers.
        shift = np.array(
            [
                [np.median(col[valid]) if valid.any() else 0.0]
                for col, valid in zip(values, is_valid)
            ]
        )
        shifted = np.where(is_valid, values - shift, 0.0)
        mask = is_valid.astype(float)
        counts = mask @ mask.T
        sums, squares, products = (
            np.where(counts > 0, total, 0.0)
            for total in (shifted @ mask.T, shifted**2 @ mask.T, shifted @ shifted.T)
        )
        means = sums / np.maximum(counts, 1)

        # Store each mean as an offset from its first shift to avoid losing precision when merging.
        self.origins = np.where(self.counts > 0, self.origins, shift)
        deltas = np.where(counts > 0, shift - self.origins + means - self.offsets, 0.0)
        weights = counts / np.maximum(self.counts + counts, 1)
        self.squares += squares - sums * means + deltas * deltas * self.counts * weights
        self.products += (
            products - sums * means.T + deltas * deltas.T * self.counts * weights
        )
        self.offsets += deltas * weights
        self.counts += counts
        self.lowest = np.fmin(
            self.lowest, _pairwise_extremes(np.fmin, values, is_valid)
        )
        self.highest = np.fmax(
            self.highest, _pairwise_extremes(np.fmax, values, is_valid)
        )


def sum_moments(
    batches: Iterable[pa.RecordBatch], pairs: Pairs
) -> Iterator[pa.RecordBatch]:
    """Yield each pair's means, centred sums, minima and maxima over a partition's pairwise-complete rows."""
    left, right = np.array(pairs).T
    moments = _Moments(np.max(pairs) + 1)
    for values in _iter_array_chunks(batches):
        moments.add(values)

    pair_ids = moments.counts[left, right].nonzero()[0]
    a = left[pair_ids]
    b = right[pair_ids]
    means = moments.origins + moments.offsets
    partial_agg = {
        "pair": pair_ids.astype(np.int32),
        "n": moments.counts[a, b].astype(np.int64),
        "mean_a": means[a, b],
        "mean_b": means[b, a],
        "squares_a": moments.squares[a, b],
        "squares_b": moments.squares[b, a],
        "products": moments.products[a, b],
        "min_a": moments.lowest[a, b],
        "max_a": moments.highest[a, b],
        "min_b": moments.lowest[b, a],
        "max_b": moments.highest[b, a],
    }
    yield pa.record_batch(partial_agg)
