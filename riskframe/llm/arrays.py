"""Executor-side Arrow and NumPy helpers for batching, ragged arrays and word tokenization."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size so temporary arrays fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any range ``[start, stop)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Return slices of a non-null string or binary array, bounded in both byte size and row count."""
    return bounded_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 128, max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the byte size of ``column`` in each one."""
    for batch in batches:
        for rows in text_slices(batch[column]):
            yield batch[rows]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches, flushing as soon as they reach ``target_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            block = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield block
    if pending:
        yield pa.concat_batches(pending)
    # Python workers are reused across tasks, so release the memory allocated for large blocks.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes``, keeping each key in one batch. Input must be sorted by ``key``."""
    carryover = []
    for batch in coalesce_batches(batches, target_bytes):
        block = pa.concat_batches([*carryover, batch])
        last_key_start = int(run_offsets(block[key].to_numpy())[-2])
        carryover = [block[last_key_start:]]
        if last_key_start:
            yield block[:last_key_start]
    yield from carryover


def gather_lists(
    indices: np.ndarray, lengths: np.ndarray, lookup: pa.Array
) -> Iterator[tuple[slice, pa.Array]]:
    """Concatenate the ``lookup`` lists for each run of ``indices``, yielding batches of (row slice, lists)."""
    offsets = lengths_to_offsets(lengths)
    for rows in bounded_slices(lengths, MAX_SLICE_BYTES // indices.itemsize):
        gathered = lookup.take(indices[offsets[rows.start] : offsets[rows.stop]])
        yield rows, pa.ListArray.from_arrays(
            gathered.offsets.take(lengths_to_offsets(lengths[rows])), gathered.values
        )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to compressed Arrow IPC bytes, which are much cheaper to shuffle than many small rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(blob: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a batch written by ``serialize_batch``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(blob.as_py(), options=options).read_next_batch()


class TokenizedTexts(NamedTuple):
    """Texts as dictionary-encoded words: ``ids`` index ``vocabulary``, and ``offsets`` delimit the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows that do not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = ids != encoded.dictionary.index("").as_py()
    lengths = run_sums(is_word, tokens.offsets.to_numpy())
    return TokenizedTexts(encoded.dictionary, ids[is_word], lengths_to_offsets(lengths))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed unsigned 64-bit values with a bijective mixing function."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` unsigned 64-bit values."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
    return window_hashes
