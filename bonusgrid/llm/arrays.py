"""NumPy and Arrow helpers for processing batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 256 << 10
_BYTES_PER_ROW = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split `values` into lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.BinaryArray:
    """Build a zero-copy binary array over `data` from byte offsets."""
    bounds = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole rows, about `target_bytes` per slice, to bound memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // target_bytes)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def rechunk_arrays(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into chunks of about `target_bytes` each."""
    return (
        texts[rows] for texts in batches for rows in iter_slices(texts, target_bytes)
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` of `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], target_bytes)
    )
