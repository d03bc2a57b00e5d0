"""Convert list columns between Arrow and NumPy on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and row offsets, including the end offset of the last row."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous batches whose sizes sum to about ``target_size``, to bound a task's memory usage."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // target_size
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(sizes)])
    )
