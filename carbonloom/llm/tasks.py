"""Helpers for converting between Arrow and NumPy within tasks and summing arrays across tasks."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

_SLICE_SIZE = 2**14

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each batch is copied several times off-heap. At Spark's default of 64 MB, those copies can
    exceed a small executor's memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


class PickleByValue:
    """Wrapper that serializes ``value`` with its class definition and unpickles as ``value``.

    A plain broadcast would pickle the class by reference.
    """

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Slice items into chunks that exceed ``target_size`` by less than their last item's size."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def count_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    run_starts = np.flatnonzero(is_first)
    return values[run_starts], np.diff(run_starts, append=len(values))


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack segments of ``values`` into a binary column, which Spark treats as opaque bytes."""
    offsets = pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary or string column into flat values and per-row value counts."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def chunk_texts(texts: pa.Array, target_bytes: int = 2**19) -> Iterator[pa.Array]:
    """Group whole texts into chunks sized for the CPU cache, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    return (texts[chunk] for chunk in chunk_by_size(sizes + 256, target_bytes))


def sum_over_partitions(
    df: DataFrame, accumulate: Callable[[Batches, np.ndarray], None], size: int
) -> np.ndarray:
    """Call ``accumulate`` on each partition with an array of ``size`` zeros, then sum the arrays.

    The arrays are summed slice by slice on the executors; only the total is collected.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(-(-size // _SLICE_SIZE) * _SLICE_SIZE)
        accumulate(batches, counts[:size])
        slices = counts.reshape(-1, _SLICE_SIZE)
        nonzero_idx = np.flatnonzero(slices.any(axis=1))
        packed = to_binary(slices[nonzero_idx], np.full(len(nonzero_idx), _SLICE_SIZE))
        yield pa.record_batch({"slice": nonzero_idx, "counts": packed})

    def sum_slice(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        parts = (
            from_binary(batch["counts"], float)[0].reshape(-1, _SLICE_SIZE)
            for batch in batches
        )
        total = sum(part.sum(axis=0) for part in parts)
        yield pa.record_batch({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "slice bigint, counts binary"
    summed = (
        df.mapInArrow(count_partition, schema)
        .groupBy("slice")
        .applyInArrow(sum_slice, schema)
    )
    total = np.zeros((-(-size // _SLICE_SIZE), _SLICE_SIZE))
    for slice_idx, counts in summed.collect():
        total[slice_idx] = np.frombuffer(counts)
    return total.ravel()[:size]
