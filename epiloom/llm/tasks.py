"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import gc
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A kernel's peak memory usage can reach about 30 times the batch size.
BATCH_BYTES = 4 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size in bytes, unless the session already configures one.

    Spark reads the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def apply_batch_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str
) -> Column:
    """Apply `kernel` to `columns` as an Arrow UDF with a bounded batch size."""
    limit_batch_bytes(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    # Marked nondeterministic only to stop the optimizer from inlining the call at every reference.
    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def broadcast_model(
    spark: SparkSession, build: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Broadcast a model's `source` and return a getter that lazily calls `build(source)` in tasks.

    Python workers cache broadcasts between tasks, so each worker builds the model once, and later
    tasks reuse it along with anything it has memoized.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_model() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            # A model from an earlier job may be large and kept alive only by reference cycles.
            gc.collect()
            state["built"] = build(state["source"])
        return state["built"]

    return get_model


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position in its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array by splitting the flat `values` array at `offsets`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_offsets_and_values(
    array: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a string or binary array. Inverse of `binary_array`."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return (offsets - offsets[0]) // values.itemsize, values
