"""Arrow, NumPy and UDF utilities for Python code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured.

    Text data fills Spark's default 64 MB batches, and each task holds several copies of a batch
    off-heap, where the buffers remain allocated for later stages.
    """
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY, spark.conf.get(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    )


def with_arrow_memory_release(
    func: Callable[..., Iterator[pa.RecordBatch]], **kwargs: Any
) -> Callable:
    """Wrap ``func`` for ``mapInArrow``, releasing unused Arrow memory at the end so idle workers don't retain it."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches, **kwargs)
        pa.default_memory_pool().release_unused()

    return wrapper


def batched_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch, decoding one row at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    # Mark as nondeterministic, or Spark would evaluate the UDF twice: for a filter on its result and for the projection.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def broadcast_worker_singleton(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that lazily creates ``factory(*args)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_instance


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the raw bytes of ``values``, split at ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_ranges_by_size(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into index ranges totalling about ``target_size`` each, given :func:`lengths_to_offsets` output."""
    split_points = np.searchsorted(
        offsets, np.arange(target_size, offsets[-1], target_size)
    )
    return pairwise(sorted({0, *split_points.tolist(), len(offsets) - 1}))


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``target_bytes`` of ``text`` each, to bound memory usage."""
    for batch in batches:
        if batch.num_rows:
            for start, end in chunk_ranges_by_size(
                to_bytes_and_offsets(batch["text"])[1], target_bytes
            ):
                yield batch.slice(start, end - start)


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def group_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each group of consecutive equal values."""
    is_group_start = np.ones(len(sorted_values), bool)
    is_group_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_group_start
