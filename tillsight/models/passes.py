"""Repeated passes over cached rows: each task summarizes its Arrow batches, and Spark merges the summaries."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

Summary = TypeVar("Summary")

_SUMMARY_SCHEMA = StructType([StructField("summary", BinaryType())])
_FAN_IN = 32
_MAX_RECEIVED_BYTES = 256 * 2**20
_MIN_TASK_WORK = 100_000
_MAX_TASK_ROWS = 1_000_000
_MAX_STREAMED_ROWS = 5_000_000


def choose_num_partitions(
    spark: SparkSession,
    num_rows: int,
    num_fits: int = 1,
    max_rows: int = _MAX_TASK_ROWS,
) -> int:
    """Choose the partition count for passes that process every row for ``num_fits`` models.

    Targets one partition per core, with fewer if task overhead would dominate and more if one would exceed ``max_rows``.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows * num_fits / _MIN_TASK_WORK),
    )
    return max(parallelism, math.ceil(num_rows / max_rows), 2)


def choose_num_streamed_partitions(
    spark: SparkSession, num_rows: int, num_fits: int
) -> int:
    """Like :func:`choose_num_partitions`, for hundreds of short passes whose tasks hold one block of rows at a time.

    Each wave of tasks adds its overhead to every pass, so tasks are larger and fill whole waves.
    """
    required = choose_num_partitions(spark, num_rows, num_fits, _MAX_STREAMED_ROWS)
    cores = spark.sparkContext.defaultParallelism
    return required if required <= cores else cores * math.ceil(required / cores)


def reduce_batches(
    df: DataFrame,
    num_partitions: int,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    summary_bytes: int = 1,
) -> Summary | None:
    """Summarize each Arrow batch of ``df`` and merge the results. Return ``None`` if ``df`` is empty.

    ``num_partitions`` is the partition count of ``df`` and ``summary_bytes`` the maximum size of a summary.
    They set the ``treeAggregate`` depth so that a process receives a few dozen summaries, or fewer if
    their total size would exceed about 256 MB.
    """
    fan_in = min(_FAN_IN, max(2, _MAX_RECEIVED_BYTES // summary_bytes))
    depth = math.ceil(math.log2(max(num_partitions, 2)) / math.log2(fan_in))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_summaries = (summarize(batch) for batch in batches if batch.num_rows)
        yield pa.record_batch(
            {"summary": [pickle.dumps(reduce(combine, batch_summaries, None))]}
        )

    def combine(left: Summary | None, right: Summary | None) -> Summary | None:
        if left is None or right is None:
            return right if left is None else left
        return merge(left, right)

    summaries = df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA).rdd.map(
        lambda row: pickle.loads(row.summary)
    )
    return summaries.treeAggregate(None, combine, combine, depth)


def add_by_key(left: dict, right: dict) -> dict:
    """Merge two summaries that map keys to arrays of sums."""
    return (
        left
        | right
        | {key: left[key] + right[key] for key in left.keys() & right.keys()}
    )


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a column-major matrix with one row per record."""
    return np.stack([batch[column].to_numpy() for column in columns]).T


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances along the last axis, broadcasting the others; exactly 0 for equal points."""
    total = np.square(left[..., 0] - right[..., 0])
    for axis in range(1, left.shape[-1]):
        total += np.square(left[..., axis] - right[..., axis])
    return total


def uniform_draws(keys: np.ndarray, draw_no: int) -> np.ndarray:
    """Return a uniform value in (0, 1) per 64-bit row key (SplitMix64), deterministic across tasks and retries."""
    return ((_random_bits(keys, draw_no) >> np.uint64(12)) + 0.5) / 2**52


def is_sampled(keys: np.ndarray, draw_no: int, fraction: float) -> np.ndarray:
    """Return a mask of keys whose :func:`uniform_draws` value is below ``fraction``, without computing the floats."""
    if fraction >= 1:
        return np.ones(len(keys), bool)
    return _random_bits(keys, draw_no) < _sampling_threshold(fraction)


def unsampled_indices(
    keys: np.ndarray, draw_no: int, fractions: Sequence[float]
) -> Iterator[np.ndarray]:
    """Yield the indices of keys excluded by :func:`is_sampled` for each of ``fractions``. Keys are hashed once."""
    bits = _random_bits(keys, draw_no)
    return (
        np.flatnonzero(bits >= _sampling_threshold(fraction)) for fraction in fractions
    )


def _sampling_threshold(fraction: float) -> int:
    return math.ceil(fraction * 2**52 - 0.5) << 12


def _random_bits(keys: np.ndarray, draw_no: int) -> np.ndarray:
    state = keys.view(np.uint64) + np.uint64((draw_no + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    state ^= state >> np.uint64(31)
    return state
