"""Split a stored table into consecutive deliveries to backfill an incremental or streaming job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import temporary_folder, with_settings
from tillsight.sources.files import list_names

DEFAULT_DELIVERY_COUNT = 3

# Concurrent writers avoid sorting each task's rows by partition, but each open file buffers a row group.
_MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 8 * 2**20


def assign_delivery_index(
    table: DataFrame, arrival: str, count: int = DEFAULT_DELIVERY_COUNT
) -> Column:
    """Return each row's zero-based index among ``count`` equal-width buckets of ``arrival``.

    ``arrival`` must be a non-null temporal or numeric column.
    """
    start, end = table.agg(F.min(arrival), F.max(arrival)).first()
    boundaries = (
        []
        if start is None
        else [start + (end - start) * index // count for index in range(1, count)]
    )
    conditions = [
        F.col(arrival) >= F.lit(str(boundary)).cast(table.schema[arrival].dataType)
        for boundary in boundaries
    ]
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


@contextmanager
def deliveries(
    table: DataFrame, arrival: str, count: int = DEFAULT_DELIVERY_COUNT
) -> Iterator[list[DataFrame]]:
    """Yield a list with one DataFrame per :func:`assign_delivery_index` bucket, in order.

    Rows are copied in a single pass to temporary files, which are deleted on exit.
    """
    reader = table.sparkSession.read.schema(table.schema)
    indexes = map(str, range(count))
    with written_apart(
        table.withColumn("delivery", assign_delivery_index(table, arrival, count)),
        "delivery",
    ) as paths:
        yield [
            reader.parquet(paths[index]) if index in paths else table.limit(0)
            for index in indexes
        ]


@contextmanager
def written_apart(table: DataFrame, column: str) -> Iterator[dict[str, str]]:
    """Write ``table`` partitioned by ``column`` and yield a mapping of partition value to path.

    All partitions are written in a single pass and deleted on exit.
    """
    with temporary_folder(table.sparkSession, "deliveries") as root:
        with with_settings(
            table.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES},
        ):
            table.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
                column
            ).parquet(root)
        partition_dirs = [
            name
            for name in list_names(table.sparkSession, root)
            if name.startswith(f"{column}=")
        ]
        yield {name.partition("=")[2]: f"{root}/{name}" for name in partition_dirs}
