"""Utilities for reading, writing and backfilling streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillsight.schemas import Schema, to_ddl
from tillsight.session import SHUFFLE_PARTITIONS_KEY, with_settings
from tillsight.sources.batch_store import Batch, BatchStore
from tillsight.sources.deliveries import (
    DEFAULT_DELIVERY_COUNT,
    assign_delivery_index,
    written_apart,
)
from tillsight.sources.files import create_marker, move

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Takes a streaming DataFrame and an output directory, and returns the writers to start.
StreamJob = Callable[[DataFrame, str], Sequence[DataStreamWriter]]


def read_stream(
    spark: SparkSession,
    input_path: str,
    schema: Schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_path`` and its subdirectories, oldest first."""
    rate_limit_options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(input_path)
    )


def create_store_writer(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, BatchStore, Batch], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that applies each micro-batch exactly once to the store at ``output_path`` using ``process_batch``."""

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch_df.sparkSession, output_path)
        batch_name = f"stream-{batch_id}"
        if batch_name in store.applied():
            # Spark only commits streaming state when the rows are consumed, even for a replayed batch.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.batch(batch_name) as batch:
            process_batch(batch_df, store, batch)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_once
    )
    return writer.option("checkpointLocation", f"{output_path}/_checkpoint")


def run(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Process the available data and stop, or keep running if ``trigger_interval`` (e.g. '1 minute') is set.

    State is stored off-heap in RocksDB unless the session configures another state store provider.
    ``state_partitions`` defaults to the session's shuffle partition count. The provider and
    partition count are fixed when a query first starts and cannot be changed on restart.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    if state_partitions:
        settings[SHUFFLE_PARTITIONS_KEY] = state_partitions
    queries = []
    try:
        # Each query copies the session configuration at startup.
        with with_settings(spark, settings):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
    return queries


def backfill(
    history_df: DataFrame,
    arrival_col: str,
    job: StreamJob,
    input_path: str,
    output_path: str,
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
    state_partitions: int | None = None,
) -> None:
    """Replay ``history_df`` in ``delivery_count`` deliveries split by ``arrival_col``, resuming ``job`` after each.

    ``input_path`` must be on the same file system as the shared directory. After the backfill,
    the job can continue processing new files from ``input_path``.
    """
    spark = history_df.sparkSession
    with written_apart(
        history_df.withColumn(
            "delivery", assign_delivery_index(history_df, arrival_col, delivery_count)
        ),
        "delivery",
    ) as partition_paths:
        create_marker(spark, f"{input_path}/_backfilled")
        writers = job(
            read_stream(spark, input_path, dict(history_df.dtypes)), output_path
        )
        for delivery_index in map(str, range(delivery_count)):
            if delivery_index in partition_paths:
                move(
                    spark,
                    partition_paths[delivery_index],
                    f"{input_path}/backfill-{delivery_index}",
                )
            run(spark, writers, state_partitions=state_partitions)
