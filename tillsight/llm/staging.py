"""Materialize corpus-sized intermediate tables on shared storage for only as long as they are needed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillsight.session import new_scratch_path, temporary_folder, with_settings

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` on shared storage so it survives executor loss, and clean up its shuffle files."""
    return _materialize_to_parquet(
        frame, new_scratch_path(frame.sparkSession, "staged")
    )


@contextmanager
def staged_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`staged`, but delete the table on exit. Stage any derived DataFrames before leaving the block."""
    with temporary_folder(frame.sparkSession, "staged") as path:
        yield _materialize_to_parquet(frame, path)


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    with with_settings(spark, {_SHUFFLE_CLEANUP_CONFIG_KEY: True}):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
