"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.schemas import Schema, to_ddl
from tillsight.sources.files import get_filesystem_and_path, qualify_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it.

    The Spark UI is disabled and unreferenced checkpoints are cleaned up, unless overridden in ``settings``.
    """
    builder = SparkSession.builder.appName("tillsight").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which survives executor loss.

    In local mode the setting is optional and defaults to a temporary directory. On a cluster
    it is required, because nodes do not share their temporary directories.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and current_dir.startswith(qualify_path(spark, configured_dir))
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="tillsight-")).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch path in the shared directory and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, path = get_filesystem_and_path(spark, temp_dir)
        fs.delete(path, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that several steps can read it without recomputing it."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to allow column pruning on large, line-level results."""
    return _materialize_as_parquet(
        frame, new_scratch_path(frame.sparkSession, "columns")
    )


@contextmanager
def temporary_columns(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpoint_to_parquet`, but delete the files on exit.

    Derived results must be materialized inside the ``with`` block.
    """
    with temporary_folder(frame.sparkSession, "columns") as temp_dir:
        yield _materialize_as_parquet(frame, temp_dir)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for steps whose cost depends on computation rather than data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model settings, using Arrow to avoid a Python task."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def _materialize_as_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
