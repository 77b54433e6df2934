"""Read and write Parquet and JSON tables."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillsight.schemas import INPUT_SCHEMAS, Schema, to_ddl
from tillsight.sources.files import modified_at, reads_from


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing or incomplete."""


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or folder."""
    if modified_at(spark, location) is None:
        raise MissingInputError(f"There is no table at {location}")
    return spark.read.schema(to_ddl(schema)).parquet(location)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def read_validated_table(
    spark: SparkSession, location: str, required_schema: Schema
) -> DataFrame:
    """Read all columns of an external table, casting those in ``required_schema`` to their declared types.

    Fails if a required column is missing, whereas reading with an explicit schema would fill it with nulls.
    """
    if modified_at(spark, location) is None:
        raise MissingInputError(f"There is no table at {location}")
    df = spark.read.parquet(location)
    if missing := [name for name in required_schema if name not in df.columns]:
        raise MissingInputError(
            f"The table at {location} lacks the columns {', '.join(missing)}"
        )
    return df.withColumns(
        {name: df[name].cast(sql_type) for name, sql_type in required_schema.items()}
    )


def write_table(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    _create_overwrite_writer(frame, location).parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def write_partitions(
    frame: DataFrame, location: str, column: str, *, keep_others: bool
) -> DataFrame:
    """Write a Parquet table partitioned by ``column`` and read back the whole table.

    ``keep_others`` enables dynamic partition overwrite, which preserves partitions absent from ``frame``.
    """
    mode = "dynamic" if keep_others else "static"
    _create_overwrite_writer(frame, location).option(
        "partitionOverwriteMode", mode
    ).partitionBy(column).parquet(location)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(location)
        .select(*frame.columns)
    )


def write_json(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite a UTF-8 JSON Lines table, including null fields, and read it back."""
    _create_overwrite_writer(frame, location).json(
        location, encoding="UTF-8", ignoreNullFields=False
    )
    return frame.sparkSession.read.schema(frame.schema).json(location)


def get_completion_time(spark: SparkSession, location: str) -> int | None:
    """Return the ``_SUCCESS`` marker's modification time in epoch milliseconds, or ``None`` if it is missing."""
    return modified_at(spark, f"{location}/_SUCCESS")


def check_not_overwriting_input(frame: DataFrame, location: str) -> None:
    """Fail if ``frame`` reads from the table being overwritten, since Spark would delete the input first."""
    if modified_at(frame.sparkSession, location) is not None and reads_from(
        frame, location
    ):
        raise ValueError(
            f"{location} is both read and overwritten; choose another output folder"
        )


def _create_overwrite_writer(frame: DataFrame, location: str) -> DataFrameWriter:
    check_not_overwriting_input(frame, location)
    return frame.write.mode("overwrite")
