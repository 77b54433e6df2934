"""Publish tables to the SQL catalog for analysts. Without a metastore, registrations last only for the session."""

import posixpath
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillsight.schemas import Schema, to_ddl
from tillsight.sources.files import modified_at, move
from tillsight.sources.tables import check_not_overwriting_input


class PublishSpec(NamedTuple):
    """New contents for the external table ``name``. ``schema`` can declare narrower types than the DataFrame's."""

    frame: DataFrame
    name: str
    location: str
    schema: Schema | None = None


def publish_table(
    df: DataFrame, name: str, location: str, schema: Schema | None = None
) -> DataFrame:
    """Publish a single table. See :func:`publish_tables`."""
    return publish_tables(df.sparkSession, [PublishSpec(df, name, location, schema)])[
        name
    ]


def publish_tables(
    spark: SparkSession, specs: Sequence[PublishSpec]
) -> dict[str, DataFrame]:
    """Create or overwrite the given tables and return them keyed by name.

    All tables are first written to staging directories next to their locations, so a failed write leaves every
    table unchanged. The directories are then swapped in, and the old contents are kept under ``_replaced``.
    Each table is pointed at its specified location; files at any previous location are left in place.
    """
    release_id = uuid.uuid4().hex[:12]
    resolved_specs = [
        spec._replace(schema=spec.schema or dict(spec.frame.dtypes)) for spec in specs
    ]
    for df, name, location, schema in resolved_specs:
        check_not_overwriting_input(df, location)
        if spark.catalog.tableExists(_quote_identifier(name)) and spark.table(
            _quote_identifier(name)
        ).columns != list(schema):
            raise ValueError(f"The table {name} already exists with other columns")
        cast_cols = [
            df[column].cast("string" if "char(" in sql_type else sql_type)
            for column, sql_type in schema.items()
        ]
        df.select(*cast_cols).write.parquet(
            _build_release_path(location, "_incoming", release_id)
        )
    for _, name, location, schema in resolved_specs:
        if modified_at(spark, location) is not None:
            move(
                spark, location, _build_release_path(location, "_replaced", release_id)
            )
        move(spark, _build_release_path(location, "_incoming", release_id), location)
        quoted_location = "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({to_ddl(schema)}) USING parquet LOCATION {quoted_location}"
        )
        spark.sql(
            f"ALTER TABLE {_quote_identifier(name)} SET LOCATION {quoted_location}"
        )
    return {spec.name: spark.table(_quote_identifier(spec.name)) for spec in specs}


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _build_release_path(location: str, subdir: str, release_id: str) -> str:
    parent, name = posixpath.split(location.rstrip("/"))
    return posixpath.join(parent, subdir, f"{name}-{release_id}")
