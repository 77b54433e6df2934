"""Read CSV exports whose headers differ from file to file.

Spark's CSV reader applies one column order to all files, so records and fields are parsed with
column expressions instead. Records are repartitioned in chunks, so a large export is parsed and
cast across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.schemas import LINE_SCHEMA
from tillsight.session import get_parallelism
from tillsight.sources.headers import find_field_positions, cast_line_fields

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
# An improperly quoted field ends at the next comma or line break, so malformed quoting
# does not corrupt subsequent records.
_ANY_FIELD = rf"(?>{_QUOTED_FIELD}(?![^,\r\n])|[^,\r\n]*+)"
_VALID_FIELD = rf'(?>{_QUOTED_FIELD}|[^",\r\n]*+)'
_RECORD = rf"(?=[^\r\n]){_ANY_FIELD}(?:,{_ANY_FIELD})*+"
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"

_CHUNK_RECORDS = 5_000


def read_csv_exports(files: DataFrame) -> DataFrame:
    """Return one row per data record, with ``file_name``, ``malformed`` and the typed line fields.

    ``malformed`` holds the raw record if its quoting is invalid or its field count differs from
    the header's, and is null otherwise.
    """
    chunk_starts = F.sequence(F.lit(2), F.size("records"), F.lit(_CHUNK_RECORDS))
    slices = F.transform(
        chunk_starts, lambda start: F.slice("records", start, _CHUNK_RECORDS)
    )
    chunks = (
        _split_records(files)
        .select(
            "file_name",
            F.size("header").alias("width"),
            find_field_positions("header").alias("at"),
            F.when(F.size("records") > 1, slices).alias("slices"),
        )
        .select("file_name", "width", "at", F.explode_outer("slices").alias("chunk"))
        .repartition(get_parallelism(files.sparkSession))
    )
    records = chunks.select(
        "file_name", "width", "at", F.explode_outer("chunk").alias("record")
    )
    records = records.filter(F.col("record").isNotNull()).withColumn(
        "cells", _split_raw_fields(F.col("record"))
    )
    is_well_formed = (F.size("cells") == F.col("width")) & F.col("record").rlike(
        _VALID_RECORD
    )
    return (
        records.withColumn("malformed", F.when(~is_well_formed, F.col("record")))
        .withColumns(
            {
                field: _unquote_field(F.get("cells", F.col("at")[field]))
                for field in LINE_SCHEMA
            }
        )
        .withColumns(cast_line_fields(F.col))
        .select("file_name", "malformed", *LINE_SCHEMA)
    )


def select_csv_lines(records: DataFrame) -> DataFrame:
    """Return the well-formed rows from :func:`read_csv_exports`."""
    return records.filter(F.col("malformed").isNull()).drop("malformed")


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed rows from :func:`read_csv_exports` as ``file_name`` and ``record``."""
    return records.select("file_name", F.col("malformed").alias("record")).filter(
        F.col("record").isNotNull()
    )


def read_csv_headers(files: DataFrame) -> DataFrame:
    """Return the ``header`` array of each export, or null for an empty file."""
    return _split_records(files).select("file_name", "header")


def _split_records(files: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("content").cast("string"), _BYTE_ORDER_MARK, "")
    file_records = files.select(
        "file_name", F.regexp_extract_all(text, F.lit(_RECORD), 0).alias("records")
    )
    return file_records.withColumn(
        "header", F.transform(_split_raw_fields(F.get("records", 0)), _unquote_field)
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_ANY_FIELD}),"), 1
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
