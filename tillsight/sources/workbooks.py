"""Read standalone and zipped sales workbooks into one DataFrame of invoice lines.

Archives are extracted first and their workbooks repartitioned, so a large archive is decoded across
many tasks. Python only extracts the cell text; Spark maps the headers and casts the values.
"""

import io
import zipfile
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.functions.parsing import parse_day_serial
from tillsight.schemas import LINE_SCHEMA
from tillsight.session import get_parallelism
from tillsight.sources import xlsx
from tillsight.sources.headers import find_field_positions, cast_line_fields

WORKBOOK_SUFFIX = ".xlsx"
ARCHIVE_SUFFIX = ".zip"

_CHUNK_ROWS = 5_000
_WORKBOOK_SCHEMA = "file_name string, member string, error string, content binary"
_CHUNK_SCHEMA = (
    "file_name string, member string, error string, sheet_no int, sheet_name string, header array<string>, "
    "records array<struct<row_no:int, cells:array<string>, numeric:array<int>>>"
)


def is_workbook_or_archive() -> Column:
    """Return whether ``file_name`` has a workbook or archive extension."""
    return F.col("file_name").endswith(WORKBOOK_SUFFIX) | F.col("file_name").endswith(
        ARCHIVE_SUFFIX
    )


def read_workbooks(files: DataFrame, *, all_sheets: bool = False) -> DataFrame:
    """Decode the first sheet, or every sheet, of each workbook in ``files``.

    Returns one row per non-empty data row, with its source metadata (``file_name``, ``member``,
    ``sheet_no``, ``sheet_name``, ``row_no``) and the typed line fields. To avoid silently dropping
    input, a sheet without data produces one row with a null ``row_no``, and an unreadable workbook
    or archive produces one row with its ``error``.
    """
    chunks = _decode_workbooks(
        _extract_workbooks(files),
        sheet_count=None if all_sheets else 1,
        with_records=True,
    )
    metadata_cols = ["file_name", "member", "error", "sheet_no", "sheet_name"]
    rows = chunks.withColumn("at", find_field_positions("header")).select(
        *metadata_cols, "at", F.inline_outer("records")
    )
    fields = cast_line_fields(lambda field: F.get("cells", F.col("at")[field]))
    date_index = F.col("at.invoice_date")
    fields["invoice_date"] = F.when(
        F.array_contains("numeric", date_index),
        parse_day_serial(F.get("cells", date_index)),
    ).otherwise(fields["invoice_date"])
    return rows.withColumns(fields).select(*metadata_cols, "row_no", *LINE_SCHEMA)


def select_workbook_lines(decoded: DataFrame) -> DataFrame:
    """Return the invoice line rows from :func:`read_workbooks`."""
    return decoded.where(F.col("row_no").isNotNull()).drop("error")


def select_unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the files and archive members that :func:`read_workbooks` could not read, with their errors."""
    return decoded.where(F.col("error").isNotNull()).select(
        "file_name", "member", "error"
    )


def read_workbook_headers(files: DataFrame) -> DataFrame:
    """Return the ``header`` array of each readable workbook's first sheet."""
    chunks = _decode_workbooks(
        _extract_workbooks(files), sheet_count=1, with_records=False
    )
    return chunks.where(F.col("error").isNull()).select("file_name", "member", "header")


def _extract_workbooks(files: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_WORKBOOK_SCHEMA))

    def extract_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                for member in _iter_archive_members(content.as_py()):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_name": name.as_py(), **member}], schema
                    )

    files = files.select("file_name", "content")
    standalone = files.where(F.col("file_name").endswith(WORKBOOK_SUFFIX)).withColumn(
        "member", F.lit("")
    )
    extracted = files.where(F.col("file_name").endswith(ARCHIVE_SUFFIX)).mapInArrow(
        extract_archives, _WORKBOOK_SCHEMA
    )
    workbooks = extracted.unionByName(standalone, allowMissingColumns=True)
    return workbooks.repartition(
        get_parallelism(files.sparkSession), "file_name", "member"
    )


def _iter_archive_members(content: bytes) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except xlsx.CORRUPT_FILE_ERRORS as error:
        yield {"member": "", "error": repr(error)}
        return
    for name in dict.fromkeys(archive.namelist()):
        if name.endswith(WORKBOOK_SUFFIX):
            try:
                yield {"member": name, "content": archive.read(name)}
            except xlsx.CORRUPT_FILE_ERRORS as error:
                yield {"member": name, "error": repr(error)}


def _decode_workbooks(
    workbooks: DataFrame, sheet_count: int | None, with_records: bool
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def decode_workbook(workbook: dict) -> list[pa.RecordBatch]:
        # Buffer all chunks before returning, so a corrupt workbook emits no partial data.
        content = workbook.pop("content")
        if workbook["error"] is None:
            try:
                chunks = _iter_sheet_chunks(content, sheet_count, with_records)
                return [
                    pa.RecordBatch.from_pylist([workbook | chunk], schema)
                    for chunk in chunks
                ]
            except xlsx.CORRUPT_FILE_ERRORS as error:
                workbook["error"] = repr(error)
        return [pa.RecordBatch.from_pylist([workbook], schema)]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from decode_workbook(batch.slice(index, 1).to_pylist()[0])

    return workbooks.mapInArrow(decode_batches, _CHUNK_SCHEMA)


def _iter_sheet_chunks(
    content: bytes, sheet_count: int | None, with_records: bool
) -> Iterator[dict]:
    for sheet_no, (name, rows) in enumerate(
        islice(xlsx.sheets(content), sheet_count), start=1
    ):
        _, header, _ = next(rows, (0, [], []))
        records = (row for row in rows if with_records and any(row[1]))
        chunks = iter(lambda: list(islice(records, _CHUNK_ROWS)), [])
        for chunk in chain([next(chunks, [])], chunks):
            yield {
                "sheet_no": sheet_no,
                "sheet_name": name,
                "header": header,
                "records": chunk,
            }
