"""Queries that ingest and validate raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning
from tillsight.plans import ingest
from tillsight.queries.inputs import raw_lines, valid_lines
from tillsight.schemas import LANDED_LINE_SCHEMA, LINE_SCHEMA
from tillsight.session import new_scratch_path
from tillsight.sources.batch_store import BatchStore
from tillsight.sources.csv_exports import (
    read_csv_headers,
    select_csv_lines,
    read_csv_exports,
)
from tillsight.sources.deliveries import DEFAULT_DELIVERY_COUNT, assign_delivery_index
from tillsight.sources.headers import summarize_header_usage
from tillsight.sources.tables import read_input
from tillsight.sources.workbooks import (
    read_workbooks,
    read_workbook_headers,
    select_workbook_lines,
)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each standalone or zipped workbook as typed raw lines with lineage columns."""
    decoded_df = ingest.decode_workbooks(
        read_input(spark, data_dir, "workbook_files"), new_scratch_path(spark, "scan")
    )
    return select_workbook_lines(decoded_df).select(
        "file_name", "member", "row_no", *LINE_SCHEMA
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean transactions table from the first sheet of each workbook."""
    return ingest.ingest_workbooks(
        read_input(spark, data_dir, "workbook_files"), new_scratch_path(spark, "ingest")
    )


def ingest_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every sheet and report, per sheet, what a first-sheet-only load would miss."""
    return ingest.ingest_all_sheets(
        read_input(spark, data_dir, "workbook_files"), new_scratch_path(spark, "ingest")
    )


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean transactions table from the CSV exports, including each line's source file."""
    return ingest.ingest_csv_exports(
        read_input(spark, data_dir, "csv_exports"), new_scratch_path(spark, "ingest")
    )


def ingest_new_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental ingest of the landing directory after each delivery and return the file ledger."""
    store = BatchStore(spark, new_scratch_path(spark, "ledger"))
    files_df = read_input(spark, data_dir, "workbook_files")
    delivery_index = assign_delivery_index(files_df, "received_at")
    for latest_index in range(DEFAULT_DELIVERY_COUNT):
        ingest.ingest_new_workbooks(
            files_df.filter(delivery_index <= latest_index), store
        )
    return store.read(ingest.FILE_LEDGER)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each header variant in the source files and the field it maps to, to detect schema drift."""
    return summarize_header_usage(
        read_workbook_headers(read_input(spark, data_dir, "workbook_files")),
        read_csv_headers(read_input(spark, data_dir, "csv_exports")),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw lines from the web shop, workbooks and CSV exports."""
    batches_by_source = {
        "landed": read_input(spark, data_dir, "invoice_lines"),
        "workbook": select_workbook_lines(
            read_workbooks(read_input(spark, data_dir, "workbook_files"))
        ),
        "csv": select_csv_lines(
            read_csv_exports(read_input(spark, data_dir, "csv_exports"))
        ),
    }
    return cleaning.union_batches(batches_by_source).select(
        "source", "file_name", *LANDED_LINE_SCHEMA
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed lines with revenue, excluding anonymous, returned, zero-price and cancelled lines."""
    return valid_lines(spark, data_dir)


def ingest_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean transactions Parquet table from the landed lines and read it back."""
    return ingest.ingest_lines(
        raw_lines(spark, data_dir), new_scratch_path(spark, "ingest")
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed lines that fail validation, each with the first rule it violates."""
    return cleaning.rejected_lines(read_input(spark, data_dir, "invoice_lines"))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed lines rejected by each validation rule."""
    return cleaning.validation_report(raw_lines(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate (invoice, stock_code) keys among the valid lines."""
    return cleaning.key_violations(valid_lines(spark, data_dir).select(*LINE_SCHEMA))
