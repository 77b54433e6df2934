"""Jobs that ingest landed lines, workbooks and CSV exports into the clean transactions table."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillsight.functions.rounding import money_sum
from tillsight.operators.cleaning import (
    first_failed_rule,
    is_valid,
    line_revenue,
    validation_counts,
)
from tillsight.plans.outputs import CLEAN_TRANSACTIONS, write_quarantine, write_report
from tillsight.schemas import LINE_SCHEMA
from tillsight.session import (
    checkpoint,
    checkpoint_to_parquet,
    create_small_dataframe,
    temporary_columns,
)
from tillsight.sources.batch_store import BatchStore, StoredTable
from tillsight.sources.csv_exports import (
    select_csv_lines,
    malformed_records,
    read_csv_exports,
)
from tillsight.sources.tables import MissingInputError, write_table
from tillsight.sources.workbooks import (
    is_workbook_or_archive,
    read_workbooks,
    select_unreadable_workbooks,
    select_workbook_lines,
)

log = logging.getLogger(__name__)

INGESTED_LINES = StoredTable("transactions", LINE_SCHEMA)
FILE_LEDGER = StoredTable(
    "file_ledger",
    {
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "status": "string",
        "workbooks": "int",
        "raw_lines": "bigint",
        "valid_lines": "bigint",
    },
)


def ingest_lines(lines: DataFrame, output: str, num_malformed: int = 0) -> DataFrame:
    """Validate typed lines, write a validation report and overwrite the clean transactions table.

    ``num_malformed`` is the number of source records that failed to parse, used only for reporting.
    Validation counts are observed during the write, so ``lines`` is scanned only once.
    """
    observation = Observation()
    observed_lines = lines.withColumn("fault", first_failed_rule()).observe(
        observation, *validation_counts()
    )
    stored = write_table(
        observed_lines.filter(is_valid()).drop("fault"),
        f"{output}/{CLEAN_TRANSACTIONS}",
    )
    counts = observation.get
    counts |= {
        "malformed_records": num_malformed,
        "raw_records": counts["raw_lines"] + num_malformed,
    }
    schema = dict.fromkeys(counts, "bigint") | {"removed_share": "double"}
    write_report(
        create_small_dataframe(lines.sparkSession, [counts.values()], schema),
        output,
        "validation",
    )
    log.info(
        "%d raw records: %d malformed, %d removed (%.1f%% of the lines), %d valid",
        counts["raw_records"],
        num_malformed,
        counts["removed_lines"],
        100 * (counts["removed_share"] or 0),
        counts["valid_lines"],
    )
    return stored


def decode_workbooks(files: DataFrame, output: str) -> DataFrame:
    """Decode and checkpoint the workbooks, report unreadable files, and fail if none is readable."""
    decoded = checkpoint_to_parquet(read_workbooks(files))
    _report_unreadable(decoded, output)
    return decoded


def ingest_workbooks(files: DataFrame, output: str) -> DataFrame:
    """Ingest the first sheet of every standalone or zipped workbook, and return the clean table."""
    with temporary_columns(read_workbooks(files)) as decoded:
        return _ingest_decoded(decoded, output)


def ingest_all_sheets(files: DataFrame, output: str) -> DataFrame:
    """Ingest every sheet of every workbook, and return raw and valid line counts and revenue per sheet."""
    with temporary_columns(read_workbooks(files, all_sheets=True)) as decoded:
        _ingest_decoded(decoded, output)
        return write_report(_sheet_totals(decoded), output, "sheets")


def ingest_csv_exports(files: DataFrame, output: str) -> DataFrame:
    """Ingest CSV exports, quarantining malformed records, and return the clean table with ``file_name``."""
    with temporary_columns(read_csv_exports(files)) as records:
        malformed = write_quarantine(
            malformed_records(records), output, "malformed_records"
        )
        return ingest_lines(select_csv_lines(records), output, malformed.count())


def ingest_new_workbooks(files: DataFrame, store: BatchStore) -> DataFrame:
    """Append valid lines from files whose names are not yet in the ledger, and return the ledger.

    Lines and ledger entries are committed atomically, so an interrupted run is safe to retry.
    """
    unprocessed = files.select("file_name", "received_at").join(
        store.read(FILE_LEDGER), "file_name", "left_anti"
    )
    new_files = checkpoint(unprocessed)
    num_files, min_received_at = new_files.agg(
        F.count("*"), F.min("received_at").cast("string")
    ).first()
    log.info("%d new files", num_files)
    if num_files:
        # Filtering on received_at lets the directory scan skip older files without opening them.
        recent_files = files.filter(
            F.col("received_at")
            >= F.lit(min_received_at).cast(files.schema["received_at"].dataType)
        )
        workbooks = read_workbooks(
            recent_files.join(new_files, "file_name", "left_semi")
        )
        with temporary_columns(workbooks) as decoded, store.batch(
            f"delivery-{len(store.applied())}"
        ) as batch:
            batch.write(
                INGESTED_LINES, select_workbook_lines(decoded).filter(is_valid())
            )
            batch.write(FILE_LEDGER, _build_ledger_entries(new_files, decoded))
    return store.read(FILE_LEDGER)


def _ingest_decoded(decoded: DataFrame, output: str) -> DataFrame:
    _report_unreadable(decoded, output)
    return ingest_lines(select_workbook_lines(decoded).select(*LINE_SCHEMA), output)


def _report_unreadable(decoded: DataFrame, output: str) -> None:
    """Report unreadable files, and raise ``MissingInputError`` if no workbook is readable."""
    write_report(select_unreadable_workbooks(decoded), output, "unreadable_files")
    num_sheet_rows, num_unreadable = decoded.agg(
        F.count("sheet_no"), F.count("error")
    ).first()
    if num_unreadable:
        log.warning(
            "Skipped %d unreadable files; see reports/unreadable_files in %s",
            num_unreadable,
            output,
        )
    if not num_sheet_rows:
        raise MissingInputError("There is no readable .xlsx workbook among the files")


def _sheet_totals(decoded: DataFrame) -> DataFrame:
    return (
        decoded.filter(F.col("sheet_no").isNotNull())
        .groupBy("file_name", "member", "sheet_no", "sheet_name")
        .agg(
            F.count("row_no").alias("raw_lines"),
            F.count_if(is_valid()).alias("valid_lines"),
            money_sum(F.when(is_valid(), line_revenue())).alias("revenue"),
        )
    )


def _build_ledger_entries(new_files: DataFrame, decoded: DataFrame) -> DataFrame:
    file_stats = (
        decoded.filter(F.col("error").isNull())
        .groupBy("file_name")
        .agg(
            F.count_distinct("member").alias("workbooks"),
            F.count("row_no").alias("raw_lines"),
            F.count_if(is_valid()).alias("valid_lines"),
        )
    )
    status = (
        F.when(~is_workbook_or_archive(), "ignored")
        .when(F.col("workbooks") > 0, "loaded")
        .otherwise("unreadable")
    )
    return (
        new_files.join(file_stats, "file_name", "left")
        .fillna(0)
        .withColumn("status", status)
    )
