"""Streaming jobs that validate and aggregate incoming invoice lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.functions.dates import days
from tillsight.operators.cleaning import clean_transactions, is_valid, rejected_lines
from tillsight.operators.joins import null_safe_join
from tillsight.schemas import LANDED_LINE_SCHEMA, LINE_REVENUE_TYPE, MONEY_TYPE
from tillsight.session import checkpoint
from tillsight.sources.batch_store import Batch, BatchStore, StoredTable
from tillsight.sources.tables import read_table
from tillsight.streaming.runner import create_store_writer

CLEAN_LINES = "clean_lines"
QUARANTINED_LINES = "quarantined_lines"
LATE_LINES = "late_lines"

VALIDATION_COUNTS = StoredTable(
    "validation_counts",
    {
        "load_day": "date",
        "raw_lines": "bigint",
        "valid_lines": "bigint",
        "removed_lines": "bigint",
        "removed_share": "double",
        "late_lines": "bigint",
    },
    ("load_day",),
)
DAILY_REVENUE = StoredTable(
    "daily_revenue",
    {
        "sale_day": "date",
        "country": "string",
        "n_lines": "bigint",
        "revenue": MONEY_TYPE,
        "customers": "bigint",
    },
    ("sale_day", "country"),
    clustered_by="sale_day",
)
DAILY_BUYERS = StoredTable(
    "daily_buyers",
    {"sale_day": "date", "country": "string", "customer_id": "string"},
    clustered_by="sale_day",
)


def clean_lines(lines: DataFrame, output: str) -> list[DataStreamWriter]:
    """Append valid lines to the clean table and quarantine invalid lines with their first ``fault``."""
    return [
        _create_append_writer(clean_transactions(lines), output, CLEAN_LINES),
        _create_append_writer(rejected_lines(lines), output, QUARANTINED_LINES),
    ]


def read_clean_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the clean table written by :func:`clean_lines`."""
    return read_table(
        spark,
        f"{output}/{CLEAN_LINES}",
        {**LANDED_LINE_SCHEMA, "revenue": LINE_REVENUE_TYPE},
    )


def validation_counts(lines: DataFrame, output: str) -> list[DataStreamWriter]:
    """Count raw, valid and removed lines per load day, plus valid lines loaded over a day after the sale."""
    raw_count = F.count("*")
    valid_count = F.count_if(is_valid())
    counts = lines.groupBy(F.to_date("loaded_at").alias("load_day")).agg(
        raw_count.alias("raw_lines"),
        valid_count.alias("valid_lines"),
        (raw_count - valid_count).alias("removed_lines"),
        ((raw_count - valid_count) / raw_count).alias("removed_share"),
        F.count_if(is_valid() & (_arrival_delay() > days(1))).alias("late_lines"),
    )
    return [
        create_store_writer(
            counts,
            output,
            lambda updates, _, batch: batch.write(VALIDATION_COUNTS, updates),
            "update",
        )
    ]


def daily_revenue(
    lines: DataFrame, output: str, lateness_days: int = 7
) -> list[DataStreamWriter]:
    """Maintain line counts, revenue and exact distinct buyer counts per day and country.

    Files may arrive out of order. Valid lines that are undated, or loaded more than ``lateness_days``
    after the sale, go to a late-data table. A watermark would also drop on-time lines from a delayed
    file, so buyers are instead tracked in a table clustered by day. Each batch reads only the days
    it affects.
    """

    def upsert_daily_totals(
        batch_df: DataFrame, store: BatchStore, batch: Batch
    ) -> None:
        buyer_key = list(DAILY_BUYERS.schema)
        revenue_key = DAILY_REVENUE.key
        aggregations = F.count("*").alias("n_lines"), F.sum("revenue").alias("revenue")
        sales = checkpoint(batch_df.groupBy(*buyer_key).agg(*aggregations))
        buyers = sales.select(*buyer_key)
        stored_buyers = store.lookup(DAILY_BUYERS, buyers)
        new_buyers = batch.write(
            DAILY_BUYERS, null_safe_join(buyers, stored_buyers, buyer_key, "left_anti")
        )
        totals = (
            store.lookup(DAILY_REVENUE, sales.select(*revenue_key))
            .unionByName(sales, allowMissingColumns=True)
            .unionByName(
                new_buyers.withColumn("customers", F.lit(1)), allowMissingColumns=True
            )
            .groupBy(*revenue_key)
            .agg(
                *[
                    F.sum(metric).alias(metric)
                    for metric in ("n_lines", "revenue", "customers")
                ]
            )
        )
        batch.write(DAILY_REVENUE, totals)

    valid_lines = clean_transactions(lines)
    is_on_time = F.coalesce(_arrival_delay() <= days(lateness_days), F.lit(False))
    on_time_lines = valid_lines.filter(is_on_time).withColumn(
        "sale_day", F.to_date("invoice_date")
    )
    on_time_lines = on_time_lines.select(*DAILY_BUYERS.schema, "revenue")
    return [
        create_store_writer(on_time_lines, output, upsert_daily_totals),
        _create_append_writer(valid_lines.filter(~is_on_time), output, LATE_LINES),
    ]


def _arrival_delay() -> Column:
    return F.col("loaded_at") - F.col("invoice_date")


def _create_append_writer(
    stream: DataFrame, output: str, table: str
) -> DataStreamWriter:
    options = {
        "path": f"{output}/{table}",
        "checkpointLocation": f"{output}/_checkpoint_{table}",
    }
    return stream.writeStream.format("parquet").options(**options)
