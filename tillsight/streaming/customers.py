"""Streaming jobs that maintain per-customer aggregates. They use no watermark, so late data is never dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.defaults import CHURN_WINDOW_DAYS
from tillsight.functions.dates import days, get_max_timestamp, full_days_between
from tillsight.functions.rounding import money_sum
from tillsight.operators.cleaning import clean_transactions, filter_dated_lines
from tillsight.operators.features import with_churn, with_recency
from tillsight.schemas import MONEY_TYPE
from tillsight.sources.batch_store import Batch, BatchStore, StoredTable
from tillsight.streaming.dedup import deduplicate_within_arrow_batches
from tillsight.streaming.runner import create_store_writer

RUNNING_TOTALS = StoredTable(
    "running_totals",
    {
        "customer_id": "string",
        "frequency": "bigint",
        "monetary": MONEY_TYPE,
        "first_purchase": "timestamp_ntz",
        "last_purchase": "timestamp_ntz",
    },
    ("customer_id",),
)
ACTIVITY_SPELLS = StoredTable(
    "activity_spells",
    {
        "customer_id": "string",
        "spell_start": "timestamp_ntz",
        "spell_end": "timestamp_ntz",
        "n_lines": "bigint",
        "revenue": MONEY_TYPE,
    },
    ("customer_id",),
)


def running_totals(lines: DataFrame, output: str) -> list[DataStreamWriter]:
    """Upsert the distinct invoice count, spend, and first and last purchase of each customer a batch changes."""
    valid_lines = clean_transactions(lines)
    new_invoices = deduplicate_within_arrow_batches(
        valid_lines.select("customer_id", "invoice")
    ).dropDuplicates()
    totals = (
        valid_lines.select("customer_id", "revenue", "invoice_date")
        .unionByName(new_invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.count("invoice").alias("frequency"),
            money_sum("revenue").alias("monetary"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )
    return [
        create_store_writer(
            totals,
            output,
            lambda updates, _, batch: batch.write(RUNNING_TOTALS, updates),
            "update",
        )
    ]


def read_running_rfm(
    store: BatchStore, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Read the :func:`running_totals` table and add recency and churn, which change even for inactive customers."""
    customers = with_recency(
        store.read(RUNNING_TOTALS).filter(F.col("last_purchase").isNotNull())
    )
    return with_churn(
        customers.select("customer_id", "recency", *list(RUNNING_TOTALS.schema)[1:]),
        window_days,
    )


def activity_spells(
    lines: DataFrame, output: str, window_days: int = CHURN_WINDOW_DAYS
) -> list[DataStreamWriter]:
    """Sessionize each customer's purchases into activity spells with gaps of at most ``window_days`` full days.

    Each batch is aggregated by customer and day, then merged with those customers' stored spells,
    so a late-arriving line can extend a spell or merge two.
    """

    def upsert_spells(batch_df: DataFrame, store: BatchStore, batch: Batch) -> None:
        daily_activity = batch_df.groupBy("customer_id", F.to_date("invoice_date")).agg(
            F.min("invoice_date").alias("spell_start"),
            F.max("invoice_date").alias("spell_end"),
            F.count("*").alias("n_lines"),
            money_sum("revenue").alias("revenue"),
        )
        stored_spells = store.lookup(ACTIVITY_SPELLS, batch_df.select("customer_id"))
        batch.write(
            ACTIVITY_SPELLS,
            _merge_intervals(
                daily_activity.select(*ACTIVITY_SPELLS.schema).unionByName(
                    stored_spells
                ),
                window_days,
            ),
        )

    sales = filter_dated_lines(clean_transactions(lines)).select(
        "customer_id", "invoice_date", "revenue"
    )
    return [create_store_writer(sales, output, upsert_spells)]


def read_activity_spells(
    store: BatchStore, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Read the :func:`activity_spells` table and add a ``churned`` flag.

    A spell is churned if it ended at least ``window_days`` days before the latest purchase in the table.
    """
    spells = store.read(ACTIVITY_SPELLS)
    return spells.withColumn(
        "churned",
        F.col("spell_end") + days(window_days)
        <= get_max_timestamp(spells, "spell_end"),
    )


def _merge_intervals(intervals: DataFrame, window_days: int) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("spell_start")
    previous_max_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_silence",
            full_days_between(previous_max_end, F.col("spell_start")) > window_days,
        )
        .withColumn("spell_no", F.count_if("after_silence").over(customer_window))
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("n_lines").alias("n_lines"),
            money_sum("revenue").alias("revenue"),
        )
    )
