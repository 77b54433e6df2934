"""Queries that backfill incremental and streaming tables from historical data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import incremental
from tillsight.session import new_scratch_path
from tillsight.sources.batch_store import BatchStore
from tillsight.sources.deliveries import deliveries
from tillsight.sources.tables import read_input
from tillsight.streaming import alerts, customers, insights, lines
from tillsight.streaming.runner import StreamJob, backfill

_ARRIVAL_COLUMNS = {
    "invoice_lines": "loaded_at",
    "prediction_log": "prediction_id",
    "insight_replies": "received_at",
}


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late, duplicate and corrected lines, keeping one row per invoice and product."""
    store = BatchStore(spark, new_scratch_path(spark, "transactions"))
    with deliveries(
        read_input(spark, data_dir, "invoice_lines"), "loaded_at"
    ) as batches:
        for batch_number, batch_df in enumerate(batches):
            incremental.merge_transactions(store, f"delivery-{batch_number}", batch_df)
    return store.read(incremental.TRANSACTIONS)


def upsert_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert served predictions into the CRM scores. Late-arriving rows never overwrite newer ones."""
    store = BatchStore(spark, new_scratch_path(spark, "scores"))
    incremental.initialize_scores(store, read_input(spark, data_dir, "customer_scores"))
    with deliveries(
        read_input(spark, data_dir, "prediction_log"), "prediction_id"
    ) as batches:
        for batch_number, batch_df in enumerate(batches):
            incremental.merge_scores(store, f"delivery-{batch_number}", batch_df)
    return store.read(incremental.SCORES)


def refresh_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the customer RFM table by quarter, without rereading processed lines."""
    store = BatchStore(spark, new_scratch_path(spark, "rfm"))
    return incremental.refresh_customer_rfm(
        store, read_input(spark, data_dir, "invoice_lines")
    )


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid lines as they arrive, quarantine invalid ones, and return the valid lines."""
    return lines.read_clean_lines(
        spark,
        _run_stream_backfill(spark, data_dir, "invoice_lines", lines.clean_lines).root,
    )


def stream_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and late-arriving lines per load date."""
    return _run_stream_backfill(
        spark, data_dir, "invoice_lines", lines.validation_counts
    ).read(lines.VALIDATION_COUNTS)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue and distinct customers by country, accepting lines up to seven days late."""
    return _run_stream_backfill(
        spark, data_dir, "invoice_lines", lines.daily_revenue
    ).read(lines.DAILY_REVENUE)


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's RFM measures and churn flag from the stream."""
    return customers.read_running_rfm(
        _run_stream_backfill(spark, data_dir, "invoice_lines", customers.running_totals)
    )


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases into activity spells, which end in churn after more than 90 inactive days."""
    return customers.read_activity_spells(
        _run_stream_backfill(
            spark, data_dir, "invoice_lines", customers.activity_spells
        )
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a customer's served churn probability rises above the high-risk threshold."""
    job = partial(
        alerts.risk_alerts, scores=read_input(spark, data_dir, "customer_scores")
    )
    return _run_stream_backfill(spark, data_dir, "prediction_log", job).read(
        alerts.RISK_ALERTS
    )


def stream_latest_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest well-formed report for each scope from the stream of replies."""
    return _run_stream_backfill(
        spark, data_dir, "insight_replies", insights.latest_insights
    ).read(insights.LATEST_INSIGHTS)


def _run_stream_backfill(
    spark: SparkSession, data_dir: str, table_name: str, job: StreamJob
) -> BatchStore:
    """Backfill a streaming job and return its output store.

    The stream stops after the backfill, so it needs only one state partition per core.
    """
    history_df = read_input(spark, data_dir, table_name)
    input_dir = new_scratch_path(spark, "inbox")
    output_dir = new_scratch_path(spark, "stream")
    backfill(
        history_df,
        _ARRIVAL_COLUMNS[table_name],
        job,
        input_dir,
        output_dir,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return BatchStore(spark, output_dir)
