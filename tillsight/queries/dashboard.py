"""Queries for the dashboard KPI reports and their underlying warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.defaults import RFM_MEASURES
from tillsight.operators import kpis
from tillsight.operators.features import customer_features
from tillsight.operators.quintiles import with_rfm_scores
from tillsight.operators.segments import with_labels, with_stored_scores
from tillsight.plans import warehouse
from tillsight.queries.inputs import (
    customers,
    load_labeled_customers,
    raw_lines,
    scored_customers,
    valid_lines,
)
from tillsight.session import checkpoint, new_scratch_path
from tillsight.sources.tables import read_input


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, mean and total spend, mean churn risk, predicted churners and revenue at risk."""
    return kpis.overview(scored_customers(spark, data_dir, "monetary"))


def kpi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, RFM measures, churn risk and revenue by segment label."""
    return kpis.by_segment(load_labeled_customers(spark, data_dir))


def kpi_retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-spending customers at high risk of churn."""
    return kpis.retention_targets(load_labeled_customers(spark, data_dir, "country"))


def kpi_risk_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue from predicted churners."""
    return kpis.risk_by_country(
        scored_customers(spark, data_dir, "monetary", "country")
    )


def kpi_rfm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and mean spend for each total RFM score."""
    return kpis.rfm_distribution(
        with_rfm_scores(customers(spark, data_dir, *RFM_MEASURES))
    )


def retention_targets_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 20 highest-spending customers at high risk of churn."""
    return kpis.retention_targets_by_country(
        scored_customers(spark, data_dir, "monetary", "country")
    )


def revenue_at_risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, revenue at risk and expected loss by segment and country, with all subtotals."""
    return kpis.revenue_at_risk_cube(load_labeled_customers(spark, data_dir, "country"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, invoice and product counts by country and month, with subtotals."""
    return kpis.approx_active_customers(valid_lines(spark, data_dir))


def load_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``transactions`` SQL table with the valid lines that fit its column types."""
    return warehouse.load_transactions(
        raw_lines(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


def load_customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``customers`` SQL table from the customer features and stored scores."""
    features_df = customer_features(valid_lines(spark, data_dir))
    scored_df = checkpoint(
        with_stored_scores(features_df, read_input(spark, data_dir, "customer_scores"))
    )
    return warehouse.load_customers(
        with_labels(scored_df), new_scratch_path(spark, "warehouse")
    )


def publish_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five KPI tables from a single customer snapshot and list the rows written."""
    scored_df = with_rfm_scores(load_labeled_customers(spark, data_dir, "country"))
    return warehouse.summarize_kpis(
        warehouse.publish_kpis(scored_df, new_scratch_path(spark, "warehouse"))
    )
