"""Input DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.defaults import RFM_MEASURES
from tillsight.operators.cleaning import clean_transactions
from tillsight.operators.features import (
    customer_rfm,
    purchase_totals,
    with_churn,
    with_recency,
)
from tillsight.operators.segments import with_labels, with_stored_scores
from tillsight.schemas import LINE_SCHEMA
from tillsight.session import checkpoint
from tillsight.sources.tables import read_input


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed invoice lines, selecting the eight ``LINE_SCHEMA`` columns."""
    return read_input(spark, data_dir, "invoice_lines").select(*LINE_SCHEMA)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed lines that pass validation, with a revenue column."""
    return clean_transactions(raw_lines(spark, data_dir))


def customers(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Return one row per customer with the requested RFM measures."""
    return customer_rfm(valid_lines(spark, data_dir), measures)


def scored_customers(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Join :func:`customers` with the CRM's segment, churn probability and prediction."""
    return with_stored_scores(
        customers(spark, data_dir, *measures),
        read_input(spark, data_dir, "customer_scores"),
    )


def load_labeled_customers(
    spark: SparkSession, data_dir: str, *extra_measures: str
) -> DataFrame:
    """Load scored customers with recency, frequency, spend, churn flag and segment label."""
    totals_df = purchase_totals(
        valid_lines(spark, data_dir), [*RFM_MEASURES, *extra_measures]
    )
    scored_df = checkpoint(
        with_stored_scores(totals_df, read_input(spark, data_dir, "customer_scores"))
    )
    return with_labels(with_churn(with_recency(scored_df)))
