"""Queries for per-customer measures, scores and history."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.defaults import RFM_MEASURES
from tillsight.operators import features, history
from tillsight.operators.quintiles import with_rfm_scores
from tillsight.plans.features import (
    build_features,
    build_history,
    build_net_scores,
    build_net_value,
    score_approximately,
)
from tillsight.plans.ingest import ingest_lines
from tillsight.queries.inputs import customers, raw_lines, valid_lines
from tillsight.session import new_scratch_path


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM measures, purchase span, distinct products, line value and primary country."""
    return features.customer_rfm(valid_lines(spark, data_dir))


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean purchase interval and most frequent purchase month."""
    return features.behavioral_features(valid_lines(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean whole days between lines per customer. Single-line customers get null rather than recency."""
    gaps_df = features.purchase_cadence(valid_lines(spark, data_dir)).select(
        "customer_id", "mean_gap"
    )
    return gaps_df.withColumnRenamed("mean_gap", "avg_days_between_purchases")


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency and whether it exceeds the churn window."""
    return features.with_churn(customers(spark, data_dir, "recency"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 by exact quintiles of recency, frequency and spend."""
    return with_rfm_scores(customers(spark, data_dir, *RFM_MEASURES))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer using approximate quintile boundaries, which are saved for reuse."""
    return score_approximately(
        raw_lines(spark, data_dir), new_scratch_path(spark, "edges")
    )


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot timestamp and the share of customers with no purchase in the churn window."""
    return features.churn_rate(customers(spark, data_dir, "recency", "last_purchase"))


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed lines into a clean transactions table, then write the 16-column feature table."""
    output_dir = new_scratch_path(spark, "features")
    return build_features(
        ingest_lines(raw_lines(spark, data_dir), output_dir), output_dir
    )


def invoice_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order value and purchase intervals at invoice grain rather than line grain."""
    return features.invoice_level_features(valid_lines(spark, data_dir))


def net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend net of the returns and cancellations matched to their purchases."""
    return build_net_value(
        raw_lines(spark, data_dir), new_scratch_path(spark, "returns")
    )


def net_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM quintile scores using spend net of returns, so frequent returners are not ranked too highly."""
    return build_net_scores(
        raw_lines(spark, data_dir), new_scratch_path(spark, "returns")
    )


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of month-end snapshots of each customer's RFM measures and churn flag."""
    return build_history(raw_lines(spark, data_dir), new_scratch_path(spark, "history"))


def churn_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly churn rate and counts of new, churned and reactivated customers."""
    return history.churn_rate_history(
        history.monthly_snapshots(valid_lines(spark, data_dir))
    )


def rfm_score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer transitions between total RFM scores over the last 90 days."""
    return history.score_migration(valid_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by first-purchase cohort and month."""
    return history.cohort_retention(valid_lines(spark, data_dir))
