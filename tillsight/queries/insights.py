"""Queries for the metrics, prompts and parsed model replies used in narrative reports."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import metrics, prompts, replies
from tillsight.operators.features import with_churn
from tillsight.plans import insights
from tillsight.queries.inputs import load_labeled_customers, scored_customers
from tillsight.session import new_scratch_path
from tillsight.sources.tables import read_input, write_json


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business-wide metrics for the narrative report."""
    return metrics.overall_metrics(
        with_churn(scored_customers(spark, data_dir, "recency", "monetary"))
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per segment label for the narrative report."""
    return metrics.segment_metrics(load_labeled_customers(spark, data_dir))


def metrics_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nested payload of overall and per-segment metrics for the whole business and for each country."""
    return metrics.metrics_payload(load_labeled_customers(spark, data_dir, "country"))


def insight_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language model prompts for each scope's executive report."""
    return prompts.insight_prompts(metrics_payload(spark, data_dir))


def generate_narratives(
    spark: SparkSession, data_dir: str, model: prompts.LanguageModel
) -> DataFrame:
    """Send each scope's prompts to ``model``, then store and return the raw replies."""
    return insights.generate_narratives(
        insight_prompts(spark, data_dir), model, new_scratch_path(spark, "narratives")
    )


def parse_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw reply into a typed insight document, falling back to plain text."""
    return _load_insight_documents(spark, data_dir).drop("received_at")


def archive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed insight documents as UTF-8 JSON Lines and read them back."""
    return write_json(
        parse_insights(spark, data_dir), new_scratch_path(spark, "documents")
    )


def insight_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reply's recommendations into numbered rows that include its summary."""
    return replies.explode_recommendations(_load_insight_documents(spark, data_dir))


def customer_campaign_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report's recommended marketing action for each customer's segment and country."""
    return replies.campaign_actions(
        load_labeled_customers(spark, data_dir, "country"),
        _load_insight_documents(spark, data_dir),
    )


def build_insight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics, prompts and documents, then return each scope's key metrics and latest narrative."""
    customers_df = load_labeled_customers(spark, data_dir, "country")
    replies_df = read_input(spark, data_dir, "insight_replies")
    return insights.build_insight_reports(
        customers_df, replies_df, new_scratch_path(spark, "insights")
    )


def _load_insight_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.insight_documents(read_input(spark, data_dir, "insight_replies"))
