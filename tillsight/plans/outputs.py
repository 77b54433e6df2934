"""Output dataset names and helpers for report and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.tables import read_validated_table, write_table

CLEAN_TRANSACTIONS = "clean_transactions"
CUSTOMER_FEATURES = "customer_features"
SEGMENTED_CUSTOMERS = "segmented_customers"
SCORED_CUSTOMERS = "scored_customers"
CHURN_MODEL = "churn_model"
FORWARD_CHURN = "forward_churn"
FORECAST_MODEL = "forecast_model"
CHURN_FORECAST = "churn_forecast"
CHURN_BACKTEST = "churn_backtest"
TRACED_RETURNS = "traced_returns"
NET_VALUE = "net_customer_value"
NET_SCORES = "net_rfm_scores"
INSIGHT_METRICS = "insight_metrics"
INSIGHT_PROMPTS = "insight_prompts"
INSIGHT_REPLIES = "insight_replies"
UNFINISHED_REPLIES = "unfinished_replies"
INSIGHT_DOCUMENTS = "insight_documents"
CURRENT_RFM = "customer_rfm"
RFM_HISTORY = "rfm_history"
SCORE_EDGES = "score_edges"


def write_report(frame: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the run report at ``reports/<name>`` and return the stored table."""
    return write_table(frame, f"{output}/reports/{name}")


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a report written by :func:`write_report`."""
    return read_validated_table(spark, f"{output}/reports/{name}", {})


def write_quarantine(frame: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite ``quarantine/<name>`` with a job's rejected rows and return the stored table."""
    return write_table(frame, f"{output}/quarantine/{name}")
