"""Streaming job that alerts when a served churn probability crosses the high-risk threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.defaults import HIGH_RISK_THRESHOLD
from tillsight.operators.joins import skew_safe_join
from tillsight.operators.ranking import with_previous
from tillsight.sources.batch_store import Batch, BatchStore, StoredTable
from tillsight.streaming.runner import create_store_writer

_MODEL_CUSTOMER_KEY = ("model_id", "customer_id")
_PREDICTION_ID_FIELDS = {
    "prediction_id": "bigint",
    "model_id": "bigint",
    "customer_id": "string",
}

LATEST_PREDICTIONS = StoredTable(
    "last_served",
    {**_PREDICTION_ID_FIELDS, "churn_probability": "double"},
    _MODEL_CUSTOMER_KEY,
)
RISK_ALERTS = StoredTable(
    "risk_alerts",
    {
        **_PREDICTION_ID_FIELDS,
        "scored_at": "timestamp_ntz",
        "churn_probability": "double",
        "previous_probability": "double",
        "segment": "smallint",
    },
)


def risk_alerts(
    predictions: DataFrame,
    output: str,
    scores: DataFrame,
    high_risk: float = HIGH_RISK_THRESHOLD,
) -> list[DataStreamWriter]:
    """Alert when a prediction exceeds ``high_risk`` and the previous one for that model and customer did not.

    Batches must arrive in ``prediction_id`` order. ``scores`` supplies each customer's segment.
    """

    def process_batch(batch_df: DataFrame, store: BatchStore, batch: Batch) -> None:
        stored_predictions = store.lookup(
            LATEST_PREDICTIONS, batch_df.select(*_MODEL_CUSTOMER_KEY)
        )
        history = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            stored_predictions, allowMissingColumns=True
        )
        lagged = with_previous(
            history, _MODEL_CUSTOMER_KEY, "prediction_id", "churn_probability"
        )
        was_high_risk = F.coalesce(F.col("previous") > high_risk, F.lit(False))
        crossings = lagged.filter(
            F.col("is_new") & (F.col("churn_probability") > high_risk) & ~was_high_risk
        )
        alerts = skew_safe_join(
            crossings,
            scores.select("customer_id", "segment"),
            ["customer_id"],
            ["prediction_id"],
        )
        batch.write(
            RISK_ALERTS, alerts.withColumnRenamed("previous", "previous_probability")
        )
        latest = batch_df.groupBy(*_MODEL_CUSTOMER_KEY).agg(
            F.max("prediction_id").alias("prediction_id"),
            F.max_by("churn_probability", "prediction_id").alias("churn_probability"),
        )
        batch.write(LATEST_PREDICTIONS, latest)

    served = predictions.filter(F.col("churn_probability").isNotNull())
    return [
        create_store_writer(
            served.select(*_PREDICTION_ID_FIELDS, "scored_at", "churn_probability"),
            output,
            process_batch,
        )
    ]
