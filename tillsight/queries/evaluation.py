"""Queries that evaluate the logged predictions of each deployed model."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import evaluation
from tillsight.sources.tables import read_input

_MODEL_KEY = ("model_id",)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a binary prediction using its model's stored threshold."""
    return _load_thresholded_predictions(spark, data_dir).drop("scored_at", "churn")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct probability."""
    return evaluation.precision_recall_curve(_tallies(spark, data_dir), _MODEL_KEY)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each model."""
    return evaluation.best_threshold(_tallies(spark, data_dir), _MODEL_KEY)


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's highest threshold that reaches 90% recall, with its precision and false positives."""
    return evaluation.threshold_for_recall(_tallies(spark, data_dir), _MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return evaluation.roc_auc(_tallies(spark, data_dir), _MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each model's ROC curve."""
    return evaluation.roc_curve(_tallies(spark, data_dir), _MODEL_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its stored threshold."""
    return evaluation.confusion_matrix(
        _load_thresholded_predictions(spark, data_dir), _MODEL_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support by class, with accuracy and averages."""
    return evaluation.classification_report(
        _load_thresholded_predictions(spark, data_dir), _MODEL_KEY
    )


def churn_gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains, lift and calibration by risk decile."""
    return evaluation.gains_by_decile(
        read_input(spark, data_dir, "prediction_log"), _MODEL_KEY
    )


def model_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's scores, AUC and F1 by month, to show when it needs retraining."""
    return evaluation.performance_by_month(
        _load_thresholded_predictions(spark, data_dir), _MODEL_KEY
    )


def _load_thresholded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df, models_df = (
        read_input(spark, data_dir, name) for name in ("prediction_log", "churn_models")
    )
    return evaluation.apply_thresholds(predictions_df, models_df)


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.counts_by_threshold(
        read_input(spark, data_dir, "prediction_log"), _MODEL_KEY
    )
