"""Exact evaluation metrics for churn predictions.

Every operator takes rows with ``churn_probability`` and the label ``churn``, and computes results per
group of ``by``, such as a model or a fold. Rows where either value is null are excluded. Scores are
not binned, and a group's scores are never sorted by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.defaults import DECISION_THRESHOLD
from tillsight.functions.dates import period_start
from tillsight.operators.joins import null_safe_join
from tillsight.operators.ranking import deduplicate_by_precedence, with_running_totals

# Display names of the classes 0 (active) and 1 (churned).
CLASS_NAMES = ("Ativo", "Churn")

# Added to the F1 denominator during threshold selection to avoid division by zero.
F1_SMOOTHING = 1e-8

_CONFUSION_CELLS = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]


def churn_prediction(threshold: Column | float = DECISION_THRESHOLD) -> Column:
    """Return 1 if ``churn_probability`` is at least the threshold, 0 if it is below, and null if it is null."""
    return (F.col("churn_probability") >= threshold).cast("int")


def apply_thresholds(
    predictions: DataFrame, models: DataFrame, default: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add each model's registered ``threshold``, or the default, and the resulting ``churn_predicted``."""
    joined = predictions.join(
        models.select("model_id", "threshold"), "model_id", "left"
    )
    threshold = F.coalesce("threshold", F.lit(default))
    return joined.select(
        *predictions.columns,
        threshold.alias("threshold"),
        churn_prediction(threshold).alias("churn_predicted"),
    )


def counts_by_threshold(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count labels per distinct probability (``threshold``), as input for the curves, AUC and threshold selection.

    ``positives`` and ``negatives`` count the rows with that probability, ``running_*`` the rows at
    or above it, and ``total_*`` all rows in the group.
    """
    counts = (
        predictions.filter(_has_score_and_label())
        .groupBy(*by, F.col("churn_probability").alias("threshold"))
        .agg(
            F.count_if(F.col("churn") == 1).alias("positives"),
            F.count_if(F.col("churn") == 0).alias("negatives"),
        )
    )
    count_columns = {name: F.col(name) for name in ("positives", "negatives")}
    return with_running_totals(counts, by, [F.desc("threshold")], count_columns)


def precision_recall_curve(
    threshold_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall at every threshold from :func:`counts_by_threshold`."""
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    return threshold_counts.select(
        *by,
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        _ratio_or_zero(true_positives, F.col("total_positives")).alias("recall"),
    )


def roc_curve(threshold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute FPR and TPR at every threshold from :func:`counts_by_threshold`. A rate is null if its class is absent."""
    return threshold_counts.select(
        *by,
        "threshold",
        F.try_divide("running_negatives", "total_negatives").alias("fpr"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
    )


def roc_auc(threshold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    positives_above = F.col("running_positives") - F.col("positives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return threshold_counts.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(F.sum(positives_above * F.col("negatives")), num_pairs).alias(
            "auc"
        ),
    )


def best_threshold(threshold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the threshold from :func:`counts_by_threshold` that maximizes F1 (lowest threshold on a tie)."""
    precision = F.col("precision")
    recall = F.col("recall")
    f1 = 2 * precision * recall / (precision + recall + F1_SMOOTHING)
    best = F.min_by(
        F.struct("threshold", "precision", "recall", "f1"),
        F.struct(-F.col("f1"), "threshold"),
    )
    candidates = precision_recall_curve(threshold_counts, by).withColumn("f1", f1)
    return candidates.groupBy(*by).agg(best.alias("best")).select(*by, "best.*")


def threshold_for_recall(
    threshold_counts: DataFrame, by: Sequence[str] = (), min_recall: float = 0.9
) -> DataFrame:
    """Select the highest threshold from :func:`counts_by_threshold` with a recall of at least ``min_recall``."""
    candidates = precision_recall_curve(threshold_counts, by).filter(
        F.col("recall") >= min_recall
    )
    return deduplicate_by_precedence(candidates, by, ["threshold"])


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per ``actual`` and ``predicted`` class, including zero counts. Requires ``churn_predicted``."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            _confusion_count(actual, predicted).alias("n"),
        )
        for actual, predicted in _CONFUSION_CELLS
    ]
    return _explode_rows_per_group(predictions, by, cells)


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and macro and weighted averages. 0/0 yields 0."""
    supports = [
        _confusion_count(label, 0) + _confusion_count(label, 1) for label in (0, 1)
    ]
    total_support = supports[0] + supports[1]

    def compute_class_metrics(label: int) -> list[Column]:
        num_correct = _confusion_count(label, label)
        num_predicted = _confusion_count(0, label) + _confusion_count(1, label)
        support = supports[label]
        return [
            _ratio_or_zero(num_correct, num_predicted),
            _ratio_or_zero(num_correct, support),
            _ratio_or_zero(2 * num_correct, num_predicted + support),
        ]

    def build_entry(
        name: str, metrics: Sequence[Column], support: Column = total_support
    ) -> Column:
        metric_columns = [
            value.alias(metric)
            for metric, value in zip(("precision", "recall", "f1"), metrics)
        ]
        return F.struct(
            F.lit(name).alias("entry"), *metric_columns, support.alias("support")
        )

    active_metrics = compute_class_metrics(0)
    churned_metrics = compute_class_metrics(1)
    metric_pairs = list(zip(active_metrics, churned_metrics))
    entries = [
        build_entry(CLASS_NAMES[0], active_metrics, supports[0]),
        build_entry(CLASS_NAMES[1], churned_metrics, supports[1]),
        build_entry(
            "accuracy",
            [
                _ratio_or_zero(
                    _confusion_count(0, 0) + _confusion_count(1, 1), total_support
                )
            ]
            * 3,
        ),
        build_entry("macro avg", [(a + b) / 2 for a, b in metric_pairs]),
        build_entry(
            "weighted avg",
            [
                _ratio_or_zero(a * supports[0] + b * supports[1], total_support)
                for a, b in metric_pairs
            ],
        ),
    ]
    return _explode_rows_per_group(predictions, by, entries)


def gains_by_decile(
    predictions: DataFrame, by: Sequence[str] = (), row_id: str = "prediction_id"
) -> DataFrame:
    """Compute cumulative gains, lift and calibration per decile, highest churn probability first."""
    labelled = predictions.filter(_has_score_and_label()).select(
        *by, row_id, "churn_probability", "churn"
    )
    numbered = with_running_totals(
        labelled, by, [F.desc("churn_probability"), row_id], {"rows": F.lit(1)}
    )
    decile = F.expr("10 * (running_rows - 1) DIV total_rows + 1").cast("int")
    deciles = numbered.groupBy(*by, decile.alias("decile")).agg(
        F.count("*").alias("n_rows"),
        F.sum("churn").alias("churners"),
        F.avg("churn_probability").alias("avg_probability"),
        F.avg("churn").alias("churn_rate"),
    )
    window = Window.partitionBy(*by)
    total_churners = F.sum("churners").over(window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                "churn_rate", total_churners / F.sum("n_rows").over(window)
            ),
            "captured_share": F.try_divide(
                F.sum("churners").over(window.orderBy("decile")), total_churners
            ),
        }
    )


def performance_by_month(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute volume, mean score, churn rate, AUC and F1 per month of ``scored_at``. Requires ``churn_predicted``."""
    monthly = predictions.withColumn("month_start", period_start("scored_at"))
    key = [*by, "month_start"]
    true_positives = _confusion_count(1, 1)
    metrics = monthly.groupBy(*key).agg(
        F.count("*").alias("predictions"),
        F.avg("churn_probability").alias("avg_probability"),
        F.count_if(_has_score_and_label()).alias("judged"),
        F.avg(F.when(_has_score_and_label(), F.col("churn"))).alias("churn_rate"),
        F.try_divide(
            2 * true_positives,
            2 * true_positives + _confusion_count(0, 1) + _confusion_count(1, 0),
        ).alias("f1"),
    )
    joined = null_safe_join(
        metrics, roc_auc(counts_by_threshold(monthly, key), key), key, "left"
    )
    return joined.select(
        *key, "predictions", "avg_probability", "judged", "churn_rate", "auc", "f1"
    )


def _has_score_and_label() -> Column:
    return F.col("churn_probability").isNotNull() & F.col("churn").isNotNull()


def _confusion_count(actual: int, predicted: int) -> Column:
    return F.expr(f"count_if(churn = {actual} AND churn_predicted = {predicted})")


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _explode_rows_per_group(
    predictions: DataFrame, by: Sequence[str], row_structs: Sequence[Column]
) -> DataFrame:
    aggregated = (
        predictions.filter(_has_score_and_label())
        .groupBy(*by)
        .agg(F.array(*row_structs).alias("rows"))
    )
    return aggregated.select(*by, F.inline_outer("rows"))
