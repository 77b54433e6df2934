"""DuckDB SQL that defines the expected results of the model evaluation queries."""

_THRESHOLDED_PREDICTIONS = """
SELECT prediction_log.*, coalesce(threshold, 0.5) AS threshold,
       (churn_probability >= coalesce(threshold, 0.5))::INT AS churn_predicted,
       date_trunc('month', scored_at)::DATE AS month_start
FROM prediction_log LEFT JOIN churn_models USING (model_id)"""

_LABELED_PREDICTIONS = f"{_THRESHOLDED_PREDICTIONS} WHERE churn_probability IS NOT NULL AND churn IS NOT NULL"

_COUNTS_BY_THRESHOLD = f"""
SELECT DISTINCT model_id, churn_probability AS threshold,
       (sum(churn) OVER flagged)::BIGINT AS true_positives, (sum(1 - churn) OVER flagged)::BIGINT AS false_positives,
       sum(churn) OVER model AS positives, sum(1 - churn) OVER model AS negatives
FROM ({_LABELED_PREDICTIONS})
WINDOW model AS (PARTITION BY model_id), flagged AS (PARTITION BY model_id ORDER BY churn_probability DESC)"""


def _rank_sum_auc(group_by: str) -> str:
    return f"""
    SELECT {group_by}, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
           (sum(mid_rank * churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY churn_probability)
                    + (count(*) OVER (PARTITION BY {group_by}, churn_probability) - 1) / 2 AS mid_rank
          FROM ({_LABELED_PREDICTIONS}))
    GROUP BY {group_by}"""


APPLY_THRESHOLD = f"""
SELECT prediction_id, model_id, customer_id, churn_probability, threshold, churn_predicted FROM ({_THRESHOLDED_PREDICTIONS})"""

PRECISION_RECALL_CURVE = f"""
SELECT model_id, threshold, true_positives, false_positives,
       true_positives / (true_positives + false_positives) AS "precision",
       coalesce(true_positives / nullif(positives, 0), 0) AS recall
FROM ({_COUNTS_BY_THRESHOLD})"""

ROC_CURVE = f"""
SELECT model_id, threshold, false_positives / nullif(negatives, 0) AS fpr, true_positives / nullif(positives, 0) AS tpr
FROM ({_COUNTS_BY_THRESHOLD})"""

BEST_THRESHOLD = f"""
SELECT model_id, threshold, "precision", recall, 2 * "precision" * recall / ("precision" + recall + 1e-8) AS f1
FROM ({PRECISION_RECALL_CURVE})
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold) = 1"""

THRESHOLD_FOR_RECALL = f"""
SELECT * FROM ({PRECISION_RECALL_CURVE}) WHERE recall >= 0.9
QUALIFY threshold = max(threshold) OVER (PARTITION BY model_id)"""

ROC_AUC = _rank_sum_auc("model_id")

CONFUSION_MATRIX = f"""
SELECT model_id, cell // 2 AS actual, cell % 2 AS predicted, count(*) FILTER (2 * churn + churn_predicted = cell) AS n
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM ({_LABELED_PREDICTIONS})) GROUP BY model_id, cell"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_id, ['Ativo', 'Churn'][label + 1] AS entry, count(*) FILTER (churn = label) AS support,
           count(*) FILTER (churn = label AND churn_predicted = label) AS correct,
           coalesce(correct / nullif(count(*) FILTER (churn_predicted = label), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS label FROM ({_LABELED_PREDICTIONS})) GROUP BY model_id, label)
SELECT model_id, entry, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT
FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'accuracy', sum(correct) / sum(support) AS accuracy, accuracy, accuracy, sum(support)::BIGINT
FROM classes GROUP BY model_id"""

CHURN_GAINS_BY_DECILE = f"""
WITH placed AS (
    SELECT *, avg(churn) OVER model AS base_rate, sum(churn) OVER model AS positives,
           1 + 10 * (row_number() OVER (model ORDER BY churn_probability DESC, prediction_id) - 1)
               // count(*) OVER model AS decile
    FROM ({_LABELED_PREDICTIONS}) WINDOW model AS (PARTITION BY model_id))
SELECT model_id, decile, count(*) AS n_rows, sum(churn)::BIGINT AS churners, avg(churn_probability) AS avg_probability,
       avg(churn) AS churn_rate, avg(churn) / nullif(base_rate, 0) AS lift,
       sum(sum(churn)) OVER (PARTITION BY model_id ORDER BY decile) / nullif(positives, 0) AS captured_share
FROM placed GROUP BY model_id, decile, base_rate, positives"""

MODEL_QUALITY_BY_MONTH = f"""
SELECT model_id, month_start, count(*) AS predictions, avg(churn_probability) AS avg_probability,
       count(churn + churn_predicted) AS judged, avg(churn) FILTER (churn_probability IS NOT NULL) AS churn_rate, auc,
       2 * sum(churn * churn_predicted) / nullif(sum(churn + churn_predicted), 0) AS f1
FROM ({_THRESHOLDED_PREDICTIONS}) LEFT JOIN ({_rank_sum_auc("model_id, month_start")}) USING (model_id, month_start)
GROUP BY model_id, month_start, auc"""
