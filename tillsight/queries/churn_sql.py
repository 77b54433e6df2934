"""DuckDB reference SQL for the training data queries."""

from tillsight.defaults import CHURN_FEATURES as FEATURE_NAMES
from tillsight.queries.inputs_sql import (
    CUTOFF,
    FEATURES,
    PRE_CUTOFF_LINES,
    VALID_LINES,
    build_features_sql,
)

_MODEL_INPUTS = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURE_NAMES)

CHURN_FEATURES = f"SELECT customer_id, {_MODEL_INPUTS}, churn FROM ({FEATURES})"

TRAIN_TEST_SPLIT = f"""
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS row_no,
       CASE WHEN row_no <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split, churn
FROM ({FEATURES})"""

TEMPORAL_SPLIT = f"""
SELECT customer_id, first_purchase, churn, row_number() OVER (ORDER BY first_purchase, customer_id) AS row_no,
       CASE WHEN row_no <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM ({FEATURES})"""

CLASS_BALANCE = f"""
WITH sizes AS (
    SELECT churn, count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
    FROM (VALUES (0), (1)) AS classes(churn) LEFT JOIN ({TRAIN_TEST_SPLIT}) USING (churn) GROUP BY churn)
SELECT *, CASE WHEN min(train_rows) OVER () > 0 THEN max(train_rows) OVER () - train_rows ELSE 0 END AS added_rows,
       train_rows + added_rows AS balanced_rows
FROM sizes"""

FORWARD_CHURN_LABELS = f"""
SELECT customer_id, {CUTOFF} AS cutoff, {_MODEL_INPUTS},
       (customer_id NOT IN (SELECT customer_id FROM ({VALID_LINES}) WHERE invoice_date > {CUTOFF}))::INT AS churn
FROM ({build_features_sql(PRE_CUTOFF_LINES)})"""


def _rounded_values_sql(customers_sql: str) -> str:
    features_sql = f"SELECT {', '.join(FEATURE_NAMES)} FROM ({customers_sql})"
    unpivot_sql = f"UNPIVOT ({features_sql}) ON COLUMNS(*) INTO NAME feature VALUE raw"
    return f"SELECT feature, raw::VARCHAR::DECIMAL(38, 6)::VARCHAR::DOUBLE AS value FROM ({unpivot_sql})"


FEATURE_DRIFT = f"""
WITH baseline AS ({_rounded_values_sql(FORWARD_CHURN_LABELS)}), today AS ({_rounded_values_sql(CHURN_FEATURES)}),
sorted AS (SELECT feature, list(value ORDER BY value) AS ascending FROM baseline GROUP BY feature),
edges AS (
    SELECT feature, ascending[(len(ascending) * tenth + 9) // 10] AS upper_edge FROM sorted, range(1, 10) AS t(tenth)
    UNION SELECT feature, NULL FROM sorted),
bins AS (
    SELECT *, row_number() OVER upwards AS bin, coalesce(lag(upper_edge) OVER upwards, '-inf') AS low,
           coalesce(upper_edge, 'inf') AS high
    FROM edges WINDOW upwards AS (PARTITION BY feature ORDER BY upper_edge NULLS LAST)),
sizes AS (
    SELECT feature, bin, upper_edge,
           (SELECT count(*) FROM baseline WHERE feature = bins.feature AND value > low AND value <= high) AS before,
           (SELECT count(*) FROM today WHERE feature = bins.feature AND value > low AND value <= high) AS now
    FROM bins),
shares AS (
    SELECT *, greatest(before / sum(before) OVER own, 0.0001) AS b, greatest(now / sum(now) OVER own, 0.0001) AS c
    FROM sizes WINDOW own AS (PARTITION BY feature))
SELECT feature, bin, upper_edge, before AS baseline_customers, now AS current_customers,
       sum((c - b) * ln(c / b)) OVER (PARTITION BY feature) AS psi
FROM shares"""
