"""DuckDB reference SQL that computes the final incremental and streaming results in one batch over the full history."""

from tillsight.queries.inputs_sql import (
    DATED_LINES,
    IS_VALID,
    VALID_LINES,
    build_rfm_sql,
)

UPSERT_TRANSACTIONS = f"""
SELECT * FROM ({VALID_LINES}) WHERE invoice IS NOT NULL AND stock_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY invoice, stock_code
    ORDER BY loaded_at DESC, quantity DESC, price DESC, invoice_date DESC NULLS LAST, customer_id DESC,
             country DESC NULLS LAST, description DESC NULLS LAST) = 1"""

UPSERT_CUSTOMER_SCORES = """
WITH versions AS (
    SELECT customer_id, churn_probability, scored_at, NULL AS prediction_id FROM customer_scores
    UNION ALL
    SELECT customer_id, churn_probability, scored_at, prediction_id FROM prediction_log
    WHERE churn_probability IS NOT NULL)
SELECT customer_id, segment, churn_probability, scored_at, prediction_id,
       (churn_probability >= 0.5)::INT AS churn_predicted
FROM versions LEFT JOIN (SELECT customer_id, segment FROM customer_scores) USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, prediction_id DESC NULLS FIRST) = 1"""

REFRESH_CUSTOMER_RFM = f"""
SELECT rfm.*, (recency > 90)::INT AS churn, last_batch
FROM ({build_rfm_sql(VALID_LINES)}) AS rfm
JOIN (SELECT customer_id, date_trunc('quarter', max(loaded_at))::DATE AS last_batch
      FROM ({VALID_LINES}) GROUP BY customer_id) USING (customer_id)"""

STREAM_CLEAN_TRANSACTIONS = VALID_LINES

STREAM_VALIDATION_COUNTS = f"""
SELECT loaded_at::DATE AS load_day, count(*) AS raw_lines, count(*) FILTER ({IS_VALID}) AS valid_lines,
       raw_lines - valid_lines AS removed_lines, removed_lines / raw_lines AS removed_share,
       count(*) FILTER ({IS_VALID} AND loaded_at > invoice_date + INTERVAL 1 DAY) AS late_lines
FROM invoice_lines GROUP BY load_day"""

STREAM_DAILY_REVENUE = f"""
SELECT invoice_date::DATE AS sale_day, country, count(*) AS n_lines, sum(revenue) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM ({VALID_LINES}) WHERE loaded_at <= invoice_date + INTERVAL 7 DAY GROUP BY sale_day, country"""

STREAM_CUSTOMER_RFM = f"""
SELECT customer_id, recency, frequency, monetary, first_purchase, last_purchase, (recency > 90)::INT AS churn
FROM ({build_rfm_sql(VALID_LINES)})"""

STREAM_ACTIVITY_SPELLS = f"""
WITH marked AS (
    SELECT *, invoice_date >= lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)
                              + INTERVAL 91 DAY AS opens
    FROM ({DATED_LINES})),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spell FROM marked)
SELECT customer_id, min(invoice_date) AS spell_start, max(invoice_date) AS spell_end, count(*) AS n_lines,
       sum(revenue) AS revenue, spell_end + INTERVAL 90 DAY <= (SELECT max(invoice_date) FROM marked) AS churned
FROM numbered GROUP BY customer_id, spell"""

STREAM_RISK_ALERTS = """
SELECT prediction_id, model_id, customer_id, scored_at, churn_probability,
       lag(churn_probability) OVER (PARTITION BY model_id, customer_id ORDER BY prediction_id) AS previous_probability,
       segment
FROM prediction_log LEFT JOIN (SELECT customer_id, segment FROM customer_scores) USING (customer_id)
WHERE churn_probability IS NOT NULL
QUALIFY churn_probability > 0.7 AND coalesce(previous_probability, 0) <= 0.7"""
