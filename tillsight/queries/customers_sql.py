"""DuckDB reference SQL for the customer queries."""

from tillsight.queries.inputs_sql import (
    DATED_LINES,
    FEATURES,
    PRE_CUTOFF_LINES,
    VALID_LINES,
    build_behavior_sql,
    build_features_sql,
    build_rfm_sql,
    full_days_between,
)

CUSTOMER_RFM = build_rfm_sql(VALID_LINES)

BEHAVIORAL_FEATURES = build_behavior_sql(VALID_LINES)

BUILD_CUSTOMER_FEATURES = FEATURES

PURCHASE_GAPS = f"""
SELECT customer_id, avg({full_days_between("previous", "invoice_date")}) AS avg_days_between_purchases
FROM (SELECT *, lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS previous
      FROM ({DATED_LINES}))
GROUP BY customer_id"""

CHURN_LABEL = (
    f"SELECT customer_id, recency, (recency > 90)::INT AS churn FROM ({CUSTOMER_RFM})"
)

RFM_SCORES = f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score FROM ({FEATURES})"""

CHURN_RATE = f"""
SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot, count(*) AS customers,
       count(*) FILTER (recency > 90) AS churned, avg((recency > 90)::INT) AS churn_rate
FROM ({CUSTOMER_RFM})"""

INVOICE_LEVEL_FEATURES = f"""
WITH own_orders AS (
    SELECT customer_id, min(invoice_date) AS ordered_at, sum(revenue) AS value, count(*) AS size
    FROM ({DATED_LINES}) WHERE invoice IS NOT NULL GROUP BY customer_id, invoice),
gaps AS (
    SELECT *, {full_days_between("lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at)", "ordered_at")} AS gap
    FROM own_orders)
SELECT customer_id, count(*) AS n_orders, avg(value) AS avg_order_value, max(value) AS max_order_value,
       avg(size) AS avg_order_lines, avg(gap) AS avg_gap_days, median(gap) AS median_gap_days
FROM gaps GROUP BY customer_id"""

_CUSTOMER_MONTHS = f"""
SELECT customer_id, cohort::DATE AS cohort,
       unnest(generate_series(cohort, (SELECT max(invoice_date) FROM ({DATED_LINES})), INTERVAL 1 MONTH))::DATE
           AS month_start
FROM (SELECT customer_id, date_trunc('month', min(invoice_date))::TIMESTAMP AS cohort
      FROM ({DATED_LINES}) GROUP BY customer_id)"""

MONTHLY_RFM_SNAPSHOTS = f"""
SELECT *, (recency > 90)::INT AS churn FROM (
    SELECT customer_id, month_start, {full_days_between("max(invoice_date)", "month_start + INTERVAL 1 MONTH")} AS recency,
           count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
    FROM ({_CUSTOMER_MONTHS}) JOIN ({DATED_LINES}) USING (customer_id)
    WHERE invoice_date < month_start + INTERVAL 1 MONTH GROUP BY customer_id, month_start)"""

CHURN_RATE_HISTORY = f"""
SELECT month_start, count(*) AS customers, count(*) FILTER (earlier IS NULL) AS new_customers,
       count(*) FILTER (churn = 1) AS churned, count(*) FILTER (churn = 1 AND earlier = 0) AS newly_churned,
       coalesce(sum(monetary) FILTER (churn = 1 AND earlier = 0), 0) AS lost_revenue,
       count(*) FILTER (churn = 0 AND earlier = 1) AS won_back, avg(churn) AS churn_rate
FROM (SELECT *, lag(churn) OVER (PARTITION BY customer_id ORDER BY month_start) AS earlier
      FROM ({MONTHLY_RFM_SNAPSHOTS}))
GROUP BY month_start"""

COHORT_RETENTION = f"""
SELECT cohort, date_diff('month', cohort, month_start) AS months_since, count(*) AS cohort_size,
       count(spend) AS active_customers, coalesce(sum(spend), 0) AS revenue, count(spend) / count(*) AS retention
FROM ({_CUSTOMER_MONTHS})
LEFT JOIN (SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month_start, sum(revenue) AS spend
           FROM ({DATED_LINES}) GROUP BY 1, 2) USING (customer_id, month_start)
GROUP BY cohort, month_start"""

RFM_SCORE_MIGRATION = f"""
SELECT past.rfm_score AS score_before, present.rfm_score AS score_now, count(*) AS customers,
       sum(present.monetary) AS monetary, count(*) / sum(count(*)) OVER (PARTITION BY past.rfm_score) AS share
FROM ({FEATURES}) AS present LEFT JOIN ({build_features_sql(PRE_CUTOFF_LINES)}) AS past USING (customer_id)
GROUP BY past.rfm_score, present.rfm_score"""

NET_CUSTOMER_VALUE = f"""
WITH sales AS (
    SELECT customer_id, stock_code, invoice_date AS sold_at, sum(revenue) AS sale_value
    FROM ({DATED_LINES}) GROUP BY ALL),
returned AS (
    SELECT customer_id, stock_code, abs(quantity * price::DECIMAL(20, 2)) AS value,
           (SELECT max(sold_at) FROM sales
            WHERE customer_id = line.customer_id AND stock_code = line.stock_code
                  AND sold_at <= invoice_date) AS sold_at
    FROM invoice_lines AS line WHERE price > 0 AND (quantity < 0 OR quantity > 0 AND starts_with(invoice, 'C'))),
by_sale AS (
    SELECT customer_id, count(sold_at) AS matched, count(*) - count(sold_at) AS unmatched,
           least(sum(value), coalesce(max(sale_value), 0)) AS refund
    FROM returned LEFT JOIN sales USING (customer_id, stock_code, sold_at) GROUP BY customer_id, stock_code, sold_at)
SELECT customer_id, monetary, coalesce(sum(matched), 0) AS matched_returns,
       coalesce(sum(unmatched), 0) AS unmatched_returns, coalesce(sum(refund), 0) AS refunded,
       monetary - refunded AS net_monetary
FROM ({CUSTOMER_RFM}) LEFT JOIN by_sale USING (customer_id) GROUP BY customer_id, monetary"""
