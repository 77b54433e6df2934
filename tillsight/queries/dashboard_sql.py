"""DuckDB reference SQL for the dashboard queries."""

from tillsight.queries.inputs_sql import (
    FEATURES,
    LINE_FIELDS,
    CUSTOMERS_WITH_LABELS,
    SCORED_CUSTOMERS,
    VALID_LINES,
    round_ratio,
)

_MEAN_SPEND = round_ratio("sum(monetary)", "count(*)", 2)
_MEAN_RISK_PERCENT = round_ratio(
    "sum(reported_probability) * 100", "count(reported_probability)", 1
)

KPI_OVERVIEW = f"""
SELECT count(*) AS total_customers, {_MEAN_SPEND} AS avg_clv, sum(monetary) AS total_revenue,
       {_MEAN_RISK_PERCENT} AS avg_churn_prob_pct, sum(coalesce(churn_predicted, 0))::BIGINT AS predicted_churners,
       sum(CASE WHEN churn_predicted = 1 THEN monetary ELSE 0 END) AS revenue_at_risk
FROM ({SCORED_CUSTOMERS})"""

KPI_BY_SEGMENT = f"""
SELECT *, row_number() OVER (ORDER BY avg_monetary DESC, segment NULLS LAST) AS place FROM (
    SELECT label AS segment, count(*) AS customers,
           {round_ratio("sum(recency)", "count(*)", 0)}::BIGINT AS avg_recency_days,
           {round_ratio("sum(frequency)", "count(*)", 1)} AS avg_frequency, {_MEAN_SPEND} AS avg_monetary,
           {_MEAN_RISK_PERCENT} AS avg_churn_risk_pct, sum(monetary) AS total_segment_revenue
    FROM ({CUSTOMERS_WITH_LABELS}) GROUP BY label)"""

KPI_RETENTION_TARGETS = f"""
SELECT customer_id, label, monetary, reported_probability AS churn_probability, recency, frequency, country,
       row_number() OVER (ORDER BY monetary DESC, customer_id) AS place
FROM ({CUSTOMERS_WITH_LABELS}) WHERE reported_probability > 0.6 QUALIFY place <= 20"""

KPI_RISK_BY_COUNTRY = f"""
SELECT country, count(*) AS churners, sum(monetary) AS revenue_at_risk,
       row_number() OVER (ORDER BY sum(monetary) DESC, country NULLS LAST) AS place
FROM ({SCORED_CUSTOMERS}) WHERE churn_predicted = 1 GROUP BY country HAVING count(*) > 5"""

KPI_RFM_DISTRIBUTION = f"""
SELECT rfm_score, count(*) AS customers, {_MEAN_SPEND} AS avg_monetary FROM ({FEATURES}) GROUP BY rfm_score"""

PUBLISH_KPI_TABLES = f"""
SELECT 'kpi_overview' AS kpi, 1 AS place, NULL::VARCHAR AS item, total_customers AS customers, revenue_at_risk AS amount
FROM ({KPI_OVERVIEW})
UNION ALL SELECT 'kpi_by_segment', place, segment, customers, total_segment_revenue FROM ({KPI_BY_SEGMENT})
UNION ALL SELECT 'kpi_retention_targets', place, customer_id, 1, monetary FROM ({KPI_RETENTION_TARGETS})
UNION ALL SELECT 'kpi_risk_by_country', place, country, churners, revenue_at_risk FROM ({KPI_RISK_BY_COUNTRY})
UNION ALL
SELECT 'kpi_rfm_distribution', row_number() OVER (ORDER BY rfm_score), rfm_score::VARCHAR, customers, avg_monetary
FROM ({KPI_RFM_DISTRIBUTION})"""

RETENTION_TARGETS_BY_COUNTRY = f"""
SELECT customer_id, country, row_number() OVER (PARTITION BY country ORDER BY monetary DESC, customer_id) AS place,
       monetary, reported_probability AS churn_probability,
       monetary::DOUBLE / sum(monetary) OVER (PARTITION BY country) AS risk_share
FROM ({SCORED_CUSTOMERS}) WHERE reported_probability > 0.6 QUALIFY place <= 20"""

REVENUE_AT_RISK_CUBE = f"""
SELECT ['label_country', 'label', 'country', 'total'][grouping(label, country) + 1] AS grain, label, country,
       count(*) AS customers, sum(monetary) AS revenue, count(*) FILTER (churn_predicted = 1) AS churners,
       coalesce(sum(monetary) FILTER (churn_predicted = 1), 0) AS revenue_at_risk,
       round(sum(monetary * coalesce(reported_probability, 0)), 2) AS expected_loss
FROM ({CUSTOMERS_WITH_LABELS}) GROUP BY CUBE (label, country) HAVING count(*) > 0"""

LOAD_TRANSACTIONS_TABLE = f"""
SELECT {LINE_FIELDS}, revenue FROM ({VALID_LINES})
WHERE greatest(length(invoice), length(stock_code), length(customer_id)) <= 20
  AND coalesce(length(country), 0) <= 50 AND revenue < 100000000"""

LOAD_CUSTOMERS_TABLE = f"""
SELECT customer_id, recency, frequency, TRY_CAST(monetary AS DECIMAL(12, 2)) AS monetary,
       r_score, f_score, m_score, rfm_score, segment, label, churn, reported_probability AS churn_probability,
       churn_predicted, TRY_CAST(avg_days_between_purchases::VARCHAR AS DECIMAL(8, 2)) AS avg_days_between_purchases,
       country, last_purchase, first_purchase
FROM ({CUSTOMERS_WITH_LABELS})"""
