"""DuckDB reference SQL for the report metric queries."""

from tillsight.queries.inputs_sql import (
    CUSTOMERS_WITH_LABELS,
    SCORED_CUSTOMERS,
    round_ratio,
)


def _mean(expr: str, places: int = 2, scale: int = 2) -> str:
    return round_ratio(
        f"sum({expr})", f"count({expr})", places, half_even=True, scale=scale
    )


OVERALL_METRICS = f"""
SELECT count(*) AS total_customers, {_mean("churn", places=3)}::DOUBLE AS churn_rate,
       {_mean("monetary")} AS avg_revenue_per_customer, coalesce(sum(monetary), 0) AS total_revenue,
       count(*) FILTER (churn_probability > 0.7) AS high_churn_risk_customers
FROM ({SCORED_CUSTOMERS})"""

SEGMENT_METRICS = f"""
SELECT label, count(*) AS customers, {_mean("recency")}::DOUBLE AS avg_recency,
       {_mean("frequency")}::DOUBLE AS avg_frequency, {_mean("monetary")} AS avg_monetary,
       {_mean("churn")}::DOUBLE AS churn_rate,
       {_mean("churn_probability::VARCHAR::DECIMAL(21, 20)", scale=20)}::DOUBLE AS avg_churn_probability
FROM ({CUSTOMERS_WITH_LABELS}) WHERE segment IS NOT NULL GROUP BY label"""
