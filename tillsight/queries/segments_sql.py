"""DuckDB reference SQL for the segment queries."""

from tillsight.queries.inputs_sql import (
    FEATURES,
    CUSTOMERS_WITH_LABELS,
    LABELED_SEGMENTS,
    VALID_LINES,
    round_ratio,
)


def _z_score(measure: str) -> str:
    return f"coalesce(({measure} - avg({measure}) OVER ()) / nullif(stddev_pop({measure}) OVER (), 0), 0)"


def _mean(measure: str) -> str:
    return f"{round_ratio(f'sum({measure})', 'count(*)', 1, half_even=True)}::DOUBLE AS avg_{measure}"


STANDARDIZE_RFM = f"""
SELECT customer_id, {_z_score("recency")} AS z_recency, {_z_score("frequency")} AS z_frequency,
       {_z_score("monetary")} AS z_monetary
FROM ({FEATURES})"""

ASSIGN_SEGMENTS = f"""
SELECT customer_id, unnest(list_min([
    {{'distance': list_distance(center.place, [z_recency, z_frequency, z_monetary]),
      'center_id': center.id, 'segment': center.segment}} FOR center IN centers]))
FROM (SELECT *, (SELECT list({{'id': center_id, 'segment': segment, 'place': [z_recency, z_frequency, z_monetary]}})
                 FROM start_centers WHERE k = 4) AS centers
      FROM ({STANDARDIZE_RFM}))"""

CLUSTER_INERTIA = f"""
WITH members AS (
    SELECT *, (z_recency - avg(z_recency) OVER own) ** 2 + (z_frequency - avg(z_frequency) OVER own) ** 2
              + (z_monetary - avg(z_monetary) OVER own) ** 2 AS squared
    FROM ({STANDARDIZE_RFM}) JOIN customer_scores USING (customer_id) WHERE segment IS NOT NULL
    WINDOW own AS (PARTITION BY segment))
SELECT segment, count(*) AS customers, avg(z_recency) AS z_recency, avg(z_frequency) AS z_frequency,
       avg(z_monetary) AS z_monetary, sum(squared) AS inertia, sum(sum(squared)) OVER () AS total_inertia
FROM members GROUP BY segment"""

SEGMENT_NAMES = LABELED_SEGMENTS

LABELED_CUSTOMERS = f"""
SELECT customer_id, segment, label, recency, frequency, monetary FROM ({CUSTOMERS_WITH_LABELS}) WHERE segment IS NOT NULL"""

SEGMENT_SUMMARY = f"""
SELECT label, count(*) AS customers, {_mean("recency")}, {_mean("frequency")}, {_mean("monetary")}, {_mean("churn")},
       row_number() OVER (ORDER BY count(*) DESC, label) AS place
FROM ({CUSTOMERS_WITH_LABELS}) WHERE segment IS NOT NULL GROUP BY label"""

SEGMENT_SIZES = f"SELECT label, customers, place FROM ({SEGMENT_SUMMARY})"

SEGMENT_POINTS = (
    f"SELECT customer_id, label, recency, monetary FROM ({LABELED_CUSTOMERS})"
)

TOP_PRODUCTS_BY_SEGMENT = f"""
WITH members AS (SELECT customer_id, label, count(*) OVER (PARTITION BY label) AS size FROM ({LABELED_CUSTOMERS}))
SELECT label, stock_code, row_number() OVER (PARTITION BY label ORDER BY sum(revenue) DESC, stock_code) AS place,
       sum(revenue) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) / size AS buyer_share
FROM ({VALID_LINES}) JOIN members USING (customer_id) WHERE stock_code IS NOT NULL
GROUP BY label, size, stock_code QUALIFY place <= 10"""
