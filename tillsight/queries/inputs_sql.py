"""Shared DuckDB SQL fragments for common query inputs. They favour readability over performance."""

DAY = 86_400_000_000

IS_VALID = """(customer_id IS NOT NULL AND quantity > 0 AND price > 0
    AND NOT starts_with(coalesce(invoice, ''), 'C'))"""

LINE_FIELDS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"


def full_days_between(start: str, end: str) -> str:
    """Build SQL for the number of complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // {DAY})"


def round_ratio(
    total: str, count: str, places: int, *, half_even: bool = False, scale: int = 2
) -> str:
    """Build SQL that rounds ``total / count`` to ``places`` decimal places using integer arithmetic.

    ``total`` must have at most ``scale`` decimal places.
    """
    numerator = f"(CAST(replace(CAST(CAST({total} AS DECIMAL(38, {scale})) AS VARCHAR), '.', '') AS HUGEINT) * {10**places})"
    denominator = f"(CAST(nullif({count}, 0) AS HUGEINT) * {10**scale})"
    half_up = f"((2 * {numerator} + {denominator}) // (2 * {denominator}))"
    tie_adjustment = f"CAST(2 * ({numerator} % {denominator}) = {denominator} AND {half_up} % 2 = 1 AS INT)"
    return f"(CAST({half_up} - {tie_adjustment if half_even else 0} AS DECIMAL(30, 0)) * {10**-places:.{places}f})"


def quintile(rank_expr: str) -> str:
    """Build SQL that maps a rank over all rows to a quintile from 1 to 5."""
    return f"greatest(1, coalesce(ceil(5 * ({rank_expr} - 1) / nullif(count(*) OVER () - 1, 0)), 1))::INT"


def build_rfm_sql(lines_sql: str) -> str:
    """Build SQL for each customer's RFM measures from the given valid invoice lines."""
    return f"""
    WITH own_lines AS ({lines_sql}),
    main_country AS (
        SELECT customer_id, country FROM own_lines WHERE country IS NOT NULL GROUP BY customer_id, country
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1),
    measures AS (
        SELECT customer_id,
               {full_days_between("max(invoice_date)", "(SELECT max(invoice_date) FROM own_lines)")} + 1 AS recency,
               count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary,
               min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
               count(DISTINCT stock_code) AS n_products, avg(revenue) AS avg_basket
        FROM own_lines GROUP BY customer_id HAVING count(invoice_date) > 0)
    SELECT * FROM measures LEFT JOIN main_country USING (customer_id)"""


def build_behavior_sql(lines_sql: str) -> str:
    """Build SQL for each customer's mean days between purchases and favourite month from the given valid lines."""
    previous_date = (
        "lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)"
    )
    return f"""
    WITH gaps AS (
        SELECT customer_id, invoice_date, {full_days_between(previous_date, "invoice_date")} AS gap
        FROM ({lines_sql}) WHERE invoice_date IS NOT NULL),
    favorite AS (
        SELECT customer_id, month(invoice_date) AS favorite_month FROM gaps GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, favorite_month) = 1),
    rhythm AS (
        SELECT customer_id, {full_days_between("max(invoice_date)", "(SELECT max(invoice_date) FROM gaps)")} + 1 AS recency,
               avg(gap) AS mean_gap
        FROM gaps GROUP BY customer_id)
    SELECT customer_id, recency, coalesce(mean_gap, recency) AS avg_days_between_purchases, favorite_month
    FROM rhythm JOIN favorite USING (customer_id)"""


def build_features_sql(lines_sql: str) -> str:
    """Build SQL for the 16 customer feature columns from the given valid invoice lines."""
    return f"""
    SELECT *, r_score + f_score + m_score AS rfm_score FROM (
        SELECT rfm.*, (rfm.recency > 90)::INT AS churn, avg_days_between_purchases, favorite_month,
               6 - {quintile("rank() OVER (ORDER BY rfm.recency)")} AS r_score,
               {quintile("row_number() OVER (ORDER BY frequency, customer_id)")} AS f_score,
               {quintile("row_number() OVER (ORDER BY monetary, customer_id)")} AS m_score
        FROM ({build_rfm_sql(lines_sql)}) AS rfm JOIN ({build_behavior_sql(lines_sql)}) USING (customer_id))"""


VALID_LINES = f"SELECT *, quantity * price::DECIMAL(20, 2) AS revenue FROM invoice_lines WHERE {IS_VALID}"
DATED_LINES = f"{VALID_LINES} AND invoice_date IS NOT NULL"
CUTOFF = f"(SELECT max(invoice_date) - INTERVAL 90 DAY FROM ({VALID_LINES}))"
PRE_CUTOFF_LINES = f"{VALID_LINES} AND invoice_date <= {CUTOFF}"
FEATURES = build_features_sql(VALID_LINES)

SCORED_CUSTOMERS = f"""
SELECT features.*, segment, churn_probability, (churn_probability >= 0.5)::INT AS churn_predicted,
       churn_probability::VARCHAR::DECIMAL(5, 4) AS reported_probability
FROM ({FEATURES}) AS features LEFT JOIN customer_scores USING (customer_id)"""


def _average_rank(expr: str) -> str:
    return f"(rank() OVER (ORDER BY {expr}) + (count(*) OVER (PARTITION BY {expr}) - 1) / 2)"


LABELED_SEGMENTS = f"""
WITH profiles AS (
    SELECT segment, count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
           avg(monetary) AS avg_monetary
    FROM ({SCORED_CUSTOMERS}) WHERE segment IS NOT NULL GROUP BY segment),
scored AS (
    SELECT *, {_average_rank("avg_frequency")} + {_average_rank("avg_monetary")}
              - {_average_rank("avg_recency")} AS score
    FROM profiles),
ranked AS (SELECT *, {_average_rank("-score")} AS score_rank FROM scored)
SELECT *, CASE score_rank WHEN 1 THEN 'Champions' WHEN 2 THEN 'Leais' WHEN 3 THEN 'Em risco' WHEN 4 THEN 'Perdidos'
          ELSE printf('Cluster %.1f', score_rank) END AS label
FROM ranked"""

CUSTOMERS_WITH_LABELS = f"""
SELECT customer.*, label FROM ({SCORED_CUSTOMERS}) AS customer LEFT JOIN ({LABELED_SEGMENTS}) USING (segment)"""
