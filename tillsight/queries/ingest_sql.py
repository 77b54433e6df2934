"""DuckDB reference SQL for the validation queries."""

from tillsight.queries.inputs_sql import LINE_FIELDS, VALID_LINES

CLEAN_TRANSACTIONS = f"SELECT {LINE_FIELDS}, revenue FROM ({VALID_LINES})"

INGEST_LANDED_LINES = f"SELECT {LINE_FIELDS} FROM ({VALID_LINES})"

_LINES_WITH_REJECTION_REASON = """
SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer'
               WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
               WHEN coalesce(price, 0) <= 0 THEN 'bad_price'
               WHEN starts_with(invoice, 'C') THEN 'cancelled' END AS fault
FROM invoice_lines"""

REJECTED_LINES = (
    f"SELECT * FROM ({_LINES_WITH_REJECTION_REASON}) WHERE fault IS NOT NULL"
)

VALIDATION_REPORT = f"""
SELECT count(*) AS raw_lines,
       count(*) FILTER (fault = 'no_customer') AS no_customer,
       count(*) FILTER (fault = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (fault = 'bad_price') AS bad_price,
       count(*) FILTER (fault = 'cancelled') AS cancelled,
       count(fault) AS removed_lines, count(*) - count(fault) AS valid_lines,
       count(fault) / nullif(count(*), 0) AS removed_share
FROM ({_LINES_WITH_REJECTION_REASON})"""

KEY_VIOLATIONS = f"""
SELECT invoice, stock_code,
       CASE WHEN invoice IS NULL OR stock_code IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       count(*) AS n_lines,
       count(DISTINCT (description, quantity, invoice_date, price, customer_id, country)) AS n_versions
FROM ({VALID_LINES}) GROUP BY invoice, stock_code
HAVING count(*) > 1 OR invoice IS NULL OR stock_code IS NULL"""
