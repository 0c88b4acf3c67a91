"""SQL fragments that state the shop's text conversions for DuckDB.

They restate, in plain SQL over the same tables, what the Spark functions in
``shoplake.functions`` compute, so a query and its SQL statement can be
compared row for row in the tests.
"""


def day_sql(text: str) -> str:
    """A date from text written YYYY-M-D (alone or followed by ' ' or 'T' and more), else NULL."""
    return (
        f"TRY_CAST(regexp_extract(regexp_replace({text}, '^\\s+|\\s+$', '', 'g'), "
        f"'(?s)^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})(?:[ T].*)?$', 1) AS DATE)"
    )


def int_code_sql(text: str) -> str:
    """An INT from a trimmed code of an optional sign and digits, else NULL."""
    trimmed = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({trimmed}, '^[+-]?\\d+$') "
        f"THEN TRY_CAST({trimmed} AS INTEGER) END"
    )


def long_text_sql(text: str) -> str:
    """A BIGINT from text of an optional sign and digits, else NULL."""
    return f"CASE WHEN regexp_matches({text}, '^[+-]?\\d+$') THEN TRY_CAST({text} AS BIGINT) END"


# Clean order lines with their parsed order day.
CLEAN_LINES = f"""clean AS (
  SELECT * FROM (
    SELECT d.*, {day_sql('d.order_date')} AS order_day
    FROM (SELECT DISTINCT * FROM order_lines) d
    WHERE d.product_id IS NOT NULL AND d.quantity IS NOT NULL
  ) x WHERE order_day IS NOT NULL
)"""

# The order fact's source: distinct order lines mapped to the fact's columns.
FACT_SOURCE = f"""src AS (
  SELECT order_id AS dimorderid, product_id AS dimproductid, client_id AS dimclientid,
         store_id AS dimstoreid, {day_sql('order_date')} AS dimdateid, quantity
  FROM (SELECT DISTINCT * FROM order_lines) d
)"""

# Each requested date's latest response, and the records of the good ones.
FEED_HISTORY = f"""latest AS (
  SELECT * FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY request_date) AS last_fetch FROM stock_feed
  ) f WHERE fetched_at = last_fetch
),
records AS (
  SELECT CAST(request_date AS DATE) AS run_date, r.date AS date, {long_text_sql('r.product_id')} AS product_id
  FROM (
    SELECT request_date,
           unnest(from_json(body, '[{{"date":"VARCHAR","product_id":"VARCHAR"}}]')) AS r
    FROM latest WHERE http_status = 200
  ) e
),
pairs AS (
  SELECT DISTINCT {day_sql('date')} AS dimdateid, product_id AS dimproductid FROM records
)"""
