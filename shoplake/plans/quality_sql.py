"""The data-quality checks stated in SQL (DuckDB dialect) over the same tables."""

from shoplake.plans.sql_parts import CLEAN_LINES, FEED_HISTORY, day_sql, int_code_sql, long_text_sql

ORDER_LINE_QUARANTINE_SQL = f"""WITH lines AS (SELECT DISTINCT * FROM order_lines),
checked AS (
  SELECT l.*, {day_sql('l.order_date')} AS day,
         EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS known
  FROM lines l
)
SELECT order_id, product_id, client_id, store_id, quantity, order_date, created_at, 'null_product' AS reason FROM checked WHERE product_id IS NULL
UNION ALL SELECT order_id, product_id, client_id, store_id, quantity, order_date, created_at, 'unknown_product' FROM checked WHERE product_id IS NOT NULL AND NOT known
UNION ALL SELECT order_id, product_id, client_id, store_id, quantity, order_date, created_at, 'null_quantity' FROM checked WHERE quantity IS NULL
UNION ALL SELECT order_id, product_id, client_id, store_id, quantity, order_date, created_at, 'nonpositive_quantity' FROM checked WHERE quantity <= 0
UNION ALL SELECT order_id, product_id, client_id, store_id, quantity, order_date, created_at, 'null_date' FROM checked WHERE order_date IS NULL
UNION ALL SELECT order_id, product_id, client_id, store_id, quantity, order_date, created_at, 'bad_date' FROM checked WHERE order_date IS NOT NULL AND day IS NULL"""

PRODUCT_CODE_QUARANTINE_SQL = f"""WITH p AS (SELECT DISTINCT * FROM products)
SELECT product_id, 'aisle_id' AS "column", aisle_id AS raw_value FROM p
WHERE aisle_id IS NOT NULL AND {int_code_sql('aisle_id')} IS NULL
UNION ALL
SELECT product_id, 'department_id', department_id FROM p
WHERE department_id IS NOT NULL AND {int_code_sql('department_id')} IS NULL"""

ORPHAN_FACT_KEYS_SQL = f"""WITH {CLEAN_LINES}
SELECT 'product' AS dimension, product_id AS missing_id, count(*) AS lines FROM clean
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'client', client_id, count(*) FROM clean
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM shoppers WHERE id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'store', store_id, count(*) FROM clean
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY ALL"""


def _missing(table: str, column: str, value: str, ref_table: str, ref_col: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, v AS missing_id, count(*) AS rows
FROM (SELECT CAST({value} AS BIGINT) AS v FROM (SELECT DISTINCT * FROM {table}) d) x
WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref_table} r WHERE r.{ref_col} = x.v)
GROUP BY ALL"""


REFERENCE_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _missing("stores", "location_area_id", "location_area_id", "location_areas", "area_id"),
        _missing("stores", "store_type_id", "store_type_id", "store_types", "store_type_id"),
        _missing("shoppers", "location_area_id", "location_area_id", "location_areas", "area_id"),
        _missing("products", "aisle_id", int_code_sql("aisle_id"), "aisles", "aisle_id"),
        _missing(
            "products", "department_id", int_code_sql("department_id"), "departments", "department_id"
        ),
    ]
)


def _duplicates(table: str, first: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {first} FROM (SELECT DISTINCT * FROM {table}) d
                              GROUP BY {first} HAVING count(*) >= 2) k) AS conflicting_keys
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) g"""


SILVER_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    _duplicates(t, c)
    for t, c in [
        ("location_areas", "area_id"),
        ("aisles", "aisle_id"),
        ("departments", "department_id"),
        ("store_types", "store_type_id"),
        ("stores", "store_id"),
        ("shoppers", "id"),
        ("products", "product_id"),
        ("order_lines", "order_id"),
    ]
)

FEED_JSON_PARSE_SQL = f"""SELECT feed_id, request_date, fetched_at, CAST(pos - 1 AS INTEGER) AS position,
       r.date AS date, {long_text_sql('r.product_id')} AS product_id
FROM (
  SELECT feed_id, request_date, fetched_at,
         unnest(from_json(body, '[{{"date":"VARCHAR","product_id":"VARCHAR"}}]')) AS r,
         generate_subscripts(from_json(body, '[{{"date":"VARCHAR","product_id":"VARCHAR"}}]'), 1) AS pos
  FROM stock_feed WHERE http_status = 200
) e"""

FEED_RESPONSE_AUDIT_SQL = f"""WITH fetches AS (
  SELECT request_date, fetched_at, max(http_status) AS status,
         sum(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END) AS records
  FROM stock_feed GROUP BY ALL
),
per_date AS (
  SELECT request_date, count(*) AS fetches, arg_max(status, fetched_at) AS final_status,
         arg_max(COALESCE(records, 0), fetched_at) AS last_records, min(fetched_at) AS first_fetch
  FROM fetches GROUP BY ALL
)
SELECT request_date, fetches, CAST(final_status AS INTEGER) AS final_status,
       CASE WHEN final_status = 200 THEN CAST(last_records AS BIGINT) END AS records,
       CAST(CAST(first_fetch AS DATE) - {day_sql('request_date')} - 1 AS INTEGER) AS days_late
FROM per_date"""

FEED_UNKNOWN_PRODUCTS_SQL = f"""WITH {FEED_HISTORY}
SELECT dimproductid AS product_id, count(DISTINCT dimdateid) AS days
FROM pairs WHERE dimproductid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = pairs.dimproductid)
GROUP BY ALL"""


def _versions(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, {key} AS id, count(*) AS versions
FROM (SELECT DISTINCT * FROM {table}) d WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"""


DIMENSION_KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    _versions(t, k)
    for t, k in [
        ("location_areas", "area_id"),
        ("aisles", "aisle_id"),
        ("departments", "department_id"),
        ("store_types", "store_type_id"),
        ("stores", "store_id"),
        ("shoppers", "id"),
        ("products", "product_id"),
    ]
)

FACT_DUPLICATE_KEYS_SQL = """SELECT dimorderid, dimproductid, dimclientid, dimstoreid, dimdateid, count(*) AS copies
FROM dwh_factorder GROUP BY ALL HAVING count(*) >= 2"""
