"""The sales reports stated in SQL (DuckDB dialect) over the same tables."""

from shoplake.plans.sql_parts import CLEAN_LINES, FEED_HISTORY, int_code_sql

_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

DAILY_QUANTITY_BY_STORE_SQL = f"""WITH {CLEAN_LINES}
SELECT order_day AS order_date, store_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM clean GROUP BY ALL"""

MONTHLY_QUANTITY_BY_AREA_SQL = f"""WITH {CLEAN_LINES},
names AS (SELECT area_id, min({_TRIM.format('area')}) AS area_name FROM location_areas GROUP BY area_id)
SELECT date_trunc('month', order_day)::DATE AS month, s.location_area_id AS area_id, n.area_name,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM clean c LEFT JOIN stores s ON c.store_id = s.store_id
LEFT JOIN names n ON s.location_area_id = n.area_id
GROUP BY ALL"""

STORE_TYPE_SHARE_SQL = f"""WITH {CLEAN_LINES},
per_type AS (
  SELECT s.store_type_id, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM clean c LEFT JOIN stores s ON c.store_id = s.store_id GROUP BY ALL
)
SELECT p.store_type_id, t.type AS type_name, p.quantity, p.quantity / sum(p.quantity) OVER () AS share
FROM per_type p LEFT JOIN store_types t ON p.store_type_id = t.store_type_id"""

LATE_ORDER_LINES_SQL = f"""WITH {CLEAN_LINES}
SELECT order_day AS order_date, count(*) AS lines,
       count(*) FILTER (WHERE CAST(created_at AS DATE) > order_day) AS late_lines,
       CAST(COALESCE(max(CAST(created_at AS DATE) - order_day) FILTER (WHERE CAST(created_at AS DATE) > order_day), 0) AS INTEGER) AS max_days_late
FROM clean GROUP BY ALL"""

_PRODUCT_DEPT = f"""dept AS (
  SELECT DISTINCT product_id, {int_code_sql('department_id')} AS department_id FROM products
)"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = f"""WITH {CLEAN_LINES}, {_PRODUCT_DEPT},
per_product AS (SELECT product_id, sum(quantity) AS quantity FROM clean GROUP BY ALL),
ranked AS (
  SELECT d.department_id, p.product_id, p.quantity,
         row_number() OVER (PARTITION BY d.department_id ORDER BY p.quantity DESC, p.product_id) AS rank
  FROM per_product p JOIN dept d ON p.product_id = d.product_id
)
SELECT department_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(quantity AS BIGINT) AS quantity
FROM ranked WHERE rank <= 10"""

DEPARTMENT_QUANTITY_MOVING_AVERAGE_SQL = f"""WITH {CLEAN_LINES}, {_PRODUCT_DEPT},
daily AS (
  SELECT d.department_id, c.order_day AS order_date, sum(c.quantity) AS quantity
  FROM clean c JOIN dept d ON c.product_id = d.product_id GROUP BY ALL
),
bounds AS (SELECT min(order_day) AS lo, max(order_day) AS hi FROM clean),
calendar AS (
  SELECT k.department_id, CAST(g.day AS DATE) AS order_date
  FROM (SELECT DISTINCT department_id FROM daily) k,
       bounds b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(day)
),
filled AS (
  SELECT c.department_id, c.order_date, CAST(COALESCE(d.quantity, 0) AS BIGINT) AS quantity
  FROM calendar c LEFT JOIN daily d
    ON c.department_id IS NOT DISTINCT FROM d.department_id AND c.order_date = d.order_date
)
SELECT department_id, order_date, quantity,
       sum(quantity) OVER (PARTITION BY department_id ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {CLEAN_LINES},
sizes AS (SELECT order_id, CAST(count(DISTINCT product_id) AS INTEGER) AS basket_size FROM clean GROUP BY ALL)
SELECT basket_size, count(*) AS orders FROM sizes GROUP BY ALL"""

SHOPPER_ORDER_SUMMARY_SQL = f"""WITH {CLEAN_LINES}
SELECT client_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, min(order_day) AS first_date, max(order_day) AS last_date
FROM clean WHERE client_id IS NOT NULL GROUP BY ALL"""

MONTHLY_ACTIVE_SHOPPERS_SQL = f"""WITH {CLEAN_LINES}
SELECT date_trunc('month', order_day)::DATE AS month, count(DISTINCT client_id) AS shoppers,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE client_id IS NULL) AS guest_orders
FROM clean GROUP BY ALL"""

NEW_SHOPPERS_PER_DAY_SQL = f"""WITH {CLEAN_LINES},
first AS (SELECT client_id, min(order_day) AS order_date FROM clean WHERE client_id IS NOT NULL GROUP BY ALL)
SELECT order_date, count(*) AS new_shoppers FROM first GROUP BY ALL"""

REPEAT_PURCHASE_GAP_SQL = f"""WITH {CLEAN_LINES},
per_client AS (
  SELECT client_id, count(DISTINCT order_day) AS order_days, min(order_day) AS lo, max(order_day) AS hi
  FROM clean WHERE client_id IS NOT NULL GROUP BY ALL
)
SELECT client_id, order_days, CAST(hi - lo AS DOUBLE) / (order_days - 1) AS mean_gap_days
FROM per_client WHERE order_days >= 2"""

COHORT_RETENTION_SQL = f"""WITH {CLEAN_LINES},
active AS (
  SELECT DISTINCT client_id, date_trunc('month', order_day)::DATE AS month
  FROM clean WHERE client_id IS NOT NULL
),
cohorts AS (SELECT client_id, min(month) AS cohort FROM active GROUP BY ALL),
counts AS (
  SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS month_offset, count(*) AS active
  FROM active a JOIN cohorts c USING (client_id) GROUP BY ALL
)
SELECT cohort, month_offset,
       max(active) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort) AS cohort_size, active
FROM counts"""

TOP_SHOPPERS_BY_STORE_AREA_SQL = f"""WITH {CLEAN_LINES},
per_area AS (
  SELECT s.location_area_id AS area_id, c.client_id, sum(c.quantity) AS quantity
  FROM clean c LEFT JOIN stores s ON c.store_id = s.store_id
  WHERE c.client_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY quantity DESC, client_id) AS rank FROM per_area
)
SELECT area_id, CAST(rank AS INTEGER) AS rank, client_id, CAST(quantity AS BIGINT) AS quantity
FROM ranked WHERE rank <= 5"""

ORDER_LINES_ENRICHED_SQL = f"""WITH {CLEAN_LINES},
prod AS (
  SELECT DISTINCT product_id, product_name, {int_code_sql('aisle_id')} AS aisle_code,
         {int_code_sql('department_id')} AS department_code
  FROM products
),
aisle AS (SELECT aisle_id, min(aisle) AS aisle FROM aisles GROUP BY ALL),
dept AS (SELECT department_id, min(department) AS department FROM departments GROUP BY ALL),
client AS (
  SELECT id, CASE WHEN count(DISTINCT fullname) = 1 AND count(*) FILTER (WHERE fullname IS NULL) = 0
                  THEN min(fullname) END AS client_name
  FROM shoppers GROUP BY ALL
),
area AS (SELECT area_id, min(area) AS store_area FROM location_areas GROUP BY ALL)
SELECT c.order_id, c.product_id, c.client_id, c.store_id, c.order_day AS order_date, c.quantity,
       p.product_name, a.aisle, d.department, cl.client_name, ar.store_area, t.type AS store_type
FROM clean c
LEFT JOIN prod p ON c.product_id = p.product_id
LEFT JOIN aisle a ON p.aisle_code = a.aisle_id
LEFT JOIN dept d ON p.department_code = d.department_id
LEFT JOIN client cl ON c.client_id = cl.id
LEFT JOIN stores s ON c.store_id = s.store_id
LEFT JOIN area ar ON s.location_area_id = ar.area_id
LEFT JOIN store_types t ON s.store_type_id = t.store_type_id"""

_STOCKOUTS = f"""{FEED_HISTORY},
stockouts AS (
  SELECT dimdateid AS order_date, dimproductid AS product_id FROM pairs
  WHERE dimdateid IS NOT NULL AND dimproductid IS NOT NULL
),
runs AS (
  SELECT product_id, min(order_date) AS run_start, max(order_date) AS run_end, count(*) AS days
  FROM (
    SELECT *, order_date - CAST(row_number() OVER (PARTITION BY product_id ORDER BY order_date) AS INTEGER) AS island
    FROM stockouts
  ) s GROUP BY product_id, island
)"""

OUT_OF_STOCK_DAYS_PER_PRODUCT_SQL = f"""WITH {_STOCKOUTS}
SELECT product_id, CAST(sum(days) AS BIGINT) AS days, min(run_start) AS first_day,
       max(run_end) AS last_day, CAST(max(days) AS INTEGER) AS longest_run
FROM runs GROUP BY ALL"""

SALES_ON_STOCKOUT_DAYS_SQL = f"""WITH {CLEAN_LINES}, {_STOCKOUTS}
SELECT c.order_day AS order_date, c.product_id, count(*) AS lines, CAST(sum(c.quantity) AS BIGINT) AS quantity
FROM clean c JOIN stockouts s ON c.order_day = s.order_date AND c.product_id = s.product_id
GROUP BY ALL"""

RESTOCK_LAG_DAYS_SQL = f"""WITH {CLEAN_LINES}, {_STOCKOUTS}
SELECT r.product_id, r.run_start, r.run_end,
       CAST((SELECT min(c.order_day) FROM clean c
             WHERE c.product_id = r.product_id AND c.order_day > r.run_end) - r.run_end AS INTEGER) AS days_to_next_sale
FROM runs r"""
