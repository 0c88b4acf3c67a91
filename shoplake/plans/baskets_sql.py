"""Product pair counts stated in SQL (DuckDB dialect) over the same tables."""

from shoplake.plans.sql_parts import CLEAN_LINES

PRODUCT_PAIR_COUNTS_SQL = f"""WITH {CLEAN_LINES},
op AS (SELECT DISTINCT order_id, product_id FROM clean)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 20"""
