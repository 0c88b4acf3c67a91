"""The warehouse loads stated in SQL (DuckDB dialect) over the same tables.

Dimensions start empty, so their statements keep every mapped distinct row.
``NOT EXISTS`` states the anti join, with ``=`` (NULL matches nothing) or
``IS NOT DISTINCT FROM`` (NULL equals NULL) as each load requires.
"""

from shoplake.plans.sql_parts import FACT_SOURCE, FEED_HISTORY, int_code_sql

LOAD_DIM_LOCATION_AREA_SQL = (
    "SELECT area_id AS id, area AS areaname FROM (SELECT DISTINCT * FROM location_areas) d"
)
LOAD_DIM_AISLE_SQL = "SELECT aisle_id AS id, aisle AS aislesname FROM (SELECT DISTINCT * FROM aisles) d"
LOAD_DIM_CLIENT_SQL = (
    "SELECT id, fullname AS clientname, location_area_id AS dimlocationareaid "
    "FROM (SELECT DISTINCT * FROM shoppers) d"
)
LOAD_DIM_STORE_TYPE_SQL = (
    "SELECT store_type_id AS id, type AS storetype FROM (SELECT DISTINCT * FROM store_types) d"
)
LOAD_DIM_STORE_SQL = (
    "SELECT store_id AS id, location_area_id AS dimlocationareaid, store_type_id AS dimstoretypeid "
    "FROM (SELECT DISTINCT * FROM stores) d"
)
LOAD_DIM_DEPARTMENT_SQL = (
    "SELECT department_id AS id, department AS departmentname "
    "FROM (SELECT DISTINCT * FROM departments) d"
)
LOAD_DIM_PRODUCT_SQL = (
    f"SELECT product_id AS id, product_name AS productname, "
    f"{int_code_sql('aisle_id')} AS dimaisleid, {int_code_sql('department_id')} AS dimdepartmentid "
    f"FROM (SELECT DISTINCT * FROM products) d"
)
LOAD_DIM_ORDER_SQL = "SELECT DISTINCT order_id AS id FROM order_lines"

_KEYS = ("dimorderid", "dimproductid", "dimclientid", "dimstoreid", "dimdateid")
_EQ = " AND ".join(f"t.{k} = src.{k}" for k in _KEYS)
_NULL_SAFE = " AND ".join(f"t.{k} IS NOT DISTINCT FROM src.{k}" for k in _KEYS)

LOAD_FACT_ORDER_SQL = f"""WITH {FACT_SOURCE}
SELECT * FROM src WHERE NOT EXISTS (SELECT 1 FROM dwh_factorder t WHERE {_EQ})"""

FACT_ORDER_NEW_ROWS_NULL_SAFE_SQL = f"""WITH {FACT_SOURCE}
SELECT * FROM src WHERE NOT EXISTS (SELECT 1 FROM dwh_factorder t WHERE {_NULL_SAFE})"""

FACT_ORDER_LEFT_MATCH_SQL = f"""WITH {FACT_SOURCE}
SELECT src.*, t.quantity AS target_quantity, t.dimorderid IS NOT NULL AS matched
FROM src LEFT JOIN dwh_factorder t ON {_EQ}"""

FACT_QUANTITY_DRIFT_SQL = f"""WITH {FACT_SOURCE},
s AS (
  SELECT {', '.join(_KEYS)},
         COALESCE(list_sort(list_distinct(list(quantity) FILTER (WHERE quantity IS NOT NULL))), []) AS source_quantities
  FROM src WHERE {' AND '.join(f'{k} IS NOT NULL' for k in _KEYS)} GROUP BY ALL
),
t AS (
  SELECT {', '.join(_KEYS)},
         COALESCE(list_sort(list_distinct(list(quantity) FILTER (WHERE quantity IS NOT NULL))), []) AS target_quantities
  FROM dwh_factorder WHERE {' AND '.join(f'{k} IS NOT NULL' for k in _KEYS)} GROUP BY ALL
)
SELECT {', '.join('s.' + k for k in _KEYS)}, source_quantities, target_quantities
FROM s JOIN t USING ({', '.join(_KEYS)})
WHERE source_quantities <> target_quantities"""

FACT_ROWS_DELETED_AT_SOURCE_SQL = f"""WITH {FACT_SOURCE}
SELECT * FROM dwh_factorder t WHERE NOT EXISTS (SELECT 1 FROM src WHERE {_NULL_SAFE})"""

LOAD_FACT_OUT_OF_STOCK_SQL = f"""WITH {FEED_HISTORY}
SELECT dimdateid, dimproductid FROM pairs"""

FACT_ORDER_COVERAGE_BY_DAY_SQL = f"""WITH {FACT_SOURCE},
held AS (SELECT DISTINCT {', '.join(_KEYS)} FROM dwh_factorder),
source_days AS (
  SELECT src.dimdateid, count(*) AS source_rows,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM held t WHERE {_EQ})) AS loaded_rows
  FROM src GROUP BY ALL
),
fact_days AS (SELECT dimdateid AS fact_day, count(*) AS fact_rows FROM dwh_factorder GROUP BY ALL)
SELECT COALESCE(dimdateid, fact_day) AS dimdateid, COALESCE(source_rows, 0) AS source_rows,
       COALESCE(loaded_rows, 0) AS loaded_rows,
       COALESCE(source_rows, 0) - COALESCE(loaded_rows, 0) AS missing_rows,
       COALESCE(fact_rows, 0) AS fact_rows
FROM source_days FULL JOIN fact_days ON dimdateid IS NOT DISTINCT FROM fact_day"""
