"""Every query that SQL can state agrees with its SQL statement, on the odd tables
(NULLs, repeats, repeated keys) and on a generated scale."""

from __future__ import annotations

import pytest

from shoplake.plans import loads, loads_sql, quality, quality_sql, reports, reports_sql, warehouse_reports
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (loads.load_dim_location_area, loads_sql.LOAD_DIM_LOCATION_AREA_SQL),
    (loads.load_dim_aisle, loads_sql.LOAD_DIM_AISLE_SQL),
    (loads.load_dim_client, loads_sql.LOAD_DIM_CLIENT_SQL),
    (loads.load_dim_store_type, loads_sql.LOAD_DIM_STORE_TYPE_SQL),
    (loads.load_dim_store, loads_sql.LOAD_DIM_STORE_SQL),
    (loads.load_dim_department, loads_sql.LOAD_DIM_DEPARTMENT_SQL),
    (loads.load_dim_product, loads_sql.LOAD_DIM_PRODUCT_SQL),
    (loads.load_dim_order, loads_sql.LOAD_DIM_ORDER_SQL),
    (loads.load_fact_order, loads_sql.LOAD_FACT_ORDER_SQL),
    (loads.fact_order_new_rows_null_safe, loads_sql.FACT_ORDER_NEW_ROWS_NULL_SAFE_SQL),
    (loads.fact_order_left_match, loads_sql.FACT_ORDER_LEFT_MATCH_SQL),
    (loads.fact_quantity_drift, loads_sql.FACT_QUANTITY_DRIFT_SQL),
    (loads.fact_rows_deleted_at_source, loads_sql.FACT_ROWS_DELETED_AT_SOURCE_SQL),
    (loads.load_fact_out_of_stock, loads_sql.LOAD_FACT_OUT_OF_STOCK_SQL),
    (loads.fact_order_coverage_by_day, loads_sql.FACT_ORDER_COVERAGE_BY_DAY_SQL),
    (reports.run_daily_quantity_by_store, reports_sql.DAILY_QUANTITY_BY_STORE_SQL),
    (reports.run_monthly_quantity_by_area, reports_sql.MONTHLY_QUANTITY_BY_AREA_SQL),
    (reports.run_store_type_share, reports_sql.STORE_TYPE_SHARE_SQL),
    (reports.run_late_order_lines, reports_sql.LATE_ORDER_LINES_SQL),
    (reports.run_top_products_by_department, reports_sql.TOP_PRODUCTS_BY_DEPARTMENT_SQL),
    (
        reports.run_department_quantity_moving_average,
        reports_sql.DEPARTMENT_QUANTITY_MOVING_AVERAGE_SQL,
    ),
    (reports.run_basket_size_distribution, reports_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    (reports.run_shopper_order_summary, reports_sql.SHOPPER_ORDER_SUMMARY_SQL),
    (reports.run_monthly_active_shoppers, reports_sql.MONTHLY_ACTIVE_SHOPPERS_SQL),
    (reports.run_new_shoppers_per_day, reports_sql.NEW_SHOPPERS_PER_DAY_SQL),
    (reports.run_repeat_purchase_gap, reports_sql.REPEAT_PURCHASE_GAP_SQL),
    (reports.run_cohort_retention, reports_sql.COHORT_RETENTION_SQL),
    (reports.run_top_shoppers_by_store_area, reports_sql.TOP_SHOPPERS_BY_STORE_AREA_SQL),
    (reports.run_order_lines_enriched, reports_sql.ORDER_LINES_ENRICHED_SQL),
    (reports.run_out_of_stock_days_per_product, reports_sql.OUT_OF_STOCK_DAYS_PER_PRODUCT_SQL),
    (reports.run_sales_on_stockout_days, reports_sql.SALES_ON_STOCKOUT_DAYS_SQL),
    (reports.run_restock_lag_days, reports_sql.RESTOCK_LAG_DAYS_SQL),
    (quality.run_order_line_quarantine, quality_sql.ORDER_LINE_QUARANTINE_SQL),
    (quality.run_product_code_quarantine, quality_sql.PRODUCT_CODE_QUARANTINE_SQL),
    (quality.run_orphan_fact_keys, quality_sql.ORPHAN_FACT_KEYS_SQL),
    (quality.run_reference_integrity_check, quality_sql.REFERENCE_INTEGRITY_CHECK_SQL),
    (quality.run_silver_duplicate_report, quality_sql.SILVER_DUPLICATE_REPORT_SQL),
    (quality.run_feed_json_parse, quality_sql.FEED_JSON_PARSE_SQL),
    (quality.run_feed_response_audit, quality_sql.FEED_RESPONSE_AUDIT_SQL),
    (quality.run_feed_unknown_products, quality_sql.FEED_UNKNOWN_PRODUCTS_SQL),
    (quality.run_dimension_key_conflicts, quality_sql.DIMENSION_KEY_CONFLICTS_SQL),
    (quality.run_fact_duplicate_keys, quality_sql.FACT_DUPLICATE_KEYS_SQL),
    (warehouse_reports.warehouse_sales_cube, warehouse_reports.WAREHOUSE_SALES_CUBE_SQL),
    (warehouse_reports.stockout_lost_sales, warehouse_reports.STOCKOUT_LOST_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, scale, query, sql):
    tables_dir = f"{data_dir}/{scale}"
    assert_same_rows(query(spark, tables_dir), duckdb_rows(tables_dir, sql))
