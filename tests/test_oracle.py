"""Every job against its reference SQL, as multisets, on the given tables."""

import pytest

from storehouse.plans import jobs
from storehouse.plans import reference_sql as sql
from tests.compare import assert_same, data_dir, duck_connection

# Job and reference SQL by name.
CASES = {
    "stg_orders": (jobs.stg_orders, sql.STG_ORDERS),
    "stg_order_items": (jobs.stg_order_items, sql.STG_ORDER_ITEMS),
    "stg_users": (jobs.stg_users, sql.STG_USERS),
    "stg_products": (jobs.stg_products, sql.STG_PRODUCTS),
    "dim_products": (jobs.dim_products, sql.DIM_PRODUCTS),
    "dim_date": (jobs.dim_date, sql.DIM_DATE),
    "scd_customers_snapshot": (jobs.scd_customers_snapshot, sql.SCD_CUSTOMERS_SNAPSHOT),
    "dim_customers": (jobs.dim_customers_job, sql.DIM_CUSTOMERS),
    "fct_sales": (jobs.fct_sales, sql.FCT_SALES),
    "fct_sales_all_versions": (jobs.fct_sales_all_versions, sql.FCT_SALES_ALL_VERSIONS),
    "agg_daily_sales": (jobs.agg_daily_sales, sql.AGG_DAILY_SALES),
    "agg_sales_by_category": (jobs.agg_sales_by_category, sql.AGG_SALES_BY_CATEGORY),
    "order_line_totals": (jobs.order_line_totals, sql.ORDER_LINE_TOTALS),
    "allocate_order_usd": (jobs.allocate_order_usd, sql.ALLOCATE_ORDER_USD),
    "allocation_reconciliation": (jobs.allocation_reconciliation, sql.ALLOCATION_RECONCILIATION),
    "price_lines": (jobs.price_lines, sql.PRICE_LINES),
    "apply_promotions": (jobs.apply_promotions, sql.APPLY_PROMOTIONS),
    "rollup_orders": (jobs.rollup_orders, sql.ROLLUP_ORDERS),
    "resolve_rates": (jobs.resolve_rates, sql.RESOLVE_RATES),
    "convert_to_usd": (jobs.convert_to_usd, sql.CONVERT_TO_USD),
    "expected_volume": (jobs.expected_volume, sql.EXPECTED_VOLUME),
    "price_tier_weights": (jobs.price_tier_weights, sql.PRICE_TIER_WEIGHTS),
    "weighted_currency_assign": (jobs.weighted_currency_assign, sql.WEIGHTED_CURRENCY_ASSIGN),
    "assign_segments": (jobs.assign_segments, sql.ASSIGN_SEGMENTS),
    "sample_by_segment": (jobs.sample_by_segment, sql.SAMPLE_BY_SEGMENT),
    "return_risk": (jobs.return_risk, sql.RETURN_RISK),
    "check_not_null": (jobs.check_not_null, sql.CHECK_NOT_NULL),
    "check_unique": (jobs.check_unique, sql.CHECK_UNIQUE),
    "check_accepted_status": (jobs.check_accepted_status, sql.CHECK_ACCEPTED_STATUS),
    "check_relationships": (jobs.check_relationships, sql.CHECK_RELATIONSHIPS),
    "check_date_coverage": (jobs.check_date_coverage, sql.CHECK_DATE_COVERAGE),
    "check_positive_quantity": (jobs.check_positive_quantity, sql.CHECK_POSITIVE_QUANTITY),
    "check_positive_amounts": (jobs.check_positive_amounts, sql.CHECK_POSITIVE_AMOUNTS),
    "check_non_negative_revenue": (jobs.check_non_negative_revenue, sql.CHECK_NON_NEGATIVE_REVENUE),
    "check_freshness": (jobs.check_freshness, sql.CHECK_FRESHNESS),
    "run_checks": (jobs.run_checks, sql.RUN_CHECKS),
    "fct_sales_incremental": (jobs.fct_sales_incremental, sql.FCT_SALES_INCREMENTAL),
    "agg_daily_sales_incremental": (jobs.agg_daily_sales_incremental, sql.AGG_DAILY_SALES_INCREMENTAL),
    "agg_sales_by_category_incremental": (jobs.agg_sales_by_category_incremental,
                                          sql.AGG_SALES_BY_CATEGORY_INCREMENTAL),
    "after_watermark": (jobs.after_watermark, sql.AFTER_WATERMARK),
    "within_lookback": (jobs.within_lookback, sql.WITHIN_LOOKBACK),
    "dim_customers_incremental": (jobs.dim_customers_incremental, sql.DIM_CUSTOMERS_INCREMENTAL),
    "user_latest_state": (jobs.user_latest_state, sql.USER_LATEST_STATE),
    "order_status_corrections": (jobs.order_status_corrections, sql.ORDER_STATUS_CORRECTIONS),
    "load_append_orders": (jobs.load_append_orders, sql.LOAD_APPEND_ORDERS),
    "load_replace_users": (jobs.load_replace_users, sql.LOAD_REPLACE_USERS),
    "load_replace_products": (jobs.load_replace_products, sql.LOAD_REPLACE_PRODUCTS),
    "add_audit_columns": (jobs.add_audit_columns, sql.ADD_AUDIT_COLUMNS),
    "bronze_high_water": (jobs.bronze_high_water, sql.BRONZE_HIGH_WATER),
    "twice_loaded_batches": (jobs.twice_loaded_batches, sql.TWICE_LOADED_BATCHES),
    "late_line_report": (jobs.late_line_report, sql.LATE_LINE_REPORT),
    "order_total_mismatches": (jobs.order_total_mismatches, sql.ORDER_TOTAL_MISMATCHES),
    "first_products_by_id": (jobs.first_products_by_id, sql.FIRST_PRODUCTS_BY_ID),
    "sales_by_customer_version_as_of": (jobs.sales_by_customer_version_as_of, sql.SALES_BY_CUSTOMER_VERSION_AS_OF),
    "segment_daily_sales": (jobs.segment_daily_sales, sql.SEGMENT_DAILY_SALES),
    "category_return_rates": (jobs.category_return_rates, sql.CATEGORY_RETURN_RATES),
    "refresh_models": (jobs.refresh_models, sql.REFRESH_MODELS),
    "read_landing_orders": (jobs.read_landing_orders, sql.READ_LANDING_ORDERS),
    "read_landing_order_items": (jobs.read_landing_order_items, sql.READ_LANDING_ORDER_ITEMS),
    "quarantine_landing_lines": (jobs.quarantine_landing_lines, sql.QUARANTINE_LANDING_LINES),
    "schema_drift_report": (jobs.schema_drift_report, sql.SCHEMA_DRIFT_REPORT),
    "unwrap_user_pages": (jobs.unwrap_user_pages, sql.UNWRAP_USER_PAGES),
    "unwrap_product_pages": (jobs.unwrap_product_pages, sql.UNWRAP_PRODUCT_PAGES),
    "land_orders_day": (jobs.land_orders_day, sql.LAND_ORDERS_DAY),
    "ingest_day": (jobs.ingest_day, sql.INGEST_DAY),
    "landed_records_not_loaded": (jobs.landed_records_not_loaded, sql.LANDED_RECORDS_NOT_LOADED),
    "landing_to_gold": (jobs.landing_to_gold, sql.LANDING_TO_GOLD),
    "daily_revenue_by_currency": (jobs.daily_revenue_by_currency, sql.DAILY_REVENUE_BY_CURRENCY),
    "customer_order_summary": (jobs.customer_order_summary, sql.CUSTOMER_ORDER_SUMMARY),
    "weighted_product_assign": (jobs.weighted_product_assign, sql.WEIGHTED_PRODUCT_ASSIGN),
    "customer_cohort_retention": (jobs.customer_cohort_retention, sql.CUSTOMER_COHORT_RETENTION),
    "line_load_delays": (jobs.line_load_delays, sql.LINE_LOAD_DELAYS),
    "products_bought_together": (jobs.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    "generate_sales": (jobs.generate_sales, sql.GENERATE_SALES),
}

# Jobs checked on the table copy with NULLs, repeated rows and repeated keys.
ODD_CASES = [
    "fct_sales", "agg_daily_sales", "agg_sales_by_category", "scd_customers_snapshot", "dim_customers",
    "fct_sales_incremental", "agg_daily_sales_incremental", "price_lines", "convert_to_usd", "run_checks",
    "check_unique", "check_relationships", "read_landing_orders", "quarantine_landing_lines", "rollup_orders",
    "order_status_corrections", "twice_loaded_batches", "late_line_report", "return_risk",
    "ingest_day", "landing_to_gold", "landed_records_not_loaded", "daily_revenue_by_currency", "customer_order_summary", "weighted_product_assign", "customer_cohort_retention",
    "line_load_delays", "products_bought_together", "generate_sales",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    job, query = CASES[name]
    assert_same(job(spark, folder), duck_connection(folder), query)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    job, query = CASES[name]
    assert_same(job(spark, folder), duck_connection(folder), query)
