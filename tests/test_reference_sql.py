"""Jobs against their reference SQL in DuckDB, at sf0.01 and on the odd-row copy."""

from __future__ import annotations

import pytest

from pulpline.plans import reports, reports_sql, retail, retail_sql, stores
from tests.helpers import assert_same_rows

CASES = {
    "country_sales": (retail.gold_country_sales, retail_sql.COUNTRY_SALES_SQL),
    "daily_sales_weather": (retail.gold_daily_sales_weather, retail_sql.DAILY_SALES_WEATHER_SQL),
    "daily_temperature": (retail.daily_temperature, retail_sql.DAILY_TEMPERATURE_SQL),
    "daily_sales": (retail.daily_sales, retail_sql.DAILY_SALES_SQL),
    "popular_combinations": (retail.popular_combinations, retail_sql.POPULAR_COMBINATIONS_SQL),
    "busy_store_groups": (retail.busy_store_threshold, retail_sql.BUSY_STORE_GROUPS_SQL),
    "cancellation_alert": (retail.cancellation_alert, retail_sql.CANCELLATION_ALERT_SQL),
    "recent_store_orders": (retail.recent_store_orders, retail_sql.RECENT_STORE_ORDERS_SQL),
    "busy_period_flags": (retail.busy_period_flags, retail_sql.BUSY_PERIOD_FLAGS_SQL),
    "trading_time_spine": (retail.trading_time_spine, retail_sql.TRADING_TIME_SPINE_SQL),
    "orders_with_members": (retail.orders_with_members, retail_sql.ORDERS_WITH_MEMBERS_SQL),
    "store_country_default": (retail.shop_country_default, retail_sql.STORE_COUNTRY_DEFAULT_SQL),
    "store_country_counts": (retail.shop_country_counts, retail_sql.STORE_COUNTRY_COUNTS_SQL),
    "silver_orders_clean": (retail.silver_orders_clean, retail_sql.SILVER_ORDERS_CLEAN_SQL),
    "silver_orders_latest": (retail.silver_orders_latest, retail_sql.SILVER_ORDERS_LATEST_SQL),
    "silver_order_items": (retail.silver_order_items, retail_sql.SILVER_ORDER_ITEMS_SQL),
    "item_quality_counts": (retail.item_quality_counts, retail_sql.ITEM_QUALITY_SQL),
    "member_retention": (retail.member_retention, retail_sql.MEMBER_RETENTION_SQL),
    "products_bought_together": (retail.products_bought_together, retail_sql.BOUGHT_TOGETHER_SQL),
    "silver_shops": (retail.silver_shops, retail_sql.SILVER_SHOPS_SQL),
    "silver_weather_latest": (retail.silver_weather_latest, retail_sql.SILVER_WEATHER_LATEST_SQL),
    "weather_payloads": (retail.weather_payload_ingest, retail_sql.WEATHER_PAYLOADS_SQL),
    "quality_report": (reports.event_log_quality_report, retail_sql.EVENT_QUALITY_REPORT_SQL),
    "event_json_paths": (reports.event_json_paths, retail_sql.EVENT_JSON_PATHS_SQL),
    "best_tuning_run": (reports.best_tuning_run, retail_sql.BEST_TUNING_RUN_SQL),
    "orders_sql_functions": (reports.orders_sql_functions, reports_sql.ORDERS_SQL_FUNCTIONS_SQL),
    "country_sales_by_day": (retail.store_country_sales_by_day, retail_sql.COUNTRY_SALES_BY_DAY_SQL),
    "ingredient_demand": (retail.ingredient_demand, retail_sql.INGREDIENT_DEMAND_SQL),
    "flow_runs": (reports.flow_run_report, retail_sql.FLOW_RUNS_SQL),
    "member_data_lineage": (reports.member_data_lineage, retail_sql.MEMBER_DATA_LINEAGE_SQL),
    "group_flag": (reports.member_group_flag, reports_sql.GROUP_FLAG_SQL),
    "row_filter": (reports.member_row_filter, reports_sql.ROW_FILTER_SQL),
    "masked_view": (reports.member_masked_view, reports_sql.MASKED_VIEW_SQL),
    "orders_export": (reports.orders_json_export, reports_sql.ORDERS_EXPORT_SQL),
    "members_batch1": (reports.query_parquet_export, reports_sql.MEMBERS_BATCH1_SQL),
    "orders_by_day": (reports.orders_sorted_by_day, reports_sql.ORDERS_BY_DAY_SQL),
    "orders_newest_first": (reports.latest_orders_first, reports_sql.ORDERS_NEWEST_FIRST_SQL),
    "drop_rules": (reports.orders_expect_or_drop, reports_sql.ORDERS_DROP_RULES_SQL),
    "fail_rules": (reports.orders_expect_or_fail, reports_sql.ORDERS_FAIL_RULES_SQL),
    "not_null_counts": (reports.not_null_enforcement, reports_sql.NOT_NULL_COUNTS_SQL),
    "store_inserts": (stores.shop_insert_rows, reports_sql.STORE_INSERTS_SQL),
    "store_updates": (stores.shop_update_where, reports_sql.STORE_UPDATES_SQL),
    "store_deletes": (stores.shop_delete_where, reports_sql.STORE_DELETES_SQL),
    "store_insert_events": (stores.shops_snapshot_to_cdc, reports_sql.STORE_INSERT_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), sql, tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_tables), sql, odd_tables)


def test_saved_view_per_source_folder(spark, tables, odd_tables):
    """The saved view built over one folder is not reused when another folder is read."""
    for folder in (tables, odd_tables):
        assert_same_rows(stores.orders_by_city_view(spark, folder), retail_sql.ORDERS_BY_CITY_SQL, folder)
