"""Batch jobs of the retail lakehouse: silver tables, gold marts and store reports.

Each job takes the folder holding the raw tables (``<name>.parquet``) and returns its result
as a DataFrame.  Jobs that maintain a table overwrite it under this application's lake
folder (see :mod:`pulpline.session`) and return it read back from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.functions.parsing import parse_ts
from pulpline.operators import cdc, items as items_ops, sales, star, weather
from pulpline.operators.orders import SILVER_ORDER_COLUMNS, clean_orders, latest_orders
from pulpline.session import lake_path, read_table, write_table
from pulpline.streaming import silver
from pulpline.streaming.incremental import read_batches
from pulpline.streaming.silver import PRODUCT_KEYS, PRODUCT_VALUES


# ---------------------------------------------------------------- shared inputs


def raw(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def silver_orders_from(spark: SparkSession, tables: str) -> DataFrame:
    """Latest order versions (type 1), ties broken by landing time."""
    return latest_orders(clean_orders(raw(spark, tables, "pos_orders"), keep=("landed_at",)), "landed_at")


def latest_order_stores(spark: SparkSession, tables: str) -> DataFrame:
    """Each order's store and time under its latest version: the silver pick, reduced before the
    shuffle so that only these and the ordering columns travel."""
    clean = clean_orders(raw(spark, tables, "pos_orders"), keep=("landed_at",))
    narrow = clean.select("id", "ts", "store_id", "order_state", "sale_items", "landed_at")
    return latest_orders(narrow, "landed_at").select("id", "ts", "store_id")


def silver_items_from(spark: SparkSession, tables: str) -> DataFrame:
    return items_ops.items_from_raw(raw(spark, tables, "pos_orders"))


def stores_from(spark: SparkSession, tables: str) -> DataFrame:
    return sales.stores_with_country(raw(spark, tables, "shop_locations"))


def product_history_from(spark: SparkSession, tables: str) -> DataFrame:
    log = cdc.change_log(raw(spark, tables, "product_changes"), PRODUCT_KEYS, PRODUCT_VALUES)
    return cdc.scd2_history(log, PRODUCT_KEYS, PRODUCT_VALUES)


# ---------------------------------------------------------------- gold


def gold_country_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sales per store country; the gold table is overwritten on each run."""
    result = sales.country_sales(latest_order_stores(spark, tables), stores_from(spark, tables))
    return write_table(result, lake_path(spark, "gold", "gold_country_sales"), n_files=1)


def store_country_sales_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sales per country and day, the daily form of the gold country mart."""
    return sales.country_sales_by_day(latest_order_stores(spark, tables), stores_from(spark, tables))


def gold_daily_sales_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sale mean and total with the day's mean temperature; gold table overwritten."""
    temps = weather.daily_temperature(weather.weather_from_responses(raw(spark, tables, "weather_responses")))
    result = sales.daily_sales_and_weather(silver_items_from(spark, tables), temps)
    return write_table(result, lake_path(spark, "gold", "gold_daily_sales_weather"), n_files=1)


def country_sales_approx(spark: SparkSession, tables: str) -> DataFrame:
    return sales.country_sales_approx(latest_order_stores(spark, tables), stores_from(spark, tables))


def daily_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return weather.daily_temperature(weather.weather_from_responses(raw(spark, tables, "weather_responses")))


def daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.daily_sales(silver_items_from(spark, tables))


def product_sales_current(spark: SparkSession, tables: str) -> DataFrame:
    return sales.product_sales_current(silver_items_from(spark, tables), product_history_from(spark, tables))


def product_sales_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return sales.product_sales_by_day(silver_items_from(spark, tables), product_history_from(spark, tables))


def ingredient_demand(spark: SparkSession, tables: str) -> DataFrame:
    """How many items with each ingredient every store sold per day, for planning purchases."""
    return sales.ingredient_demand(silver_items_from(spark, tables), product_history_from(spark, tables))


def member_retention(spark: SparkSession, tables: str) -> DataFrame:
    return sales.member_retention(silver_orders_from(spark, tables))


def products_bought_together(spark: SparkSession, tables: str, min_support: float = 0.001) -> DataFrame:
    return sales.products_bought_together(silver_items_from(spark, tables), min_support)


def popular_combinations(spark: SparkSession, tables: str) -> DataFrame:
    return items_ops.popular_combinations(silver_items_from(spark, tables), 10)


def sales_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Load the analysts' star schema, and return its item facts with the names behind the keys.

    Three dimensions and two fact tables are written; dimension rows keep their keys on later loads.
    """
    table = lambda name: lake_path(spark, "star", hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:12], name)
    products = star.load_dimension(product_history_from(spark, tables), ["id", "start_date"], "product_skey", table("products"))
    shops = star.load_dimension(stores_from(spark, tables), ["id"], "slocation_skey", table("stores"))
    members = raw(spark, tables, "loyalty_members").select("id").distinct()
    customers = star.load_dimension(members, ["id"], "customer_skey", table("customers"))
    sold = write_table(star.sale_facts(silver_orders_from(spark, tables), shops, customers), table("sales"))
    facts = write_table(star.item_facts(silver_items_from(spark, tables), sold, products, shops), table("sale_items"))
    return star.named_facts(facts, products, shops, customers)


# ---------------------------------------------------------------- store reports


def orders_by_city_frame(spark: SparkSession, tables: str) -> DataFrame:
    return sales.orders_by_city(silver_orders_from(spark, tables), stores_from(spark, tables))


def busy_store_threshold(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    return sales.busy_store_groups(orders_by_city_frame(spark, tables), n)


def cancellation_alert(spark: SparkSession, tables: str, threshold: int = 20) -> DataFrame:
    return sales.cancellation_alert(orders_by_city_frame(spark, tables), threshold)


def recent_store_orders(spark: SparkSession, tables: str, store: str = "BRK01",
                        now: dt.datetime = dt.datetime(2023, 6, 30, 12, 0, 0), days: int = 7) -> DataFrame:
    """Orders of one store since midnight `days` before `now`.

    Older versions go before the latest are picked: a version past the cut-off beats them anyway.
    """
    since = dt.datetime.combine(now.date() - dt.timedelta(days=days), dt.time())
    recent = raw(spark, tables, "pos_orders").where(parse_ts("ts") >= F.lit(since.isoformat(sep=" ")).cast("timestamp"))
    latest = latest_orders(clean_orders(recent, keep=("landed_at",)))
    return sales.recent_store_orders(spark, latest, store, now, days)


def busy_period_flags(spark: SparkSession, tables: str) -> DataFrame:
    return sales.busy_period_flags(silver_orders_from(spark, tables), raw(spark, tables, "trading_holidays"))


def trading_time_spine(spark: SparkSession, tables: str, end: dt.date = dt.date(2023, 6, 30),
                       lookback_months: int = 3) -> DataFrame:
    return sales.trading_time_spine(raw(spark, tables, "shop_locations"), end, lookback_months)


def orders_with_members(spark: SparkSession, tables: str) -> DataFrame:
    from pulpline.operators.governance import current_members

    members = current_members(raw(spark, tables, "loyalty_members"))
    return sales.orders_with_members(silver_orders_from(spark, tables), members)


def shop_country_default(spark: SparkSession, tables: str) -> DataFrame:
    return sales.store_country_default(raw(spark, tables, "pos_orders"))


def shop_country_counts(spark: SparkSession, tables: str) -> DataFrame:
    return sales.store_country_counts(raw(spark, tables, "shop_locations"))


# ---------------------------------------------------------------- silver


def silver_orders_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Silver orders with both order rules counted and logged; no row is dropped."""
    return read_batches(spark, silver.clean_order_table(spark, tables)).select(*SILVER_ORDER_COLUMNS)


def silver_orders_latest(spark: SparkSession, tables: str) -> DataFrame:
    return silver.orders(spark, tables).select(*SILVER_ORDER_COLUMNS)


def silver_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """Item candidates streamed into the clean table (rule counted there), then the latest items.

    The latest items are picked on order versions rather than on the written candidates, so
    no per-item row crosses a shuffle.
    """
    silver.item_table(spark, tables)
    return write_table(silver_items_from(spark, tables), lake_path(spark, "silver", "silver_order_items"))


def item_quality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Items that passed and failed each item rule, read back from the counts the item stream stores."""
    return silver.rule_totals(spark, silver.item_table(spark, tables))


def silver_shops(spark: SparkSession, tables: str) -> DataFrame:
    return silver.stores(spark, tables)


def silver_products_history(spark: SparkSession, tables: str) -> DataFrame:
    return silver.products(spark, tables)


def silver_weather_latest(spark: SparkSession, tables: str) -> DataFrame:
    return silver.hourly_weather(spark, tables)


def weather_payload_ingest(spark: SparkSession, tables: str) -> DataFrame:
    bronze = weather.parse_payloads(raw(spark, tables, "weather_responses"))
    return write_table(bronze, lake_path(spark, "bronze", "bronze_weather"))
