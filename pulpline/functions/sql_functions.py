"""SQL functions for analysts of the orders: a shared constant, a kind of customer and a store lookup.

They are registered as temporary SQL functions, so the optimizer sees through them: the first
two are inlined into whole-stage code, and the lookup, a correlated scalar subquery, becomes one
aggregate of the lookup table and an outer join.  Registration is per session and replaces
earlier definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Orders in a ten-minute slot from which staff planning calls a store busy.
BUSY_ORDERS_PER_SLOT = 10


def register_sql_functions(spark: SparkSession, shops: DataFrame, shops_view: str = "shop_lookup") -> None:
    """Define ``busy_orders_per_slot()``, ``customer_kind(id)`` and ``shop_name(store_id)`` in ``spark``.

    ``customer_kind`` is ``walk-in`` for customer 0, ``unknown`` for NULL and else ``member``.
    ``shop_name`` looks the store id up in ``shops`` (columns ``id`` and ``name``), exact match; a
    miss is NULL, and a repeated id gives the smallest of its names.
    """
    shops.select("id", "name").createOrReplaceTempView(shops_view)
    define = "CREATE OR REPLACE TEMPORARY FUNCTION "
    spark.sql(f"{define} busy_orders_per_slot() RETURNS INT RETURN {BUSY_ORDERS_PER_SLOT}")
    kinds = "CASE WHEN customer_id = 0 THEN 'walk-in' WHEN customer_id IS NULL THEN 'unknown' ELSE 'member' END"
    spark.sql(f"{define} customer_kind(customer_id BIGINT) RETURNS STRING RETURN {kinds}")
    lookup = f"SELECT min(s.name) FROM {shops_view} s WHERE s.id = shop_name.store_id"
    spark.sql(f"{define} shop_name(store_id STRING) RETURNS STRING RETURN {lookup}")


def orders_with_sql_functions(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Every order row with its store's name, its kind of customer and the busy threshold."""
    register_sql_functions(orders.sparkSession, shops)
    return orders.selectExpr(
        "id",
        "store_id",
        "shop_name(store_id) AS store_name",
        "customer_kind(customer_id) AS customer_kind",
        "busy_orders_per_slot() AS busy_orders_per_slot",
    )
