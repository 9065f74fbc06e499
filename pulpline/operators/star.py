"""A star schema for analysts: dimensions with lasting surrogate keys, and facts that point to them.

A dimension row is known by its natural key, and the surrogate key it once got is kept in a small
table beside it. Later loads give keys only to rows that are new, so facts loaded earlier stay right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.session import write_table


def _known_keys(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def load_dimension(rows: DataFrame, natural: list[str], key: str, path: str) -> DataFrame:
    """Write `rows`, which have each value of `natural` once, with their surrogate `key`.

    Keys given in earlier loads under `path` stay; new rows get greater ones. They are unique, not
    consecutive, so that every task can number its own rows. A row that left and comes back has its
    old key again. Natural keys may hold NULLs.
    """
    spark = rows.sparkSession
    keys = f"{path}/keys"
    known = _known_keys(spark, keys)
    same = lambda one, other: [one[c].eqNullSafe(other[c]) for c in natural]
    new, last = rows.select(*natural), -1
    if known is not None:
        new = new.join(known, same(new, known), "left_anti")
        found = known.agg(F.max(key)).first()[0]
        last = -1 if found is None else found
    number = F.monotonically_increasing_id() + F.lit(last + 1)
    new.select(*natural, number.alias(key)).write.mode("append").parquet(keys)
    given = spark.read.parquet(keys)
    return write_table(rows.join(given, same(rows, given)).select(key, *[rows[c] for c in rows.columns]), f"{path}/rows")


def sale_facts(orders: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with the keys of its store and customer; without a match a key is NULL."""
    shops = stores.select(F.col("id").alias("store_id"), "slocation_skey")
    buyers = customers.select(F.col("id").alias("customer_id"), "customer_skey")
    keyed = orders.join(shops, "store_id", "left").join(buyers, "customer_id", "left")
    return keyed.select(F.col("id").alias("sale_id"), "ts", "order_state", "order_source", "slocation_skey", "customer_skey")


def item_facts(items: DataFrame, sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Every item with the keys of its store, its sale's customer, and the product version valid when sold.

    An item without a match keeps its row, and the key is NULL.
    """
    version = products.select(F.col("id").alias("version_of"), "product_skey", "start_date", "end_date")
    valid = (F.col("start_date") <= F.col("sale_ts")) & (F.col("end_date").isNull() | (F.col("sale_ts") < F.col("end_date")))
    shops = stores.select(F.col("id").alias("store_id"), "slocation_skey")
    return (
        items.join(version, (F.col("product_id") == F.col("version_of")) & valid, "left")
        .join(shops, "store_id", "left")
        .join(sales.select("sale_id", "customer_skey"), "sale_id", "left")
        .select("id", "sale_id", "sale_ts", "product_skey", "slocation_skey", "customer_skey", "product_cost")
    )


def named_facts(facts: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Item facts with the product's and the store's name and the customer's id, read by key."""
    return (
        facts.join(products.select("product_skey", F.col("name").alias("product_name")), "product_skey", "left")
        .join(stores.select("slocation_skey", F.col("name").alias("store_name")), "slocation_skey", "left")
        .join(customers.select("customer_skey", F.col("id").alias("customer_id")), "customer_skey", "left")
        .select(
            "id", "sale_id", "sale_ts", "product_skey", "slocation_skey", "customer_skey",
            "product_name", "store_name", "customer_id", "product_cost",
        )
    )
