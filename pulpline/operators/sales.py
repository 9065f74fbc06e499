"""Gold marts and store reports over silver orders, items, weather and stores.

The store dimension is tiny and fixed, while orders are the bulk of the data and skewed (one
store holds about a tenth of them).  Spark broadcasts the dimension while its size in bytes
allows, so the skewed fact side is not shuffled by store.  Every count is a
partial-then-final aggregation, so only per-group partials cross the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulpline.functions.parsing import NZ_HOLIDAY_STORES, holiday_country, json_array, store_country_code

STORE_GROUP_KEYS = ["store_id", "order_source", "order_state", "city", "country_code", "store_name"]


def stores_with_country(shops: DataFrame) -> DataFrame:
    """Stores with ``country_code`` derived from the store id (exact match, else NULL)."""
    return shops.withColumn("country_code", store_country_code("id"))


def _orders_at_stores(orders: DataFrame, stores: DataFrame) -> DataFrame:
    dim = (
        stores.select(
            F.col("id").alias("__store"),
            "city",
            "country_code",
            F.col("name").alias("store_name"),
        )
    )
    return orders.join(dim, orders["store_id"] == dim["__store"], "inner").drop("__store")


def country_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct sales per country; orders of stores missing from the dimension drop out.

    ``orders`` holds one row per order id (type 1), so a row count per country is the
    distinct count and nothing but a handful of partial counts is shuffled.
    """
    return (
        _orders_at_stores(orders, stores)
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("number_of_sales"))
    )


def country_sales_by_day(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct sales per country and day; each order counts on the day of its latest version."""
    day = F.date_trunc("day", "ts").alias("day")
    return _orders_at_stores(orders, stores).groupBy(day, "country_code").agg(F.count(F.lit(1)).alias("number_of_sales"))


def country_sales_approx(orders: DataFrame, stores: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sales per country with a HyperLogLog++ sketch per country.

    Each country's sketch has bounded memory (relative error ``rsd``) and is merged
    map-side, so only sketches cross the network after the per-order shuffle.  The set of
    countries is exact because every order counts under its latest version's store.
    """
    return (
        _orders_at_stores(orders.select("id", "store_id"), stores)
        .groupBy("country_code")
        .agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_sales"))
    )


def orders_by_city(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Order counts per store, source, state, city, country and store name."""
    return _orders_at_stores(orders, stores).groupBy(*STORE_GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def busy_store_groups(by_city: DataFrame, n: int) -> DataFrame:
    """Groups of :func:`orders_by_city` whose count is above ``n``."""
    return by_city.filter(F.col("cnt") > F.lit(n))


def cancellation_alert(by_city: DataFrame, threshold: int) -> DataFrame:
    """Cancelled counts per view row (store and source), flagged above ``threshold``."""
    return by_city.filter(F.col("order_state") == "CANCELED").select(
        "store_id",
        "order_source",
        "store_name",
        F.col("cnt").alias("canceled_per_store"),
        (F.col("cnt") > F.lit(threshold)).alias("breached"),
    )


RECENT_ORDERS_SQL = """
SELECT CAST(:store AS STRING) AS store_id, count(*) AS n
FROM {orders}
WHERE store_id = :store
  AND ts >= CAST(date_add(to_date(CAST(:now AS TIMESTAMP)), -:days) AS TIMESTAMP)
"""


def recent_store_orders(spark: SparkSession, orders: DataFrame, store: str, now: dt.datetime, days: int) -> DataFrame:
    """A parameterised query: one store's orders since midnight ``days`` before ``now``.

    The cut-off is a date, so it is midnight rather than ``days * 24`` hours back, and there
    is no upper bound.  Parameters are bound as SQL markers, never spliced into the text.
    """
    return spark.sql(
        RECENT_ORDERS_SQL,
        args={"store": store, "now": now.strftime("%Y-%m-%d %H:%M:%S"), "days": days},
        orders=orders,
    )


def sale_totals(items: DataFrame) -> DataFrame:
    """Sum of item costs per sale (sale time and id); NULL when no item has a cost."""
    return items.groupBy("sale_ts", "sale_id").agg(F.sum("product_cost").alias("sale_total"))


def daily_sales(items: DataFrame) -> DataFrame:
    """Mean and total sale value per day, from per-sale totals."""
    return (
        sale_totals(items)
        .groupBy(F.date_trunc("day", F.col("sale_ts")).alias("day"))
        .agg(
            F.avg("sale_total").alias("average_daily_cost"),
            F.sum("sale_total").alias("total_daily_cost"),
        )
    )


def daily_sales_and_weather(items: DataFrame, temperature: DataFrame) -> DataFrame:
    """Gold mart: every sales day, with that day's mean temperature when there is one.

    Both sides are one row per day by then, so the join moves a few hundred rows.
    """
    return daily_sales(items).join(temperature, "day", "left").select(
        "day", "average_daily_cost", "total_daily_cost", "average_temperature"
    )


def product_sales_current(items: DataFrame, history: DataFrame) -> DataFrame:
    """Items and revenue per product id, labelled with the current name from SCD 2 history.

    Items are aggregated first, so the join sees one row per product on each side.
    """
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("product_cost").alias("revenue")
    )
    current = history.filter(F.col("current_record") == "Y").select(
        F.col("id").alias("__pid"), F.col("name").alias("current_name")
    )
    return per_product.join(
        current, per_product["product_id"] == current["__pid"], "left"
    ).select("product_id", "current_name", "items", "revenue")


def product_sales_by_day(items: DataFrame, history: DataFrame) -> DataFrame:
    """Items and revenue per product and day, under the name the product had at the time of sale.

    Items without a product version valid at that time stay, without a name. Items are summed per
    product and sale time before the join, so a product that sells much is not one large task.
    """
    sold = items.groupBy("product_id", "sale_ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum("product_cost").alias("cost")
    )
    versions = history.select(F.col("id").alias("__pid"), F.col("name").alias("product_name"), "start_date", "end_date")
    valid = (F.col("start_date") <= F.col("sale_ts")) & (F.col("end_date").isNull() | (F.col("sale_ts") < F.col("end_date")))
    named = sold.join(versions, (F.col("product_id") == F.col("__pid")) & valid, "left")
    return named.groupBy("product_id", F.date_trunc("day", "sale_ts").alias("day"), "product_name").agg(
        F.sum("n").alias("items"), F.sum("cost").alias("revenue")
    )


def ingredient_names(text: str) -> Column:
    """Different names in a text of ingredients: a JSON array, or a list with commas."""
    parts = F.coalesce(json_array(text), F.split(text, ","))
    names = F.transform(parts, lambda name: F.btrim(name, F.lit(" \t\r\n")))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def ingredient_demand(items: DataFrame, history: DataFrame) -> DataFrame:
    """Items sold with each ingredient per store and day, by the recipe valid at the time of sale.

    Items that list their own ingredients need no recipe, and those without any count under NULL.
    Items are counted per recipe text first, so each text is taken apart once per store and day.
    """
    recipes = history.select(F.col("id").alias("__pid"), F.col("ingredients").alias("recipe"), "start_date", "end_date")
    valid = (F.col("start_date") <= F.col("sale_ts")) & (F.col("end_date").isNull() | (F.col("sale_ts") < F.col("end_date")))
    # Own mixtures are many and share a product id; under their sale's id they spread evenly.
    own = F.col("product_ingredients").isNotNull()
    sold = items.select("store_id", "sale_ts", "product_ingredients", F.when(own, F.col("sale_id")).otherwise(F.col("product_id")).alias("key"))
    sold = sold.groupBy("store_id", "sale_ts", "key", "product_ingredients").agg(F.count(F.lit(1)).alias("n"))
    made = sold.join(recipes, (F.col("key") == F.col("__pid")) & ~own & valid, "left")
    day = F.date_trunc("day", "sale_ts").alias("day")
    texts = made.groupBy("store_id", day, F.coalesce("product_ingredients", "recipe").alias("text")).agg(F.sum("n").alias("n"))
    named = texts.select("store_id", "day", "n", F.explode_outer(ingredient_names("text")).alias("ingredient"))
    return named.groupBy("store_id", "day", "ingredient").agg(F.sum("n").alias("items"))


def member_retention(orders: DataFrame) -> DataFrame:
    """Loyalty customers by month of first order, and the share that orders in each later month."""
    months = (
        orders.where(F.col("customer_id") != 0)
        .select("customer_id", F.trunc("ts", "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def products_bought_together(items: DataFrame, min_support: float) -> DataFrame:
    """Pairs of products that share at least `min_support` of all baskets, with confidence and lift.

    A product in fewer baskets than that can be in no such pair, so it goes before pairs are made;
    at most 1 / `min_support` times the mean basket size products remain, however many are sold.
    So few are sent to every task: joined by shuffling, all baskets with a popular product would meet in one.
    """
    baskets = (
        items.where(F.col("product_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.collect_set("product_id").alias("products"))
    )
    total = baskets.count()
    single = (
        baskets.select(F.explode("products").alias("product"))
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") / F.lit(total) >= min_support)
    )
    kept = (
        baskets.select("sale_id", F.explode("products").alias("product"))
        .join(F.broadcast(single.select("product")), "product", "left_semi")
        .groupBy("sale_id")
        .agg(F.array_sort(F.collect_list("product")).alias("products"))
    )
    pairs = (
        kept.select(F.posexplode("products").alias("at", "product_a"), "products")
        .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    a = single.select(F.col("product").alias("product_a"), F.col("n").alias("n_a"))
    b = single.select(F.col("product").alias("product_b"), F.col("n").alias("n_b"))
    return (
        pairs.join(F.broadcast(a), "product_a").join(F.broadcast(b), "product_b")
        .where(F.col("baskets") / F.lit(total) >= min_support)
        .select(
            "product_a",
            "product_b",
            "baskets",
            (F.col("baskets") / F.lit(total)).alias("support"),
            (F.col("baskets") / F.col("n_a")).alias("confidence_a_b"),
            (F.col("baskets") / F.col("n_b")).alias("confidence_b_a"),
            (F.col("baskets") / F.col("n_a") * F.lit(total) / F.col("n_b")).alias("lift"),
        )
    )


def busy_period_flags(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag each order placed in a busy trading period.

    Hours 11, 12, 16 and 17 are always busy; on weekends, in December to February and on the
    store country's holidays, hours 10-14 and 16-19 are.  The holiday calendar is a small
    fixed table.
    """
    cal = (
        holidays.select(
            F.col("country").alias("__hc"), F.col("holiday_date").alias("__hd")
        ).distinct()
    )
    base = orders.select(
        "id", "ts", "store_id", holiday_country("store_id").alias("country")
    ).withColumn("__day", F.to_date("ts"))
    joined = base.join(
        cal, (base["country"] == cal["__hc"]) & (base["__day"] == cal["__hd"]), "left"
    )
    hour = F.hour("ts")
    special = (
        F.dayofweek("ts").isin(1, 7)
        | F.month("ts").isin(12, 1, 2)
        | F.col("__hc").isNotNull()
    )
    busy = hour.isin(11, 12, 16, 17) | (special & (hour.between(10, 14) | hour.between(16, 19)))
    return joined.select("id", "ts", "store_id", "country", F.coalesce(busy, F.lit(False)).alias("busy"))


def trading_time_spine(shops: DataFrame, end: dt.date, lookback_months: int) -> DataFrame:
    """Every store, every day of the window, every ten-minute slot from 07:00 to 20:50.

    The window starts on the first day of the month ``lookback_months`` before ``end``.
    Slots come from generators on each store row, never from a cross join.
    """
    end_lit = F.lit(end).cast("date")
    start = F.trunc(F.add_months(end_lit, -lookback_months), "month")
    days = shops.select(
        F.col("id").alias("store_id"),
        F.explode(F.sequence(start, end_lit)).alias("day"),
    )
    first = F.col("day").cast("timestamp") + F.expr("INTERVAL 7 HOURS")
    last = F.col("day").cast("timestamp") + F.expr("INTERVAL 20 HOURS 50 MINUTES")
    return days.select(
        "store_id",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 10 MINUTES"))).alias("slot_start"),
    )


def orders_with_members(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Orders joined to their loyalty member on the customer id, keeping one key column.

    Walk-ins (customer 0) are a tenth of all orders and never match a member, so they are
    filtered before the join instead of becoming one hot shuffle partition.
    """
    people = members.select(
        F.col("id").alias("customer_id"), "customer_firstname", "customer_lastname", "country"
    )
    facts = orders.filter(F.col("customer_id") != 0).select("id", "customer_id", "store_id", "ts")
    return facts.join(people, "customer_id", "inner").select(
        "id", "customer_id", "store_id", "ts", "customer_firstname", "customer_lastname", "country"
    )


def store_country_default(raw_orders: DataFrame) -> DataFrame:
    """Holiday country per store id seen in orders: a mapping lookup defaulting to 'AU'.

    Store ids are reduced to their distinct values before the lookup; the mapping is a
    literal of four rows and is broadcast.
    """
    spark = raw_orders.sparkSession
    mapping = F.broadcast(
        spark.createDataFrame([(s, "NZ") for s in NZ_HOLIDAY_STORES], "__sid string, __country string")
    )
    ids = raw_orders.select("store_id").distinct()
    return ids.join(mapping, ids["store_id"] == mapping["__sid"], "left").select(
        "store_id", F.coalesce("__country", F.lit("AU")).alias("country")
    )


def store_country_counts(shops: DataFrame) -> DataFrame:
    """Stores per derived country (NULL a group) plus an 'ALL' row with the total row count.

    One rollup pass: ``grouping`` tells the total row apart from the NULL-country group.
    """
    agg = (
        shops.withColumn("country_code", store_country_code("id"))
        .rollup("country_code")
        .agg(F.count("id").alias("ids"), F.count(F.lit(1)).alias("rows"), F.grouping("country_code").alias("g"))
    )
    return agg.select(
        F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("country_code")).alias("country_code"),
        F.when(F.col("g") == 1, F.col("rows")).otherwise(F.col("ids")).alias("stores"),
    )
