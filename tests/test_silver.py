"""Silver orders, items and weather on small made-up rows with awkward values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulpline.functions.parsing import json_array
from pulpline.operators import  sales
from pulpline.operators.orders import clean_orders, latest_orders
from pulpline.plans import retail

RAW = "id string, store_id string, ts string, state string, customer_id bigint, order_source string, sale_items string, landed_at timestamp"
T0 = dt.datetime(2023, 1, 1, 9, 0)
# Made-up raw orders: a re-sent version, a tie on ts broken by landing time, bad times, bad JSON.
ORDERS = [
    ("o1", "BRK01", "2023-01-01 08:00:00", "PENDING", 5, "ONLINE", '[{"id":"custom","cost":"7","ingredients":["Mint","Kiwi","Mint"]}]', T0),
    ("o1", "BRK01", "2023-01-01 08:05:00", "COMPLETED", 5, "ONLINE", '[{"id":"custom","cost":7,"ingredients":["Kiwi","Mint"]},{"id":"Punch","cost":true}]', T0),
    ("o2", "KRI01", "2023-01-02 10:00:00", "CANCELED", None, "IN-STORE", '[{"id":"Punch","cost":9}', T0),
    ("o2", "KRI01", "2023-01-02 10:00:00", "COMPLETED", None, "IN-STORE", "[]", T0 + dt.timedelta(hours=1)),
    ("o3", "brk01 ", None, "COMPLETED", 0, "ONLINE", '[{"id":"Punch"}]', T0),
    ("o4", "BRK02", "2023-13-40 99:00:00", "COMPLETED", 1, "ONLINE", None, T0),
]


def test_latest_orders(spark):
    raw = spark.createDataFrame(ORDERS, RAW)
    latest = {r["id"]: r for r in latest_orders(clean_orders(raw, keep=("landed_at",))).collect()}
    assert set(latest) == {"o1", "o2"}
    assert latest["o1"]["order_state"] == "COMPLETED"
    assert latest["o2"]["order_state"] == "COMPLETED"  # same ts, later landing


def test_only_whole_json_arrays_have_items(spark):
    # deliberately broken texts, made up for the test
    texts = ['[{"id":"a"},2]', '[{"id":"a"}] tail', "[1,2]]", "[1,2", "[]", "{}", None, '[1],[2]', '["~end~"]']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r["i"]: r["e"] for r in rows.select("i", json_array("t").alias("e")).collect()}
    assert found == {0: ['{"id":"a"}', "2"], 1: None, 2: None, 3: None, 4: [], 5: None, 6: None, 7: None, 8: ["~end~"]}


def test_streamed_tables_read_only_new_files(spark, tmp_path):
    """A second delivery is merged in, and what the first one wrote stays as it is."""
    # Made-up orders: o1 is sent again with a later time, o2 with an earlier one.
    cols = "id string, ts string, store_id string, customer_id long, order_source string, state string, sale_items string, landed_at timestamp"
    first = [("o1", "2023-01-01 10:00:00", "BRK01", 5, "app", "PENDING", '[{"id":"A"}]', None), ("o2", "2023-01-02 10:00:00", "BRK01", 5, "app", "COMPLETED", '[{"id":"Custom"}]', None)]
    second = [("o1", "2023-01-01 11:00:00", "BRK01", 5, "app", "COMPLETED", "[1,2", None), ("o2", "2023-01-01 10:00:00", "BRK01", 5, "app", "PENDING", None, None)]
    raw = str(tmp_path / "pos_orders.parquet")
    states, counts = [], []
    for rows in (first, second, []):
        if rows:
            spark.createDataFrame(rows, cols).coalesce(1).write.mode("append").parquet(raw)
        states.append({r["id"]: r["order_state"] for r in retail.silver_orders_latest(spark, str(tmp_path)).collect()})
        counts.append([tuple(r) for r in retail.item_quality_counts(spark, str(tmp_path)).collect()])
    assert states == [{"o1": "PENDING", "o2": "COMPLETED"}, *[{"o1": "COMPLETED", "o2": "COMPLETED"}] * 2]
    assert counts == [[("custom juice has ingredients", 1, 1)]] * 3


def test_products_sold_under_the_name_of_the_day(spark):
    at = dt.datetime
    # Made-up sales: before the launch, under both names on the day of the change, and of no product.
    items = spark.createDataFrame(
        [("A", at(2023, 1, 1, 8), 1.0), ("A", at(2023, 1, 2, 8), 2.0), ("A", at(2023, 1, 2, 12), None), ("A", at(2023, 1, 2, 13), 4.0), (None, at(2023, 1, 2, 13), None)],
        "product_id string, sale_ts timestamp, product_cost double",
    )
    history = spark.createDataFrame(
        [("A", "old", at(2023, 1, 1, 9), at(2023, 1, 2, 12)), ("A", "new", at(2023, 1, 2, 12), None)],
        "id string, name string, start_date timestamp, end_date timestamp",
    )
    got = {(r["product_id"], r["day"].day, r["product_name"]): (r["items"], r["revenue"]) for r in sales.product_sales_by_day(items, history).collect()}
    assert got == {("A", 1, None): (1, 1.0), ("A", 2, "old"): (1, 2.0), ("A", 2, "new"): (2, 4.0), (None, 2, None): (1, None)}


def test_baskets_are_not_gathered_by_product(spark):
    rows = spark.createDataFrame([("s1", "a"), ("s1", "b"), ("s2", "a"), ("s2", "b"), ("s3", "a")], "sale_id string, product_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = sales.products_bought_together(rows, 0.001)
        assert "SortMergeJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r)[:3] for r in pairs.collect()] == [("a", "b", 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
