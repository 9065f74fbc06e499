"""Tables that jobs keep current: the store board, latest rows, learned columns, replaced sources."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulpline.operators import star
from pulpline.operators.orders import latest_orders, order_rules
from pulpline.plans import retail, stores
from pulpline.session import fresh_path
from pulpline.streaming import board, new_columns, quarantine
from tests.test_streaming import write_lines

ORDERS = "id string, store_id string, ts string, state string, payment_method string, order_source string, customer_id long, sale_items string, landed_at timestamp"


def order(id_, store, ts, state, items, landed=1):
    return (id_, store, ts, state, "CARD", "ONLINE", 0, items, None if landed is None else dt.datetime(2023, 7, 1, 0, landed))


#: Made up: orders that move to another store, day, state or value, ties of all kinds, and orders without a time.
VERSIONS = [
    order("moved", "A", "2023-01-01 10:00:00", "PENDING", '[{"cost": 0.1}, {"cost": 0.2}]'),
    order("moved", "B", "2023-01-02 10:00:00", "COMPLETED", '[{"cost": "0.3"}]'),
    order("moved", "A", "2023-01-01 23:59:59", "CANCELED", '[{"cost": 9}]', landed=5),
    order("tied", "A", "2023-01-01 10:00:00", "PENDING", None),
    order("tied", "A", "2023-01-01 10:00:00", "PENDING", '[{"cost": 4}]'),
    order("tied", "A", "2023-01-01 10:00:00", "PENDING", '[{"cost": 5}]'),
    order("tied", "A", "2023-01-01 10:00:00", None, '[{"cost": 6}]'),
    order("landed", "A", "2023-01-01 10:00:00", "PENDING", "[]", landed=2),
    order("landed", "A", "2023-01-01 10:00:00", "CANCELED", "[1, null]", landed=3),
    order("landed", "A", "2023-01-01 10:00:00", "PENDING", '[{"cost": 7}]', landed=None),
    order("timeless", "A", None, "PENDING", '[{"cost": 7}]'), order("timeless", "A", "soon", "PENDING", '[{"cost": 7}]'),
    order("broken", "C", "2023-01-03 00:00:00", "pending", '[{"cost": 1}, {"co'),
]
BOARD = {("A", 1, 2, 1, 1, 5.0), ("B", 2, 1, 0, 0, 0.3), ("C", 3, 1, 0, 0, None)}


@pytest.mark.parametrize("seed", [1, 2])
def test_board_is_right_after_each_delivery_and_restart(spark, seed):
    rows = VERSIONS * 2
    random.Random(seed).shuffle(rows)
    run = fresh_path(spark, "t_board")
    spark.createDataFrame([], ORDERS).write.parquet(f"{run}/landing")
    stream = spark.readStream.schema(ORDERS).parquet(f"{run}/landing")
    start = lambda: board.start_board(stream, f"{run}/board", f"{run}/checkpoint", every="0 seconds")
    job = start()
    for at in (0, 9, 18):
        spark.createDataFrame(rows[at : at + 9], ORDERS).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        job.processAllAvailable()
        seen = spark.createDataFrame(rows[: at + 9], ORDERS)
        timed = seen.select("id", F.try_to_timestamp("ts", F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"), "store_id", F.col("state").alias("order_state"), "sale_items", "landed_at")
        expected = latest_orders(timed).groupBy("store_id", F.date_trunc("day", "ts").alias("day")).count()
        assert {(r[0], r[1], r[2]) for r in board.read_board(spark, f"{run}/board").collect()} == {tuple(r) for r in expected.collect()}
        if at == 9:
            job.stop()
            job = start()
            job.processAllAvailable()
    job.stop()
    assert {(r.store_id, r.day.day, r.orders, r.pending_orders, r.canceled_orders, r.revenue) for r in board.read_board(spark, f"{run}/board").collect()} == BOARD


def test_a_board_written_again_is_the_same(spark):
    table = fresh_path(spark, "t_board_again")
    share = lambda store, sign: spark.createDataFrame([(store, 0, sign, 0, 0, None, 0)], board.SHARE_SCHEMA)
    for batch_id, store in [(0, "A"), (1, "A"), (1, "A"), (2, "B"), (2, "B")]:
        board.update_board(share(store, 1), table, batch_id)
    assert {(r.store_id, r.orders) for r in board.read_board(spark, table).collect()} == {("A", 2), ("B", 1)}


def test_new_fields_become_columns(spark):
    run = fresh_path(spark, "t_new_fields")
    load = lambda: new_columns.ingest_growing(spark, f"{run}/landing", f"{run}/bronze", f"{run}/checkpoint")
    # Made-up change records.
    write_lines(f"{run}/landing/1.json", [{"id": "a", "n": 1}, {"id": "a", "n": 1}])
    assert load().columns == ["id", "n", "source_file", "_rescued_data"]
    write_lines(f"{run}/landing/2.json", [{"id": "b", "n": 2, "promo": "P1", "price": 1.5}, {"id": "c", "price": 2, "ID": "x", "tags": ["t"], "it's": {"a": 1}}])
    with open(f"{run}/landing/3.json".removeprefix("file:"), "w", encoding="utf-8") as file:
        file.write('{"id": "d", \nnot json\n' + json.dumps({"id": "e", "n": "many"}) + "\n")
    for _ in range(2):
        rows = load().collect()
        assert Counter((r.id, r.n, r.promo, r.price) for r in rows if r.source_file[-6] in "12") == Counter(
            [("a", 1, None, None)] * 2 + [("b", 2, "P1", 1.5), ("c", None, None, 2.0)]
        )
        assert len(rows) == 7
        extra = next(r for r in rows if r.id == "c")
        assert extra.tags == ["t"] and extra["it's"].a == 1 and json.loads(extra._rescued_data) == {"ID": "x"}
        assert sorted(r._rescued_data for r in rows if r.source_file.endswith("3.json")) == ["not json", '{"id": "d", ', '{"id": "e", "n": "many"}']


def test_silver_follows_a_replaced_raw_table(spark, tables):
    raw = fresh_path(spark, "t_replaced")
    shops = spark.read.parquet(f"{tables}/shop_locations.parquet")
    shops.write.parquet(f"{raw}/shop_locations.parquet")
    assert retail.silver_shops(spark, raw).count() == 14
    shops.where("id = 'BRK01'").withColumn("id", F.lit("NEW01")).write.mode("append").parquet(f"{raw}/shop_locations.parquet")
    assert retail.silver_shops(spark, raw).count() == 15
    shops.where("id = 'BRK01'").write.mode("overwrite").parquet(f"{raw}/shop_locations.parquet")
    for _ in range(2):
        assert [r.id for r in retail.silver_shops(spark, raw).collect()] == ["BRK01"]


def test_a_rejected_update_batch_keeps_its_version(spark, tables):
    raw = fresh_path(spark, "t_rejected")
    spark.read.parquet(f"{tables}/shop_locations.parquet").write.parquet(f"{raw}/shop_locations.parquet")
    updates = spark.read.parquet(f"{tables}/shop_updates.parquet")
    twice = updates.where("batch_id = 2").unionAll(updates.where("batch_id = 2").withColumn("name", F.lit("Other")))
    # All batches end at one moment, and the second holds every id twice.
    same_time = updates.where("batch_id != 2").unionAll(twice).withColumn("updated_at", F.lit(dt.datetime(2023, 5, 1)))
    same_time.write.parquet(f"{raw}/shop_updates.parquet")
    for _ in range(2):
        history = {r.version: (r.operation, r.rows_inserted + r.rows_updated) for r in stores.commit_history(spark, raw).collect()}
        assert history == {0: ("CREATE", 14), 1: ("MERGE", updates.where("batch_id = 1").count()), 2: ("MERGE", 0), 3: ("MERGE", updates.where("batch_id = 3").count())}
    first, second, third = ({tuple(r) for r in stores.store_history(spark, raw).as_of_version(v).collect()} for v in (1, 2, 3))
    assert first == second != third and third == {tuple(r) for r in stores.shop_upsert_batches(spark, raw).collect()}


def test_orders_leave_quarantine_when_corrected(spark):
    run = fresh_path(spark, "t_quarantine")
    good, bad = (lambda id_, hour, state=s: order(id_, "BRK01", f"2023-01-01 {hour:02d}:00:00", state, None) for s in ("COMPLETED", "PENDING"))
    # Made up: corrected, spoilt again, late bad version, and one that breaks both rules.
    deliveries = [
        [bad("fixed", 1), good("spoilt", 1), good("late", 5), order("both", "BRK1", "2023-01-01 00:00:00", None, None), order("timeless", "B", None, None, None)],
        [good("fixed", 2), bad("spoilt", 2), bad("late", 4)],
        [],
    ]
    held = []
    for rows in deliveries:
        if rows:
            spark.createDataFrame(rows, ORDERS).write.mode("append").parquet(f"{run}/landing")
        clean, kept = quarantine.hold_back(spark.readStream.schema(ORDERS).parquet(f"{run}/landing"), order_rules(), f"{run}/checked")
        held.append({r.id: r.failed_rules for r in kept.collect()})
        assert {r.id for r in clean.collect()} == {"fixed", "spoilt", "late", "both"} - set(held[-1])
    state, length = "only cancelled and completed orders", "store id has 5 characters"
    assert held == [{"fixed": [state], "both": [state, length]}, *[{"spoilt": [state], "both": [state, length]}] * 2]


def test_dimension_rows_keep_their_keys(spark):
    path = fresh_path(spark, "t_dimension")
    load = lambda ids: {r.id: (r.key, r.v) for r in star.load_dimension(spark.createDataFrame([(i, f"{i}{len(ids)}") for i in ids], "id string, v string"), ["id"], "key", path).collect()}
    first, second, third = load(["a", "b", None]), load(["b", "c"]), load(["a", "c", "d", None])
    assert first["b"][0] == second["b"][0] and second["b"][1] == "b2"
    assert (third["a"][0], third["c"][0], third[None][0]) == (first["a"][0], second["c"][0], first[None][0])
    assert len({first["a"][0], first["b"][0], first[None][0], second["c"][0], third["d"][0]}) == 5


def test_facts_point_to_the_versions_valid_when_sold(spark, tables):
    facts = retail.sales_star_schema(spark, tables).checkpoint()  # the next load writes the tables anew
    again = retail.sales_star_schema(spark, tables)
    keys = ["id", "product_skey", "slocation_skey", "customer_skey"]
    rows = facts.select(*keys)
    assert rows.count() == retail.silver_items_from(spark, tables).count() and rows.exceptAll(again.select(*keys)).isEmpty()
    named = facts.groupBy(F.date_trunc("day", "sale_ts").alias("day"), "product_name").agg(F.count("*").alias("n"))
    by_day = retail.product_sales_by_day(spark, tables).groupBy("day", "product_name").agg(F.sum("items").alias("n"))
    assert named.exceptAll(by_day).isEmpty() and by_day.exceptAll(named).isEmpty()
    members = retail.orders_with_members(spark, tables)
    assert facts.where("customer_id IS NOT NULL").select("sale_id").distinct().count() > 0
    assert facts.join(members.select(F.col("id").alias("sale_id"), F.col("customer_id").alias("buyer")), "sale_id").where("customer_id != buyer").isEmpty()
