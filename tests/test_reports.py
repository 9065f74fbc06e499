"""Reports: run selection, JSON paths, sampling, numbering, lineage, governance, features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pulpline.operators import lineage, reports
from pulpline.session import fresh_path


def test_select_runs_nulls_last_and_ties(spark):
    runs = spark.createDataFrame(
        [("e1", "r3", "f", "FINISHED", 0.9), ("e1", "r2", "f", "FINISHED", 0.9), ("e1", "r1", "f", "FINISHED", None),
         ("e1", "r0", "f", "FAILED", 0.99), ("e2", "r9", "g", "FINISHED", None)],
        "experiment string, run_id string, model_family string, status string, val_roc_auc double",
    )
    got = {(r["experiment"], r["pick"]): r["run_id"] for r in reports.select_runs(runs).collect()}
    assert got == {("e1", "best"): "r2", ("e1", "worst"): "r2", ("e2", "best"): "r9", ("e2", "worst"): "r9"}


def test_json_paths_and_wildcard(spark):
    # Made-up event-log details.
    details = ('{"origin":{"flow name":"f1","update:id":"u1"},"flow_definition":{"input_datasets":["a","b"]},'
               '"flow_progress":{"metrics":{"num_output_rows": 3},"data_quality":{"expectations":[{"name":"r1"},{"dataset":"x"}]}}}')
    ev = spark.createDataFrame([("e1", details), ("e1", details), ("e2", '{"flow_progress":{}}')], "id string, details string")
    paths = {r["id"]: r for r in reports.event_json_paths(ev).collect()}
    assert paths["e1"]["flow_name"] == "f1" and paths["e1"]["update_id"] == "u1"
    assert paths["e1"]["first_input"] == "a" and paths["e1"]["metrics"] == '{"num_output_rows":3}'
    names = {r["id"]: r["rule_names"] for r in reports.expectation_names(ev).collect()}
    assert names == {"e1": ["r1", None]}


def test_sample_by_key_is_stable_and_whole(spark, tables):
    orders = spark.read.parquet(f"{tables}/pos_orders.parquet")
    a = reports.sample_by_key(orders, "id", 0.05, 42)
    b = reports.sample_by_key(orders.repartition(7), "id", 0.05, 42)
    ids_a = {r[0] for r in a.select("id").distinct().collect()}
    assert ids_a == {r[0] for r in b.select("id").distinct().collect()}
    share = len(ids_a) / orders.select("id").distinct().count()
    assert 0.045 <= share <= 0.055
    # Every row of a chosen id is kept.
    assert a.count() == orders.join(a.select("id").distinct(), "id", "left_semi").count()


def test_number_rows_matches_a_brute_force_order(spark):
    df = spark.createDataFrame([(i % 7, f"v{i}") for i in range(500)], "k int, v string").repartition(5)
    out = reports.number_rows(df, [F.col("k").desc(), F.col("v").asc()], fresh_path(spark, "numbered"))
    got = [(r["row_number"], r["k"], r["v"]) for r in out.collect()]
    want = sorted(((r["k"], r["v"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(g[1], g[2]) for g in got] == want


def test_lineage_closure_with_cycle(spark):
    def ev(out, ins):
        return ("flow_definition", '{"flow_definition":{"output_dataset":"%s","input_datasets":[%s]}}'
                % (out, ",".join(f'"{i}"' for i in ins)))
    log = spark.createDataFrame(
        [ev("b", ["a"]), ev("c", ["b"]), ev("d", ["c", "a"]), ev("a", ["d"]), ev("b", ["a"])],
        "event_type string, details string",
    )
    got = {(r["direction"], r["dataset"]): r["depth"] for r in lineage.lineage_closure(log, "b").collect()}
    assert got == {("down", "c"): 1, ("down", "d"): 2, ("down", "a"): 3,
                   ("up", "a"): 1, ("up", "d"): 2, ("up", "c"): 3}


def test_sql_functions_on_edge_values(spark):
    from pulpline.functions.sql_functions import orders_with_sql_functions

    # Made-up stores: one id listed twice, so the lookup must still give one name.
    shops = spark.createDataFrame(
        [("S0001", "Harbour"), ("S0002", "Quay B"), ("S0002", "Quay A")], "id string, name string"
    )
    # Made-up orders: a walk-in and a NULL customer id; a store missing from the dimension.
    orders = spark.createDataFrame(
        [("a", "S0001", 10), ("b", "S0002", 300), ("c", "s0001", 0), ("d", None, None), ("a", "S0001", 10)],
        "id string, store_id string, customer_id bigint",
    )
    got = sorted(tuple(r) for r in orders_with_sql_functions(orders, shops).collect())
    assert got == [
        ("a", "S0001", "Harbour", "member", 10),
        ("a", "S0001", "Harbour", "member", 10),
        ("b", "S0002", "Quay A", "member", 10),
        ("c", "s0001", None, "walk-in", 10),
        ("d", None, None, "unknown", 10),
    ]
