"""Jobs over the event log, tuning runs and loyalty members; exports and quality gates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.functions.parsing import ORDER_TS_FORMAT, parse_ts
from pulpline.functions.sql_functions import orders_with_sql_functions
from pulpline.operators import governance, lineage, quality, reports
from pulpline.operators import tables as tbl
from pulpline.operators.governance import MEMBER_COLUMNS
from pulpline.operators.orders import SILVER_ORDER_COLUMNS, clean_orders, order_rules
from pulpline.plans.stores import app_database
from pulpline.session import ensure_checkpoint_dir, fresh_path, lake_path, read_table, write_table
from pulpline.sources import files

DEFAULT_ANALYST = "blake.noor@analytics.example"
log = logging.getLogger(__name__)


# ---------------------------------------------------------------- event log


def event_log_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_report(read_table(spark, tables, "pipeline_events"))


def event_json_paths(spark: SparkSession, tables: str) -> DataFrame:
    return reports.event_json_paths(read_table(spark, tables, "pipeline_events"))


def expectation_names_wildcard(spark: SparkSession, tables: str) -> DataFrame:
    return reports.expectation_names(read_table(spark, tables, "pipeline_events"))


def lineage_closure(spark: SparkSession, tables: str, node: str = "gold_country_sales") -> DataFrame:
    return lineage.lineage_closure(read_table(spark, tables, "pipeline_events"), node)


def member_data_lineage(spark: SparkSession, tables: str, caller: str = DEFAULT_ANALYST) -> DataFrame:
    """Tables and columns made from members' personal data, as far as the caller may know them."""
    captured, grants = read_table(spark, tables, "column_lineage"), read_table(spark, tables, "table_grants")
    personal = ["customer_firstname", "customer_lastname", "customer_email", "address"]
    return lineage.column_lineage(captured, grants, caller, "bronze_members", personal)


def flow_run_report(spark: SparkSession, tables: str) -> DataFrame:
    """How each table's build ended in each update, how long it took, and the rows it wrote."""
    return reports.flow_runs(read_table(spark, tables, "pipeline_events"))


def best_tuning_run(spark: SparkSession, tables: str) -> DataFrame:
    return reports.select_runs(read_table(spark, tables, "tuning_runs"))


def orders_sql_functions(spark: SparkSession, tables: str) -> DataFrame:
    """Orders through the analysts' SQL functions: store name lookup, kind of customer, busy threshold."""
    return orders_with_sql_functions(read_table(spark, tables, "pos_orders"), read_table(spark, tables, "shop_locations"))


# ---------------------------------------------------------------- members


def members_from(spark: SparkSession, tables: str) -> DataFrame:
    return governance.current_members(read_table(spark, tables, "loyalty_members"))


def member_group_flag(spark: SparkSession, tables: str, user: str = DEFAULT_ANALYST) -> DataFrame:
    return governance.group_member_flag(members_from(spark, tables), read_table(spark, tables, "analyst_grants"), user)


def member_row_filter(spark: SparkSession, tables: str, user: str = "casey.orrin@analytics.example") -> DataFrame:
    rows = governance.row_filter(members_from(spark, tables), read_table(spark, tables, "analyst_grants"), user)
    return rows.select(*MEMBER_COLUMNS)


def member_masked_view(spark: SparkSession, tables: str, user: str = DEFAULT_ANALYST) -> DataFrame:
    """The saved view of members as ``user`` sees it; it reads the raw tables whenever it is queried."""
    view = f"{app_database(spark, tables)}.members_shown"
    exports, grants = (f"parquet.`{tables.rstrip('/')}/{name}.parquet`" for name in ("loyalty_members", "analyst_grants"))
    others = [c for c in read_table(spark, tables, "loyalty_members").columns if c != "id"]
    governance.save_masked_view(spark, view, exports, grants, others)
    ensure_checkpoint_dir(spark)
    with governance.acting_as(spark, user):
        return spark.table(view).checkpoint()


def member_insert_only(spark: SparkSession, tables: str) -> DataFrame:
    """Merge export batches in order, inserting only new ids; the table is written per batch."""
    exports = read_table(spark, tables, "loyalty_members")
    cols = MEMBER_COLUMNS + ["export_batch"]
    target = spark.createDataFrame([], exports.select(*cols).schema)
    path_root = fresh_path(spark, "members")
    batches = [r["export_batch"] for r in exports.select("export_batch").distinct().orderBy("export_batch").collect()]
    for i, b in enumerate(batches):
        batch = exports.filter(F.col("export_batch") == b).select(*cols)
        try:
            merged = tbl.merge_insert_only(target, batch, ["id"])
        except tbl.MergeConflict as err:
            # The batch applies nothing; later batches still merge.
            log.warning("export batch %s rejected: %s", b, err)
            continue
        target = write_table(merged, f"{path_root}/v{i + 1}")
    return target


# ---------------------------------------------------------------- orders: exports and layout


def orders_json_export(spark: SparkSession, tables: str, n_files: int = 8) -> DataFrame:
    orders = read_table(spark, tables, "pos_orders")
    return files.sink_json(orders, lake_path(spark, "exports", "orders_json"), n_files)


def query_parquet_export(spark: SparkSession, tables: str, n_files: int = 3) -> DataFrame:
    first = read_table(spark, tables, "loyalty_members").filter(F.col("export_batch") == 1)
    return files.sink_parquet(first, lake_path(spark, "exports", "members_batch1"), n_files)


def orders_sorted_by_day(spark: SparkSession, tables: str) -> DataFrame:
    orders = read_table(spark, tables, "pos_orders").withColumn(
        "ts_date", F.to_date(parse_ts("ts", ORDER_TS_FORMAT))
    )
    return files.write_range_sorted(
        orders, lake_path(spark, "layout", "orders_by_day"), F.col("ts_date").asc_nulls_last(), F.xxhash64("id", "ts")
    )


def sample_orders(spark: SparkSession, tables: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    return reports.sample_by_key(read_table(spark, tables, "pos_orders"), "id", fraction, seed)


def latest_orders_first(spark: SparkSession, tables: str) -> DataFrame:
    orders = read_table(spark, tables, "pos_orders")
    order = [
        parse_ts("ts").desc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("store_id").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("sale_items").asc_nulls_last(),
        # Rows tied on the columns above are interchangeable; these make the order total.
        F.col("payment_method").asc_nulls_last(),
        F.col("order_source").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("landing_file").asc_nulls_last(),
    ]
    return reports.number_rows(orders, order, fresh_path(spark, "orders_sorted"))


def table_detail(spark: SparkSession, tables: str) -> DataFrame:
    return files.table_detail(read_table(spark, tables, "pos_orders"))


# ---------------------------------------------------------------- quality gates


def orders_expect_or_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Clean orders passing both rules; the dropped count goes to the quality log."""
    kept, m = quality.expect_or_drop(clean_orders(read_table(spark, tables, "pos_orders")), order_rules())
    out = write_table(kept.select(*SILVER_ORDER_COLUMNS), lake_path(spark, "silver", "orders_clean_dropped"))
    quality.log_rule_counts(
        spark, lake_path(spark, "quality_log"), spark.sparkContext.applicationId, "orders_clean_dropped",
        [{"rule": "dropped by all rules", "passed": int(m["input_rows"] - m["dropped_rows"]), "failed": int(m["dropped_rows"])}],
    )
    return out


def fail_rules() -> list[quality.Rule]:
    return [
        quality.Rule("store id has 5 characters", F.length("store_id") == 5),
        quality.Rule("only cancelled and completed orders", F.col("state").isin("CANCELED", "COMPLETED")),
    ]


def load_orders_or_fail(spark: SparkSession, tables: str, target: str) -> DataFrame:
    """Write raw orders to ``target`` only when no fail rule is violated; else raise."""
    orders = read_table(spark, tables, "pos_orders")
    report = quality.expect_or_fail(orders, fail_rules())
    orders.write.mode("overwrite").parquet(target)
    return report


def orders_expect_or_fail(spark: SparkSession, tables: str) -> DataFrame:
    """Violations per fail rule; the load is aborted (target untouched) when any exists."""
    try:
        return load_orders_or_fail(spark, tables, lake_path(spark, "bronze", "orders_checked"))
    except quality.RuleViolation as err:
        return err.args[1]


def not_null_enforcement(spark: SparkSession, tables: str) -> DataFrame:
    """NULL counts for the NOT NULL columns; the write is refused as a whole on any NULL."""
    offered = read_table(spark, tables, "pos_orders")
    target = lake_path(spark, "bronze", "orders_not_null")
    try:
        report = tbl.enforce_not_null(offered, ["id", "store_id", "ts"])
    except tbl.NotNullViolation as err:
        return err.args[1]
    offered.write.mode("overwrite").parquet(target)
    return report
