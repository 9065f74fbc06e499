"""Jobs over the store table: row changes, upsert batches with history, time travel, clones.

The store table's history is a :class:`~pulpline.operators.tables.VersionedTable`:
version 0 is the store dimension with an empty ``store_country``, and each upsert batch of
``shop_updates`` (in ``batch_id`` order) is one merge version committed at the batch's
latest ``updated_at``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.functions.parsing import AUS_STORES, NZL_STORES
from pulpline.operators import tables as tbl
from pulpline.operators.cdc import snapshot_to_cdc
from pulpline.session import fresh_path, lake_path, read_table, write_table
from pulpline.sources.files import sink_json

UTC = dt.timezone.utc
log = logging.getLogger(__name__)

VERSION0_AT = dt.datetime(2023, 1, 1, 0, 0, 0, tzinfo=UTC)
STORE_COLUMNS = ["id", "name", "email", "city", "hq_address", "phone_number"]
VERSIONED_COLUMNS = STORE_COLUMNS + ["store_country"]


def _shops(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_locations").select(*STORE_COLUMNS)


def _tag(tables: str) -> str:
    return hashlib.sha1(tables.encode()).hexdigest()[:10]


def store_history(spark: SparkSession, tables: str) -> tbl.VersionedTable:
    """The store table with a version per update batch, built once per application and input folder.

    Each batch is validated (no repeated or NULL id) before it is applied.  A batch that fails is
    logged and makes a version without changes, so batch b is always version b; later ones still
    apply.  A build that was stopped goes on with the batches it has not committed.
    """
    table = tbl.VersionedTable(spark, lake_path(spark, "stores", _tag(tables)), ["id"])
    if table.latest_version() is None:
        table.create(_shops(spark, tables).withColumn("store_country", F.lit(None).cast("string")), VERSION0_AT)
    applied = table.sources()
    updates = read_table(spark, tables, "shop_updates")
    # One row per batch: its id and commit instant (epoch micros, free of time zones).
    batches = (
        updates.groupBy("batch_id")
        .agg(F.unix_micros(F.max("updated_at")).alias("at"))
        .orderBy("batch_id")
        .collect()
    )
    for b in batches:
        name = f"batch {b['batch_id']}"
        if name in applied:
            continue
        source = updates.filter(F.col("batch_id") == b["batch_id"]).select(*VERSIONED_COLUMNS)
        at = dt.datetime.fromtimestamp(b["at"] / 1_000_000, tz=UTC)
        try:
            table.merge(source, at, name)
        except tbl.MergeConflict as err:
            log.warning("store update %s rejected: %s", name, err)
            table.reject(at, name)
    return table


def shop_upsert_batches(spark: SparkSession, tables: str) -> DataFrame:
    return store_history(spark, tables).as_of_version(3)


def changes_between_versions(spark: SparkSession, tables: str, start: int = 1, end: int | None = 2) -> DataFrame:
    return store_history(spark, tables).changes_between(start, end)


def shop_as_of_version(spark: SparkSession, tables: str, version: int = 2) -> DataFrame:
    return store_history(spark, tables).as_of_version(version)


def shop_as_of_timestamp(spark: SparkSession, tables: str,
                         at: dt.datetime = dt.datetime(2023, 3, 1, 0, 0, 0, tzinfo=UTC)) -> DataFrame:
    return store_history(spark, tables).as_of_timestamp(at)


def commit_history(spark: SparkSession, tables: str) -> DataFrame:
    return store_history(spark, tables).describe_history()


def deep_clone(spark: SparkSession, tables: str, version: int = 2) -> DataFrame:
    return store_history(spark, tables).deep_clone(version, fresh_path(spark, "store_clone"))


def shallow_clone(spark: SparkSession, tables: str) -> DataFrame:
    return store_history(spark, tables).shallow_clone().read()


def new_shops_since_version(spark: SparkSession, tables: str, earlier: int = 1) -> DataFrame:
    table = store_history(spark, tables)
    return tbl.new_since(table.as_of_version(table.latest_version()), table.as_of_version(earlier), ["id"])


def shop_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    table = store_history(spark, tables)
    old = _shops(spark, tables).withColumn("store_country", F.lit(None).cast("string"))
    return tbl.change_feed(old, table.as_of_version(table.latest_version()), ["id"])


# ---------------------------------------------------------------- row changes


def shop_insert_rows(spark: SparkSession, tables: str) -> DataFrame:
    shops = _shops(spark, tables)
    by_list = tbl.insert_rows(
        shops,
        [("WRN02", "Port Wren Jetty", "Port Wren"), ("LNX02", "Lennox Riverside", "Lennox")],
        ["id", "name", "city"],
    )
    return tbl.insert_rows(
        by_list, [("CLV03", "Calloway North", None, "Calloway", "5 Mill Street, Calloway", "02 5550 0003")]
    )


def shop_update_where(spark: SparkSession, tables: str) -> DataFrame:
    shops = _shops(spark, tables).withColumn("store_country", F.lit(None).cast("string"))
    shops = tbl.update_where(shops, {"store_country": F.lit("AUS")}, F.col("id").isin(AUS_STORES))
    shops = tbl.update_where(shops, {"store_country": F.lit("NZL")}, F.col("id").isin(NZL_STORES))
    return tbl.update_where(
        shops, {"store_country": F.lit("AUS"), "city": F.trim("city")}, F.col("id") == "ASH001"
    )


def shop_delete_where(spark: SparkSession, tables: str) -> DataFrame:
    cond = F.lower(F.col("email")).startswith("calloway") | (F.col("city") == "Ashgrove")
    return tbl.delete_where(_shops(spark, tables), cond)


def shop_evolve_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Versions: 0 the stores, 1 adds ``store_country``, 2 renames ``id`` and comments it."""
    table = tbl.VersionedTable(spark, fresh_path(spark, "store_schema"), ["id"])
    table.create(_shops(spark, tables), VERSION0_AT)
    table.evolve(VERSION0_AT + dt.timedelta(minutes=1), add={"store_country": "string"})
    table.evolve(
        VERSION0_AT + dt.timedelta(minutes=2),
        rename={"id": "store_id"},
        comments={"store_id": "five-character store code"},
    )
    return table.as_of_version(2)


def shops_snapshot_to_cdc(spark: SparkSession, tables: str) -> DataFrame:
    """The stores as insert events; the feed is written as JSON files and read back."""
    feed = snapshot_to_cdc(_shops(spark, tables), "2023-01-01 00:00:00.000")
    return sink_json(feed, fresh_path(spark, "store_feed"), 1)


# ---------------------------------------------------------------- catalog tables


def app_database(spark: SparkSession, tables: str) -> str:
    """The database of this application and source folder, under the shared lake folder.

    Tables built from different source folders never share a database, so a view created
    once over one folder's tables is not reused for another folder.
    """
    source = hashlib.sha1(tables.rstrip("/").encode("utf-8")).hexdigest()[:10]
    name = "pulpline_" + re.sub(r"[^0-9a-zA-Z]", "_", spark.sparkContext.applicationId).lower() + "_" + source
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{lake_path(spark, 'warehouse', source)}'")
    return name


def create_table_modes(spark: SparkSession, tables: str) -> DataFrame:
    """CTAS under replace, if-not-exists and overwrite modes, in that order."""
    db = app_database(spark, tables)
    t = f"{db}.shops_ctas"
    updates = read_table(spark, tables, "shop_updates")
    shops = _shops(spark, tables)
    updates.write.mode("overwrite").saveAsTable(t)  # create or replace, from the updates
    shops.write.mode("overwrite").saveAsTable(t)  # replace schema and data
    updates.write.mode("ignore").saveAsTable(t)  # exists already: nothing happens
    shops.filter(F.length("id") == 5).write.insertInto(t, overwrite=True)
    return spark.table(t)


ORDERS_BY_CITY_VIEW_SQL = """
CREATE VIEW IF NOT EXISTS {view} AS
WITH versions AS (
  SELECT id, try_to_timestamp(ts, 'yyyy-MM-dd HH:mm:ss') AS ts, store_id, order_source,
         state AS order_state, sale_items, landed_at
  FROM {orders}
),
latest AS (
  SELECT id,
         max_by(struct(store_id, order_source, order_state),
                struct(ts, landed_at, order_state, sale_items, store_id, order_source)) AS o
  FROM versions WHERE ts IS NOT NULL GROUP BY id
)
SELECT latest.o.store_id AS store_id, latest.o.order_source AS order_source,
       latest.o.order_state AS order_state, s.city, s.country_code, s.name AS store_name,
       count(*) AS cnt
FROM latest JOIN {stores} s ON latest.o.store_id = s.id
GROUP BY 1, 2, 3, 4, 5, 6
"""


def orders_by_city_view(spark: SparkSession, tables: str) -> DataFrame:
    """A persistent view over catalog tables; created only if absent, so it reflects inserts."""
    db = app_database(spark, tables)
    orders_t, stores_t, view = f"{db}.pos_orders", f"{db}.silver_shops", f"{db}.orders_by_city"
    if not spark.catalog.tableExists(orders_t):
        read_table(spark, tables, "pos_orders").write.saveAsTable(orders_t)
    if not spark.catalog.tableExists(stores_t):
        from pulpline.operators.sales import stores_with_country

        stores_with_country(_shops(spark, tables)).write.saveAsTable(stores_t)
    spark.sql(ORDERS_BY_CITY_VIEW_SQL.format(view=view, orders=orders_t, stores=stores_t))
    return spark.table(view)
