"""A board of each store's orders and sales value per day, kept current while the shops trade.

One streaming query runs for as long as the shops do and takes up new deliveries by itself. A table
beside its checkpoint holds what each order adds to the board under its latest version. When a newer
version arrives, the order's former share is taken back and the new one added, so an order that moves
to another store, day or state counts once. Only the orders of a batch are compared and counted.

The board itself has a row per store and day. Each batch writes it anew to one of a few slots in
turn, computed from the board before that batch: a batch that runs again writes the same board, and
the table doesn't grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulpline.functions.parsing import json_array, to_double
from pulpline.operators.orders import clean_orders, latest_orders
from pulpline.streaming.latest import LatestTable

#: Boards that stay readable while the next one is written.
SLOTS = 4
#: Costs are summed as decimals: a share that is taken back leaves nothing behind.
MONEY = "decimal(38,10)"
SHARE_SCHEMA = f"store_id string, ts long, orders long, pending_orders long, canceled_orders long, revenue {MONEY}, priced long"
BOARD_SCHEMA = f"store_id string, day timestamp, orders long, pending_orders long, canceled_orders long, revenue {MONEY}, priced long, _batch long"


def item_costs(sale_items: str) -> Column:
    """The costs that are numbers in a JSON text of items, as decimals."""
    cost = lambda item: to_double(F.get_json_object(item, "$.cost")).try_cast(MONEY)
    return F.filter(F.transform(F.coalesce(json_array(sale_items), F.array().cast("array<string>")), cost), lambda c: c.isNotNull())


def order_versions(orders: DataFrame) -> DataFrame:
    """Raw orders with what they add to the board; rows without a time are left out."""
    costs = item_costs("sale_items")
    return clean_orders(orders, keep=("landed_at",)).where("ts IS NOT NULL").select(
        "id",
        "ts",
        "landed_at",
        "order_state",
        "sale_items",
        "store_id",
        F.aggregate(costs, F.lit(0).cast(MONEY), lambda a, c: (a + c).cast(MONEY)).alias("revenue"),
        F.size(costs).cast("bigint").alias("priced"),
    )


def order_shares(changes: DataFrame) -> DataFrame:
    """Changes of the board (see SHARE_SCHEMA) from latest versions that came (`sign` 1) or went (-1)."""
    sign = F.col("sign").cast("bigint")
    count = lambda state: F.when(F.col("order_state") == state, sign).otherwise(0)
    return changes.select(
        "store_id",
        F.unix_micros("ts").alias("ts"),
        sign.alias("orders"),
        count("PENDING").alias("pending_orders"),
        count("CANCELED").alias("canceled_orders"),
        F.when(sign > 0, F.col("revenue")).otherwise(-F.col("revenue")).alias("revenue"),
        (sign * F.col("priced")).alias("priced"),
    )


def _last_batch(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The batch (before a given one) that wrote the newest board."""
    try:
        # The oldest slot may be written anew while this reads.
        boards = spark.read.schema(BOARD_SCHEMA).option("ignoreMissingFiles", True).parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return boards.where(F.lit(True) if before is None else F.col("_batch") < before).agg(F.max("_batch")).first()[0]


def _read_batch(spark: SparkSession, table: str, batch_id: int | None) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], BOARD_SCHEMA)
    return spark.read.schema(BOARD_SCHEMA).parquet(f"{table}/slot={batch_id % SLOTS}")


def update_board(shares: DataFrame, table: str, batch_id: int) -> None:
    """Write the board before `batch_id` with that batch's changes."""
    spark = shares.sparkSession
    keys, sums = ["store_id", "day"], ["orders", "pending_orders", "canceled_orders", "revenue", "priced"]
    change = shares.withColumn("day", F.date_trunc("day", F.timestamp_micros("ts")))
    before = _read_batch(spark, table, _last_batch(spark, table, before=batch_id))
    board = before.select(*keys, *sums).unionAll(change.select(*keys, *sums)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    board = board.withColumn("revenue", F.col("revenue").cast(MONEY)).withColumn("_batch", F.lit(batch_id).cast("bigint"))
    board.where("orders > 0").coalesce(1).write.mode("overwrite").parquet(f"{table}/slot={batch_id % SLOTS}")


def start_board(orders: DataFrame, table: str, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Start keeping the board at `table` from a stream of raw orders; it runs until it is stopped.

    New orders are taken up in batches `every` so often. Started again with the same `checkpoint`,
    it goes on where it stopped and counts nothing twice.
    """
    latest = LatestTable(orders.sparkSession, f"{checkpoint}/orders", latest_orders)

    def take_up(batch: DataFrame, batch_id: int) -> None:
        latest.add(order_versions(batch), batch_id)
        update_board(order_shares(latest.changes(batch_id)), table, batch_id)

    writer = orders.writeStream.foreachBatch(take_up)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def read_board(spark: SparkSession, table: str) -> DataFrame:
    """The board after the last batch: orders, pending and cancelled ones, and revenue per store and day.

    `revenue` is NULL where no item has a cost. The result stays readable for the next few batches.
    """
    board = _read_batch(spark, table, _last_batch(spark, table))
    revenue = F.when(F.col("priced") > 0, F.col("revenue").cast("double")).alias("revenue")
    return board.select("store_id", "day", "orders", "pending_orders", "canceled_orders", revenue)
