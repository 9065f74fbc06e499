"""Orders that break quality rules, held back until a corrected version arrives.

Orders come as a stream. A table keeps the latest version of each; after every run it is split into
clean orders and the quarantine, by the rules that this version breaks. So an order is always in
exactly one of them, and moves when a newer version is better or worse, whatever order the versions
arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.operators.orders import SILVER_ORDER_COLUMNS, clean_orders, latest_orders
from pulpline.operators.quality import Rule
from pulpline.streaming.latest import LatestTable


def failed_rules(rules: list[Rule]) -> Column:
    """Names of the rules a row breaks, in order; a rule whose outcome is NULL is broken."""
    names = [F.when(~F.coalesce(rule.predicate, F.lit(False)), F.lit(rule.name)) for rule in rules]
    return F.array_sort(F.array_compact(F.array(*names)))


def hold_back(orders: DataFrame, rules: list[Rule], path: str) -> tuple[DataFrame, DataFrame]:
    """Take up what is new in a stream of raw orders; returns the clean orders and the quarantine.

    Both are written under `path` and read back. The quarantine has `failed_rules` besides. Rows
    without a time that can be read are in neither. A run that was stopped goes on where it was.
    """
    spark = orders.sparkSession
    latest = LatestTable(spark, f"{path}/latest", latest_orders)
    query = (
        orders.writeStream.foreachBatch(lambda batch, batch_id: latest.add(clean_orders(batch, keep=("landed_at",)), batch_id))
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    judged = latest.read().select(*SILVER_ORDER_COLUMNS, failed_rules(rules).alias("failed_rules"))
    judged.withColumn("held", F.size("failed_rules") > 0).write.partitionBy("held").mode("overwrite").parquet(f"{path}/orders")
    # Both parts are folders of one table, written by one job.
    written = spark.read.schema(judged.schema.add("held", "boolean")).parquet(f"{path}/orders")
    return written.where("NOT held").select(*SILVER_ORDER_COLUMNS), written.where("held").drop("held")
