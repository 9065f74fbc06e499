"""Silver orders: cleaning raw point-of-sale rows and keeping each order's latest version.

Raw orders arrive more than once: exact copies, re-deliveries and re-sent versions with a
later order time and a new state.  ``latest_orders`` is a type 1 slowly changing table: one
aggregation keyed by order id whose result depends only on the set of rows, never on their
order or on how they were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.functions.parsing import parse_ts
from pulpline.operators.quality import Rule

SILVER_ORDER_COLUMNS = [
    "id",
    "ts",
    "store_id",
    "customer_id",
    "unique_customer_id",
    "order_source",
    "order_state",
    "sale_items",
]


def order_rules() -> list[Rule]:
    """The two rules every silver order is counted against."""
    return [
        Rule("store id has 5 characters", F.length("store_id") == 5),
        Rule("only cancelled and completed orders", F.col("order_state").isin("CANCELED", "COMPLETED")),
    ]


def clean_orders(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project raw orders into silver columns.

    ``ts`` is parsed from text (NULL when absent or unparsable), ``state`` becomes
    ``order_state`` and ``unique_customer_id`` scopes the loyalty id to its store.  Columns in
    ``keep`` (such as ``landed_at``) ride along for later tie-breaks.
    """
    return bronze.select(
        "id",
        parse_ts("ts").alias("ts"),
        "store_id",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.concat(F.col("store_id"), F.lit("-"), F.col("customer_id").cast("string")).alias(
            "unique_customer_id"
        ),
        "order_source",
        F.col("state").alias("order_state"),
        "sale_items",
        *keep,
    )


def _latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), every column as a tie-break.

    Each column is compared and carried once, so long texts are shuffled and sorted once too.
    """
    value_cols = [c for c in df.columns if c not in keys]
    picked = F.max(F.struct(*order, *[c for c in value_cols if c not in order])).alias("__row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[f"__row.{c}" for c in value_cols])


def latest_orders(clean: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """Type 1 orders: per id the version with the greatest ``ts``.

    Ties go to the later ``landed_col``, then the greater ``order_state``, then the greater
    ``sale_items`` text, NULL lowest.  Versions without ``ts`` are ignored.  The shuffle is
    keyed by order id, which has no hot values, and partial aggregation runs before it.
    """
    versions = clean.filter(F.col("ts").isNotNull())
    order = ["ts", landed_col, "order_state", "sale_items"]
    return _latest_per_key(versions, ["id"], order)


def orders_from_raw(raw: DataFrame) -> DataFrame:
    """Latest order versions straight from raw rows, with ``landed_at`` as the tie-break."""
    return latest_orders(clean_orders(raw, keep=("landed_at",)), "landed_at")
