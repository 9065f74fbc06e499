"""File-stream ingestion, load-once copies and the incremental country-sales stream."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulpline.operators import sales
from pulpline.session import fresh_path
from pulpline.sources.copy_into import copy_into


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write_lines(path: str, records: list[dict]) -> None:
    path = local(path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps({k: v for k, v in r.items() if v is not None}, ensure_ascii=False) for r in records) + "\n")


def test_copy_into_loads_each_file_once_and_adopts_columns(spark):
    run = fresh_path(spark, "t_copy")
    write_lines(f"{run}/landing/f1.json", [{"id": "a", "n": 1}, {"id": "a", "n": 1}])
    copy_into(spark, f"{run}/t", f"{run}/landing")
    assert copy_into(spark, f"{run}/t", f"{run}/landing").count() == 2
    write_lines(f"{run}/landing/f2.json", [{"id": "b", "n": 2, "loaded_by": "night"}])
    out = copy_into(spark, f"{run}/t", f"{run}/landing")
    assert out.count() == 3 and "loaded_by" in out.columns
    assert {r["id"]: r["loaded_by"] for r in out.collect()} == {"a": None, "b": "night"}
    assert copy_into(spark, f"{run}/t", f"{run}/landing").count() == 3


ORDER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["id", "store_id", "ts", "state", "payment_method", "order_source"]]
    + [T.StructField("customer_id", T.LongType()), T.StructField("sale_items", T.StringType()),
       T.StructField("landed_at", T.TimestampType())]
)
