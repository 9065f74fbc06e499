"""Small report operators: run selection, JSON paths over the event log, sampling, ordering.

``number_rows`` gives a gap-free global row number without a single-partition window: the
range-sorted result is written once, and each file's row offset is the count of rows in the
files before it, so the numbering is computed from per-file counts and Parquet row indexes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def select_runs(runs: DataFrame, metric: str = "val_roc_auc") -> DataFrame:
    """Best and worst finished run per experiment; NULL metrics last; ties by run id.

    Two ``min_by`` aggregates per experiment (hash aggregation with partial results), so an
    experiment with very many runs never lands in one sorted window partition.
    """
    done = runs.filter(F.col("status") == "FINISHED")
    row = F.struct("run_id", "model_family", F.col(metric).alias("val_roc_auc"))
    m = F.col(metric)
    best = F.min_by(row, F.struct(m.isNull(), -m, F.col("run_id")))
    worst = F.min_by(row, F.struct(m.isNull(), m, F.col("run_id")))
    picked = done.groupBy("experiment").agg(best.alias("best"), worst.alias("worst"))
    stacked = F.explode(
        F.array(
            F.struct(F.lit("best").alias("pick"), F.col("best").alias("r")),
            F.struct(F.lit("worst").alias("pick"), F.col("worst").alias("r")),
        )
    )
    return picked.select("experiment", stacked.alias("s")).select(
        "experiment",
        F.col("s.pick").alias("pick"),
        F.col("s.r.run_id").alias("run_id"),
        F.col("s.r.model_family").alias("model_family"),
        F.col("s.r.val_roc_auc").alias("val_roc_auc"),
    )


def json_field(col: str, path: str) -> Column:
    """A value by JSON path (``$.a.b``, ``$.a['x y']``, ``$.a[0]``); objects come back as text."""
    return F.get_json_object(F.col(col), path)


def json_wildcard(col: str, array_path: str, field: str) -> Column:
    """One field from every element of a JSON array, in order, NULL where it is missing.

    Always an array (never unwrapped to a scalar); NULL when the path holds no array.
    """
    raw = F.get_json_object(F.col(col), array_path)
    elems = F.from_json(raw, f"array<struct<{field}:string>>")
    return F.when(F.ltrim(raw).startswith("["), F.transform(elems, lambda e: e.getField(field)))


def event_json_paths(event_log: DataFrame) -> DataFrame:
    """Fields of each distinct event's details, including quoted keys and array elements."""
    ev = event_log.dropDuplicates(["id"])
    return ev.select(
        "id",
        json_field("details", "$.origin['flow name']").alias("flow_name"),
        json_field("details", "$.origin['update:id']").alias("update_id"),
        json_field("details", "$.flow_definition.output_dataset").alias("output_dataset"),
        json_field("details", "$.flow_definition.input_datasets[0]").alias("first_input"),
        json_field("details", "$.flow_progress.metrics").alias("metrics"),
    )


def flow_runs(event_log: DataFrame) -> DataFrame:
    """Outcome, duration and rows written of each table's build (flow) in each update.

    The outcome is the status of the latest event, of simultaneous ones that of the greatest id. An
    event logged twice counts once; events that don't name their update and flow are left out.
    """
    events = event_log.where(F.col("event_type") == "flow_progress").select(
        "id",
        "timestamp",
        json_field("details", "$.origin['update:id']").alias("update_id"),
        json_field("details", "$.origin['flow name']").alias("flow_name"),
        json_field("details", "$.flow_progress.status").alias("status"),
        json_field("details", "$.flow_progress.metrics.num_output_rows").try_cast("bigint").alias("rows"),
    )
    known = events.where("update_id IS NOT NULL AND flow_name IS NOT NULL").dropDuplicates(["id"])
    runs = known.groupBy("update_id", "flow_name").agg(
        F.max_by("status", F.struct("timestamp", "id")).alias("status"),
        F.min(F.when(F.col("status") == "RUNNING", F.col("timestamp"))).alias("started_at"),
        F.max(F.when(F.col("status").isin("COMPLETED", "FAILED"), F.col("timestamp"))).alias("ended_at"),
        F.sum("rows").alias("output_rows"),
    )
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return runs.select("update_id", "flow_name", "status", "started_at", "ended_at", seconds.alias("seconds"), "output_rows")


def expectation_names(event_log: DataFrame) -> DataFrame:
    """Per distinct event holding an expectations array: every element's ``name``."""
    names = json_wildcard("details", "$.flow_progress.data_quality.expectations", "name")
    return (
        event_log.dropDuplicates(["id"])
        .select("id", names.alias("rule_names"))
        .filter(F.col("rule_names").isNotNull())
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep every row of the keys a hash of (key, seed) picks with probability ``fraction``.

    A narrow filter: reruns, partitioning and added rows never change whether a key is
    picked, and all rows of a picked key are kept.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return df.filter(h < F.lit(int(round(fraction * buckets))))


def number_rows(df: DataFrame, order: list[Column], scratch: str, name: str = "row_number") -> DataFrame:
    """All rows in ``order`` with a 1-based, gap-free ``name`` column.

    The range-partitioned sort is written to ``scratch``; file part numbers follow the range
    order and rows keep their order inside a file, so row number = rows in earlier files +
    Parquet row index + 1.  Only one count per file is aggregated.
    """
    spark = df.sparkSession
    df.orderBy(*order).write.mode("overwrite").parquet(scratch)
    stored = spark.read.parquet(scratch)
    located = stored.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__idx"))
    sizes = stored.groupBy(F.col("_metadata.file_name").alias("__file")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per file of the sort, so at most as many as there are shuffle partitions.
    offsets = F.broadcast(
        sizes.select(
            "__file",
            (F.sum("__n").over(Window.orderBy(F.length("__file"), "__file").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")).alias("__off"),
        )
    )
    cols = [c for c in stored.columns]
    numbered = located.join(offsets, "__file").select(
        *cols, (F.col("__off") + F.col("__idx") + 1).cast("bigint").alias(name)
    )
    return numbered.orderBy(name)
