"""Lineage of datasets and of columns: what was made from what, over any number of steps.

The search goes breadth first from all starts at once. Each level is one join of the nodes found
last with the edges, and an anti join against those found before, so cycles end. Levels are
checkpointed under the shared folder, which keeps the plan from growing with the depth, and only an
emptiness check per level reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.session import ensure_checkpoint_dir


def reachable(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Every `node` that `edges` (`source`, `target`) lead to from each `start`, with the fewest steps (`depth`).

    A start itself never counts as reached from itself, not even on a cycle. Nodes may be of any
    type that can be compared. Edges with a NULL end lead nowhere.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("source", F.col("target").alias("node")).dropna().distinct().checkpoint()
    last = starts.select("start", F.col("start").alias("node"), F.lit(0).alias("depth")).distinct().checkpoint()
    found, depth = last, 0
    while True:
        depth += 1
        ahead = last.select("start", F.col("node").alias("source")).join(edges, "source").select("start", "node").distinct()
        last = ahead.join(found, ["start", "node"], "left_anti").select("start", "node", F.lit(depth).alias("depth")).checkpoint()
        if last.isEmpty():
            return found.where("depth > 0")
        found = found.unionAll(last)


# ---------------------------------------------------------------- datasets


def lineage_edges(event_log: DataFrame) -> DataFrame:
    """``(source, target)`` for each input of each logged flow definition."""
    defs = event_log.filter(F.col("event_type") == "flow_definition")
    inputs = F.from_json(
        F.get_json_object("details", "$.flow_definition.input_datasets"), "array<string>"
    )
    return defs.select(
        F.explode(inputs).alias("source"),
        F.get_json_object("details", "$.flow_definition.output_dataset").alias("target"),
    )


def lineage_closure(event_log: DataFrame, node: str) -> DataFrame:
    """Datasets up- and downstream of ``node`` with their fewest steps (``depth``), ``node`` excluded."""
    edges = lineage_edges(event_log)
    start = event_log.sparkSession.range(1).select(F.lit(node).alias("start"))
    up = reachable(edges.select(F.col("target").alias("source"), F.col("source").alias("target")), start)
    down = reachable(edges, start)
    result = up.select(F.lit("up").alias("direction"), F.col("node").alias("dataset"), "depth")
    return result.unionAll(down.select(F.lit("down"), "node", "depth"))


# ---------------------------------------------------------------- columns


def _readable(grants: DataFrame, caller: str) -> DataFrame:
    """Tables (`table_name`, in lower case) that the caller may read."""
    granted = grants.where((F.col("analyst_email") == caller) & (F.col("privilege") == "SELECT"))
    return granted.select(F.lower("table_name").alias("table_name")).distinct()


def column_lineage(captured: DataFrame, grants: DataFrame, caller: str, table: str, columns: list[str]) -> DataFrame:
    """Tables with columns made from `columns` of `table`, as far as the caller may know.

    `captured` lists which target column was made from which source column; repeats and upper or
    lower case make no difference. Returns a row per start column (`member_column`) and table that
    holds columns made from it: `table_name`, its `column_names` in order, and `depth`, the fewest
    steps to any of them. The search also passes through tables that the caller may not read; these
    keep their row, without names. A caller who may not read `table` gets no rows.
    """
    readable = _readable(grants, caller)
    column = lambda side: F.struct(F.lower(f"{side}_table").alias("table"), F.lower(f"{side}_column").alias("column"))
    edges = captured.select(column("source").alias("source"), column("target").alias("target"))
    names = F.explode(F.array(*[F.lit(c.lower()) for c in columns]))
    allowed = readable.where(F.col("table_name") == table.lower())
    starts = allowed.select("table_name", names.alias("column")).select(F.struct(F.col("table_name").alias("table"), "column").alias("start"))
    tables = (
        reachable(edges, starts)
        .groupBy(F.col("start.column").alias("member_column"), F.col("node.table").alias("made"))
        .agg(F.sort_array(F.collect_set("node.column")).alias("names"), F.min("depth").alias("depth"))
    )
    known = tables.join(readable, F.col("made") == F.col("table_name"), "left")
    shown = F.when(F.col("table_name").isNotNull(), F.col("names"))
    return known.select("member_column", "table_name", shown.alias("column_names"), "depth")
