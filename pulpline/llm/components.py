"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.llm.expressions import BROADCAST_ROWS
from pulpline.session import ensure_checkpoint_dir


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node (`label`) of the component of each `node` that has a link.

    `links` has the columns `node` and `other` and may hold a link in either direction or both. In
    each step a node takes the smallest label among its neighbours, then the label of its label,
    so that long chains need few steps. Every step is written to the checkpoint folder. Labels of
    few nodes are sent to every task, so that a step shuffles only once.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.explode(F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other"))))
    edges = links.where("node != other").select(ends.alias("edge")).select("edge.*").distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    few = labels.count() <= BROADCAST_ROWS
    while True:
        known = F.broadcast(labels) if few else labels
        seen = known.select(F.col("node").alias("other"), F.col("label").alias("near"))
        nearest = edges.join(seen, "other").groupBy("node").agg(F.min("near").alias("near"))
        lowered = nearest.join(known, "node").select("node", "label", F.least("label", "near").alias("low"))
        above = known.select(F.col("node").alias("low"), F.col("label").alias("top"))
        step = lowered.join(above, "low").select("node", F.least("low", "top").alias("label"), (F.least("low", "top") < F.col("label")).alias("moved")).checkpoint()
        labels = step.select("node", "label")
        if not step.where("moved").take(1):
            return labels


def smallest_reachable(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each row of `nodes` (`node`, `value`) with the smallest value that links reach, its own included."""
    known = nodes.join(component_labels(links), "node", "left").select("node", "value", F.coalesce("label", "node").alias("label"))
    smallest = known.groupBy("label").agg(F.min("value").alias("value"))
    return known.select("node", "label").join(smallest, "label").select("node", "value")
