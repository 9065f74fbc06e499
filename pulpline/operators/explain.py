"""Why a forest predicts what it does: each feature's share in every single prediction.

Shares are Shapley values. What a set of known features is worth is the mean over trees of the
expected leaf probability, where a split on a known feature follows the row and a split on any other
goes both ways, weighted by the train rows in each branch.

A leaf asks for a range of each feature on its way, and only which of the ranges a row meets matters.
So the shares of every leaf are worked out once for each such pattern. Per row they are looked up and
added, in Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulpline.session import ship_code_with_tasks

#: Rows looked up at a time, which bounds the memory of a task.
ROWS_AT_ONCE = 256


@dataclass
class Leaves:
    """All leaves of a forest; per leaf its features with their ranges and the shares of each pattern.

    A row meets a range if its value is above `low` and at most `high`. Bit j of a pattern is set if
    the j-th range is met. Leaves with fewer features are filled up with ranges that every row meets.
    """

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray  #: leaf, pattern, feature of the leaf
    values: np.ndarray  #: what each leaf adds to the prediction of its rows
    base: float  #: the prediction when no feature is known


def _paths(nodes: dict[int, dict], at: int, ranges: dict[int, tuple], found: list[tuple[dict, float]]) -> None:
    """Every leaf below a node: the range and the weight of each feature, and the probability of class 1."""
    node = nodes[at]
    if node["leftChild"] < 0:
        found.append((ranges, node["impurityStats"][1] / sum(node["impurityStats"])))
        return
    feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
    low, high, weight = ranges.get(feature, (-np.inf, np.inf, 1.0))
    for side, part in (("leftChild", (low, min(high, threshold))), ("rightChild", (max(low, threshold), high))):
        share = sum(nodes[node[side]]["impurityStats"]) / sum(node["impurityStats"])
        _paths(nodes, node[side], {**ranges, feature: (*part, weight * share)}, found)


def _pattern_shares(weights: np.ndarray) -> np.ndarray:
    """Shapley values of the game of each leaf, whose worth is the product of its features' factors.

    A known feature's factor is 1 if its range is met, else 0; an unknown one's is its weight.
    Returns them by leaf, pattern and feature.
    """
    n = weights.shape[1]
    met = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(float)
    shares = np.empty((len(weights), 1 << n, n))
    for i in range(n):
        # By number of known features: the summed worth of all such sets of the others.
        worth = np.zeros((n, len(weights), 1 << n))
        worth[0] = 1
        for j in set(range(n)) - {i}:
            worth[1:] = worth[1:] * weights[:, j, None] + worth[:-1] * met[:, j]
            worth[0] *= weights[:, j, None]
        orders = np.array([factorial(k) * factorial(n - k - 1) / factorial(n) for k in range(n)])
        shares[:, :, i] = np.tensordot(orders, worth, 1) * (met[:, i] - weights[:, i, None])
    return shares


def forest_leaves(trees: list[dict[int, dict]]) -> Leaves:
    """The leaves of trees given as their nodes by number, the root being 0."""
    found: list[tuple[dict, float]] = []
    for nodes in trees:
        _paths(nodes, 0, {}, found)
    width = max(1, *(len(ranges) for ranges, _ in found))
    filled = [[(f, *r) for f, r in ranges.items()] + [(0, -np.inf, np.inf, 1.0)] * (width - len(ranges)) for ranges, _ in found]
    table = np.array(filled, float)
    values = np.array([p for _, p in found]) / len(trees)
    weights = table[:, :, 3]
    return Leaves(table[:, :, 0].astype(int), table[:, :, 1], table[:, :, 2], _pattern_shares(weights) * values[:, None, None], values, float(values @ weights.prod(1)))


def shares_of_rows(leaves: Leaves, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature's share in the prediction of every row, and the predictions."""
    asked = rows[:, leaves.features]
    met = (asked > leaves.low) & (asked <= leaves.high)
    patterns = met @ (1 << np.arange(met.shape[2]))
    found = leaves.shares[np.arange(len(leaves.values)), patterns]
    place = np.arange(len(rows))[:, None, None] * rows.shape[1] + leaves.features
    return np.bincount(place.ravel(), found.ravel(), rows.size).reshape(rows.shape), met.all(2) @ leaves.values


def saved_forest(spark: SparkSession, model_path: str) -> list[dict[int, dict]]:
    """The trees of a saved pipeline's forest; one row per node reaches the driver."""
    trees: dict[int, dict[int, dict]] = {}
    for row in spark.read.parquet(f"{model_path}/stages/*RandomForest*/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(row["treeID"], {})[row["id"]] = row.asDict(recursive=True)
    return list(trees.values())


def prediction_reasons(rows: DataFrame, leaves: Leaves, names: list[str], key: str, features: str = "features") -> DataFrame:
    """A row per `key` and feature: its `contribution`, the `prediction`, and `base_value`.

    `features` is an array column in the order of `names`. A row's contributions add up to its
    prediction less `base_value`; a feature that no tree asks for contributes 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                shares, predictions = shares_of_rows(leaves, np.array(part.column(1).to_pylist(), float))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shares.tolist()), pa.array(predictions)], names=[key, "shares", "prediction"])

    ship_code_with_tasks()
    kind = rows.schema[key].dataType.simpleString()
    explained = rows.select(key, features).mapInArrow(run, f"`{key}` {kind}, shares array<double>, prediction double")
    by_name = F.explode(F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("feature"), F.col("shares").alias("contribution"))).alias("one")
    return explained.select(key, by_name, "prediction").select(key, "one.feature", "one.contribution", "prediction", F.lit(leaves.base).alias("base_value"))
