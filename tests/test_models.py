"""Quality models: reload, SQL scoring equal to batch scoring, search bookkeeping."""

from __future__ import annotations

import itertools
import os
from math import factorial

import numpy as np
import pytest

from pulpline.operators import explain


# Made up: two trees by node number, one asking twice for a feature; feature 3 is never asked for.
LEAF = {"leftChild": -1, "rightChild": -1, "split": None}


def _inner(feature, threshold, left, right, stats):
    return {"leftChild": left, "rightChild": right, "impurityStats": stats, "split": {"featureIndex": feature, "leftCategoriesOrThreshold": [threshold]}}


TREES = [
    {0: _inner(0, 0.5, 1, 2, [60, 40]), 1: _inner(1, 0.0, 3, 4, [40, 20]), 2: {**LEAF, "impurityStats": [20, 20]},
     3: _inner(0, -1.0, 5, 6, [25, 5]), 4: {**LEAF, "impurityStats": [15, 15]}, 5: {**LEAF, "impurityStats": [20, 0]}, 6: {**LEAF, "impurityStats": [5, 5]}},
    {0: _inner(2, 1.0, 1, 2, [60, 40]), 1: {**LEAF, "impurityStats": [10, 30]}, 2: {**LEAF, "impurityStats": [50, 10]}},
]


def _worth(nodes, at, row, known):
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["impurityStats"][1] / sum(node["impurityStats"])
    left, right = (_worth(nodes, node[side], row, known) for side in ("leftChild", "rightChild"))
    feature = node["split"]["featureIndex"]
    if feature in known:
        return left if row[feature] <= node["split"]["leftCategoriesOrThreshold"][0] else right
    share = sum(nodes[node["leftChild"]]["impurityStats"]) / sum(node["impurityStats"])
    return share * left + (1 - share) * right


def test_reasons_equal_trying_all_sets_of_features():
    leaves = explain.forest_leaves(TREES)
    rows = np.array(list(itertools.product([-2.0, -1.0, 0.5, 0.6], [0.0, 1.0], [1.0, 2.0], [9.0])))
    shares, predictions = explain.shares_of_rows(leaves, rows)
    worth = lambda row, known: sum(_worth(t, 0, row, known) for t in TREES) / len(TREES)
    assert leaves.base == pytest.approx(0.4)
    for row, share, prediction in zip(rows, shares, predictions, strict=True):
        assert prediction == pytest.approx(worth(row, {0, 1, 2, 3}))
        for i in range(4):
            others = [j for j in range(4) if j != i]
            expected = sum(
                factorial(k) * factorial(3 - k) / factorial(4) * (worth(row, {*known, i}) - worth(row, set(known)))
                for k in range(4) for known in itertools.combinations(others, k)
            )
            assert share[i] == pytest.approx(expected, abs=1e-12)
