"""Severity of toxic language by cumulative-link ordinal regression over words and word beginnings."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField

from pulpline.llm.batches import append_columns
from pulpline.llm.samples import labelled_sample

#: Labelled rows of each class that the model is fitted on, at most.
SAMPLE_ROWS = 4000
#: A word beginning of so many bytes is a feature besides the word, so that endings don't hide a word.
PREFIX_BYTES = 4
#: A feature must occur in so many sampled texts, and in toxic ones oftener or rarer than chance by
#: so many standard deviations; the most telling ones up to a number are kept.
LEAST_TEXTS = 4
LEAST_DEVIATION = 4.5
MOST_FEATURES = 600
#: Pull of the weights towards 0.
RIDGE = 0.1
#: A text counts as toxic from this chance of any grade above 0.
TOXIC_CHANCE = 0.5

#: ASCII letters become lower case, other ASCII bytes blanks; bytes of other letters stay.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per feature, shared by the rising thresholds between the grades."""

    weights: dict[bytes, float]
    thresholds: tuple[float, ...]


def features(text: str | None) -> set[bytes]:
    """Distinct words of the whole text, and their beginnings marked with `*`."""
    words = set((text or "").encode("utf-8", "replace").translate(FOLD).split())
    return words | {w[:PREFIX_BYTES] + b"*" for w in words}


def severity_grades(rows: list[tuple[int, str]]) -> list[int]:
    """Ordered grades for (toxic 0 or 1, text) rows: 0 for clean text, 1 for mild and 2 for severe.

    Labels that only say whether a text is toxic get an order from the text itself. Words are
    toxic if they occur mainly in toxic rows; the toxic half with more different ones is severe.
    """
    counts = {label: Counter(f for x, t in rows if x == label for f in features(t)) for label in (0, 1)}
    n = Counter(label for label, _ in rows)
    telling = {f for f, c in counts[1].items() if c >= LEAST_TEXTS and c / n[1] > 20 * (counts[0][f] + 0.5) / max(n[0], 1)}
    found = [len(features(t) & telling) if label else -1 for label, t in rows]
    middle = np.median([d for d in found if d >= 0]) if n[1] else 0
    return [0 if d < 0 else 1 + int(d > middle) for d in found]


def fit(rows: list[tuple[int, str]], weight: list[float] | None = None, steps: int = 14) -> ToxicityModel:
    """Fit on (grade, text) rows, grades 0, 1, 2 and so on; `weight` counts rows more or less.

    The chance of a grade above k is the logistic of the summed weights minus threshold k.
    With fewer than two grades the model finds nothing toxic.
    """
    grades = np.array([g for g, _ in rows], dtype=int)
    if len(set(grades)) < 2:
        return ToxicityModel({}, (30.0,))
    found = [features(t) for _, t in rows]
    total = Counter(f for own in found for f in own)
    toxic = Counter(f for own, g in zip(found, grades, strict=True) if g for f in own)
    share = (grades > 0).mean()
    # how far a feature's toxic count lies from what chance would give, in standard deviations
    telling = {f: abs(toxic[f] - share * c) / np.sqrt(share * (1 - share) * c) for f, c in total.items() if c >= LEAST_TEXTS}
    names = sorted((f for f in telling if telling[f] >= LEAST_DEVIATION), key=lambda f: (-telling[f], f))[:MOST_FEATURES]
    place = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(rows), len(names)), np.float32)
    for r, own in enumerate(found):
        x[r, [place[f] for f in own if f in place]] = 1
    each = np.ones(len(rows)) if weight is None else np.array(weight) * len(rows) / sum(weight)
    w, theta = np.zeros(len(names)), np.arange(1.0, grades.max() + 1)
    for _ in range(steps):
        upper, lower = _around(theta, grades, x @ w)
        slope = x.T @ (each * (1 - upper - lower)) + RIDGE * w
        curve = (x * (each * (upper * (1 - upper) + lower * (1 - lower)))[:, None].astype(np.float32)).T @ x + RIDGE * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curve, slope), -2, 2)
        theta = _moved(theta, grades, x @ w, each)
    return ToxicityModel({f: float(v) for f, v in zip(names, w, strict=True)}, tuple(map(float, theta)))


def _around(theta: np.ndarray, grades: np.ndarray, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of a grade up to the row's own, and of one below it."""
    edges = np.concatenate([[-np.inf], theta, [np.inf]])
    return _logistic(edges[grades + 1] - eta), _logistic(edges[grades] - eta)


def _moved(theta: np.ndarray, grades: np.ndarray, eta: np.ndarray, each: np.ndarray) -> np.ndarray:
    """The thresholds after a Newton step each; none moves over half of the way to its neighbour."""
    upper, lower = _around(theta, grades, eta)
    gaps = np.concatenate([[np.inf], np.diff(theta), [np.inf]])
    pull = 1 / np.expm1(gaps)  # keeps neighbours apart
    new = theta.copy()
    for k in range(len(theta)):
        below, above = grades == k, grades == k + 1
        slope = (each[above] * (lower[above] + pull[k + 1])).sum() - (each[below] * (1 - upper[below] + pull[k])).sum()
        curve = (each[above] * (lower * (1 - lower))[above]).sum() + (each[below] * (upper * (1 - upper))[below]).sum()
        curve += each[above].sum() * pull[k + 1] * (1 + pull[k + 1]) + each[below].sum() * pull[k] * (1 + pull[k])
        new[k] -= np.clip(slope / (curve + 1e-6), -min(1, gaps[k + 1] / 2.1), min(1, gaps[k] / 2.1))
    return new


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on a bounded sample of the documents that `labels` marks 1 (toxic) or 0: SAMPLE_ROWS of each."""
    rows, sizes = labelled_sample(docs, labels, id_col, text_col, label_col, SAMPLE_ROWS)
    taken = Counter(label for label, _ in rows)
    grades = severity_grades(rows)
    return fit([(g, t) for g, (_, t) in zip(grades, rows, strict=True)], [sizes[label] / taken[label] for label, _ in rows])


def grade(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `severity` (expected grade), `grade` (likeliest), `toxic_chance` (of any grade above 0) and `toxic`.

    Every whole text is scored alone. NULL and empty texts have no features and so get what the
    thresholds alone give, which is clean. Repeated rows stay; an empty table stays empty.
    """
    kinds = {"severity": DoubleType(), "grade": IntegerType(), "toxic_chance": DoubleType(), "toxic": BooleanType()}

    def compute(texts: list) -> dict[str, list]:
        known = model.weights.keys()
        eta = np.array([sum(map(model.weights.get, sorted(features(t) & known))) for t in texts], dtype=float)
        above = _logistic(eta[:, None] - np.array(model.thresholds))  # chance of a grade above k
        edges = np.concatenate([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))], axis=1)
        likeliest = (edges[:, :-1] - edges[:, 1:]).argmax(axis=1)
        return {
            "severity": above.sum(axis=1).tolist(),
            "grade": likeliest.tolist(),
            "toxic_chance": above[:, 0].tolist(),
            "toxic": (above[:, 0] >= TOXIC_CHANCE).tolist(),
        }

    return append_columns(docs, text_col, [StructField(n, kind) for n, kind in kinds.items()], compute, keep)
