"""Quality of text by how much better a dictionary of good text compresses it than one of bad text."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from pulpline.llm.batches import append_columns
from pulpline.llm.samples import labelled_sample

#: Bytes that are compressed at a time, so that the dictionary matters throughout a long text.
WINDOW_BYTES = 2048
DICTIONARY_BYTES = 112_640
COMPRESSION_LEVEL = 3
#: Labelled rows of each class that the model is fitted on, at most.
SAMPLE_ROWS = 3000
#: Share of the sample that makes the dictionaries; the rest calibrates the score.
DICTIONARY_SHARE = 0.6
#: A line found in so many sampled texts is boilerplate.
COMMON_LINE_TEXTS = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the logistic curve from compressed sizes to a score."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float


def _windows(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)]


def _dictionary(texts: list[str], common: set[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on.

    Lines in `common` are left out: boilerplate says nothing about quality, but would compress
    to nothing with the one dictionary that happens to hold it.
    """
    own = ["\n".join(line for line in t.split("\n") if line not in common) for t in texts]
    samples = [w for t in own for w in _windows(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor | None:
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, write_content_size=False)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _features(texts: list[str], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: 1, the normalised size difference, the log of the compressed share, and its square."""
    rows = np.zeros((len(texts), 4))
    for row, text in zip(rows, texts, strict=True):
        by_good = by_bad = size = 0
        for window in _windows(text):
            size += len(window)
            by_good += len(good.compress(window))
            by_bad += len(bad.compress(window))
        share = np.log(max(by_good, 1) / max(size, 1))
        row[:] = 1.0, 10 * (by_bad - by_good) / max(by_bad, by_good, 1), share, share**2
    return rows


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weighted logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


def fit(rows: list[tuple[int, str]], class_sizes: dict[int, int]) -> QualityModel:
    """A model of (label, text) rows, label 1 for good text and 0 for bad.

    `class_sizes` says how frequent the labels are, so that scores are probabilities for the
    whole table. With one class, or none, every text scores that class's share (0.5 for none).
    """
    total = class_sizes.get(0, 0) + class_sizes.get(1, 0)
    prior = class_sizes.get(1, 0) / total if total else 0.5
    rows = list(rows)
    random.Random(7).shuffle(rows)
    by_class = {label: [t for x, t in rows if x == label and t] for label in (0, 1)}
    if min(map(len, by_class.values())) < 2:
        return QualityModel(b"", b"", (), prior)
    cut = {label: max(1, int(len(texts) * DICTIONARY_SHARE)) for label, texts in by_class.items()}
    lines = Counter(line for texts in by_class.values() for t in texts for line in set(t.split("\n")))
    common = {line for line, n in lines.items() if n >= COMMON_LINE_TEXTS}
    good, bad = (_dictionary(by_class[label][: cut[label]], common) for label in (1, 0))
    rest = [(label, t) for label in (0, 1) for t in by_class[label][cut[label] :]]
    x = _features([t for _, t in rest], _compressor(good), _compressor(bad))
    y = np.array([label for label, _ in rest], dtype=float)
    weight = np.where(y == 1, prior / max(y.sum(), 1), (1 - prior) / max((1 - y).sum(), 1)) * len(y)
    return QualityModel(good, bad, tuple(map(float, _logistic(x, y, weight))), prior)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on a bounded sample of the documents that `labels` marks 1 (good) or 0 (bad): SAMPLE_ROWS of each."""
    return fit(*labelled_sample(docs, labels, id_col, text_col, label_col, SAMPLE_ROWS))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score", keep: list[str] | None = None) -> DataFrame:
    """Add the probability (0 to 1) that a text is good, from the whole text and nothing else.

    NULL and empty texts score the share of good rows among the labels. Repeated rows stay and
    score alike; an empty table stays empty. `keep` names the columns to carry (all by default).
    """
    ready: list = []

    def compute(texts: list) -> dict[str, list]:
        if not model.weights:
            return {score_col: [model.prior] * len(texts)}
        if not ready:
            ready.extend([_compressor(model.good), _compressor(model.bad)])
        logits = np.clip(_features([t or "" for t in texts], *ready) @ np.array(model.weights), -30, 30)
        scores = 1 / (1 + np.exp(-logits))
        return {score_col: [float(s) if t else model.prior for s, t in zip(scores, texts, strict=True)]}

    return append_columns(docs, text_col, [StructField(score_col, DoubleType())], compute, keep)
