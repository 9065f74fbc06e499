"""Language of text by a small convolutional network over bytes, trained and run in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from pulpline.llm.batches import append_columns
from pulpline.llm.samples import labelled_sample

#: Bytes that the network sees at a time; a text is cut into such windows, the last one padded.
WINDOW = 256
#: Bytes that two windows share, so that no filter misses a sequence at a cut.
OVERLAP = 4
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts of each language that the network is trained on, at most.
SAMPLE_ROWS = 1500
#: Pieces of random length cut from each of them.
PIECES = 4
UNKNOWN = "und"

LETTER = re.compile(r"[^\W\d_]")
#: Input symbols: 0 pads, 1 stands for blanks, digits and ASCII signs, then a-z in either case, then other bytes in 32 classes.
SYMBOLS = 64
FOLD = bytes(b - 63 if 65 <= b <= 90 else b - 95 if 97 <= b <= 122 else 28 + b % 32 if b >= 128 else 1 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and the network's arrays.

    `taps` has, per filter width, an array (place in the filter, symbol, filter) of weights;
    `biases` one row per width; `out` and `out_bias` are the softmax layer.
    """

    languages: tuple[str, ...]
    taps: list[np.ndarray]
    biases: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def _folded(text: str) -> bytes:
    words = text.encode("utf-8", "replace").translate(FOLD).split(b"\x01")
    return b"\x01" + b"\x01".join(filter(None, words)) + b"\x01"


def _cut(data: bytes) -> np.ndarray:
    """The symbols in windows of fixed length that overlap a little, padded with zeros."""
    step = WINDOW - OVERLAP
    n = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros(n * step + OVERLAP, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


def _soft(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _pair_tables(taps: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Per width the summed weights of each two neighbouring taps by their two symbols; a last odd tap stays alone."""
    return [
        [(t[i][:, None] + t[i + 1][None]).reshape(-1, t.shape[2]) if i + 1 < len(t) else t[i] for i in range(0, len(t), 2)] for t in taps
    ]


def _filtered(tables: list[list[np.ndarray]], x: np.ndarray):
    """The filters' outputs at every position of the windows `x`, one array per width."""
    pairs = x[:, :-1].astype(np.intp) * SYMBOLS + x[:, 1:]
    for width, own in zip(WIDTHS, tables, strict=True):
        n = WINDOW - width + 1
        maps = None
        for i, table in enumerate(own):
            part = table.take((pairs if len(table) > SYMBOLS else x)[:, 2 * i : 2 * i + n], axis=0)
            maps = part if maps is None else np.add(maps, part, out=maps)
        yield maps


def _pooled(maps: np.ndarray) -> np.ndarray:
    """Maximum over positions, by halves: much faster than numpy's reduction along a middle axis."""
    while maps.shape[1] > 1:
        half = maps.shape[1] // 2
        maps = np.maximum(maps[:, : maps.shape[1] - half], maps[:, half:])
    return maps[:, 0]


def _pieces(rows: list[tuple[str, str]], languages: tuple[str, ...], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    pieces, labels = [], []
    for label, text in rows:
        data = _folded(text)
        for _ in range(PIECES if LETTER.search(text) else 0):
            length = int(rng.integers(12, WINDOW + 1))
            start = int(rng.integers(0, max(1, len(data) - length + 1)))
            pieces.append(data[start : start + length].ljust(WINDOW, b"\0"))
            labels.append(languages.index(label))
    return np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, WINDOW), np.array(labels, dtype=int)


def fit(rows: list[tuple[str, str]], steps: int = 1800, batch: int = 64, seed: int = 5) -> LanguageModel | None:
    """Train on (language, text) rows by Adam; None if no row has a letter."""
    rng = np.random.default_rng(seed)
    languages = tuple(sorted({label for label, _ in rows}))
    x, y = _pieces(rows, languages, rng)
    if not len(x):
        return None
    parts = [(rng.standard_normal((w, SYMBOLS, FILTERS)) * 0.3).astype(np.float32) for w in WIDTHS]
    parts += [np.zeros((len(WIDTHS), FILTERS), np.float32)]
    parts += [(rng.standard_normal((len(WIDTHS) * FILTERS, len(languages))) * 0.2).astype(np.float32), np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        some = rng.integers(0, len(x), batch)
        rate = 0.01 * (1 - step / (steps + 1))
        for p, g, m, v in zip(parts, _gradients(parts, x[some], y[some]), mean, square, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, parts[:-3], *parts[-3:])


def _gradients(parts: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy; through max pooling only the winning positions count."""
    taps, (biases, out, out_bias) = parts[:-3], parts[-3:]
    rows = np.arange(len(x))
    won = [maps.argmax(axis=1) for maps in _filtered(_pair_tables(taps), x)]  # window, filter
    each = np.arange(FILTERS)
    seen = [[x[rows[:, None], best + t] for t in range(w)] for best, w in zip(won, WIDTHS, strict=True)]
    hidden = np.concatenate([sum(t[i][s, each] for i, s in enumerate(own)) + b for t, own, b in zip(taps, seen, biases, strict=True)], axis=1)
    active = np.maximum(hidden, 0)
    error = _soft(active @ out + out_bias)
    error[rows, y] -= 1
    error /= len(x)
    back = (error @ out.T) * (hidden > 0)
    grads = [np.zeros_like(p) for p in parts]
    grads[-2], grads[-1] = active.T @ error, error.sum(axis=0)
    for k, own in enumerate(seen):
        g = back[:, k * FILTERS : (k + 1) * FILTERS]
        grads[-3][k] = g.sum(axis=0)
        for t, symbols in enumerate(own):
            np.add.at(grads[k][t], (symbols, np.broadcast_to(each, symbols.shape)), g)
    return grads


class Network:
    """The trained network, ready to run."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.tables = _pair_tables(model.taps)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(windows), 16):
            pooled = [_pooled(maps) + b for maps, b in zip(_filtered(self.tables, windows[at : at + 16]), self.model.biases, strict=True)]
            out.append(np.log(_soft(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.model.out + self.model.out_bias) + 1e-9))
        return np.concatenate(out)


def detect(texts: list[str | None], network: Network | None) -> tuple[list[str], list[float]]:
    """Language and its probability for each text, from the mean over all its windows, weighted by their bytes."""
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    asked = [i for i, t in enumerate(texts) if network and t and LETTER.search(t)]
    for at in range(0, len(asked), 64):
        some = asked[at : at + 64]
        cut = [_cut(_folded(texts[i])) for i in some]
        starts = np.cumsum([0, *map(len, cut[:-1])])
        windows = np.concatenate(cut)
        weight = np.count_nonzero(windows, axis=1)[:, None]
        mean = np.add.reduceat(network.log_probabilities(windows) * weight, starts) / np.add.reduceat(weight, starts)
        chance = _soft(mean)
        for i, p in zip(some, chance, strict=True):
            names[i], scores[i] = network.model.languages[p.argmax()], float(p.max())
    return names, scores


def train(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> LanguageModel | None:
    """Train on a bounded sample of the documents whose language is known: SAMPLE_ROWS of each language."""
    labels = docs.select(F.col(id_col), F.col(lang_col))
    rows, _ = labelled_sample(docs, labels, id_col, text_col, lang_col, SAMPLE_ROWS)
    return fit(rows)


def identify(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "lang_score", keep: list[str] | None = None
) -> DataFrame:
    """Add the language of each whole text and its probability.

    NULL texts and texts without any letter get `und` and 0, as does every text if no model
    could be trained. Repeated rows stay; an empty table stays empty.
    """
    ready: list = []

    def compute(texts: list) -> dict[str, list]:
        if not ready:
            ready.append(Network(model) if model else None)
        names, scores = detect(texts, ready[0])
        return {lang_col: names, score_col: scores}

    return append_columns(docs, text_col, [StructField(lang_col, StringType()), StructField(score_col, DoubleType())], compute, keep)
