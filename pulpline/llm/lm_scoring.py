"""Cross-entropy difference: how much likelier a text is under a model of wanted text than of all text.

Two word-bigram models, one of target documents and one of the whole corpus, count every word and
every pair of words. The counts are a table spread over the cluster by key. Texts are scored in
blocks: each block asks for the counts of its own keys, so no task holds a whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from pulpline.llm.batches import pieces
from pulpline.llm.expressions import small
from pulpline.llm.hashing import mixed, word_hashes
from pulpline.session import ensure_checkpoint_dir, ship_code_with_tasks

#: Bytes of text for each block of texts and each part of the key space.
BLOCK_BYTES = 4_000_000
#: Words and pairs that a task gathers before it passes their counts on.
KEYS_HELD = 3_000_000
#: Count given to a word beforehand, and weight of the word model within the pair model.
WORD_PRIOR = 0.05
PAIR_PRIOR = 2.0
#: Stands before a text's first word.
START = np.uint64(0)


@dataclass(frozen=True)
class LanguageModels:
    """Both models' counts (`part`, `keys`, `counts`), and what they add up to.

    A part has the keys with the same first `part_bits` bits, in order, and for each its count in
    target documents and in all. Keys that occur only once are left out: a document is scored without
    its own counts, so such a key is as good as unknown to the one that holds it.
    """

    counts: DataFrame
    part_bits: int
    target_words: int
    corpus_words: int
    vocabulary: int


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of the texts: text number, key of the word, and key of the pair with the word before.

    Keys are hashes, even for words and odd for pairs.
    """
    words = [word_hashes(t) for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    number = np.repeat(np.arange(len(words)), sizes)
    word = np.concatenate([np.zeros(0, np.uint64), *words]) & ~np.uint64(1)
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[_firsts(number)] = START
    return number, word, mixed(word + mixed(before + np.uint64(1))) | np.uint64(1)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Places where a run of equal values begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, first = keys[order], _firsts(keys[order])
    return keys[first], np.add.reduceat(counts[order], first, axis=0) if len(first) else counts[:0]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs. Sorting keys alone is far faster than with their places."""
    keys = np.sort(keys)
    first = _firsts(keys)
    return keys[first], np.diff(first, append=len(keys))


def _counted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs where `wanted`, and in all."""
    distinct, n = _distinct(keys)
    chosen, n_chosen = _distinct(keys[wanted])
    counts = np.stack([np.zeros_like(n), n], axis=1)
    counts[np.searchsorted(distinct, chosen), 0] = n_chosen
    return distinct, counts


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ordered keys as the compressed bytes of their differences, which are smaller than the keys."""
    gaps = np.diff(keys, prepend=np.uint64(0))
    return zstandard.ZstdCompressor().compress(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpacked_keys(blobs: list[bytes]) -> np.ndarray:
    """The keys of all packed lists, one list after the other."""
    gaps = [np.frombuffer(zstandard.ZstdDecompressor().decompress(b), np.uint8).reshape(8, -1).T for b in blobs]
    return np.concatenate([np.zeros(0, np.uint64), *[np.cumsum(np.ascontiguousarray(g).view(np.uint64).ravel(), dtype=np.uint64) for g in gaps]])


def _packed(counts: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor().compress(np.ascontiguousarray(counts.T).tobytes())


def _unpacked(blobs: list[bytes]) -> np.ndarray:
    """Counts of target and corpus, a row per key."""
    tables = [np.frombuffer(zstandard.ZstdDecompressor().decompress(b), np.int64).reshape(2, -1).T for b in blobs]
    return np.concatenate([np.zeros((0, 2), np.int64), *tables])


def _by_part(keys: np.ndarray, part_bits: int) -> Iterator[tuple[int, slice]]:
    """Each part that occurs among ordered keys, and where its keys are."""
    part = (keys >> np.uint64(64 - part_bits)).astype(np.int64)
    first = _firsts(part)
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(keys)]):
        yield int(part[a]), slice(a, b)


def _blocks(docs: DataFrame, text_col: str) -> int:
    """Blocks that the texts fill."""
    return (docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0) // BLOCK_BYTES + 1


def _flagged(docs: DataFrame, target_ids: DataFrame, id_col: str, text_col: str, others: list) -> DataFrame:
    """`docs` with `text to score` and `is target`."""
    ids = target_ids.select(F.col(id_col).alias("target id"))
    flag = F.col("target id").isNotNull().alias("is target")
    return docs.join(small(ids), F.col(id_col) == F.col("target id"), "left").select(*others, F.col(text_col).alias("text to score"), flag)


def pick_targets(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Ids of target documents: all of `labels`, NULLs and repeats left out."""
    return labels.select(id_col).dropna().distinct()


def train(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LanguageModels:
    """Count words and pairs of all documents, and of those in `target_ids` (from `pick_targets`).

    Every task sums the keys it meets, and then each part of the key space is summed on its own.
    """
    part_bits = max(4, _blocks(docs, text_col).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in pieces(batches):
            number, word, pair = _tokens(batch.column("text to score").to_pylist())
            wanted = batch.column("is target").to_numpy(zero_copy_only=False).astype(bool)[number]
            first = _firsts(number)
            keys = np.concatenate([word, pair, np.full(len(first), START)])
            held.append(_counted(keys, np.concatenate([wanted, wanted, wanted[first]])))
            size += len(held[-1][0])
            if size > KEYS_HELD:
                yield in_parts(held)
                held, size = [], 0
        if size:
            yield in_parts(held)

    def in_parts(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = _summed(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
        rows = [(part, _packed_keys(keys[at]), _packed(counts[at])) for part, at in _by_part(keys, part_bits)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], names=["part", "keys", "counts"])

    def add(table: pa.Table) -> pa.Table:
        keys, counts = _summed(_unpacked_keys(table["keys"].to_pylist()), _unpacked(table["counts"].to_pylist()))
        is_word = (keys & np.uint64(1) == 0) & (keys != START)
        target, corpus = counts[is_word].sum(axis=0).tolist()
        again = counts[:, 1] > 1
        kept = {"keys": [_packed_keys(keys[again])], "counts": [_packed(counts[again])]}
        return pa.table({"part": table["part"][:1], **kept, "target": [target], "corpus": [corpus], "words": [int(is_word.sum())]})

    ensure_checkpoint_dir(docs.sparkSession)
    ship_code_with_tasks()
    counted = _flagged(docs, target_ids, id_col, text_col, []).mapInArrow(count, "part long, keys binary, counts binary")
    summed = counted.groupBy("part").applyInArrow(add, "part long, keys binary, counts binary, target long, corpus long, words long").checkpoint()
    totals = summed.agg(F.sum("target"), F.sum("corpus"), F.sum("words")).first()
    return LanguageModels(summed.select("part", "keys", "counts"), part_bits, *(n or 0 for n in totals))


def _losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: float, vocabulary: int) -> np.ndarray:
    """Loss of each token by the counts of its word, the word before and the pair."""
    by_word = (word + WORD_PRIOR) / (total + WORD_PRIOR * (vocabulary + 1))  # one more for all unseen words
    return -np.log((np.minimum(pair, before) + PAIR_PRIOR * by_word) / (before + PAIR_PRIOR))


def _keys(word: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys that score these tokens, in order, and the place of each word and pair there.

    One sort gives both; it is many times faster than a search for every token.
    """
    tokens = np.concatenate([word, pair, np.full(min(1, len(word)), START)])
    order = np.argsort(tokens)
    first = _firsts(tokens[order])
    place = np.empty(len(tokens), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(tokens)))
    return tokens[order[first]], place[: len(word)], place[len(word) : 2 * len(word)]


def score_texts(texts: list[str | None], wanted: np.ndarray, counts: np.ndarray, totals: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, and mean loss per word under the target's and the corpus's model, of each text.

    `counts` has a row for each of the texts' `_keys`; `totals` are the words of target and corpus
    and the vocabulary. Corpus counts are scaled to the size of the target.
    """
    number, word, pair = _tokens(texts)
    (keys, *places), first = _keys(word, pair), _firsts(number)
    size = np.bincount(number, minlength=len(texts))
    others = []  # counts without what the token's own text added
    for found in places:
        _, back, n = np.unique(number * len(keys) + found, return_inverse=True, return_counts=True)
        own = n[back][:, None] * np.stack([wanted[number], np.ones(len(number), np.int64)], axis=1)
        others.append(np.maximum(counts[found] - own, 0))
    before = np.zeros_like(others[0])
    before[1:] = others[0][:-1]
    if len(first):
        before[first] = np.maximum(counts[0] - np.stack([wanted[number[first]], np.ones(len(first), np.int64)], axis=1), 0)
    target_words, corpus_words, vocabulary = totals
    means = []
    for model, scale in ((0, 1.0), (1, target_words / max(corpus_words, 1))):
        loss = _losses(*(x[:, model] * scale for x in (others[0], before, others[1])), target_words, vocabulary)
        means.append(np.bincount(number, loss, len(texts)) / np.maximum(size, 1))
    return size, *means


def score(docs: DataFrame, models: LanguageModels, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `n_words`, `target_loss`, `corpus_loss` and `loss_difference`, lower for text like the target's.

    Each document is scored by what the other documents count, so that targets don't recognise
    themselves. NULL and empty texts have no words and score 0. Repeated rows stay; an empty
    table stays empty. `keep` names the columns to carry (all by default).
    """
    new = ["n_words", "target_loss", "corpus_loss", "loss_difference"]
    kept = [c for c in (keep or docs.columns) if c not in new]
    schema = StructType([docs.schema[c] for c in kept] + [StructField(new[0], LongType())] + [StructField(n, DoubleType()) for n in new[1:]])

    part_bits, totals = models.part_bits, (models.target_words, models.corpus_words, models.vocabulary)
    block = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(_blocks(docs, text_col))).alias("text block")

    def ask(table: pa.Table) -> pa.Table:
        _, word, pair = _tokens(table["text to score"].to_pylist())
        keys, _ = _distinct(np.concatenate([word, pair, np.full(min(1, len(word)), START)]))
        parts = list(_by_part(keys, part_bits))
        blocks = pa.array([table["text block"][0].as_py()] * len(parts), pa.int64())
        return pa.table({"text block": blocks, "part": pa.array([p for p, _ in parts], pa.int64()), "keys": pa.array([_packed_keys(keys[at]) for _, at in parts], pa.binary())})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys = _unpacked_keys(known["keys"].to_pylist())
        counts = np.concatenate([_unpacked(known["counts"].to_pylist()), np.zeros((1, 2), np.int64)])
        found = []
        for blob in asked["keys"].to_pylist():
            wanted = _unpacked_keys([blob])
            at = np.searchsorted(keys, wanted)
            at[np.append(keys, START)[at] != wanted] = len(keys)
            found.append(_packed(counts[at]))
        return pa.table({"text block": asked["text block"], "part": asked["part"], "counts": pa.array(found, pa.binary())})

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        counts = _unpacked(answers.sort_by("part")["counts"].to_pylist())
        wanted = table["is target"].to_numpy().astype(np.int64)
        size, target, corpus = score_texts(table["text to score"].to_pylist(), wanted, counts, totals)
        return pa.table([*[table[c] for c in kept], pa.array(size), pa.array(target), pa.array(corpus), pa.array(target - corpus)], names=[*kept, *new])

    ship_code_with_tasks()
    blocks = _flagged(docs, target_ids, id_col, text_col, [*[f"`{c}`" for c in kept], block]).groupBy("text block")
    asked = blocks.applyInArrow(ask, "`text block` long, part long, keys binary")
    answers = asked.groupBy("part").cogroup(models.counts.groupBy("part")).applyInArrow(answer, "`text block` long, part long, counts binary")
    return blocks.cogroup(answers.groupBy("text block")).applyInArrow(run, schema)
