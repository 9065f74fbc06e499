"""Spelling variants: words that differ by one letter, and the common form of a rare one.

Two words that are one edit apart share either the first half or the rest of the shorter one. So
every word goes to a few groups, by its halves, and words meet only within a group. There, what is
left of each word is matched against the sorted list of all of them: the rows of the edit-distance
matrix that belong to a common prefix are worked out once, and a range of the list whose prefix is
already more than one edit away is skipped as a whole. Only three cells of a row can be within one
edit. Each pair is found in one group, and a group returns a row per word, not per pair.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.llm.batches import pieces
from pulpline.llm.expressions import LOWER, UPPER
from pulpline.session import ensure_checkpoint_dir, ship_code_with_tasks

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
FOLD = str.maketrans(UPPER, LOWER)
#: One word of a document in so many loses a letter, picked by a checksum of document and word.
DAMAGED = 97
#: Shortest words that are kept, and how often they must occur at least.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: Words that a task counts before it passes the counts on, and words that it matches at a time.
WORDS_HELD, WORDS_AT_ONCE = 500_000, 100_000
#: Words of a match that look for their near ones at a time.
ASKED_AT_ONCE = 10_000
#: More than one edit.
FAR = 2
#: Columns that name a group of words with a half in common.
GROUP = ["front", "size", "shared"]


def damaged(word: str, doc_id: object) -> str:
    """The word, without one letter if the checksum of document and word says so."""
    check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if check % DAMAGED:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Words (`word`) of at least LEAST_LETTERS letters with their number `n` over all texts.

    Runs of letters are words, A-Z in lower case, some of them damaged (see `damaged`). NULL and
    empty texts have none; every copy of a repeated document counts. Rarer words than LEAST_COUNT
    are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        for batch in pieces(batches):
            for doc_id, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                for word, n in Counter(LETTERS.findall((text or "").translate(FOLD))).items():
                    word = damaged(word, doc_id)
                    if len(word) >= LEAST_LETTERS:
                        counts[word] += n
                if len(counts) > WORDS_HELD:
                    yield table()
                    counts.clear()
        yield table()

    ship_code_with_tasks()
    parts = docs.select(docs[f"`{id_col}`"], docs[f"`{text_col}`"]).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _halves(word: Column) -> Column:
    """The groups of a word: each half it may share with a word as long, one longer or one shorter.

    `size` is the length of the shorter word of a pair. `rest` is what the shared half leaves, read
    away from it.
    """
    group = lambda *values: F.struct(*[v.alias(name) for v, name in zip(values, [*GROUP, "rest"], strict=True)])
    groups = []
    for less in (0, 1):
        size = F.length(word) - less
        half = F.floor(size / 2).cast("int")
        groups.append(group(F.lit(True), size, F.left(word, half), F.substr(word, half + 1)))
        groups.append(group(F.lit(False), size, F.right(word, size - half), F.reverse(F.left(word, half + less))))
    return F.array(*groups)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts in one array, with a zero at its end, and where each text starts and how long it is."""
    sizes = np.array([len(t) for t in texts], np.int64)
    flat = np.frombuffer("".join([*texts, "\0"]).encode("utf-32-le"), np.uint32)
    return flat, np.cumsum(sizes) - sizes, sizes


def _letter(text: tuple[np.ndarray, np.ndarray, np.ndarray], which: np.ndarray, place: int) -> np.ndarray:
    """The letter at a place of each text; zero before and after it."""
    flat, starts, sizes = text
    inside = (place >= 0) & (place < sizes[which])
    return np.where(inside, flat[np.where(inside, starts[which] + place, 0)], 0)


def near_pairs(groups: np.ndarray, rests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ordered pairs (places in the list) of texts of one group that are one edit apart.

    `groups` ascends, and the texts of a group are different and ascend by code point.
    """
    text = _letters(rests)
    sizes, n = text[2], len(rests)
    # Letters that each text has in common with the one before; less than none across groups.
    common = np.where(np.diff(groups, prepend=-1) == 0, 0, -1)
    same, place = np.flatnonzero(common == 0), 0
    while len(same):
        ours = _letter(text, same, place)
        same = same[(ours != 0) & (ours == _letter(text, same - 1, place))]
        common[same] += 1
        place += 1

    bounds = np.append(np.flatnonzero(common < 0), n)
    cuts: list[np.ndarray] = []
    pairs = [(np.array([], int), np.array([], int))]
    for first in range(0, n, ASKED_AT_ONCE):
        # Per asked text and range of the list: the row's cells for one letter less, as many, one more.
        ask = np.arange(first, min(n, first + ASKED_AT_ONCE))
        group = np.searchsorted(bounds, ask, "right") - 1
        start, end = bounds[group], bounds[group + 1]
        less, even, more = np.full(len(ask), FAR), np.zeros(len(ask), int), np.ones(len(ask), int)
        depth = 0
        while len(ask):
            # The first text of a range ends here if it is as long as the common prefix.
            ended, gap = sizes[start] == depth, sizes[ask] - depth
            edits = np.select([gap == 0, gap == 1, gap == -1], [even, more, less], FAR)
            pairs.append((ask[ended & (edits == 1)], start[ended & (edits == 1)]))
            # The other texts make ranges with one more letter in common.
            if depth == len(cuts):
                cuts.append(np.append(np.flatnonzero(common <= depth), n))
            low = np.searchsorted(cuts[depth], start) + ended
            widths = np.searchsorted(cuts[depth], end) - low
            row = np.repeat(np.arange(len(ask)), widths)
            inner = np.arange(len(row)) + np.repeat(low - np.cumsum(widths) + widths, widths)
            ask, start, end = ask[row], cuts[depth][inner], cuts[depth][inner + 1]
            new = _letter(text, start, depth)
            less = np.minimum(less[row] + (new != _letter(text, ask, depth - 1)), even[row] + 1)
            even = np.minimum(np.minimum(even[row] + (new != _letter(text, ask, depth)), more[row] + 1), less + 1)
            more = np.minimum(more[row] + (new != _letter(text, ask, depth + 1)), even + 1)
            depth += 1
            near = (np.minimum(np.minimum(less, even), more) < FAR) & (sizes[ask] >= depth - 1)
            ask, start, end, less, even, more = (a[near] for a in (ask, start, end, less, even, more))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _numbered(values: Iterator) -> np.ndarray:
    """Equal values as equal numbers."""
    seen: dict = {}
    return np.array([seen.setdefault(v, len(seen)) for v in values], np.int64)


def _matched(table: pa.Table) -> pa.RecordBatch:
    """Per word of sorted groups: the number of its near words there, and the most frequent one of them."""
    words, front, size, n = table["word"].to_pylist(), table["front"].to_numpy(), table["size"].to_numpy(), table["n"].to_numpy()
    one, other = near_pairs(_numbered(zip(*[table[c].to_pylist() for c in GROUP], strict=True)), table["rest"].to_pylist())
    lengths = np.array([len(w) for w in words])
    starts = _numbered(w[: s // 2] for w, s in zip(words, size, strict=True))
    # Each pair counts in the groups of its shorter word, and in the front one if it shares both halves.
    own = (np.minimum(lengths[one], lengths[other]) == size[one]) & (front[one] | (starts[one] != starts[other]))
    one, other = one[own], other[own]
    rank = np.empty(len(words), int)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[other], -n[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.diff(one, prepend=-1))
    near, best = np.diff(first, append=len(one)), other[first]
    text = lambda at: pa.array([words[i] for i in at], pa.string())
    found = [text(one[first]), pa.array(near, pa.int64()), pa.array(n[best], pa.int64()), text(best)]
    return pa.RecordBatch.from_arrays(found, names=["word", "n_near", "form_n", "form"])


def _match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches whole groups, as many at a time as fill WORDS_AT_ONCE; rows come sorted by group."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows < WORDS_AT_ONCE:
            continue
        group = list(zip(*[held[c].to_pylist() for c in GROUP], strict=True))
        cut = len(group) - 1
        while cut and group[cut - 1] == group[-1]:
            cut -= 1
        if cut:
            yield _matched(held.slice(0, cut))
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield _matched(held)


def group_variants(counts: DataFrame) -> DataFrame:
    """Each word of `counts` (`word`, `n`) with `n_near`, `form`, `form_n` and `root`.

    Two words are near if one letter is inserted, deleted or replaced between them; `n_near` is the
    number of near words. `form` is the near word with the largest n (of equals the first by code
    point) if that is at least twice the word's own n, else NULL; `form_n` is its n. `root` is where
    following forms ends, the word itself if it has none. A word may be listed once and not be NULL.
    An empty table gives an empty one.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.select("word", "n").checkpoint()
    halves = counts.select("word", "n", F.inline(_halves(F.col("word")))).where("size > 0")
    ship_code_with_tasks()
    spread = halves.repartition(*GROUP).sortWithinPartitions(*GROUP, "rest")
    found = spread.mapInArrow(_match_groups, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form", "form_n"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    common = F.col("best.form_n") >= 2 * F.col("n")
    forms = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("best.form_n")).alias("form_n"),
    ).checkpoint()
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where following forms ends (`root`), for each `word` that has one.

    Each step doubles how far a word looks ahead. A form is twice as frequent, so chains are short.
    """
    ahead = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ahead = step.select("word", "root")
        if step.where("moved").isEmpty():
            return ahead
