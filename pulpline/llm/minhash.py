"""Near-duplicate documents by b-bit MinHash: bands propose pairs, packed low bits rate them, full sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.llm.batches import pieces
from pulpline.llm.components import smallest_reachable
from pulpline.llm.crowds import pairs_to_compare
from pulpline.llm.expressions import small
from pulpline.llm.hashing import mixed, word_hashes
from pulpline.session import ensure_checkpoint_dir, ship_code_with_tasks

#: Minima per document. The first ones make the keys of the bands: BANDS of BAND_ROWS each, or more
#: bands of fewer rows where the wanted similarity is lower; see `band_shape`.
HASHES = 384
BAND_ROWS = 5
BANDS = 25
#: Chance that two documents just as similar as wanted miss each other in all bands, at most.
MISS_CHANCE = 5e-5
#: Low bits kept of each minimum in the packed signature.
LOW_BITS = 2
#: How far a signature's estimate may fall short of a wanted similarity of 85%: four standard deviations.
ESTIMATE_MARGIN = 0.086

MULTIPLIERS, OFFSETS = np.random.default_rng(97).integers(0, 1 << 32, (2, HASHES, 1), dtype=np.uint32)
MULTIPLIERS |= 1
BAND_SEEDS = np.random.default_rng(98).integers(0, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of `words` words, A-Z in lower case.

    Words are divided by ASCII blanks. A text with fewer words, but not none, is one shingle.
    """
    hashes = word_hashes(text)
    n = min(words, len(hashes))
    if not n:
        return hashes
    joined = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        joined = mixed(joined + hashes[i : len(hashes) - n + 1 + i])
    joined.sort()
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    x = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 4096):
        np.minimum(low, (MULTIPLIERS * x[None, at : at + 4096] + OFFSETS).min(axis=1), out=low)
    return low


def band_shape(percent: float) -> tuple[int, int]:
    """Number of bands and rows of each that find pairs with this similarity."""
    for rows in range(BAND_ROWS, 0, -1):
        missed = 1 - min(max(percent, 1e-9) / 100, 1 - 1e-9) ** rows
        count = max(BANDS, math.ceil(math.log(MISS_CHANCE) / math.log(missed))) if missed < 1 else HASHES + 1
        if count * rows <= HASHES:
            return count, rows
    raise ValueError(f"{HASHES} minima are too few to find pairs with a similarity of {percent}%")


def estimate_margin(percent: float) -> float:
    """How far a signature's estimate may fall short of this similarity: four standard deviations."""
    by_chance = 2.0**-LOW_BITS
    equal = by_chance + (1 - by_chance) * percent / 100
    return max(ESTIMATE_MARGIN, 4 * math.sqrt(equal * (1 - equal) / HASHES) / (1 - by_chance))


def bands(low: np.ndarray, count: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """A 64-bit key per band, which says the band's number too."""
    values = low[: count * rows].reshape(count, rows).astype(np.uint64)
    return mixed((values * BAND_SEEDS[:rows]).sum(axis=1, dtype=np.uint64) + np.arange(count, dtype=np.uint64)).view(np.int64)


def packed(low: np.ndarray) -> np.ndarray:
    """The LOW_BITS lowest bits of each scrambled minimum, packed into 64-bit words."""
    bits = mixed(low.astype(np.uint64)) & np.uint64((1 << LOW_BITS) - 1)
    per_word = 64 // LOW_BITS
    places = (np.arange(per_word) * LOW_BITS).astype(np.uint64)
    return np.bitwise_or.reduce(bits.reshape(-1, per_word) << places, axis=1).view(np.int64)


def _set_key(found: np.ndarray) -> int:
    """A 63-bit hash of a whole set, 0 for the empty one."""
    return int(mixed(found).sum(dtype=np.uint64) >> np.uint64(1)) | 1 if len(found) else 0


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """Rows of 64-bit integers as an Arrow column of lists."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *[r.view(np.int64) for r in rows]])))


def sketches(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text", percent: float = 85) -> DataFrame:
    """Per row `doc_id`, `text_key`, `n_shingles`, `set_key` (equal for equal sets), `bands` and `signature`."""
    shape, text = band_shape(percent), F.col(f"`{text_col}`")
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, set_key long, bands array<long>, signature array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            lows = [minima(s) for s in sets]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.int64())]
            columns += [_lists([bands(x, *shape) for x in lows]), _lists([packed(x) for x in lows])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "text_key", "n_shingles", "set_key", "bands", "signature"])

    ship_code_with_tasks()
    return source.mapInArrow(run, schema)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity by the share of equal low bits in two signatures, less what chance makes equal."""
    odd = F.lit(0x5555555555555555)  # LOW_BITS is 2: each pair of bits counts once

    def unequal(x: Column, y: Column) -> Column:
        differing = x.bitwiseXOR(y)
        return F.bit_count(differing.bitwiseOR(F.shiftrightunsigned(differing, 1)).bitwiseAND(odd))

    total = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda n, x: n + x)
    by_chance = 2.0**-LOW_BITS
    return ((1 - total / HASHES) - by_chance) / (1 - by_chance)


def _with_sets(docs: DataFrame, wanted: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """`wanted` (`node_id`, `node`, ...) with the `shingles` of the document with that id whose set has the key `node`."""
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    joined = texts.join(small(wanted), F.col("doc_id").eqNullSafe(F.col("node_id"))).select("text", *wanted.columns)
    names = [*wanted.columns, "shingles"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema) + ", shingles array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 256):
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            right = pa.array([_set_key(s) == k for s, k in zip(sets, batch.column("node").to_pylist(), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], _lists(sets)], names=names).filter(right)

    ship_code_with_tasks()
    return joined.mapInArrow(run, schema)


def _measured(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """Pairs of nodes (`node`, `other`) with the sizes of their full sets (`n`, `other_n`), how much is in `common`, and what only `node` has (`extra`)."""
    ids = nodes.select("node", "node_id")
    left = _with_sets(docs, pairs.join(ids, "node").select("node_id", "node", "other").checkpoint(), words, id_col, text_col)
    others = pairs.select(F.col("other").alias("node")).distinct().join(ids, "node").select("node_id", "node")
    right = _with_sets(docs, others.checkpoint(), words, id_col, text_col).select(F.col("node").alias("other"), F.col("shingles").alias("others"))
    both = left.join(right, "other").select("node", "other", F.size("shingles").alias("n"), F.size("others").alias("other_n"), F.array_except("shingles", "others").alias("extra"))
    return both.select("node", "other", "n", "other_n", (F.col("n") - F.size("extra")).alias("common"), "extra")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of `docs` its `doc_id`, `n_shingles`, `component_id`, `kept` and `text_key` (a hash).

    Documents whose shingle sets overlap by at least `percent` of their union are linked, and
    `component_id` is the smallest id that links reach; `kept` marks the document with that id.

    Documents with equal sets are one node, so copies cost nothing more. Every node is compared
    with the most central node of each band that it shares. Nodes still apart are then compared with
    others of the same centre, but only where they differ from it in the same way (see
    `pairs_to_compare`) and their signatures allow a link. Full sets confirm every link.

    A NULL or empty text has no shingles and is linked with nothing. Repeated rows fall into one
    group. A NULL id is no component's id unless no member has another. An empty table stays empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = sketches(docs, shingle_words, id_col, text_col, percent).checkpoint()
    nodes = rows.where("n_shingles > 0").groupBy(F.col("set_key").alias("node")).agg(F.min("doc_id").alias("node_id"), F.any_value(F.struct("bands", "signature", "n_shingles")).alias("x"))
    nodes = nodes.select("node", "node_id", "x.*").checkpoint()
    links = _links(docs, nodes, shingle_words, percent, id_col, text_col)
    groups = smallest_reachable(links, nodes.select("node", F.col("node_id").alias("value")))
    found = rows.join(groups, rows["set_key"] == groups["node"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("value")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with the same columns, without all but the one with the smallest id of each group.

    Groups are those of `near_duplicate_groups`. Of repeated rows one stays. Documents with a NULL
    or empty text are in no group and stay.
    """
    found = near_duplicate_groups(docs, shingle_words, percent, id_col, text_col).select(F.col("doc_id").alias("group id"), F.col("text_key").alias("group text"), "kept", "n_shingles").checkpoint()
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("group id")) & (F.xxhash64(F.col(f"`{text_col}`")) == F.col("group text"))
    rest = docs.join(small(found.where("not kept").select("group id", "group text")), same, "left_anti")
    again = found.where("kept and n_shingles > 0").groupBy("group id", "group text").count().where("count > 1").drop("count").checkpoint()
    if again.isEmpty():
        return rest
    once = rest.join(small(again), same, "left_semi").dropDuplicates([id_col, text_col])
    return rest.join(small(again), same, "left_anti").unionAll(once)


def _central(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """How many others each `node` meets (`met`), in bands and in whole words of signatures.

    Near copies scatter around their original. Most share a band with it, but also with each other;
    a word of a signature covers more minima, so the original stands out.
    """
    crowded = shared.where("crowd > 2").select("node").distinct()
    words = nodes.join(crowded, "node", "left_semi").select("node", F.posexplode("signature").alias("place", "word"))
    alike = words.groupBy("place", "word").agg(F.count("*").alias("crowd")).where("crowd > 1")
    return shared.select("node", "crowd").unionAll(words.join(alike, ["place", "word"]).select("node", "crowd")).groupBy("node").agg(F.sum("crowd").alias("met"))


def _links(docs: DataFrame, nodes: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """All pairs (`node`, `other`) that connect nodes whose sets overlap enough; see `near_duplicate_groups`."""
    linked = F.col("common") * 100 >= (F.col("n") + F.col("other_n") - F.col("common")) * percent
    placed = nodes.select("node", F.explode("bands").alias("key"))
    crowds = placed.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    shared = placed.join(crowds, "key").checkpoint()
    hubs = shared.join(_central(shared, nodes), "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    to_hubs = shared.join(hubs, "key").where("node != hub").select("node", F.col("hub").alias("other")).distinct().checkpoint()
    measured = _measured(docs, to_hubs, nodes, words, id_col, text_col).dropDuplicates(["node", "other"]).checkpoint()
    by_hub = measured.where(linked).select("node", "other")

    ends = to_hubs.select("node").unionAll(to_hubs.select("other")).distinct()
    parts = smallest_reachable(by_hub, ends.select("node", F.col("node").alias("value"))).checkpoint()
    members = measured.withColumnsRenamed({"other": "hub", "other_n": "hub_n"}).join(parts.withColumnRenamed("value", "part"), "node")
    members = members.join(parts.select(F.col("node").alias("hub"), F.col("value").alias("hub_part")), "hub").join(nodes.select("node", "signature"), "node").checkpoint()

    def alike(a: str, b: str) -> Column:
        return estimated_similarity(F.col(f"{a}.signature"), F.col(f"{b}.signature")) >= percent / 100 - estimate_margin(percent)

    others = pairs_to_compare(members, percent / 100, alike).checkpoint()
    return by_hub.unionAll(_measured(docs, others, nodes, words, id_col, text_col).where(linked).select("node", "other"))
