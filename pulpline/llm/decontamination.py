"""Benchmark passages in training documents, found by a broadcast set of the benchmark's word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.llm.expressions import let, letter_words, small
from pulpline.session import ensure_checkpoint_dir

#: Words of a window; a benchmark item with fewer words is one window.
WINDOW_WORDS = 10
#: Windows that are sent to every task at a time; a larger benchmark is searched for in several passes.
BLOCK_WINDOWS = 500_000
#: A word with the signs before it.
WORD_AND_BEFORE = r"([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"


def _hashed(rows: DataFrame, text: Column, *columns: Column) -> DataFrame:
    """`columns`, the text's `words` and their `hashes`."""
    made = let(letter_words(text), lambda w: F.struct(w.alias("words"), F.transform(w, lambda x: F.xxhash64(x)).alias("hashes")))
    return rows.select(*columns, made.alias("found")).select(*[c for c in rows.select(*columns).columns], "found.words", "found.hashes")


def _window_hash(hashes: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(hashes, start + i) for i in range(length)])


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the benchmark: `length`, `key` (a hash), `passage` (words) and `items` that hold it."""
    items = _hashed(benchmark, F.col(text_col), F.col(item_col).cast("string").alias("item")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    placed = items.withColumn("length", length).withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))))
    key = F.coalesce(*[F.when(F.col("length") == n, _window_hash(F.col("hashes"), F.col("start"), n)) for n in range(1, window + 1)])
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    return placed.groupBy("length", key.alias("key"), passage.alias("passage")).agg(F.collect_set("item").alias("items"))


def _hits(docs: DataFrame, windows: DataFrame, lengths: list[int], summary: bool) -> DataFrame:
    """One row per place where a window occurs (`start`, `stop`, `items`) and, for a summary, one per document."""
    k = len(lengths)
    places = F.sequence(F.lit(-1 if summary else 0), F.greatest(F.size("words") * k - 1, F.lit(-1 if summary else 0)))
    at = docs.withColumn("place", F.explode(places))
    start = F.floor(F.col("place") / k).cast("int") if k > 1 else F.col("place")
    keys = [_window_hash(F.col("hashes"), start, n) for n in lengths]
    key = keys[-1]
    for i, other in enumerate(keys[:-1]):
        key = F.when(F.pmod("place", F.lit(k)) == i, other).otherwise(key)
    searched = at.withColumns({"start": start, "searched": F.when(F.col("place") >= 0, key)})
    same = (F.col("searched") == F.col("key")) & (F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ") == F.col("passage"))
    joined = searched.join(F.broadcast(windows), same, "left").where("key IS NOT NULL" + " OR place = -1" * summary)
    return joined.select("doc_id", "text_key", F.size("words").alias("size"), "start", (F.col("start") + F.col("length")).alias("stop"), "items")


def _merged(hits: Column) -> Column:
    """Sorted overlapping or touching (start, stop) pairs as separate runs."""
    kind = "array<struct<start:int,stop:int>>"

    def add(runs: Column, hit: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], hit["stop"]).alias("stop"))
        return F.when(last["stop"] >= hit["start"], F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(hit)))

    return F.aggregate(F.array_sort(hits), F.array().cast(kind), lambda runs, hit: add(runs, hit).cast(kind))


def leak_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Per document `doc_id`, `text_key`, `n_words`, the runs of hit words (`spans`) and the `items` found.

    A word is hit if it lies in an occurrence of a benchmark window. Windows are looked up by hash
    and confirmed word by word. Rows with the same id and text are one document and give one row;
    NULL and empty texts have no words. An empty benchmark hits nothing. An item without an id
    hits words but is not listed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, window, item_col, text_col).checkpoint()
    lengths = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most `window` rows
    blocks = max(1, -(-sum(lengths.values()) // BLOCK_WINDOWS))
    texts = _hashed(docs, F.col(text_col), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"))
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod("key", F.lit(blocks)) == block) if blocks > 1 else windows
        hits = _hits(texts, part, sorted(lengths) or [window], summary=block == 0)
        found = hits if found is None else found.unionAll(hits)
    own = F.when(F.col("items").isNotNull(), F.struct("start", "stop"))
    summed = found.groupBy("doc_id", "text_key").agg(F.max("size").alias("n_words"), F.collect_set(own).alias("hits"), F.collect_set("items").alias("items"))
    items = F.array_sort(F.array_distinct(F.flatten("items")))
    return summed.select("doc_id", "text_key", F.col("n_words").cast("long"), _merged(F.col("hits")).alias("spans"), items.alias("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """Per document its words, hit words and benchmark items, as counts and a hash; see `leak_spans`."""
    found = leak_spans(docs, benchmark, **columns)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", id_col: str = "doc_id", text_col: str = "text", **others: str) -> DataFrame:
    """The documents, with the same columns, without those that hold benchmark passages.

    With `remove="spans"` such documents stay, without the hit words; one with no other word goes.
    Documents without a hit stay as they are, also those with a NULL or empty text.
    """
    found = leak_spans(docs, benchmark, id_col=id_col, text_col=text_col, **others).where(F.size("spans") > 0)
    leaks = found.select(F.col("doc_id").alias("leak id"), F.col("text_key").alias("leak text"), F.struct("n_words", "spans").alias("leak found"))
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("leak id")) & (F.xxhash64(F.col(f"`{text_col}`")) == F.col("leak text"))
    leaks = small(leaks.checkpoint())
    if remove == "documents":
        return docs.join(leaks, same, "left_anti")
    text, spans = F.col(f"`{text_col}`"), F.col("`leak found`.spans")
    whole = F.coalesce((F.size(spans) == 1) & (spans[0]["stop"] - spans[0]["start"] == F.col("`leak found`.n_words")), F.lit(False))
    parts = F.regexp_extract_all(text, F.lit(WORD_AND_BEFORE), F.lit(1))
    clean = F.filter(parts, lambda _, i: ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["stop"])))
    kept = F.when(spans.isNull(), text).otherwise(F.array_join(clean, ""))
    return docs.join(leaks, same, "left").where(~whole).select(*[kept.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
