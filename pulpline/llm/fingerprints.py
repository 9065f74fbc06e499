"""Fingerprints of documents from their common words: each anchors a chain of the content words after it.

Small edits change few chains, so the share of chains that two fingerprints have in common says
how much text two documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulpline.llm.components import component_labels
from pulpline.llm.crowds import pairs_to_compare
from pulpline.llm.expressions import let, letter_words, small
from pulpline.session import ensure_checkpoint_dir

#: Frequent words of English, French, German and Spanish that anchor chains.
ANCHORS = (
    "the a is of and to in that was for "
    "le la les de des et un une est que "
    "der die das und den von zu mit ist ein "
    "el los las del y en se por con para"
).split()
#: Content words in a chain.
CHAIN_WORDS = 2
#: Words after an anchor that start no chain of their own.
STRETCH_WORDS = 8
#: Hexadecimal digits of one chain in a fingerprint.
CHAIN_DIGITS = 8
#: Likeness from which two documents are near copies.
NEAR = 0.8
#: Tables of up to so many rows of two numbers (some 100 MB) are sent to every task, so that fingerprints needn't move.
BROADCAST_PAIRS = 2_000_000
#: 64-bit words of the parities that rule out most pairs of a crowd before their sets are compared.
PARITY_WORDS = 8
#: Rows of a range of ids in which neighbours are looked up, and the most ranges there are.
RANGE_ROWS = 2000
MOST_RANGES = 10_000


def chains(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of the text's chains.

    A chain is an anchor with the next CHAIN_WORDS other words, as many as there are. A word with
    no anchor among itself and the STRETCH_WORDS words before it starts a chain too. So whether a
    passage has a chain depends only on the words around it. NULL and texts without words have none.
    """

    def of_words(words: Column) -> Column:
        is_anchor = lambda w: w.isin(ANCHORS)
        places = F.filter(F.transform(words, lambda w, i: F.when(is_anchor(w), i)), lambda i: i.isNotNull())
        content = F.filter(words, lambda w: ~is_anchor(w))
        parts = F.struct(words.alias("words"), places.alias("places"), content.alias("content"))
        return let(parts, of_parts)

    def of_parts(p: Column) -> Column:
        # the j-th anchor, at place i, has i - j content words before it
        anchored = F.transform(p["places"], lambda i, j: F.hash(F.get(p["words"], i), *[F.get(p["content"], i - j + n) for n in range(CHAIN_WORDS)]))

        def far_from_anchors(end: Column, j: Column) -> Column:
            """Places among the content words of those before the j-th anchor that are far behind the one before."""
            first = F.when(j == 0, 0).otherwise(F.get(p["places"], j - 1) + 1 + STRETCH_WORDS)
            return F.when(first < end, F.sequence(first - j, end - 1 - j)).otherwise(F.array().cast("array<int>"))

        stretches = F.flatten(F.transform(F.concat(p["places"], F.array(F.size(p["words"]))), far_from_anchors))
        plain = F.transform(stretches, lambda i: F.hash(*[F.get(p["content"], i + n) for n in range(CHAIN_WORDS + 1)]))
        return F.array_sort(F.array_distinct(F.concat(anchored, plain)))

    return let(letter_words(text), of_words)


def as_text(found: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each chain."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), CHAIN_DIGITS, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two chain sets, 1 for equal sets, also empty ones.

    Sets whose sizes alone rule out `least` are not compared and count as 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))

    def share(common: Column) -> Column:
        return common / (F.size(a) + F.size(b) - common)

    compared = let(F.size(F.array_intersect(a, b)).cast("double"), share)
    return F.when(large == 0, 1.0).when((small == 0) | (small < large * least - 1e-9), 0.0).otherwise(compared)


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Rows (`doc_id`, ...) with `part`, a range of ids, and `extra`, for rows added to a range before theirs.

    Ranges run from high ids to low and start at an id that occurs. Its rows are extra ones in the
    range before, and the rows with the highest id in the last range. So each row's next one, by
    falling id and round to the start, is in its range.
    """
    stats = docs.agg(F.count("*").alias("n"), F.max("doc_id").alias("top")).first()
    parts = min(MOST_RANGES, stats["n"] // RANGE_ROWS + 1)
    shares = [i / parts for i in range(1, parts)]
    starts = docs.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] if shares else []
    starts = sorted(set(starts or []) - {stats["top"]}, reverse=True)
    borders, last = F.lit(starts) if starts else F.array().cast("array<long>"), F.lit(len(starts))
    id_ = F.col("doc_id")
    own = F.when(id_.isNull(), last).otherwise(F.size(F.filter(borders, lambda b: b >= id_)))
    at_start = F.coalesce(F.array_contains(borders, id_), F.lit(False)) if starts else F.lit(False)
    place = lambda part, extra: F.struct(part.alias("part"), F.lit(extra).alias("extra"))
    places = F.array(place(own, False), F.when(at_start, place(own - 1, True)), F.when(id_.eqNullSafe(F.lit(stats["top"])), place(last, True)))
    placed = docs.select("*", F.explode(F.filter(places, lambda p: p.isNotNull())).alias("place"))
    return placed.select(*docs.columns, "place.part", "place.extra")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare it with that and with the next text.

    The edited text has its last half, rounded down, replaced by as much of the start of the next
    document. Documents follow each other by falling id, NULL last; the first follows the last.
    Columns: `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`,
    `near_edited` and `near_next` (likeness from 0 to 1).

    A NULL text counts as empty. Every row is a document, also a repeated one; rows with the same
    id follow each other in an order that only depends on their texts. An empty table stays empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = _in_ranges(docs.select(F.col(id_col).alias("doc_id"), text.alias("text")))
    in_order = Window.partitionBy("part").orderBy("extra", F.col("doc_id").desc_nulls_last(), "tie")
    paired = rows.withColumn("tie", F.xxhash64("text")).withColumn("next", F.lead("text").over(in_order))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    order = ["part", "extra", "doc_id", "tie"]
    edits = paired.select(*order, F.length("text").cast("long").alias("n_chars"), chains(F.col("text")).alias("own"), let(edited, lambda e: F.struct(F.sha2(e, 256).alias("sha256"), chains(e).alias("chains"))).alias("edited"))
    compared = edits.withColumn("next", F.lead("own").over(in_order)).where("not extra")
    return compared.select(
        "doc_id",
        "n_chars",
        F.col("edited.sha256").alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited.chains")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited.chains")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def _keys(chains: Column, least: float) -> Column:
    """Keys of a sorted set of chains, of which it shares one with every set that has a likeness of `least` or more.

    A key is a chain with the one that follows it in the set. Texts that only share a passage hardly ever
    have two of its chains next to each other, near copies have most. Of n chains, such a set lacks at
    most n (1 - least). Each one that it lacks changes two keys, and each one that it adds changes one,
    so n * 2 (1 - least) keys differ at most, and the least keys of both sets, one more than that, meet.
    Up to a likeness of a half, all keys may differ, so each chain is a key by itself.
    """
    alone = least <= 0.5
    found = F.transform(chains, lambda c, i: F.xxhash64(c) if alone else F.xxhash64(c, F.get(chains, i + 1)))
    differing = F.floor(F.size(chains) * (1 - least) * (1 if alone else 2) + 1e-9)
    return F.slice(F.array_sort(found), F.lit(1), (differing + 1).cast("int"))


def _parities(chains: Column) -> Column:
    """64 * PARITY_WORDS bits that say whether an odd number of chains falls on each. Two sets differ in at least as many chains as bits."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), c.bitwiseAND(F.lit(63)))
    at = lambda c: F.shiftrightunsigned(c, 6) % PARITY_WORDS
    word = lambda w: F.aggregate(F.filter(chains, lambda c: at(c) == w), F.lit(0).cast("long"), lambda x, c: x.bitwiseXOR(bit(c)))
    return F.array(*[word(w) for w in range(PARITY_WORDS)])


def _may_link(a: str, b: str, least: float) -> Column:
    """Whether `parities` allow a likeness of `least`; never false for sets that have it."""
    words = [F.bit_count(F.get(F.col(f"{a}.parities"), F.lit(w)).bitwiseXOR(F.get(F.col(f"{b}.parities"), F.lit(w)))) for w in range(PARITY_WORDS)]
    return sum(words[1:], words[0]) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * ((1 - least) / (1 + least)) + 1e-9


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (`node`, `other`) with the sizes of their sets (`n`, `other_n`), how much is in `common`, and what only `node` has (`extra`)."""
    met = small(pairs.select("other").distinct().checkpoint(), BROADCAST_PAIRS)
    own = sets.select("node", "chains").join(small(pairs, BROADCAST_PAIRS), "node")
    others = sets.select(F.col("node").alias("other"), F.col("chains").alias("others")).join(met, "other", "left_semi")
    both = own.join(others, "other").select("node", "other", F.size("chains").alias("n"), F.size("others").alias("other_n"), F.array_except("chains", "others").alias("extra"))
    return both.select("node", "other", "n", "other_n", (F.col("n") - F.size("extra")).alias("common"), "extra").checkpoint()


def _relabelled(table: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """The table with the labels (`node`, `label`) of the nodes in its column in their place; nodes without one stay."""
    known = labels.select(F.col("node").alias("labelled"), "label")
    joined = table.join(known, F.col(column) == F.col("labelled"), "left")
    return joined.withColumn(column, F.coalesce("label", column)).drop("labelled", "label")


def _parts(sets: DataFrame, least: float) -> DataFrame:
    """All sets (`node`, `chains`, ...) with `part` for `chains`: the same for sets that likenesses of `least` or more connect.

    Sets that share a key are compared with the most central one among them. Those still apart are then
    compared with each other, but only where they differ from it in the same way (see `pairs_to_compare`)
    and few of their parities differ. What these links connect are whole parts, of which there are few.
    """
    linked = F.col("common") >= (F.col("n") + F.col("other_n") - F.col("common")) * least - 1e-9
    placed = sets.select("node", F.explode(_keys(F.col("chains"), least)).alias("key"))
    shared = placed.withColumn("crowd", F.count("*").over(Window.partitionBy("key"))).where("crowd > 1").checkpoint()
    central = shared.groupBy("node").agg(F.sum("crowd").alias("met"))
    by_key = Window.partitionBy("key")
    hubs = shared.join(central, "node").select("node", F.max(F.struct("met", "node")).over(by_key)["node"].alias("other"))
    measured = _measured(hubs.where("node != other").distinct().checkpoint(), sets)

    labels = small(component_labels(measured.where(linked).select("node", "other")), BROADCAST_PAIRS)
    members = measured.withColumnsRenamed({"other": "hub", "other_n": "hub_n"}).withColumns({"part": F.col("node"), "hub_part": F.col("hub")})
    members = _relabelled(_relabelled(members, "part", labels), "hub_part", labels)
    bits = sets.join(small(measured.select("node").distinct().checkpoint(), BROADCAST_PAIRS), "node", "left_semi").select("node", _parities(F.col("chains")).alias("parities"))
    others = pairs_to_compare(members.join(bits, "node").checkpoint(), least, lambda a, b: _may_link(a, b, least)).checkpoint()

    between = _measured(others, sets).where(linked).select("node", "other")
    joined = small(component_labels(_relabelled(_relabelled(between, "node", labels), "other", labels)), BROADCAST_PAIRS)
    return _relabelled(_relabelled(sets.drop("chains").withColumn("part", F.col("node")), "part", labels), "part", joined)


def add_groups(found: DataFrame, docs: DataFrame, least: float = NEAR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`found` (`doc_id`, `fingerprint`, ...) with `group_id`, the smallest id among a document's near copies.

    Documents of `docs` whose chain sets have a likeness of at least `least` are linked, wherever
    they stand, and links of links make one group. A document without near copies or without
    chains has its own id. A NULL id is no group's id unless no member has another.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(f"`{id_col}`").alias("doc_id"), chains(F.col(f"`{text_col}`")).alias("chains")).where(F.size("chains") > 0)
    sets = own.groupBy(F.xxhash64(as_text(F.col("chains"))).alias("node")).agg(F.min("doc_id").alias("value"), F.count("*").alias("copies"), F.any_value("chains").alias("chains")).checkpoint()
    placed = _parts(sets, least).checkpoint()
    several = placed.groupBy("part").agg(F.min("value").alias("group_id"), F.sum("copies").alias("members")).where("members > 1").checkpoint()
    groups = placed.join(small(several, BROADCAST_PAIRS), "part").select(F.col("node").alias("group node"), "group_id").checkpoint()
    joined = found.join(small(groups, BROADCAST_PAIRS), F.xxhash64("fingerprint") == F.col("group node"), "left")
    return joined.select(*found.columns, F.when(F.col("group node").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"))
