"""Mixing sources to target weights: entropy balancing finds document rates, rounding makes copies."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulpline.llm.expressions import small, unused_name
from pulpline.session import ensure_checkpoint_dir

#: Words are runs of other characters than ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: About so many documents of each source are rounded last, one after the other, to absorb the errors of the rest.
RESERVE_ROWS = 256
#: Documents with more than one part in so many of their source's words are rounded first, and the rest
#: balanced anew to make up for it. No source can have more of them than that.
LARGE_PARTS = 1024
#: Newton steps end when every source's expected words are this close to its target, as a share of it.
TOLERANCE = 1e-9
MOST_STEPS = 60
NEW_COLUMNS = ["size", "source_size", "target", "copies"]


def count_words(text: Column) -> Column:
    """Number of words of the whole text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_share(text: Column) -> Column:
    """Share of letters and blanks among the text's characters, in sixteenths, 1/16 at least; 1 for NULL and empty texts.

    As a base rate it makes a mix take running text more often than tables, markup and junk.
    """
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.when(F.length(text) > 0, F.greatest(F.round(16 * plain / F.length(text)), F.lit(1.0)) / 16).otherwise(1.0)


def word_targets(sizes: DataFrame, weights: list[int], share: float, most_copies: int) -> DataFrame:
    """Per source (`source`, `source_size`) its weight and target words.

    Sources take the weights in turn, by code point, NULL last. They share `share` times all
    words by weight; a target stops at `most_copies` times its source's size, and the excess is
    shared among the others by weight until none is above. Solved in one ordered pass over the
    table of sources: sources fill up in the order of room per weight.
    """
    in_turn = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
    weighed = weighed.withColumn("room", F.greatest("source_size", F.lit(0)) * float(most_copies))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    # what a weight of 1 gets if all sources before this one are full, and this one and later ones are not
    level = left / F.sum("weight").over(later)
    fits = weighed.withColumn("level", level).withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level")))
    settled = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))
    return fits.select("source", "source_size", "source_rows", F.least(settled * F.col("weight"), F.col("room")).alias("target"))


def _rate(tilt: Column, most_copies: int) -> Column:
    return F.least(F.col("base_rate") * F.exp(tilt), F.lit(float(most_copies)))


def source_tilts(groups: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """Move the `tilt` of each source, so that rates base_rate * exp(tilt) give it as many words as its `goal`.

    `groups` has the `words` of each `source` and `base_rate`. Of all rates that meet the goals
    these lie closest, in relative entropy per word, to the base rates; none is above
    `most_copies`. The tilts are the dual variables, found by Newton steps: each step sums the
    groups' expected words and slopes by source and moves every source's tilt.
    """
    columns = [c for c in targets.columns if c != "tilt"]
    state = targets
    for _ in range(MOST_STEPS):
        rate = _rate(F.col("tilt"), most_copies)
        joined = groups.withColumnRenamed("source", "of").join(small(state), F.col("of").eqNullSafe(F.col("source")))
        summed = joined.groupBy(*columns, "tilt").agg(
            F.sum(F.col("words") * rate).alias("expected"),
            F.sum(F.when(rate < most_copies, F.col("words") * rate).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("goal") - F.col("expected")
        # the logarithm of the expected words is concave, so steps on it never run into the cap on rates
        ahead = F.log(F.col("goal") / F.col("expected")) * F.col("expected") / F.col("slope")
        step = F.when(F.col("slope") > 0, F.least(F.greatest(ahead, F.lit(-2.0)), F.lit(2.0))).otherwise(0.0)
        open_gap = F.when(F.col("slope") > 0, F.abs(gap) / F.greatest("target", F.lit(1.0))).otherwise(0.0)
        moved = summed.select(*columns, (F.col("tilt") + step).alias("tilt"), open_gap.alias("open gap")).checkpoint()
        state = moved.drop("open gap")
        if (moved.agg(F.max("open gap")).first()[0] or 0.0) < TOLERANCE:
            return state
    logging.getLogger(__name__).warning("after %d steps some sources are not at their target yet", MOST_STEPS)
    return state


def _copies_in_turn(rows: Column, goal: Column, most_copies: int) -> Column:
    """Copies of each of the `rows` (size, rate), largest first, so that their words add up to `goal`.

    Each document gets the copies that bring the sum closest to the goal, given what the later
    ones are expected to add; so only the smallest documents' rounding remains.
    """
    later = F.aggregate(rows, F.lit(0.0), lambda total, r: total + r["size"] * r["rate"])
    start = F.struct(goal.cast("double").alias("need"), later.alias("later"), F.array().cast("array<long>").alias("copies"))

    def add(state: Column, row: Column) -> Column:
        after = state["later"] - row["size"] * row["rate"]
        wanted = F.round((state["need"] - after) / F.greatest(row["size"], F.lit(1)))
        n = F.least(F.greatest(wanted, F.lit(0.0)), F.lit(float(most_copies))).cast("long")
        return F.struct((state["need"] - n * row["size"]).alias("need"), after.alias("later"), F.concat(state["copies"], F.array(n)).alias("copies"))

    return F.aggregate(rows, start, add, lambda state: state["copies"])


def mix_sources(
    docs: DataFrame,
    weights: list[int],
    share: float = 1.5,
    most_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    base_rate: Column | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add to each document how often the mix takes it: `size`, `source_size`, `target`, `copies`.

    `size` is the number of words, `target` the words that the document's source should give
    (see `word_targets`). `base_rate` says how often a document is taken before balancing, for
    example by its quality; 1 by default. Rates become whole copies: first those of a source's largest documents,
    then, balanced for what these leave, the others by a hash of the id. About RESERVE_ROWS documents of
    each source are rounded last so that the source meets its target.
    The same table always gives the same mix. `keep` names the columns to carry (all by default).

    A NULL source is a source of its own. A NULL or empty text has 0 words and 0 copies. Repeated
    rows get the same number of copies. An empty table gives an empty mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in NEW_COLUMNS]
    keys = [
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{source_col}`").alias("source"),
        count_words(F.col(f"`{text_col}`")).alias("size"),
        (F.lit(1.0) if base_rate is None else base_rate.cast("double")).alias("base_rate"),
    ]
    sized = docs.select(*keys).checkpoint()
    groups = sized.groupBy("source", "base_rate").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).checkpoint()
    sizes = groups.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("rows").alias("source_rows"))
    targets = word_targets(sizes, weights, share, most_copies).select("*", F.col("target").alias("goal"), F.lit(0.0).alias("tilt"))
    first = source_tilts(groups, targets.checkpoint(), most_copies)
    rated = _rated(sized, first, most_copies)
    large = _copies_of_listed(rated.where("large"), F.lit(0.0), most_copies).checkpoint()
    # what the largest documents take above or below their rate, the others make up for
    rest = rated.where("not large").groupBy("source", "base_rate").agg(F.sum("size").alias("words")).checkpoint()
    by_large = large.groupBy(F.col("reserve_source").alias("of")).agg(F.sum("reserve_words").alias("by large"))
    goal = F.greatest(F.col("target") - F.coalesce("by large", F.lit(0)), F.lit(0.0))
    goals = first.join(by_large, F.col("source").eqNullSafe(F.col("of")), "left").withColumns({"goal": goal, "tilt": F.lit(0.0)}).select(first.columns).checkpoint()
    tilts = _with_all_sources(source_tilts(rest, goals, most_copies), first).checkpoint()
    last = _reserve_copies(_rated(sized, tilts, most_copies).where("not large"), most_copies)
    reserve = small(large.unionAll(last).drop("reserve_words").checkpoint())

    if set(kept) <= {id_col}:
        rows = sized.select(F.struct(*[F.col("id").alias(c) for c in kept]).alias("row"), *sized.columns)
    else:
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), *keys)
    rated = _rated(rows, tilts, most_copies)
    same = F.col("id").eqNullSafe(F.col("reserve_id")) & F.col("source").eqNullSafe(F.col("reserve_source")) & (F.col("size") == F.col("reserve_size")) & (F.col("base_rate") == F.col("reserve_rate"))
    copies = F.when(F.col("size") == 0, 0).when(F.col("large") | F.col("held"), F.coalesce("reserve_copies", F.lit(0))).otherwise(F.col("by_chance"))
    mixed = rated.join(reserve, same, "left")
    return mixed.select(*[F.col("row").getField(c).alias(c) for c in kept], "size", "source_size", "target", copies.cast("long").alias("copies"))


def _with_all_sources(tilts: DataFrame, before: DataFrame) -> DataFrame:
    """The tilts, with the earlier ones of sources that have large documents only."""
    kept = tilts.select(F.col("source").alias("of"))
    return tilts.unionByName(before.join(kept, F.col("source").eqNullSafe(F.col("of")), "left_anti"))


def _rated(rows: DataFrame, tilts: DataFrame, most_copies: int) -> DataFrame:
    """Rows with their rate, the copies that chance gives them, and whether they are large or held for the reserve."""
    joined = rows.join(small(tilts.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    draw = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 50)) / float(1 << 50)
    rated = joined.withColumn("rate", _rate(F.col("tilt"), most_copies))
    by_chance = F.floor("rate") + (draw(41) < F.col("rate") - F.floor("rate")).cast("long")
    return rated.withColumns({"by_chance": by_chance, "held": draw(43) * F.col("source_rows") < RESERVE_ROWS, "large": F.col("size") * LARGE_PARTS > F.col("source_size")})


def _reserve_copies(rated: DataFrame, most_copies: int) -> DataFrame:
    """Copies of the held documents, so that the words of each source's rows add up to its goal."""
    asked = rated.where("size > 0")
    # by their rates for held documents, by chance for the others
    foreseen = F.sum(F.col("size") * F.when(F.col("held"), F.col("rate")).otherwise(F.col("by_chance")))
    sums = asked.groupBy(F.col("source").alias("of")).agg(foreseen.alias("foreseen")).checkpoint()
    held = asked.where("held").join(sums, F.col("source").eqNullSafe(F.col("of")))
    return _copies_of_listed(held, F.col("goal") - F.col("foreseen"), most_copies)


def _copies_of_listed(rated: DataFrame, missing: Column, most_copies: int) -> DataFrame:
    """Copies of few documents per source, whose words add up to what their rates expect and the `missing` ones.

    Repeated rows are summed before they are listed, so that a list holds each document once.
    """
    once = rated.where("size > 0").withColumn("missing", missing).groupBy("source", "missing", "id", "size", "base_rate", "rate").agg(F.sum("size").alias("all_size"))
    row = F.struct(F.col("all_size").alias("size"), "rate", "id", F.col("size").alias("own_size"), "base_rate")
    lists = once.groupBy("source", "missing").agg(F.reverse(F.array_sort(F.collect_list(row))).alias("rows"))
    expected = F.aggregate("rows", F.lit(0.0), lambda total, r: total + r["size"] * r["rate"])
    copies = _copies_in_turn(F.col("rows"), expected + F.col("missing"), most_copies)
    each = lists.select("source", F.explode(F.arrays_zip("rows", copies.alias("copies"))).alias("x"))
    return each.select(
        F.col("source").alias("reserve_source"),
        F.col("x.rows.id").alias("reserve_id"),
        F.col("x.rows.own_size").alias("reserve_size"),
        F.col("x.rows.base_rate").alias("reserve_rate"),
        F.col("x.copies").alias("reserve_copies"),
        (F.col("x.copies") * F.col("x.rows.size")).alias("reserve_words"),
    )


def draw_mix(
    docs: DataFrame, weights: list[int], share: float = 1.5, most_copies: int = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The documents as often as the mix of sources takes them, numbered from 1 in a last column `copy`.

    Running text is taken more often than markup and junk; see `prose_share` and `mix_sources`, also for
    NULL, empty and repeated rows. All columns stay as they are. Where one is named `copy` already, the
    number's name gets a `_` at its end.
    """
    number, all_columns = unused_name(docs, "copy"), F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    whole = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in ((id_col, "id"), (text_col, "text"), (source_col, "source"))], all_columns.alias("whole"))
    mixed = mix_sources(whole, weights, share, most_copies, "id", "text", "source", prose_share(F.col("text")), ["whole"])
    numbered = mixed.where("copies > 0").select("whole", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("number"))
    return numbered.select(*[F.col("whole").getField(c).alias(c) for c in docs.columns], F.col("number").alias(number))
