"""Links between members of a crowd of similar sets, found by how each member differs from the crowd's centre."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.llm.expressions import small
from pulpline.session import ensure_checkpoint_dir

#: Steps into which the sizes that a link allows are divided.
SIZE_STEPS = 8


def pairs_to_compare(members: DataFrame, least: float, may_link: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Pairs (`node`, `other`) of members of the same centre that may have a Jaccard similarity of `least`.

    `members` has a row for each set (`node`) compared with a centre (`hub`): their sizes `n` and
    `hub_n`, how many elements they have in `common`, those that the centre lacks (`extra`), and the
    components `part` and `hub_part` that links found so far put them in. Pairs within a component are
    left out. No pair with at least one member outside the centre's component is missed:

    - A set A that isn't linked with the centre H has |A & H| < s (|A| + |H|), with s = least / (1 + least),
      but a link with B needs |A & B| >= s (|A| + |B|). So A and B share an element that H lacks, unless B
      is smaller than H.
    - Pairs without such an element have all they share in H, so both |A & H| and |B & H| reach
      s (|A| + |B|). That leaves a narrow range of sizes for B.

    Members that differ from their centre in their own ways are therefore never paired. `may_link`
    gets the aliases of both sides and may rule out more pairs by further columns of `members`.
    """
    share, few = least / (1 + least), 1e-9
    apart = F.col("part") != F.col("hub_part")
    ensure_checkpoint_dir(members.sparkSession)
    open_hubs = members.groupBy("hub").agg(F.count("*").alias("n"), F.max(apart).alias("open")).where("open and n > 1").select("hub")
    members = members.join(small(open_hubs.checkpoint()), "hub", "left_semi")  # else a large crowd would meet in one task
    facts = members.drop("extra")

    # a link needs so many common elements beyond the centre's, so one is among the first of either side
    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * least - few) - F.col("common"))
    first = F.slice(F.array_sort("extra"), F.lit(1), F.greatest(F.lit(0), F.size("extra") - needed + 1).cast("int"))
    items = members.select("hub", "node", apart.alias("apart"), F.explode(first).alias("key"))
    met = items.groupBy("hub", "key").agg(F.count("*").alias("n"), F.max("apart").alias("open")).where("open and n > 1").select("hub", "key")
    by_item = items.drop("apart").join(met, ["hub", "key"]).join(facts, ["hub", "node"])

    step = F.greatest(F.lit(1), F.floor(F.col("hub_n") * (1 - least) / SIZE_STEPS))
    low = F.ceil(F.col("n") * least - few)
    high = F.least(F.col("hub_n") - 1, F.floor(F.col("common") / share - F.col("n") + few))
    smaller = facts.where("n < hub_n").withColumn("key", F.floor(F.col("n") / step))
    ranges = facts.where(apart & (low <= high)).withColumn("key", F.explode(F.sequence(F.floor(low / step), F.floor(high / step))))

    def paired(left: DataFrame, right: DataFrame, *more: Column) -> DataFrame:
        a, b = left.where(apart).alias("a"), right.alias("b")
        keep = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.part") != F.col("b.part"))
        keep &= (F.col("b.part") == F.col("b.hub_part")) | (F.col("a.node") < F.col("b.node"))
        keep &= F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * least - few
        for condition in [*more, *([may_link("a", "b")] if may_link else [])]:
            keep &= condition
        return a.join(b, keep).select("a.node", F.col("b.node").alias("other"))

    inside = F.least("a.common", "b.common") >= (F.col("a.n") + F.col("b.n")) * share - few
    return paired(by_item, by_item).unionAll(paired(ranges, smaller, inside)).distinct()
