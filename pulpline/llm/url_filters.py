"""Allow and block rules for URLs, found by a join of sorted keys.

A rule names a host and the start of a path. It fits the host and all its subdomains. A host's key
is the host from its last label to its first, so the hosts that a URL's host lies under are starts
of its key, and under one such host a rule covers an interval of the sorted paths: two rules'
intervals lie apart or one inside the other. So one pass over paths and rule starts in order, which
keeps the stack of the rules that the last start lies in, finds the longest rule of every path.

URLs of a host that many share are spread over several passes, each with all rules of the host.
Every URL is looked up once, however many pages have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulpline.llm.expressions import LOWER, UPPER

#: URLs that one pass takes under a host; as many as the host has rules, if those are more.
URLS_A_PASS = 1000


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (`host`, `path`, `verdict`) written out in a program, as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule start (`key`, `path`) with the stack of the host's rules that it lies in, longest first."""
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.left("path", n))
    around = rules.select("key", F.col("path").alias("start"), "host", "verdict")
    entry = F.struct(F.length("start").alias("length"), "start", "host", "verdict")
    inner = rules.select("key", "path", F.explode(starts).alias("start")).join(around, ["key", "start"])
    return inner.groupBy("key", "path").agg(F.sort_array(F.collect_list(entry), asc=False).alias("stack"))


def _longest_rules(urls: DataFrame, rules: DataFrame, labels: int) -> DataFrame:
    """The rule (`host`, `start`, `verdict`) of each different `host` and `path` that one fits."""
    levels = F.sequence(F.lit(1), F.least(F.size(_labels("host")), F.lit(labels)))
    above = F.transform(levels, lambda n: F.array_join(F.slice(_labels("host"), F.lit(1), n), "."))
    # A host that ends in a dot does not lie under the empty one.
    keys = urls.select("host", "path", F.explode(above).alias("key")).where("key != '' OR host = ''")
    room = F.greatest(F.count("*"), F.lit(URLS_A_PASS)).alias("room")
    passes = F.ceil(F.col("urls") / F.col("room")).cast("int").alias("passes")
    split = rules.groupBy("key").agg(room).join(keys.groupBy("key").agg(F.count("*").alias("urls")), "key").select("key", passes)

    asked = keys.join(split, "key").select("key", F.pmod(F.xxhash64("host", "path"), "passes").cast("int").alias("pass"), "path", "host", F.lit(None).alias("stack"))
    every_pass = F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("pass")
    known = _nested_rules(rules).join(split, "key").select("key", every_pass, "path", F.lit(None).alias("host"), "stack")
    # A rule comes before the URLs whose path is its start.
    sweep = Window.partitionBy("key", "pass").orderBy("path", F.col("host").asc_nulls_first())
    last = known.unionAll(asked).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host IS NOT NULL")
    fitting = F.get(F.filter("stack", lambda rule: F.startswith("path", rule["start"])), F.lit(0))
    found = last.select("host", "path", fitting.alias("rule")).where("rule IS NOT NULL")
    length = F.length("rule.host") + F.length("rule.start")
    return found.groupBy("host", "path").agg(F.max_by("rule", F.struct(length, F.length("rule.host"))).alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow", keep: list[str] | None = None) -> DataFrame:
    """`pages` (or its columns `keep`) with `host`, `path`, the `rule` that decides, and its `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule fits a URL if its host is the URL's or lies
    above it, and the URL's path starts with its path. The longest rule decides (host and path
    together; of equals, the one with the longer host); `rule` is its host and path. Without one,
    `rule` is NULL and the verdict is `otherwise`.

    A NULL URL and one without `://` have an empty host and path, which only a rule with an empty
    host fits. Repeated pages all stay. Of rules with equal host and path the greatest verdict counts
    (block before allow); a rule with a NULL is left out. No rules: all get `otherwise`. Columns of
    `pages` that have the name of a new one are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    kept = [c for c in (pages.columns if keep is None else keep) if c not in new]
    # The page's own columns travel in one struct, so that their names meet no other.
    url = pages[f"`{url_col}`"]
    page = F.struct(*[pages[f"`{c}`"] for c in kept]) if kept else F.struct(F.lit(None))
    located = pages.select(page.alias("page"), url_host(url).alias("host"), url_path(url).alias("path"))
    lower = F.translate("host", UPPER, LOWER).alias("host")
    rules = rules.select(lower, "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("key", F.array_join(_labels("host"), "."))
    labels = rules.agg(F.max(F.size(_labels("host")))).first()[0] or 1

    found = _longest_rules(located.select("host", "path").distinct(), rules, labels)
    judged = located.join(found, ["host", "path"], "left")
    name, verdict = F.concat("rule.host", "rule.start"), F.coalesce("rule.verdict", F.lit(otherwise))
    return judged.select(*[F.col("page")[c].alias(c) for c in kept], "host", "path", name.alias("rule"), verdict.alias("verdict"))
