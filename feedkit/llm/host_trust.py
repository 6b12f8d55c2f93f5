"""URL filter: written rules first, then trust and distrust spread over a host graph.

Hosts are linked by the addresses in their pages' html. Hosts whose pages a rule allows
pass on trust along the links: who is linked to by trusted hosts is trusted. Hosts whose
pages a rule blocks pass on distrust against them: who links to blocked hosts is
suspect. Both are personalised PageRank. Each round, a join and a sum, follows the links one
step further, until no new host is reached and less than SETTLED of all rank moves.

Everything here is made of built-in functions that Spark runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkit.llm.tables import saved
from feedkit.operators.joins import skew_join

DAMPING = 0.85
SETTLED = 0.001
# A host is blocked if its distrust is more than this many times its trust.
TOLERANCE = 1.0
HOT_ROWS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKS = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (page_id, host, path) with the longest fitting rule and its verdict; of
    two equally long ones, that with the longer host."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.host))
    none = F.lit(None).cast("string")
    fits = [(r, r.fits(F.col("host"), F.col("path"))) for r in ordered]
    return pages.withColumns({
        "rule": F.coalesce(*[F.when(f, F.lit(r.host + r.path)) for r, f in fits], none),
        "ruled": F.coalesce(*[F.when(f, F.lit(r.verdict)) for r, f in fits], none),
    })


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs of different hosts."""
    host, _ = url_parts(F.col("url"))
    linked = pages.select(host.alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINKS), 1)).alias("target"))
    linked = linked.select("source", F.translate("target", UPPER, LOWER).alias("target"))
    return linked.where("source != '' AND source != target").distinct()


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) of every host that either reaches.

    ``seeds`` has (host, kind, weight), kind being trust or distrust; each kind's weights
    are scaled to add up to 1."""
    ways = links.select(F.lit("trust").alias("kind"), "source", "target").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("source")))
    out = ways.groupBy("kind", "source").agg((1 / F.count("target")).alias("share"))
    ways = saved(ways.join(out, ["kind", "source"]), "host-links")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))  # two rows
    moved = saved(seeds.join(F.broadcast(total), "kind").select(
        "kind", "host", (F.col("weight") / F.col("total") * (1 - DAMPING)).alias("rank")), "seeds")
    rank, reached = moved, moved.count()
    while True:
        moved = saved(
            ways.join(moved.withColumnRenamed("host", "source"), ["kind", "source"])
            .groupBy("kind", F.col("target").alias("host")).agg((F.sum(F.col("rank") * F.col("share")) * DAMPING).alias("rank")), "moved")
        rank = saved(rank.union(moved).groupBy("kind", "host").agg(F.sum("rank").alias("rank")), "ranks")
        before, reached = reached, rank.count()
        if reached == before and (moved.agg(F.sum("rank")).first()[0] or 0) < SETTLED:
            break
    return rank.groupBy("host").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, host, path, rule (the
    one that decided, or null), verdict (allow or block), trust and distrust of the host.

    Pages without a fitting rule get their host's verdict; a host that neither trust nor
    distrust reaches is allowed, and so is a URL without a host."""
    host, path = url_parts(F.col("url"))
    judged = match_rules(pages.select("page_id", host.alias("host"), path.alias("path")), rules)
    counts = saved(judged.groupBy("host", "ruled").agg(F.count(F.lit(1)).alias("pages")), "hosts")
    seeds = counts.where("ruled IS NOT NULL AND host != ''").select(
        "host", F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind"), F.col("pages").alias("weight"))
    hosts = counts.groupBy("host").agg(F.sum("pages").alias("pages"))
    known = hosts.join(spread_trust(host_links(pages), seeds), "host", "left").select(
        "host", F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
    hot = hosts.where(F.col("pages") > HOT_ROWS).select("host", F.ceil(F.col("pages") / HOT_ROWS).cast("int").alias("_salts"))
    by_host = F.when(F.col("distrust") > F.col("trust") * TOLERANCE, "block").otherwise("allow")
    return skew_join(known, judged, "host", hot=hot, large_rows_distinct=True).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust")
