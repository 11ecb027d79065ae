"""Judge web addresses by rules, and by links where no rule applies.

Rules name a host and the beginning of a path.  Hosts that rules allow or block are seeds of
two personalised PageRanks over the links between hosts: trust flows from the allowed hosts
along the links, distrust from the blocked ones against them, because a site that links to
bad ones is suspicious.  An address without a rule is blocked if its host has more distrust
than trust.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.words import ascii_lower

ALLOW, BLOCK = "allow", "block"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` for all addresses on ``host`` and its subdomains that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; "" without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; "" without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_of(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; NULL if none does."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<name:string,verdict:string>")


def host_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """How often pages of one host link to another: columns source, target and links."""
    found = F.explode(F.regexp_extract_all(html_column, F.lit(_LINK), 1))
    return (pages.select(url_host(F.col(url_column)).alias("source"), found.alias("target"))
            .withColumn("target", ascii_lower(F.col("target")))
            .where("source != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread_from_seeds(links: DataFrame, seeds: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank from several kinds of seeds at once.

    ``seeds`` has kind, host and share, where the shares of a kind add up to 1; ``links``
    has kind, source, target and share, where those of a source add up to 1.  Returns kind,
    host and score.  The rounds end when the scores move by less than ``tolerance`` and every
    host that a seed reaches has one, however long the way.
    """
    scores = stored(seeds.select("kind", "host", F.col("share").alias("score")), "host-scores")
    start = scores.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    reached = scores.count()
    while True:
        moved = (links.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
                 .select("kind", F.col("target").alias("host"),
                         (F.col("score") * F.col("share") * damping).alias("score")))
        new = stored(start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score")),
                     "host-scores")
        old = scores.select("kind", "host", (-F.col("score")).alias("score"))
        change = (new.unionByName(old).groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("d"))
                  .agg(F.sum("d")).first()[0])
        before, reached, scores = reached, new.count(), new
        if (change or 0.0) < tolerance and reached == before:
            return scores


def judge_pages(pages: DataFrame, rules: list[Rule], url_column: str = "url",
                html_column: str = "html") -> DataFrame:
    """``pages`` with host, path, rule (NULL if none fits) and verdict.

    Among several rules that fit an address the longest decides.  Hosts count as seeds in
    proportion to their pages that rules allow or block.  Scores are shares of all trust
    and of all distrust, and a host that neither reaches is allowed.  An address without
    ``://`` has an empty host and path.
    """
    taken = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    # The caller's columns stay in a struct of their own, so that no name can clash.
    placed = pages.select(F.struct(*taken).alias("page"), url_host(F.col(url_column)).alias("host"),
                          url_path(F.col(url_column)).alias("path"))
    ruled = placed.withColumn("fitting", _rule_of(F.col("host"), F.col("path"), rules))

    counted = stored(ruled.where("fitting is not null").groupBy(
        F.col("fitting.verdict").alias("kind"), "host").agg(F.count("*").alias("pages")), "seed-hosts")
    totals = counted.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = counted.join(totals, "kind").select(
        "kind", "host", (F.col("pages") / F.col("total")).alias("share"))

    links = stored(host_links(pages, url_column, html_column), "host-links")
    both = links.select(F.lit(ALLOW).alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit(BLOCK).alias("kind"), F.col("target").alias("source"),
                     F.col("source").alias("target"), "links"))
    sums = both.groupBy("kind", "source").agg(F.sum("links").alias("total"))
    shares = stored(both.join(sums, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("total")).alias("share")), "link-shares")

    scores = spread_from_seeds(shares, seeds)
    distrust = F.sum(F.when(F.col("kind") == BLOCK, F.col("score")).otherwise(-F.col("score")))
    bad = stored(scores.groupBy(F.col("host").alias("bad_host")).agg(distrust.alias("excess"))
                 .where("excess > 0").select("bad_host"), "distrusted-hosts")
    judged = ruled.join(bad, F.col("host") == F.col("bad_host"), "left")
    by_links = F.when(F.col("bad_host").isNotNull(), BLOCK).otherwise(ALLOW)
    return judged.select("page.*", "host", "path", F.col("fitting.name").alias("rule"),
                         F.coalesce("fitting.verdict", by_links).alias("verdict"))
