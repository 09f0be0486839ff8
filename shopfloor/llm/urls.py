"""Allow or block web pages by host and path rules, and by links where no rule fits.

Rules decide first.  For the other pages, trust spreads over the links between
hosts: a personalised PageRank starts from hosts with allowed pages and follows
links, another starts from hosts with blocked pages and goes against them, since
a host that links to blocked pages is suspect itself.  A host's other pages are
blocked if its distrust passes a threshold and outweighs its trust.

Both scores run from 0 to 1: what a host takes over is the mean of its neighbours'
scores, and only for the share of its pages that no rule decides.  Anybody can get a
link from a good host, so trust is averaged as if one more, unknown host linked here.
A single good link thus never clears a host that links to blocked pages only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, stored

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}

FOLLOWED = 0.85  # share of a host's score that its links pass on
SETTLED = 1e-4  # largest change in a round that counts as none
BLOCK_AT = 0.3  # least distrust of a blocked host
LINK = r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: str, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty for a null or one without ``://``."""
    part = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part, UPPER, LOWER) if group == 1 else part


def matching_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.  A rule is a host, which stands for its
    subdomains too, and the beginning of a path."""
    def fits(rule: str) -> Column:
        own, slash, start = rule.partition("/")
        return (((F.col(host) == own) | F.endswith(host, F.lit(f".{own}")))
                & F.startswith(path, F.lit(slash + start)))
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), r) for r in ordered)) if rules else F.lit(None).cast("string")


def rule_verdict(rule: str, rules: dict[str, str]) -> Column:
    return reduce(lambda c, r: F.when(F.col(rule) == r, rules[r]).otherwise(c), rules,
                  F.lit(None).cast("string"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank: ``host``, ``score`` from ``seeds`` (host, seed, known) along
    ``links`` (a, b, share), where ``known`` is the share of a host's pages with a rule.

    A score is the host's ``seed`` plus, for the pages without a rule, what its links bring
    in.  Links are summed by pair of hosts, so a busy host has no more rows than it has
    neighbours.
    """
    scores = stored(seeds.select("host", F.col("seed").alias("score")))
    while True:
        passed = (links.join(scores, links.a == scores.host)
                  .groupBy("b").agg(F.sum(F.col("share") * F.col("score")).alias("got")))
        new = stored(seeds.join(passed, seeds.host == passed.b, "left").select(
            "host", (F.col("seed") + (1 - F.col("known")) * FOLLOWED
                     * F.coalesce("got", F.lit(0.0))).alias("score")))
        change = (new.join(scores.withColumnRenamed("score", "old"), "host")
                  .agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0])
        scores = new
        if (change or 0) <= SETTLED:
            return scores


def host_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Links between different hosts: ``a``, ``b``, ``target`` (the linked URL), ``n``."""
    found = F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))))
    return (pages.select(url_part(url, 1).alias("a"), found.alias("target"))
            .withColumn("b", url_part("target", 1)).where("a <> b AND a <> '' AND b <> ''")
            .groupBy("a", "b", "target").agg(F.count("*").alias("n")))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url",
               html: str = "html", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """``keep``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``, ``trust``
    and ``distrust`` of every page.

    A page without a host has no rule, trust or distrust and is allowed, like all
    pages of hosts that nothing is known about.
    """
    links = stored(host_links(pages, url, html))
    judged = (pages.select(*keep, url_part(url, 1).alias("host"), url_part(url, 2).alias("path"))
              .withColumn("rule", matching_rule("host", "path", rules))
              .withColumn("ruled", rule_verdict("rule", rules)))
    linked = (links.select(F.col("b").alias("host"), url_part("target", 2).alias("path"))
              .withColumn("rule", matching_rule("host", "path", rules))
              .select("host", rule_verdict("rule", rules).alias("ruled")))
    share = lambda verdict: F.avg(F.coalesce((F.col("ruled") == verdict).cast("double"), F.lit(0.0)))
    hosts = stored(judged.select("host", "ruled").unionByName(linked).where("host <> ''")
                   .groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")))
    edges = links.groupBy("a", "b").agg(F.sum("n").alias("n"))
    if not edges.isEmpty():
        linking = edges.groupBy("b").agg(F.count("*").alias("hosts"))
        ahead = stored(edges.join(linking, "b").select("a", "b", (1 / (F.col("hosts") + 1)).alias("share")))
        # Against the links a host takes over distrust by the share of its links that lead there.
        out = edges.groupBy("a").agg(F.sum("n").alias("all"))
        back = stored(edges.join(out, "a").select(
            F.col("b").alias("a"), F.col("a").alias("b"), (F.col("n") / F.col("all")).alias("share")))
        known = (F.col("trust") + F.col("distrust")).alias("known")
        trust = spread(hosts.select("host", F.col("trust").alias("seed"), known), ahead)
        distrust = spread(hosts.select("host", F.col("distrust").alias("seed"), known), back)
        hosts = trust.withColumnRenamed("score", "trust").join(
            distrust.withColumnRenamed("score", "distrust"), "host")
    blocked = (F.col("distrust") >= BLOCK_AT) & (F.col("distrust") > F.col("trust"))
    return judged.join(hosts, "host", "left").select(
        *keep, "host", "path", "rule",
        F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every stored page's URL."""
    return judge_urls(read_table(spark, root, "pages"))
