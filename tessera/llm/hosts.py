"""URL filtering by host and path rules, and by trust spread over the link graph.

A rule covers a host, its subdomains and the paths that start with the rule's; the
longest one that fits decides. Pages without a rule are judged by their host. A host that
rules reach is distrusted for each page they block and trusted for each other page; trust
flows along links, distrust against them (who links to blocked pages is suspect), both as
personalised PageRank. A host with more distrust than trust is blocked; all others are
allowed.

A null url or one without ``://`` has an empty host and path, fits no rule and is
allowed. Repeated pages count as pages. Without links only the rules block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, written


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Steps of the spread between two looks at whether it has settled.
STEPS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)href\s*=\s*["']?\s*[a-z][a-z0-9+.\-]*://([^/?#"'>\s]+)"""


def url_part(url: Column, part: int) -> Column:
    """The host (1, in lower case) or path (2) of a url; empty where there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part)
    return F.coalesce(F.translate(found, _UPPER, _LOWER) if part == 1 else found, F.lit(""))


def deciding_rule(rules: tuple[Rule, ...]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits host and path, or null."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ordered):
        host, path = F.col("host"), F.col("path")
        fits = (host == rule.host) | host.endswith("." + rule.host)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits & path.startswith(rule.path), named).otherwise(found)
    return found


def spread(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank over weighted links, repeated until it settles.

    ``links`` has kind, host, to and share (shares of a host add up to 1); ``seeds`` has
    kind, host and score. Kinds spread side by side. Each step is one join and one sum.
    Every few steps the scores are written; they have settled when none has grown by more
    than ``tolerance`` of itself since, so hosts any number of links away are reached.
    """
    start = scores = seeds.withColumn("score", F.col("score") * (1 - damping))
    while True:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(STEPS):
            passed = links.join(scores, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")
            )
            scores = passed.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = written(scores, "link-scores")
        grown = F.col("score") - F.coalesce("before", F.lit(0.0)) > tolerance * F.col("score")
        if scores.join(before, ["kind", "host"], "left").where(grown).isEmpty():
            return scores


def host_scores(pages: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """Trust and distrust of each host, from pages with host, verdict and html."""
    targets = F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))
    links = pages.select("host", F.explode(F.array_distinct(targets)).alias("to"))
    links = links.withColumn("to", F.translate("to", _UPPER, _LOWER)).where("host != '' and host != to")
    links = written(links.groupBy("host", "to").agg(F.count("*").alias("pages")), "links")
    onward = links.select(F.lit("trust").alias("kind"), "host", "to", "pages")
    back = links.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "pages")
    both = onward.unionByName(back)
    totals = both.groupBy("kind", "host").agg(F.sum("pages").alias("all"))
    both = written(
        both.join(totals, ["kind", "host"]).select("kind", "host", "to", (F.col("pages") / F.col("all")).alias("share")),
        "link-shares",
    )
    blocked = F.count_if(F.col("verdict") == "block").cast("double")
    seeds = pages.where("host != ''").groupBy("host").agg(
        F.count("verdict").alias("ruled"), (F.count("*") - blocked).alias("trust"), blocked.alias("distrust")
    )
    seeds = seeds.where("ruled > 0").unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0")
    scores = spread(both, written(seeds, "link-seeds"), damping, tolerance).groupBy("host")
    return scores.agg(
        *(F.sum(F.when(F.col("kind") == x, F.col("score")).otherwise(0)).alias(x) for x in ("trust", "distrust"))
    )


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, **settings) -> DataFrame:
    """Add (or replace) host, path, rule, verdict, trust and distrust in pages with url and html."""
    placed = pages.drop("trust", "distrust").withColumns({"host": url_part(F.col("url"), 1), "path": url_part(F.col("url"), 2)})
    placed = placed.withColumn("decided", deciding_rule(rules))
    judged = placed.select("host", "html", F.col("decided.verdict").alias("verdict"))
    scores = written(host_scores(judged, **settings), "host-scores")
    suspect = F.coalesce(F.col("distrust") > F.col("trust"), F.lit(False))
    by_host = F.when(suspect, "block").otherwise("allow")
    return (
        placed.join(scores, "host", "left")
        .withColumn("rule", F.col("decided.rule"))
        .withColumn("verdict", F.coalesce("decided.verdict", by_host))
        .drop("decided")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be kept, by url rules or else by the trust in its host."""
    judged = judge_pages(read(spark, folder, "pages").select("page_id", "url", "html"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
