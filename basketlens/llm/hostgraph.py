"""Judge web addresses by hand-written rules and, where none fits, by the company their host keeps.

Hosts form a graph: links between pages, and each host's ties with the domain it belongs to. Trust starts at hosts
whose pages the rules allow and follows edges forwards; distrust starts at hosts whose pages they block and follows
edges backwards, since who links to a bad host is suspect. Both are personalised PageRank walks. A third walk takes the same
way as distrust but starts at all hosts alike; it tells how much of what reaches a host is distrust.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import stored

Rule = tuple[str, str]  # a verdict, "allow" or "block", and the host and path prefix it holds for, such as "com/"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, in lower case; empty without `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule for an address, as a struct of `rule` and `verdict`, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges `source`, `target` between hosts: links in `html`, and ties of each host with its parent domain.

    Every pair counts once per linking host's share of links, so a host with many pages has no more to give than a
    small one. Relative links stay on their host and make no edge.
    """
    links = (pages.select(url_host(F.col("url")).alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?((?:[a-z][a-z0-9+.-]*:)?//[^\"'\s>]*)"), F.lit(1))).alias("link"))
             .select("source", url_host(F.regexp_replace("link", "^//", "http://")).alias("target")))
    labels = F.split("host", r"\.")
    domains = (pages.select(url_host(F.col("url")).alias("host")).distinct()
               .select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                                             lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("source"))
               .distinct()
               .withColumn("target", F.regexp_replace("source", r"^[^.]*\.", ""))
               .filter(F.col("target").contains(".")))
    ties = domains.unionByName(domains.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (links.unionByName(ties).filter("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.count("*").alias("weight")))


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, change: float = 0.01) -> DataFrame:
    """Personalised PageRank of `trust` along the edges and of `distrust` against them, from the seeds' own values.

    `seeds` has one row per host with `trust` and `distrust`; each column is scaled to the sum 1. `company` is the
    PageRank against the edges from a start of 1 at every host, scaled like `distrust`: what distrust would be if all
    hosts were bad. A host's own start is left out of it where the host has neither trust nor distrust to start with,
    since that says nothing about the host. The walks go on until five more steps reach no further host and alter none's value
    by more than the share `change`. Returns one row per host that a walk reaches, however far from the seeds.
    """
    both = (edges.select(F.lit("trust").alias("kind"), "source", "target", "weight")
            .unionByName(edges.select(F.explode(F.array(F.lit("distrust"), F.lit("company"))).alias("kind"), F.col("target").alias("source"),
                                      F.col("source").alias("target"), "weight")))
    out = both.groupBy("kind", "source").agg(F.sum("weight").alias("out"))
    moves = stored(both.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("weight") / F.col("out")).alias("part")),
                   "host-moves")
    started = F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust", F.lit("company"), F.lit(1.0))
    values = (seeds.select("host", (F.col("trust") + F.col("distrust") > 0).alias("known"), F.explode(started).alias("kind", "value"))
              .filter("value > 0").withColumn("scale", F.when(F.col("kind") == "company", "distrust").otherwise(F.col("kind"))))
    total = values.filter("kind = scale").groupBy("scale").agg(F.sum("value").alias("total"))
    start = stored(values.join(F.broadcast(total), "scale").select("host", "kind", "known", (F.col("value") / F.col("total")).alias("value")),
                   "host-seeds")

    def step(rank: DataFrame, own: DataFrame) -> DataFrame:
        moved = (rank.withColumnRenamed("host", "source").join(moves, ["kind", "source"])
                 .select(F.col("target").alias("host"), "kind", (F.col("value") * F.col("part") * damping).alias("value")))
        return (moved.unionByName(own.select("host", "kind", (F.col("value") * (1 - damping)).alias("value")))
                .groupBy("host", "kind").agg(F.sum("value").alias("value")))

    rank, moving = start.drop("known"), True
    while moving:
        before = rank
        for _ in range(5):
            rank = step(rank, start)
        rank = stored(rank, "host-ranks")
        apart = rank.withColumn("by", F.col("value")).unionByName(before.withColumn("by", -F.col("value")).withColumn("value", F.lit(0.0)))
        moving = not apart.groupBy("host", "kind").agg(F.sum("value").alias("value"), F.sum("by").alias("by")).filter(
            F.abs("by") > change * F.col("value")).isEmpty()
    return step(rank, start.filter("known")).groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("value"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust", "company")))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], threshold: float = 0.5) -> DataFrame:
    """A verdict for the `url` of every row of `pages`: `allow` or `block`.

    The longest fitting rule decides. Elsewhere a host is blocked if distrust makes up more than `threshold` both of the
    trust and distrust that reach it and of what would reach it if all hosts were bad, so a trace of distrust alone
    blocks no host; a host that distrust doesn't reach, an empty one included, is allowed. Returns the
    columns of `pages` except `html`, with `host`, `path`, `rule` (NULL where none fits), `trust`, `distrust` and
    `verdict` added or replaced. NULL urls have an empty host and path; repeated rows are judged alike.
    """
    made = ("host", "path", "rule", "trust", "distrust", "verdict")
    carried = [c for c in pages.columns if c not in (*made, "html", "url")]
    judged = (pages.select(*carried, "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("judged", longest_rule(F.col("host"), F.col("path"), list(rules))))
    share = lambda verdict: F.avg((F.coalesce(F.col("judged.verdict"), F.lit("")) == verdict).cast("double"))
    seeds = judged.filter("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    ranks = spread_trust(host_edges(pages), seeds)
    most = F.greatest(F.col("trust") + F.col("distrust"), F.col("company"))
    suspect = F.coalesce(F.col("distrust") > threshold * most, F.lit(False))
    return judged.join(ranks, "host", "left").select(
        *carried, "url", "host", "path", F.col("judged.rule").alias("rule"), "trust", "distrust",
        F.coalesce("judged.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"))
