"""URL filter: rules first, then trust and distrust that spread over links between hosts."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import cut, join_unique, release

DAMPING = 0.85
# Rounds end when scores move by less than this share of the seeds' sum and reach no further host.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """Verdict on the pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty if there is none or the URL is null."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    host = F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each ``host`` by itself or by a parent domain, longest first, as array ``rules``."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = hosts.select("host", F.explode(F.array_distinct(parents)).alias("rule_host")).join(rules, "rule_host")
    longest_first = F.struct((-F.length("rule")).alias("order"), "rule", "rule_path", "verdict")
    return fitting.groupBy("host").agg(F.array_sort(F.collect_set(longest_first)).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts as (src, dst, links): hyperlinks, and each known host with its parent domain."""
    pointed = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?([a-z]*:?//[^"'\s>]+)"""), F.lit(1)))
    hyperlinks = (pages.select(F.col("host").alias("src"), pointed.alias("_to"))
                  .select("src", host_of(F.regexp_replace("_to", r"^[A-Za-z]*:?//", "x://")).alias("dst")))
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("child"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("host"))
    family = parents.join(hosts, "host").select(F.explode(F.array(
        F.struct(F.col("child").alias("src"), F.col("host").alias("dst")),
        F.struct(F.col("host").alias("src"), F.col("child").alias("dst")))).alias("_link")).select("_link.*")
    return (hyperlinks.unionByName(family).filter("src <> dst AND src <> '' AND dst <> ''")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` has host, trust and distrust, one row per host.  A host passes its
    trust to the hosts it links to, and its distrust to the hosts that link to it.
    Returns the same columns for every host that has either.  Scores settle in about 60
    rounds at most; only links that lead further from every seed take more, one a step.
    """
    seeds = cut(seeds.filter("trust > 0 OR distrust > 0"))
    ways = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "links"),
        F.struct(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"), "links"))).alias("_way")).select("_way.*")
    out = ways.groupBy("kind", "host").agg(F.sum("links").alias("_out"))
    ways = cut(ways.join(out, ["kind", "host"]).withColumn("share", F.col("links") / F.col("_out")).select("kind", "host", "to", "share"))
    if seeds.isEmpty() or ways.isEmpty():
        return seeds
    total = seeds.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0]
    kept = seeds.select("host", *[(F.col(kind) * (1 - DAMPING)).alias(kind) for kind in ("trust", "distrust")])
    scores, moved, reached, newly = seeds, total, 0, True
    while newly or moved >= TOLERANCE * total:
        sent = (join_unique(ways, scores, "host", "inner")
                .withColumn("_passed", F.when(F.col("kind") == "trust", F.col("trust")).otherwise(F.col("distrust"))
                            * F.col("share") * DAMPING))
        received = sent.select(F.col("to").alias("host"), *[
            F.when(F.col("kind") == kind, F.col("_passed")).otherwise(0.0).alias(kind) for kind in ("trust", "distrust")])
        before = scores.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"),
                               (-F.col("trust") - F.col("distrust")).alias("_moved"))
        both = kept.unionByName(received).withColumn("_moved", F.col("trust") + F.col("distrust")).unionByName(before)
        after = cut(both.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("trust", "distrust", "_moved")]))
        moved, now = after.agg(F.sum(F.abs("_moved")), F.count_if(F.col("trust") > 0) + F.count_if(F.col("distrust") > 0)).first()
        newly, reached = now > reached, now
        if scores is not seeds:
            release(scores)
        scores = after
    return scores.select("host", "trust", "distrust")


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block every page.

    The longest rule that fits a page decides.  Pages that rules allow make their
    host a trusted seed, pages that rules block a distrusted one.  Any other page
    is blocked if more distrust than trust reaches its host, and allowed otherwise.

    ``pages`` needs page_id, url and html.  Returns one row per input row: page_id,
    host, path, rule (host and path of the rule, null if none fits) and verdict.  A
    URL that is null or has no ``://`` has an empty host and path.
    """
    table = pages.sparkSession.createDataFrame(
        [(rule.host, rule.path, rule.host + rule.path, rule.verdict) for rule in rules],
        "rule_host string, rule_path string, rule string, verdict string")
    url = F.coalesce(F.col("url"), F.lit(""))
    placed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "html")
    links = cut(host_links(placed))
    placed = placed.drop("html")
    fitting = cut(host_rules(placed.select("host").distinct(), table))
    first = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"])), 0)
    ruled = cut(join_unique(placed, fitting, "host").withColumn("_rule", first)
                .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.col("_rule.verdict").alias("_verdict")))
    seeds = ruled.groupBy("host").agg(*[
        F.sum(F.when(F.col("_verdict") == verdict, 1.0).otherwise(0.0)).alias(name)
        for verdict, name in (("allow", "trust"), ("block", "distrust"))])
    scores = propagate(seeds, links)
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return join_unique(ruled, scores, "host").select(
        "page_id", "host", "path", "rule", F.coalesce("_verdict", by_host).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page by the standard rules."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"))
