"""Keep or block web pages by their URL: fixed rules first, then what similar URLs tell.

Path templates are learned per host. A path segment stays as it is where many of the host's
URLs have it at that depth, and becomes a wildcard elsewhere. URLs that a rule decides label
their templates. A template whose labels do not differ significantly from those of its
siblings (the templates equal up to the last fixed segment) is merged with them, and it is
blocked when its smoothed share of good labels is low. A template without labels, its own or
its siblings', is never blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.rows import quoted, read, stored

# A segment is fixed if at least so many of the host's URLs, and such a share, have it there.
FIXED_URLS = 5
FIXED_SHARE = 0.02
SMOOTHING = 10.0  # labels that the overall share counts for
DEVIATIONS = 2.0  # standard errors that set a template apart from its siblings
LEAST_GOOD = 0.25

# Verdicts by URL prefix: host (with its subdomains) and start of the path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between the first ``://`` and the query or fragment; both empty without one."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def ruling(host: Column, path: Column, rules) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def templates(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) and each one's ``template``, an array of segments
    where ``*`` stands for any."""
    split = urls.withColumn("_segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    at = F.posexplode("_segments").alias("depth", "segment")
    seen = split.select("host", at).groupBy("host", "depth", "segment").count().where(F.col("count") >= FIXED_URLS)
    sizes = urls.groupBy("host").agg(F.count("*").alias("urls"))
    # At most 1 / FIXED_SHARE segments a depth remain.
    fixed = (
        seen.join(sizes, "host")
        .where(F.col("count") >= FIXED_SHARE * F.col("urls"))
        .groupBy("host")
        .agg(F.collect_set(F.struct("depth", "segment")).alias("_fixed"))
    )

    def general(segment: Column, depth: Column) -> Column:
        known = F.array_contains("_fixed", F.struct(depth.alias("depth"), segment.alias("segment")))
        return F.when(known, segment).otherwise("*")

    return split.join(fixed, "host", "left").withColumn("template", F.transform("_segments", general)).drop(
        "_segments", "_fixed"
    )


def purity(labelled: DataFrame) -> DataFrame:
    """``(host, template, good_share, evidence)`` from URLs with ``template`` and ``good`` (true, false or null)."""
    overall = labelled.agg(F.avg(F.col("good").cast("int"))).first()[0]
    prior = 1.0 if overall is None else overall
    own = labelled.groupBy("host", "template").agg(
        F.count("good").alias("labels"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("goods")
    )
    # Siblings share the template with its last fixed segment made a wildcard.
    last = F.size("template") - F.array_position(F.reverse(F.transform("template", lambda s: s != "*")), True)
    parent = F.transform("template", lambda s, i: F.when(i == last, "*").otherwise(s))
    own = own.withColumn("parent", parent)
    family = own.groupBy("host", "parent").agg(
        F.sum("labels").alias("all_labels"), F.sum("goods").alias("all_goods")
    )
    share = F.try_divide("all_goods", "all_labels")
    error = F.sqrt(share * (1 - share) / F.col("labels"))
    apart = (F.col("labels") > 0) & (F.abs(F.col("goods") / F.col("labels") - share) > DEVIATIONS * error)
    labels = F.when(apart, F.col("labels")).otherwise(F.col("all_labels"))
    goods = F.when(apart, F.col("goods")).otherwise(F.col("all_goods"))
    smoothed = (goods + SMOOTHING * prior) / (labels + SMOOTHING)
    return own.join(family, ["host", "parent"]).select(
        "host", "template", smoothed.alias("good_share"), labels.alias("evidence")
    )


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules=RULES) -> DataFrame:
    """Each page's ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or block),
    ``template`` and ``good_share``.

    A null URL, or one without ``://``, has an empty host and path; such pages form a host of
    their own. Repeated rows are judged alike and all returned.
    """
    host, path = host_and_path(F.col(quoted(url)))
    urls = pages.select(F.col(quoted(page_id)), host.alias("host"), path.alias("path"))
    ruled = templates(urls).withColumn("_ruling", ruling(F.col("host"), F.col("path"), rules))
    # Read twice below: written once instead of learning the templates twice.
    ruled = stored(ruled.select("*", "_ruling.*").drop("_ruling"), "urls")
    shares = purity(ruled.withColumn("good", F.col("verdict") == "allow"))
    bad = (F.col("evidence") > 0) & (F.col("good_share") < LEAST_GOOD)
    learned = F.when(bad, "block").otherwise("allow")
    return ruled.join(shares, ["host", "template"]).select(
        quoted(page_id),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", learned).alias("verdict"),
        F.concat_ws("/", "template").alias("template"),
        "good_share",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by the default rules and the learned templates."""
    return judge_urls(read(spark, tables_dir, "pages"))
