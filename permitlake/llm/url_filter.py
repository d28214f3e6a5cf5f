"""URL rules whose decisions also hold for a page's redirects and canonical addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitlake.llm.components import connected_components

#: Action, host and path of each rule.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"(?is)<(?:link|meta)\b[^>]*(?:canonical|refresh)[^>]*>"
TARGET = r"""(?is)(?:\bhref\s*=\s*["']?|\burl\s*=\s*["']?)([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``, as
    a struct of rule and verdict; NULL when none fits."""
    fits = [F.when(((host == of) | host.endswith("." + of)) & path.startswith(begin), F.struct(
        F.lit(of + begin).alias("rule"), F.lit(action).alias("verdict")))
        for action, of, begin in sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))]
    return F.coalesce(*fits)


def page_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links that pages declare in their HTML: columns a, b (addresses)."""
    found = pages.where(F.col("url").contains("://")).select(
        "url", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(0))).alias("tag"))
    target = F.regexp_extract("tag", TARGET, 1)
    host = F.concat(F.lit("://"), host_of(F.col("url")))
    whole = (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(F.lit(":"), target))
             .when(target.startswith("/"), F.concat(host, target))
             .otherwise(F.concat(host, F.regexp_extract(path_of(F.col("url")), "^(.*/)?", 1), target)))
    return found.where(target != "").select(address(F.col("url")).alias("a"), address(whole).alias("b"))


def address(url: Column) -> Column:
    """A URL without scheme and fragment, its host in lower case: what a redirect to another scheme
    leaves alone."""
    return F.concat(F.lit("://"), host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def judge_pages(pages: DataFrame, links: DataFrame | None = None, rules=RULES) -> DataFrame:
    """The rule and verdict of every row of ``pages`` (page_id, url, html).

    A URL that a rule fits gets the rule's verdict. Any other takes the verdict of its aliases: all
    addresses that redirects and canonical links (``links``: a, b; by default what the pages declare)
    connect with it. One allowed alias allows it; else one blocked alias blocks it; else it is
    allowed. A NULL url, or one without ``://``, has empty host and path and no aliases.
    """
    links = page_links(pages) if links is None else links
    groups = connected_components(links)
    node = F.col("node")
    marked = groups.withColumn("verdict", rule_for(host_of(node), path_of(node), rules)["verdict"])
    decided = marked.groupBy("component").agg(F.min("verdict").alias("inherited"))  # allow before block
    inherited = groups.join(decided, "component").select("node", "inherited")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                        F.when(F.col("url").contains("://"), address(F.col("url"))).alias("node"))
    ruled = urls.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    return ruled.join(inherited, "node", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "inherited", F.lit("allow")).alias("verdict"))
