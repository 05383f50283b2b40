"""URL rules with block decisions carried over to aliases, in built-in Spark operations only.

Rules name a host and the begin of a path; a rule fits its host and all hosts
below it, and the longest fitting rule decides. A page that no rule fits takes
the decision of its aliases: addresses joined, over any number of steps, by
redirects and canonical links. Among aliases, an explicit allow comes before a
block; without either the page is allowed.

An address is a URL's host and path without a closing slash. Edges come from
`<link rel="canonical">` and `<meta http-equiv="refresh">` in the page, and from
hosts that serve another host's pages (`m.` and `www.`), whose canonical
address is the one without that label.

Defined cases: a null URL, or one without `://`, has an empty host and path,
fits no rule, has no aliases and is allowed; repeated rows are judged alike;
rules of equal length that both fit let the allowing one win; columns other than
page_id, url and html are not read, so their names cannot clash.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.scratch import Scratch

#: (verdict, host, begin of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\srel\s*=\s*["']?canonical\b)[^>]*\shref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\shttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _address(host: Column, path: Column) -> Column:
    return F.concat(host, F.regexp_replace(path, "/+$", ""))


def _without_dots(path: Column) -> Column:
    """A path with its `.` and `..` steps taken; a step above the top stays there."""
    steps = F.split(path, "/")
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda kept, step: F.when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
        .when(step == ".", kept)
        .otherwise(F.concat(kept, F.array(step))),
    )
    return F.array_join(taken, "/")


def _link_address(target: Column, host: Column, path: Column) -> Column:
    """The address that a link in a page of this host and path leads to; null without a link.

    A link may name a whole URL, a host, a path, or a path from the page's folder; one that holds only a query or a
    fragment leads to the page's own path.
    """
    absolute = F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).otherwise(target)
    named = F.regexp_replace(target, "(?s)[?#].*$", "")
    folder = F.coalesce(F.nullif(F.regexp_replace(path, "[^/]*$", ""), F.lit("")), F.lit("/"))
    inside = F.when(named == "", path).when(named.startswith("/"), named).otherwise(F.concat(folder, named))
    whole = absolute.rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    return F.when(
        target != "",
        F.when(whole, _address(url_host(absolute), _without_dots(url_path(absolute)))).otherwise(_address(host, _without_dots(inside))),
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """(address, alias): redirects, canonical links and mirror hosts of all pages."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    located = pages.select(host.alias("host"), path.alias("path"), "html").where("host != ''")
    targets = F.array(
        _link_address(F.regexp_extract("html", _CANONICAL, 1), F.col("host"), F.col("path")),
        _link_address(F.regexp_extract("html", _REFRESH, 1), F.col("host"), F.col("path")),
        _address(F.regexp_replace("host", r"^(m|www)\.(?=[^.]+\.)", ""), F.col("path")),
    )
    links = located.select(_address(F.col("host"), F.col("path")).alias("address"), F.explode(targets).alias("alias"))
    return links.where("alias is not null and alias != address")


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each (host, path) that a rule fits: the longest such rule."""
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    met = addresses.select("host", "path", F.explode(above).alias("rule_host")).join(rules, "rule_host")
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule")))
    return (
        met.where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("verdict"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, scratch: Scratch) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages`.

    `rules` has (verdict, rule_host, rule_path).
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    addresses = scratch.save(located.where("host != ''").select("host", "path").distinct())
    ruled = addresses.join(scratch.save(fitting_rules(addresses, rules)), ["host", "path"], "left")
    aliases = scratch.save(connected_components(alias_links(pages), scratch))
    grouped = ruled.withColumn("node", _address(F.col("host"), F.col("path"))).join(aliases, "node", "left")
    grouped = scratch.save(grouped.withColumn("component", F.coalesce("component", "node")).drop("node"))
    # 'allow' is less than 'block', so the least explicit verdict of a group puts allow first.
    decided = grouped.where("verdict is not null").groupBy("component").agg(F.min("verdict").alias("shared"))
    judged = grouped.join(scratch.save(decided), "component", "left").select(
        "host", "path", "rule", F.coalesce("verdict", "shared").alias("verdict")
    )
    return located.join(scratch.save(judged), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    rows = [F.struct(*(F.lit(v).alias(c) for v, c in zip(r, ("verdict", "rule_host", "rule_path")))) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every row of `pages` under the four rules above and their aliases."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, rule_table(spark, RULES), Scratch(spark, "url-aliases"))
