"""URL allow and block rules that also reach redirects and canonical aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.operators.components import connected_components
from lakecheck.llm.exact_dedup import ascii_lower

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """The part between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_address(host: Column, path: Column) -> Column:
    """One spelling for the usual variants of a page: no ``www.`` or ``m.``, ``.html`` or closing slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/index)?(\.html?|/)$", ""))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(address, alias)`` edges: redirects and canonical links that pages state in their markup, and
    each address's canonical spelling.  An address is host and path."""
    url, html = F.col(url_col), F.col(html_col)
    own = pages.select(
        host_of(url).alias("host"), path_of(url).alias("path"),
        F.when(F.contains(F.lower(html), F.lit("canonical")), F.regexp_extract(html, CANONICAL, 1)).alias("canonical"),
        F.when(F.contains(F.lower(html), F.lit("http-equiv")), F.regexp_extract(html, REDIRECT, 1)).alias("redirect"),
    ).where("host <> ''")
    address = F.concat("host", "path")
    spelled = own.select(address.alias("address"), canonical_address(F.col("host"), F.col("path")).alias("alias"))
    stated = own.select("host", address.alias("address"), F.explode(F.array("canonical", "redirect")).alias("target")).where("target <> ''")
    target = F.col("target")
    named = stated.select(
        "address",
        F.when(F.contains(target, F.lit("://")), F.concat(host_of(target), path_of(target)))
        .when(F.startswith(target, F.lit("/")), F.concat("host", F.regexp_extract(target, "^[^?#]*", 0))).alias("alias"),
    ).where("alias is not null")
    return spelled.union(named).where("address <> alias").distinct()


def judge_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Allow or block every page's URL.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest one decides.  URLs that no
    rule fits take over a block from their aliases, the addresses that are connected to them through
    ``links``; an alias that is explicitly allowed outweighs blocked ones.  All others are allowed.

    Returns the id, ``host``, ``path``, ``rule``, ``verdict`` and ``decided_by`` (rule, alias or
    default).  URLs without ``://`` and null ones have an empty host and path and are allowed.
    Addresses are judged once each, however many rows share one.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    addresses = rows.select("host", "path").distinct()
    if links is not None:
        classes = connected_components(links, "address", "alias", "url-aliases")
        ends = links.select(F.explode(F.array("address", "alias")).alias("address")).distinct()
        split = F.regexp_extract(F.col("address"), "^([^/]*)(.*)$", 1)
        linked = ends.select(split.alias("host"), F.substr(F.col("address"), F.length(split) + 1).alias("path"))
        addresses = addresses.union(linked).distinct()

    suffixes = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    fitting = (
        addresses.withColumn("suffix", F.explode(suffixes))
        .join(rules.select(F.col("host").alias("suffix"), F.col("path").alias("rule_path"), F.col("verdict").alias("ruled")), "suffix")
        .where(F.startswith("path", "rule_path"))
        .withColumn("rule", F.concat("suffix", "rule_path"))
    )
    ruled = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "rule", "ruled")).alias("best")).select(
        "host", "path", "best.rule", "best.ruled"
    )
    judged = rows.join(ruled, ["host", "path"], "left")
    if links is None:
        blocked = F.lit(None).cast("boolean")
    else:
        named = classes.withColumnRenamed("node", "address")
        votes = (
            ruled.select(F.concat("host", "path").alias("address"), "ruled").join(named, "address")
            .groupBy("component").agg(F.max(F.col("ruled") == "block").alias("any_block"), F.max(F.col("ruled") == "allow").alias("any_allow"))
            .where("any_block and not any_allow")
        )
        tainted = named.join(votes, "component").select("address", F.lit(True).alias("alias_blocked"))
        judged = judged.withColumn("address", F.concat("host", "path")).join(tainted, "address", "left")
        blocked = F.col("alias_blocked")
    return judged.select(
        id_col, "host", "path", "rule",
        F.coalesce("ruled", F.when(blocked, "block"), F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(blocked, "alias").otherwise("default").alias("decided_by"),
    )
