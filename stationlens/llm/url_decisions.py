"""URL filters: block and allow rules that also reach the other addresses of a page.

Addresses that redirect to one another, or name one another as canonical, are
one page. Links between them form a graph; a blocked address blocks the rest of
its connected component, unless a rule allows one of its addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.common import materialize, read_table
from stationlens.llm.components import connected_components

# (host, path, verdict): a host and all its subdomains, for paths that start with the rule's.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Query parameters that only say where a visitor came from.
TRACKING = ("utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "ref", "fbclid", "gclid")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_address(url: Column) -> Column:
    """The address that common redirects lead to.

    These are: to the secure scheme, from ``www.`` and ``m.`` to the plain
    host, and to the path without a trailing slash, fragment or tracking
    parameters. NULL for an address without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    own = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.split_part(p, F.lit("="), F.lit(1)).isin(*TRACKING)), "&")
    return F.when(url.contains("://"), F.concat(
        F.lit("https://"), F.regexp_replace(host_of(url), r"^(?:www|m)\.", ""), F.regexp_replace(path_of(url), "/+$", ""),
        F.when(own != "", F.concat(F.lit("?"), own)).otherwise("")))


def page_links(pages: DataFrame) -> DataFrame:
    """Columns (url, other): links between addresses of the same page.

    They come from common redirects, and from the page's own canonical link and
    immediate refresh. A target may leave out the scheme, the host or the folder
    of the page; ``..`` in it is kept as written. What common redirects make of
    a target is linked to it as well.
    """
    named = F.array(
        F.regexp_extract(F.regexp_extract("html", r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0),
                         r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract("html", r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    part = lambda pattern: F.regexp_extract("url", pattern, 1)
    folder = F.concat(part(r"(?s)^(.*?://[^/?#]*)"), F.regexp_replace(path_of(F.col("url")), "[^/]*$", ""))
    whole = F.transform(named, lambda t: F.when(t.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), t)
                        .when(t.startswith("//"), F.concat(part(r"(?s)^(.*?:)//"), t))
                        .when(t.startswith("/"), F.concat(part(r"(?s)^(.*?://[^/?#]*)"), t))
                        .when((t != "") & ~t.rlike("^(?:[A-Za-z][A-Za-z0-9+.-]*:|[?#])"), F.concat(F.regexp_replace(folder, "(?<=[^/])$", "/"), t)))
    found = (pages.where(F.col("url").contains("://")).select("url", F.explode(F.array_append(whole, F.col("url"))).alias("other"))
             .where("other IS NOT NULL").distinct())
    redirected = found.select(F.col("other").alias("url"), canonical_address(F.col("other")).alias("other"))
    return found.union(redirected).where("url != other").distinct()


def rule_for(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Columns (url, rule, rule_verdict) of the distinct ``urls`` that a rule fits.

    The longest rule wins; of equally long ones an allowing one. Each address
    looks up its own host and the domains above it.
    """
    labels = F.split(host_of(F.col("url")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.concat("rule_host", "rule_path")
    rules = rules.toDF("rule_host", "rule_path", "rule_verdict")
    return (urls.select("url", path_of(F.col("url")).alias("at"), F.explode(domains).alias("domain"))
            .join(rules, F.col("domain") == F.col("rule_host")).where("startswith(at, rule_path)")
            .groupBy("url").agg(F.max(F.struct(F.char_length(rule).alias("length"), (F.col("rule_verdict") == "allow").alias("allows"),
                                               rule.alias("rule"), "rule_verdict")).alias("best"))
            .select("url", "best.rule", "best.rule_verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Columns (page_id, host, path, rule, verdict), one row for each row of ``pages``.

    ``pages`` has page_id, url and html; ``rules`` has host, path and verdict;
    ``links`` has two address columns, by default those of ``page_links``. An
    address with a rule gets the rule's verdict. Any other takes that of the
    page's other addresses: ``allow`` if a rule allows one of them, else
    ``block`` if a rule blocks one, else ``allow``. A NULL address, or one
    without ``://``, has an empty host and path, no rule, and is allowed.
    Repeated rows and ids keep their own rows; no rows give no rows.
    """
    links = page_links(pages) if links is None else links
    links = materialize(links.toDF("url", "other"))
    groups = materialize(connected_components(links))
    urls = pages.select("url").union(links.select("url")).union(links.select("other")).where("url IS NOT NULL").distinct()
    own = materialize(rule_for(urls, rules))
    member = own.join(groups, own["url"] == groups["node"])
    decided = member.groupBy("component").agg(F.bool_or(F.col("rule_verdict") == "allow").alias("allowed"))
    reached = groups.join(decided, "component").select(F.col("node").alias("url"), "allowed")
    known = materialize(own.join(reached, "url", "full"))
    return pages.select("page_id", "url").join(known, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("rule_verdict", F.when(~F.col("allowed"), "block"), F.lit("allow")).alias("verdict"))


def page_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every crawled page."""
    return judge_pages(read_table(spark, base_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
