"""URL allow and block rules that follow redirects and canonical links."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bind, small_side, store
from .components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without "://"."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def unescaped(value: Column) -> Column:
    """An HTML attribute value with its character references, such as &amp;, decoded."""
    names = F.str_to_map(F.lit("\x01".join(f"{name}\x02{char}" for name, char in html5.items())), F.lit("\x01"), F.lit("\x02"))

    def decoded(piece: Column) -> Column:
        part = lambda rule: F.regexp_extract(piece, rule, 1)
        code = F.coalesce(F.conv(F.nullif(part(r"^&#[xX]0*([0-9A-Fa-f]{1,6})(?![0-9A-Fa-f])"), F.lit("")), 16, 10),
                          F.nullif(part(r"^&#0*([0-9]{1,7})(?![0-9])"), F.lit(""))).cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        name = part(r"^&([A-Za-z0-9]+(?:;|(?![A-Za-z0-9=])))")
        return (F.when(valid, F.concat(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"),
                                       F.regexp_replace(piece, r"^&#[xX]?[0-9A-Fa-f]+;?", "")))
                .otherwise(F.coalesce(F.concat(F.try_element_at(names, name), F.substring(piece, F.length(name) + 2, F.length(piece))),
                                      piece)))
    return F.array_join(F.transform(F.split(value, "(?=&)"), decoded), "")


def resolved(base: Column, address: Column) -> Column:
    """The URL that `address` means on a page at the URL `base`, without "." and ".." in its path."""
    def absolute(base: Column, address: Column) -> Column:
        upto = lambda rule: F.regexp_extract(base, rule, 0)
        folder = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*(?:[^?#]*/)?", 0)
        return (F.when(address.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), address)
                .when(address.startswith("//"), F.concat(upto("^[^:/?#]+:"), address))
                .when(address.startswith("/"), F.concat(upto("^[^:/?#]+://[^/?#]*"), address))
                .when(address.startswith("?"), F.concat(upto("^[^?#]*"), address))
                .when(address.startswith("#") | (address == ""), F.concat(upto("^[^#]*"), address))
                .otherwise(F.concat(folder, F.when(folder.endswith("/") & ~folder.endswith("://"), "").otherwise("/"), address)))

    def without_dots(url: Column) -> Column:
        part = lambda k: F.regexp_extract(url, r"(?s)^([^:/?#]+:(?://[^/?#]*)?)([^?#]*)(.*)$", k)
        names = F.split(F.regexp_replace(part(2), r"(/\.\.?)$", "$1/"), "/")
        path = F.aggregate(names, F.array().cast("array<string>"), lambda done, name: (
            F.when(name == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
            .when(name == ".", done).otherwise(F.concat(done, F.array(name)))))
        return F.concat(part(1), F.array_join(path, "/"), part(3))
    return bind(F.struct(base.alias("base"), address.alias("address")),
                lambda both: bind(absolute(both["base"], both["address"]), without_dots))


def canonical_links(pages: DataFrame) -> DataFrame:
    """(url, other): the address that a page names as its canonical one or refreshes to.

    Relative addresses start from the page's <base>, or else from its own url.
    """
    pages = pages.where(F.col("html").rlike("(?i)canonical|refresh"))
    tag = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    move = F.regexp_extract("html", r"(?is)<meta\b[^>]*http-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    base = F.regexp_extract("html", r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    other = F.explode(F.array(F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
                              F.regexp_extract(move, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    named = pages.select("url", base.alias("base"), other.alias("other")).where("other <> ''")
    start = resolved(F.col("url"), unescaped(F.col("base")))
    return named.select("url", resolved(start, unescaped(F.col("other"))).alias("other")).where("other like '%://%'")


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict): the longest rule that fits each distinct url, if any.

    A rule (host, path, verdict) fits its host and all subdomains if the url's
    path starts with the rule's. Of equally long rules, allow wins.
    """
    host, path = url_parts(F.col("url"))
    names = F.split("host", r"\.")
    each = urls.distinct().select("url", host.alias("host"), path.alias("path")).select(
        "url", F.col("path").alias("url_path"), F.explode(F.transform(
            F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))).alias("host"))
    best = F.max(F.struct(F.length(F.concat("host", "path")).alias("size"), (F.col("verdict") == "allow").alias("allow"),
                          F.concat("host", "path").alias("rule"), "verdict")).alias("best")
    return (each.join(small_side(rules.select("host", "path", "verdict")), "host")
            .where(F.startswith("url_path", "path")).groupBy("url").agg(best)
            .select("url", "best.rule", "best.verdict"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame,
               redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page (page_id, url, html).

    A url's own longest rule decides. Addresses joined by `redirects` (url,
    other) or by canonical links and refreshes in the html are one page: an
    address without a rule is allowed if any alias is explicitly allowed, else
    blocked if any alias is blocked, else allowed. Null urls, and those without
    "://", have empty parts, no rule and no alias, and are allowed.

    Returns page_id, host, path, rule, verdict and url, one row per page.
    """
    links = canonical_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "other"))
    alias = connected_components(spark, links.where("url like '%://%' and other like '%://%'"), "url", "other")
    urls = pages.select("url").where("url is not null").union(alias.select("node"))
    own = store(spark, ruled(urls, rules), "url-ruled")
    group = (alias.join(own, alias["node"] == own["url"]).groupBy("component")
             .agg(F.min("verdict").alias("inherited")))  # "allow" comes before "block"
    inherited = store(spark, alias.join(group, "component").select(F.col("node").alias("url"), "inherited"), "url-aliases")
    host, path = url_parts(F.col("url"))
    return (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .join(small_side(own), "url", "left").join(small_side(inherited), "url", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"), "url"))
