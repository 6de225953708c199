"""Blocking and allowing web pages by url, with decisions that reach every alias of a page.

Rules decide what they name.  For the rest, pages that redirect to each other
or name the same canonical address are one page: the connected components of
those links carry a decision from any member to all others, an explicit allow
before any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolume.llm.components import connected_components
from aerolume.llm.storage import stored
from aerolume.llm.text import ascii_lower

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for urls that differ only in scheme, fragment, tracking parameters or a final slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)=[^&]*", "")
    query = F.regexp_replace(query, r"^&", "")
    path = F.regexp_replace(url_path(url), r"/$", "")
    return F.when(url.contains("://"), F.concat(url_host(url), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def resolved(target: Column, page: Column) -> Column:
    """An address written in a page as a whole url: relative ones start from the page's own address.

    Only a whole url stands before ``://``; everything else is taken relative
    to the page's host, folder or file, and ``./`` and ``../`` are followed.
    """
    target = F.regexp_replace(F.trim(target), "(?i)&(amp|#38|#x26);", "&")
    scheme = F.regexp_extract(page, r"(?s)^(.*?)://", 1)
    host = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    file = F.regexp_extract(page, r"(?s)^([^?#]*)", 1)
    folder = F.when(url_path(page) == "", F.concat(host, F.lit("/"))).otherwise(F.regexp_extract(file, r"(?s)^(.*/)", 1))
    whole = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(host, target))
        .when(target.startswith("?"), F.concat(file, target))
        .when(target.startswith("#"), page)
        .otherwise(F.concat(folder, target))
    )
    steps = F.split(F.regexp_replace(url_path(whole), "^/", ""), "/")

    def walk(path, step):
        return F.when(step == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))).when(step == ".", path).otherwise(
            F.array_append(path, step)
        )

    walked = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/")
    rest = F.regexp_extract(whole, r"(?s)^[^?#]*(.*)$", 1)
    dotted = url_path(whole).rlike(r"(^|/)\.\.?(/|$)")
    return F.when(dotted, F.concat(F.regexp_extract(whole, r"(?s)^(.*?://[^/?#]*)", 1), F.lit("/"), walked, rest)).otherwise(whole)


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` of every canonical link and refresh redirect that a page's html declares."""
    html = F.col("html")
    quoted = r"""(?:"([^"]*)"|'([^']*)'|([^"'\s>]+))"""

    def declared(pattern):
        return F.concat(*[F.regexp_extract(html, pattern, k) for k in (1, 2, 3)])

    canonical = declared(r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*""" + quoted)
    refresh = F.regexp_extract(
        html, r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1
    )
    declares = html.rlike("(?i)canonical|http-equiv")
    targets = pages.where(declares & F.col("url").contains("://")).select("url", F.explode(F.array(canonical, refresh)).alias("target"))
    return targets.where("trim(target) != ''").select("url", resolved(F.col("target"), F.col("url")).alias("target"))


def _rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``; NULL if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_verdicts(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` lists ``(allow or block, domain, start of the path)``; a rule
    fits the domain and its subdomains, and the longest fitting one decides.
    Pages that no rule fits take the decision of their aliases, allow before
    block, and are allowed if there is none.  Aliases come from the pages' own
    canonical links and refresh redirects, from ``redirects`` (``url, target``)
    if given, and from urls with the same ``address``.  A NULL url has an empty
    host and path and no alias.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")).select(
        "page_id", "host", "path", address(url).alias("address"), _rule(F.col("host"), F.col("path"), rules).alias("own")
    )
    links = page_links(pages.select("url", "html"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = links.select(address(url).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "address")

    # Rules decide linked addresses that are no page themselves, such as a redirect's blocked target.
    host, path = F.regexp_extract("address", r"(?s)^([^/?]*)", 1), F.regexp_extract("address", r"(?s)^[^/?]*([^?]*)", 1)
    linked = groups.select("address", _rule(host, F.concat(path, F.lit("/")), rules)["verdict"].alias("verdict"))
    decided = judged.select("address", "own.verdict").unionByName(linked).where("verdict IS NOT NULL AND address IS NOT NULL")
    decided = decided.groupBy("address").agg(F.min("verdict").alias("verdict"))
    group = F.coalesce("component", "address")
    spread = stored(
        decided.join(groups, "address", "left").groupBy(group.alias("group")).agg(F.min("verdict").alias("alias_verdict"))
    )
    return (
        judged.join(groups, "address", "left").withColumn("group", group).join(spread, "group", "left")
        .select("page_id", "host", "path", "own.rule",
                F.coalesce("own.verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"))
    )
