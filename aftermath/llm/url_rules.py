"""Allow and block pages by address rules, and pass block decisions on to other addresses of a page.

A blocked page comes back under other addresses: redirects, canonical links, tracking parameters.  Addresses that lead to one another
are one component of a graph.  When a rule blocks one of them, fetched or not, all are blocked, but for those that an allow
rule fits: it always takes precedence, and protects only the addresses it fits.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.llm.components import connected_components
from aftermath.llm.staging import saved

# Parameters that tell where a visitor came from and don't change the page.
TRACKING = ("utm_[a-z_]+", "fbclid", "gclid", "dclid", "msclkid", "mc_cid", "mc_eid", "igshid")
_ATTRIBUTE = r"""\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """One form for addresses that name the same page: no scheme, ``www.``, fragment, tracking parameters or last slash."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(?i)(^|&)({'|'.join(TRACKING)})(=[^&]*)?(?=&|$)", ""), "^&", "")
    place = F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), "/$", ""))
    return F.concat_ws("?", place, F.nullif(query, F.lit("")))


def full_address(url: Column, target: Column) -> Column:
    """Where a link on the page ``url`` leads: relative targets are resolved, ``.`` and ``..`` included."""
    root = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(F.regexp_extract(path_of(url), r"(?s)^(.*)/", 1), F.lit("/"))
    path = F.when(target.startswith("/"), target).otherwise(F.concat(folder, target))
    plain, rest = F.regexp_extract(path, r"(?s)^[^?#]*", 0), F.regexp_extract(path, r"(?s)[?#].*$", 0)
    parts = F.split(F.regexp_replace(plain, r"(/\.\.?)$", "$1/"), "/")
    step = lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    resolved = F.concat(root, F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/"), rest)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(target.rlike(r"^[?#]"), F.concat(root, path_of(url), target))
        .otherwise(resolved)
    )


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(url, target)`` for each canonical link and each redirect that a page declares, as full addresses."""
    html, url = F.col(html_column), F.col(url_column)
    tag = F.when(html.ilike("%canonical%"), F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0))
    refresh = F.when(html.ilike("%http-equiv%"), F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0))
    targets = F.array(F.regexp_extract(tag, r"(?is)\bhref" + _ATTRIBUTE, 1), F.regexp_extract(refresh, r"(?is)\burl" + _ATTRIBUTE, 1))
    return _full_links(pages.select(url.alias("url"), F.explode(targets).alias("target")))


def _full_links(links: DataFrame) -> DataFrame:
    links = links.where("url LIKE '%://%' AND target <> ''")
    return links.select("url", full_address(F.col("url"), F.col("target")).alias("target")).where("target LIKE '%://%'")


def judge_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The verdict on every page.

    ``rules``: ``rule`` (host and path, like ``example.com/de/``) and ``verdict`` (``allow`` or ``block``).  A rule fits its
    host and all subdomains when the url's path starts with the rule's; the longest wins, and of equal ones ``allow``.
    ``redirects``: further ``(url, target)`` links, such as a crawler's log.

    Returns one row a page: its id, ``host``, ``path``, ``rule`` (null when none fits) and ``verdict``: the rule's; else that
    ``block`` if a rule blocks another address of the page, fetched or not; else ``allow``.  Null urls and texts without
    ``://`` have an empty host and path and are allowed.  Repeated rows stay; other columns are ignored; an empty
    table gives an empty one.
    """
    url = F.col("url")
    links = page_links(pages, url_column, html_column)
    if redirects is not None:
        links = links.unionByName(_full_links(redirects.select("url", "target")))
    links = saved(links.distinct())
    linked_to = links.select(F.explode(F.array("url", "target")).alias("url"))
    places = pages.select(F.col(url_column).alias("url")).where("url LIKE '%://%'").unionByName(linked_to).distinct()
    places = places.select("url", host_of(url).alias("host"), path_of(url).alias("path"), F.xxhash64(plain_address(url)).alias("address"))
    labels = F.split("host", r"\.")
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    rule_host, rule_path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    known = rules.select("rule", F.col("verdict").alias("own"), rule_host.alias("suffix"), rule_path.alias("start"))
    order = F.struct(F.length("rule"), F.col("own") == "allow", "rule", "own")
    fits = places.select("url", "path", suffix.alias("suffix")).join(known, "suffix").where(F.col("path").startswith(F.col("start")))
    best = fits.groupBy("url").agg(F.max(order).alias("best")).select("url", "best.rule", "best.own")
    judged = saved(places.join(best, "url", "left"))

    links = links.select(F.xxhash64(plain_address(F.col("url"))).alias("a"), F.xxhash64(plain_address(F.col("target"))).alias("b"))
    linked = connected_components(links).withColumnRenamed("node", "address")
    grouped = saved(judged.select("url", "address", "own").join(linked, "address", "left").withColumn("page", F.coalesce("component", "address")))
    passed_on = grouped.where("own = 'block'").select("page", F.lit("block").alias("other")).distinct()
    others = grouped.join(passed_on, "page").select("url", "other")

    verdicts = judged.join(others, "url", "left").select("url", "rule", F.coalesce("own", "other").alias("verdict"))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    out = rows.join(verdicts, "url", "left")
    return out.select(F.col("id").alias(id_column), host_of(url).alias("host"), path_of(url).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
