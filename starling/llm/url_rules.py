"""Allow and block web pages by rules on their addresses, redirects included.

A rule names a host and the start of a path. It holds for that host and all its
subdomains; of several rules that hold, the longest decides. A page without a rule
takes over a block from its other addresses: redirects and canonical links join
addresses to classes, and one blocked address blocks the class. An address that a
rule allows stays allowed in any class, and what nothing blocks is allowed.

Defined cases: an address that is null or has no ``://`` has an empty host and path
and is allowed; repeated rows get equal verdicts; links that lead nowhere are left
out; empty tables give empty results. Other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import kept_table
from starling.llm.components import components

SCHEME = r"(?s)^.*?://"
#: What may hold markup that isn't the page's own, and the body, in which links have no say.
NOT_HEAD = r"(?is)<!--.*?(?:-->|$)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|$)"
BODY = r"(?is)<body\b.*$"
TAG = r"""(?is)<(?:link|meta)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
#: The address in a refresh such as ``0; url='/home'``.
REFRESH = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+?)["']?\s*$"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#``, in lower case, and
    what follows it up to ``?`` or ``#``."""
    parts = SCHEME + r"([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, parts, 2)


def address(url: Column) -> Column:
    """What tells pages apart: host, path and query. Null without ``://``."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, SCHEME + r"[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host, F.when(path == "", "/").otherwise(path), query))


def decide(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule for every distinct ``host`` and ``path`` of ``pages`` that has one:
    ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule is found
    by equality, not by trying all: for each combination of labels in the host and
    characters in the path that rules have (few, however many rules there are), the
    end of the host and the start of the path are looked up.
    """
    labels, size = F.size(F.split("host", r"\.")), F.length("path")
    known = rules.select("verdict", F.concat("host", "path").alias("rule"), labels.alias("labels"), size.alias("size"))
    shapes = sorted((row.labels, row.size) for row in known.select("labels", "size").distinct().collect())
    starts = [
        F.struct(F.lit(n).alias("labels"), F.lit(m).alias("size"), F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)).alias("rule"))
        for n, m in shapes
    ]
    places = pages.select("host", "path").distinct()
    if not starts:
        return places.limit(0).select("host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict"))
    fitting = places.select("host", "path", F.inline(F.array(*starts))).join(known, ["labels", "size", "rule"])
    longest = F.struct(F.length("rule"), "labels", F.col("verdict") == "allow")
    return fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), longest).alias("best")).select("host", "path", "best.*")


def _attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.concat(*[F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)])


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of the canonical link and the immediate redirect that the
    head of a page's ``html`` may name. Relative targets are completed."""
    named = pages.filter(F.col("html").rlike(r"(?i)canonical|refresh") & F.col("url").contains("://"))
    head = F.regexp_replace(F.regexp_replace("html", NOT_HEAD, " "), BODY, "")
    tags = named.select("url", F.explode(F.regexp_extract_all(head, F.lit(TAG), F.lit(0))).alias("tag"))
    target = F.when(_attribute(F.col("tag"), "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"), _attribute(F.col("tag"), "href")).when(
        F.trim(F.lower(_attribute(F.col("tag"), "http-equiv"))) == "refresh", F.regexp_extract(_attribute(F.col("tag"), "content"), REFRESH, 1)
    )
    found = tags.select("url", F.trim(F.replace(target, F.lit("&amp;"), F.lit("&"))).alias("target")).filter("target != ''")
    scheme, site, folder = (F.regexp_extract("url", pattern, 0) for pattern in (r"^[^:]*:", r"(?s)^.*?://[^/?#]*", r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?"))
    whole = (
        F.when(F.col("target").rlike(r"^[A-Za-z][\w+.-]*:"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
        .when(F.col("target").rlike(r"^[?#]"), F.concat(F.regexp_extract("url", r"^[^?#]*", 0), "target"))
        .otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), "target"))
    )
    return found.select("url", whole.alias("target"))


def blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``address`` of everything that ``links`` (``url``, ``target``) join to an
    address which a rule blocks, however many links lie between."""
    ends = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    classes = components(ends.filter("a != b")).withColumnRenamed("node", "address")
    host, path = host_and_path(F.concat(F.lit("://"), "address"))
    places = classes.withColumns({"host": host, "path": path})
    blocked = places.join(decide(places, rules).filter("verdict = 'block'"), ["host", "path"]).select("component").distinct()
    return classes.join(blocked, "component", "left_semi").select("address")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none holds) and ``verdict`` of
    every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``redirects`` (``url``, ``target``) may add those that a crawler has followed.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    aliases = blocked_aliases(kept_table(links, "page-links"), rules).withColumn("alias", F.lit("block"))
    host, path = host_and_path(F.col("url"))
    own = pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address"))
    judged = own.join(decide(own, rules), ["host", "path"], "left").join(aliases, "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "alias", F.lit("allow")).alias("verdict"))
