"""URL filters whose decisions reach all aliases of a page.

A page is reached under several addresses: redirects lead from one to another, and pages
name a canonical address.  Connected components over these links are the pages behind the
addresses.  A blocked address blocks its aliases; an explicit allow takes precedence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import pieces
from rillet.llm.components import connected_components
from rillet.llm.tables import keep, read

#: (verdict, host, start of the path); a rule holds for the host and its subdomains.
RULES = (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tags that can name another address; comments and texts that hold no tags are passed over whole.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1|\Z)|<(link|meta|base)(?=[\s/>])", re.IGNORECASE | re.DOTALL
)
ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
REFRESH = re.compile(r"""\s*[\d.]*\s*[;,]?\s*(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|(.*))""", re.IGNORECASE | re.DOTALL)
ADDRESS = re.compile(r"[a-z][a-z0-9+.-]*://", re.IGNORECASE)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without ``://``."""
    found = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(found > 0, F.substring(url, found + 3, F.char_length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def usual_address(url: Column) -> Column:
    """Where servers usually redirect a URL: no scheme, ``www.``, fragment, closing slash or ``.html``.

    The query stays, because it often names the page.
    """
    host, path = host_and_path(url)
    host = F.regexp_replace(host, r"^(www|m)\.", "")
    usual = F.concat(host, F.regexp_replace(path, r"(/index)?(\.html?)?/*$", ""), F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1))
    return F.when(host != "", usual).otherwise("")


def named_addresses(url: str, html: str) -> list[str]:
    """The full addresses that a page names as canonical or forwards to."""
    base, targets, at = None, [], 0
    while tag := TAG.search(html, at):
        at, values = tag.end(), {}
        while tag[2] and (found := ATTRIBUTE.match(html, at)):
            at = found.end()
            values.setdefault(found[1].lower(), unescape(found[2] or found[3] or found[4] or "").strip())
        kind = (tag[2] or "").lower()
        if kind == "base" and base is None:
            base = values.get("href")
        elif kind == "link" and "canonical" in values.get("rel", "").lower().split():
            targets.append(values.get("href"))
        elif kind == "meta" and values.get("http-equiv", "").lower() == "refresh":
            forward = REFRESH.match(values.get("content", ""))
            targets.append((forward[1] or forward[2] or forward[3] or "").strip())
    full = []
    for target in filter(None, targets):
        try:
            full.append(urljoin(urljoin(url, base or ""), target))
        except ValueError:  # Not an address, such as http://[x
            continue
    return [t for t in full if ADDRESS.match(t)]


def named_links(pages: DataFrame) -> DataFrame:
    """(url, target) for every address that a page names as canonical or forwards to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            both = zip(batch.column("url").to_pylist(), batch.column("html").to_pylist())
            found = [(url, target) for url, html in both for target in named_addresses(url, html)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["url", "target"])

    naming = pages.where(F.col("url").contains("://") & F.col("html").rlike("(?i)canonical|http-equiv"))
    return naming.select("url", "html").mapInArrow(run, "url string, target string")


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses with the usual address of their page.

    Each URL stands with its own usual address and with that of every page it names or
    forwards to.  The named addresses stand in ``a`` too, whether they were crawled or not.
    """
    usual = pages.select(F.col("url").alias("a"), usual_address(F.col("url")).alias("b"))
    named = named_links(pages).select(F.explode(F.array("url", "target")).alias("a"), usual_address(F.col("target")).alias("b"))
    return usual.unionByName(named).where("b <> ''")


def own_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page; ``links`` are those of ``alias_links``.

    A page's own longest rule decides.  A page without one is blocked if an alias is blocked
    by a rule and none is explicitly allowed, and allowed otherwise.  Rules hold for all
    aliases, also for those that are not among the pages.  Null URLs and those
    without ``://`` have no host, no alias and are allowed.  Repeated rows are judged alike,
    other columns are ignored, and empty input gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = keep(rows.withColumn("own", own_rule(F.col("host"), F.col("path"), rules)), "judged-urls")
    links = keep(links, "alias-links")
    groups = connected_components(links)
    # Only ``a`` holds addresses as written; the usual ones in ``b`` lack parts that rules look at.
    aliases = links.select(F.col("a").alias("url")).distinct().join(groups, F.col("url") == F.col("node"))
    aliases = keep(aliases.select("url", "component", own_rule(*host_and_path(F.col("url")), rules)["verdict"].alias("own")), "url-aliases")
    decided = aliases.where("own IS NOT NULL").groupBy("component").agg(F.min("own").alias("spread"))
    spread = aliases.join(decided, "component").select("url", "spread")
    return rows.join(spread, "url", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "spread", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on hosts and paths that also hold for its aliases."""
    pages = read(spark, data_dir, "pages")
    return judge(pages, alias_links(pages))
