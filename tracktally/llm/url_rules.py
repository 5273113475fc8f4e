"""URL filters that follow redirects: a block also holds for a page's other addresses.

Rules name a host and a path prefix. Addresses that redirect to each other,
or that name each other as canonical, are aliases; a connected component of
that graph is one page. A page without a rule of its own is blocked if an
alias is blocked, unless an alias is allowed by a rule. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracktally.llm.components import connected_components

#: (verdict, host, path prefix); a rule holds for the host's subdomains too.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.expr("substring(_u, instr(_u, '://') + 3)")).otherwise("")


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``; both empty for a null url or one without ``://``."""
    pages = pages.withColumn("_u", F.coalesce(F.col(url), F.lit(""))).withColumn("_u", _after_scheme(F.col("_u")))
    pages = pages.withColumn("host", F.translate(F.regexp_extract("_u", r"^([^/?#]*)", 1), _UPPER, _LOWER))
    return pages.withColumn("path", F.regexp_extract("_u", r"^[^/?#]*([^?#]*)", 1)).drop("_u")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null. Of equal rules, allow wins."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0]))
    value = lambda r: F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict"))
    fits = lambda r: ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2])
    if not ordered:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    first, *others = ordered
    return reduce(lambda case, r: case.when(fits(r), value(r)), others, F.when(fits(first), value(first)))


def declared_targets(pages: DataFrame) -> DataFrame:
    """``url``, ``target``: the canonical address and the redirect that a page's ``html`` declares, made absolute."""
    canonical = F.regexp_extract("html", r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("html", r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["']?[\d.]*\s*;\s*url=["']?([^"'\s>]+)""", 1)
    found = pages.select("url", F.explode(F.array(canonical, refresh)).alias("t")).where("t <> '' and instr(url, '://') > 0")
    site = F.regexp_extract("url", r"^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    folder = F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))
    target = (
        F.when(F.instr("t", "://") > 0, F.col("t"))
        .when(F.col("t").startswith("//"), F.concat(F.lit("http:"), "t"))
        .when(F.col("t").startswith("/"), F.concat(site, "t"))
        .otherwise(F.concat(folder, "t"))
    )
    return found.select("url", target.alias("target"))


def plain_targets(pages: DataFrame) -> DataFrame:
    """``url``, ``target``: the address without mobile or ``www`` host, query, fragment, ``.html`` and end slash."""
    pages = with_host_and_path(pages.select("url")).where("host <> ''")
    host = F.regexp_replace("host", r"^(www|m)\.(?=[^.]+\.[^.]+)", "")
    return pages.select("url", F.concat(F.lit("http://"), host, F.regexp_replace("path", r"(\.html?|/+)$", "")).alias("target"))


def _node(url: str) -> Column:
    """An address is its host, path and query, whatever the scheme and fragment."""
    return F.xxhash64("host", F.regexp_replace(F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1), r"/$", ""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, links: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``links`` are further redirects as (``url``, ``target``), such as a crawl
    log. Aliases also come from what pages declare and from the usual variants
    of an address. A page's own rule decides; without one, an allowed alias
    allows it, else a blocked alias blocks it, else it is allowed. A url that
    is null or has no ``://`` has no host, rule or alias and is allowed.
    Repeated rows are judged alike.
    """
    edges = declared_targets(pages).union(plain_targets(pages))
    if links is not None:
        edges = edges.union(links.select("url", "target"))
    ends = []
    for end in ("url", "target"):
        ends.append(lambda e, end=end: with_host_and_path(e, end).withColumn(f"_{end}", _node(end)).withColumn(f"_{end}_rule", matching_rule(F.col("host"), F.col("path"), rules)["verdict"]).drop("host", "path"))
    edges = ends[1](ends[0](edges)).select("_url", "_target", "_url_rule", "_target_rule").distinct().checkpoint()
    groups = connected_components(edges.where("_url <> _target"), "_url", "_target")
    ruled = edges.select(F.explode(F.array(F.struct(F.col("_url").alias("node"), F.col("_url_rule").alias("v")), F.struct(F.col("_target").alias("node"), F.col("_target_rule").alias("v")))).alias("e")).select("e.*")
    ruled = ruled.where("v is not null").distinct()
    verdicts = ruled.join(groups, "node").groupBy("component").agg(F.min("v").alias("alias_verdict"))  # allow comes before block
    aliases = groups.join(verdicts, "component").select("node", "alias_verdict")

    out = with_host_and_path(pages.select("page_id", "url")).withColumn("node", _node("url"))
    out = out.withColumn("r", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "node", "left")
    verdict = F.coalesce("r.verdict", F.when(F.col("host") != "", F.col("alias_verdict")), F.lit("allow"))
    return out.select("page_id", "host", "path", F.col("r.rule").alias("rule"), verdict.alias("verdict"))
