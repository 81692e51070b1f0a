"""Allow and block decisions for web addresses, shared among addresses that lead to the same page."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.graph import components


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; ASCII letters lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_of(url: Column) -> Column:
    """The address without scheme and fragment, as ``://host/path?query``; ``://`` if it has no host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.lit("://"), host_of(url), rest), F.lit("://"))


def resolved(url: Column, target: Column) -> Column:
    """The address that a link to ``target`` on the page ``url`` leads to, as a browser reads it."""
    site, path = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), path_of(url)
    folder = F.concat(F.regexp_extract(path, r"(?s)^(.*)/", 1), F.lit("/"))
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, target))
        .when(F.startswith(target, F.lit("?")), F.concat(site, path, target))
        .when(F.startswith(target, F.lit("#")), url)
        .otherwise(F.concat(site, folder, target))
    )
    steps = F.aggregate(
        F.split(path_of(full), "/"),
        F.array().cast("array<string>"),
        lambda held, step: F.when(step == "..", F.slice(held, 1, F.greatest(F.size(held) - 1, F.lit(1)))).when(step == ".", held).otherwise(F.concat(held, F.array(step))),
    )
    plain = F.concat(F.array_join(steps, "/"), F.when(path_of(full).rlike(r"/\.\.?$"), "/").otherwise(""))
    dotted = F.concat(F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), plain, F.regexp_extract(full, r"(?s)^.*?://[^?#]*(.*)", 1))
    return F.when(path_of(full).rlike(r"/\.\.?(/|$)"), dotted).otherwise(full)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the ``rules`` (verdict, host, path) that fits, as a struct of its text and verdict.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  Of two equally long rules an allowing one wins.  The rules become
    one expression; this suits up to some hundred of them.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def page_links(pages: DataFrame) -> DataFrame:
    """Links by which a page names another address as itself: columns ``url``, ``target``.

    These are canonical links and immediate redirects in the page's head.
    Relative targets are resolved against the page's address.
    """
    html = F.col("html")
    canonical = F.regexp_extract(html, r"""(?is)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)(<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)""", 1)
    targets = F.array(
        F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    found = pages.filter(html.rlike(r"(?i)canonical|http-equiv")).select("url", F.explode(targets).alias("target"))
    target = F.regexp_replace("target", "(?i)&amp;", "&")
    return found.filter("target != ''").select("url", resolved(F.col("url"), target).alias("target"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], links: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    A page's own longest rule decides.  A page without a rule is blocked if
    any address it leads to or from, over any number of links, has a blocking
    rule; else it is allowed.  So a block reaches aliases, and an explicit
    allow always stands.  ``links`` has ``url`` and ``target`` (for instance
    a crawler's redirect log); by default they come from the pages' ``html``.
    Rules look at host and path.  Aliases are whole addresses with their query,
    as it often names the page, but without scheme and fragment.  A null
    address, or one without ``://``, has empty host and path, fits no rule and
    has no aliases.
    """
    links = page_links(pages) if links is None else links.select("url", resolved(F.col("url"), F.col("target")).alias("target"))
    edges = links.select(page_of(F.col("url")).alias("a"), page_of(F.col("target")).alias("b")).filter("a != b and a != '://' and b != '://'")
    groups = components(edges)
    own = rule_for(host_of(F.col("id")), path_of(F.col("id")), rules)
    blocked = groups.withColumn("own", own).filter("own.verdict = 'block'").select("component").distinct()
    aliases = groups.join(blocked, "component").select(F.col("id").alias("node"), F.lit(True).alias("blocked"))
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), page_of(F.col("url")).alias("node"))
    judged = judged.withColumn("own", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("own.verdict", F.when(F.col("blocked"), "block"), F.lit("allow"))
    return judged.join(aliases, "node", "left").select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
