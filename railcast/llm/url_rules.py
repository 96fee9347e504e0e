"""Allow and block rules for URLs, written with DataFrame functions only.

A rule is a host followed by a path prefix, such as ``example.com/de/``.  It is
indexed by the one of its literal tokens that the URLs at hand use least.  The
tokens of a URL fetch the few rules that can fit, and only those are tested
with their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN_GAP = r"[./?=&_%:@~+,;-]+"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(rule: str) -> list[str]:
    """Tokens that every URL fitting the rule has in full; the end of an open path prefix is not one."""
    closed = rule if "/" not in rule or re.search(_TOKEN_GAP + "$", rule) else re.sub(r"[^./?=&_%:@~+,;-]+$", "", rule)
    return [token for token in re.split(_TOKEN_GAP, closed) if token]


def _rule_table(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    entries = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(verdict).alias("rule_verdict"),
            F.lit(r"(?s)^(?:[^/]*\.)?" + re.sub(r"([^\w/])", r"\\\1", rule) + ("" if "/" in rule else "(?:/|$)")).alias("pattern"),
            F.lit(token).alias("token"),
        )
        for rule, verdict in rules.items()
        for token in _tokens(rule)
    ]
    return pages.sparkSession.range(1).select(F.inline(F.array(*entries)))


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` maps ``host/path`` strings to verdicts.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's; a rule without a
    path, such as ``localhost``, fits the whole host.  One row per
    input row: ``page_id``, ``host``, ``path``, ``rule`` (null where none fits)
    and ``verdict`` (``default`` where none fits).  A null URL, or one without
    ``://``, has an empty host and path and fits no rule.  Null and repeated ids
    are kept as they are.
    """
    url = pages[url_column].cast("string")
    judged = pages.select(pages[id_column].alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    site = F.concat("host", "path")
    sites = judged.filter("host != ''").select("host", "path").distinct()
    tokens = sites.select("host", "path", F.explode(F.array_distinct(F.split(site, _TOKEN_GAP))).alias("token"))
    entries = _rule_table(pages, rules)
    uses = tokens.join(entries.select("token").distinct(), "token").groupBy("token").count()
    rarest = F.min_by(F.struct("token", "pattern", "rule_verdict"), F.struct(F.coalesce("count", F.lit(0)), "token"))
    index = entries.join(uses, "token", "left").groupBy("rule").agg(rarest.alias("entry")).select("rule", "entry.*")
    fitting = tokens.join(index, "token").filter(F.expr("concat(host, path) rlike pattern"))
    best = fitting.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), "rule")).alias("best")
    )
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )
