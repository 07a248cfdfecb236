"""URL filter: site rules first, then pattern rules found through their rarest token.

A pattern rule can only match a URL that holds every whole token written in the rule. Each
rule is therefore filed under the one of its tokens that the fewest URLs hold, and a URL's
own tokens fetch the few rules worth trying; only those run their regular expression.

Patterns are written as in common blocking lists: ``*`` stands for any characters, ``^``
for a separator or the end, and a leading ``||`` for the start of the host or of one of
its parent domains.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.common import bounded_broadcast

# Host and path prefix with the verdict for the pages below them; the longest fitting wins.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Sites and pages that carry advertising or spam instead of prose.
BLOCK_PATTERNS = [
    "||cheap-pills.", "||spam-farm.", "||online-casino.", "||free-casino.", "||payday-loans.",
    "||replica-watches.", "||adult-cams.", "||link-exchange.", "||essay-mill.",
    "/doorway/*.html^", "/cgi-bin/redirect^", "/wp-login.php^", "/affiliate/*?ref=",
]


def pattern_regex(pattern: str) -> str:
    """The regular expression, for lower-case URLs, of one pattern rule."""
    start = ""
    if pattern.startswith("||"):
        start, pattern = r"^[a-z][a-z0-9+.-]*://([^/?#]*\.)?", pattern[2:]
    body = "".join({"*": ".*", "^": "([^a-z0-9_.%-]|$)"}.get(c, re.escape(c)) for c in pattern.lower())
    return f"(?s){start}{body}"


def pattern_tokens(pattern: str) -> list[str]:
    """Tokens that every matching URL holds whole: letters and digits with other
    characters, but no wildcard, on both sides."""
    framed = pattern.lower().replace("||", "/", 1) if pattern.startswith("||") else f"*{pattern.lower()}*"
    return sorted(set(re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*]|$)", framed)))


def _url_tokens():
    """Different tokens of a URL, and the empty one, under which rules without a token of
    their own are filed."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower("url"), "[^a-z0-9]+")))


def blocked_urls(urls: DataFrame, patterns: list[str]) -> DataFrame:
    """The different values of ``url`` that match a pattern rule, with the first such rule
    in alphabetical order as ``pattern``. Nulls match nothing."""
    spark = urls.sparkSession
    urls = urls.where("url is not null").select("url")
    tokens = {p: pattern_tokens(p) for p in set(patterns)}
    rule_tokens = spark.createDataFrame([(t,) for t in {t for own in tokens.values() for t in own}], "token string")
    held = urls.select(F.explode(_url_tokens()).alias("token"))
    # At most one count per token written in the rules comes back.
    counts = {r["token"]: r["n"] for r in held.join(bounded_broadcast(rule_tokens), "token")
              .groupBy("token").agg(F.count("*").alias("n")).collect()}
    index = [(min(own, key=lambda t: (counts.get(t, 0), t), default=""), p, pattern_regex(p))
             for p, own in tokens.items()]
    index = bounded_broadcast(spark.createDataFrame(index, "token string, pattern string, regex string"))
    return (urls.select("url", F.explode(_url_tokens()).alias("token")).join(index, "token")
            .where(F.regexp_like(F.lower("url"), F.col("regex")))
            .groupBy("url").agg(F.min("pattern").alias("pattern")))


def judge_urls(pages: DataFrame, site_rules: dict[str, str] = SITE_RULES,
               patterns: list[str] = BLOCK_PATTERNS) -> DataFrame:
    """Verdict for every row of ``pages`` by its ``url``.

    Returns ``page_id``, ``host`` (A-Z lower-cased), ``path``, the site ``rule`` that fits or
    null, the ``pattern`` that matches or null, and ``verdict``: that of the site rule, else
    ``block`` if a pattern matches, else ``allow``. A site rule fits its host and all hosts
    below it if the path begins with the rule's. A null URL, or one without ``://``, has an
    empty host and path and fits no site rule. Repeated rows get equal verdicts; other
    columns are ignored.
    """
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    rows = pages.select("page_id", "url", F.coalesce(rest, F.lit("")).alias("rest"))
    rows = rows.withColumn("raw", F.regexp_extract("rest", "^[^/?#]*", 0))
    rows = rows.select(
        "page_id", "url",
        F.translate("raw", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(F.expr("substring(rest, length(raw) + 1)"), "^[^?#]*", 0).alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(site_rules, key=len):
        host, slash, path = name.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                & F.col("path").startswith(slash + path))
        rule = F.when(fits, name).otherwise(rule)
        verdict = F.when(fits, site_rules[name]).otherwise(verdict)
    matched = blocked_urls(pages, patterns)
    return (rows.join(matched, "url", "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("pattern").isNotNull(), "block"), F.lit("allow"))
                    .alias("verdict"), "pattern"))
