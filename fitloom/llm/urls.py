"""URL filtering by pattern rules that are indexed by their rarest word.

A rule is a regular expression over ``host + path`` together with the words
that every match must contain.  Running each rule on each URL would cost
rules x URLs, so a rule is filed under the one of its words that the fewest
URLs contain.  The words of a URL then fetch the few rules that could match,
and only those expressions run.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.tables import read_table

#: Rule lists up to this length are broadcast; longer ones are joined by a shuffle.
BROADCAST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """``action`` ("allow" or "block") for URLs whose host and path match.

    ``words`` are lower-case alphanumeric words that stand whole in every
    match.  Site rules outrank general patterns; among equals the longer
    ``name`` wins, then "block", then the greater name.
    """

    name: str
    action: str
    pattern: str
    words: tuple[str, ...]
    site: bool = False


def site_rule(action: str, host: str, path: str = "/") -> UrlRule:
    """A rule for ``host`` with all its subdomains, and paths starting with ``path``."""
    words = re.findall(r"[a-z0-9]+", host.lower())
    in_path = re.findall(r"[a-z0-9]+", path.lower())
    if re.search(r"[a-z0-9]$", path.lower()):
        in_path = in_path[:-1]  # the last word may go on in the URL
    quoted = r"^(?:[^/]*\.)?" + re.escape(host.lower()) + re.escape(path)
    return UrlRule(host.lower() + path, action, quoted, tuple(dict.fromkeys(words + in_path)), True)


#: Allowed and blocked parts of the crawled sites.
SITE_RULES = (
    site_rule("allow", "org"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)

#: Pages that hold no prose, whatever the site.
PAGE_RULES = tuple(
    UrlRule(f"/{word}/", "block", rf"/{word}(?:/|$)", (word,))
    for word in ("login", "signup", "cart", "checkout", "adserver")
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, split, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, split, 2), F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to every row.

    ``rule`` names the site rule that decided, ``pattern`` the general one;
    at most one is set, and a URL that nothing matches is allowed.  Null
    URLs and URLs without ``://`` have an empty host and path and are
    allowed.  Repeated rows are judged alike and all kept; columns of those
    five names are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    parted = pages.drop("host", "path", "rule", "pattern", "verdict").withColumns({"host": host, "path": path})
    if not rules:
        return parted.withColumns({"rule": F.lit(None).cast("string"), "pattern": F.lit(None).cast("string"),
                                   "verdict": F.lit("allow")})

    def sized(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if len(rules) <= BROADCAST_RULES else df

    # Copies of an address are judged once.
    places = parted.select("host", "path").distinct()
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))
    worded = places.select("host", "path", F.explode(tokens).alias("word"))
    known = spark.createDataFrame(
        [(r.name, r.action, r.pattern, w, r.site) for r in dict.fromkeys(rules) for w in r.words],
        "name string, action string, expression string, word string, site boolean",
    )
    used = worded.join(sized(known.select("word").distinct()), "word", "left_semi")
    frequency = used.groupBy("word").agg(F.count(F.lit(1)).alias("urls"))
    filed = (
        known.join(frequency, "word", "left")
        .groupBy("name", "action", "expression", "site")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word"))["word"].alias("word"))
    )
    matches = worded.join(sized(filed), "word").where(F.expr("rlike(concat(host, path), expression)"))
    rank = F.struct("site", F.length("name").alias("long"), (F.col("action") == "block").alias("blocks"), "name")
    best = matches.groupBy("host", "path").agg(F.max(rank).alias("_best"))
    chosen = F.col("_best")
    return (
        parted.join(best, ["host", "path"], "left")
        .withColumns({
            "rule": F.when(chosen["site"], chosen["name"]),
            "pattern": F.when(~chosen["site"], chosen["name"]),
            "verdict": F.when(chosen["blocks"], "block").otherwise("allow"),
        })
        .drop("_best")
    )


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and the rule that says so."""
    pages = read_table(spark, base, "pages", ["page_id", "url"])
    judged = filter_urls(pages, SITE_RULES + PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")
