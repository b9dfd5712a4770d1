"""Allow and block rules on URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and a path. It fits a URL when the URL's host is the
rule's or a subdomain of it and the URL's path starts with the rule's path.
Of the rules that fit, the one with the longest host and path wins; on equal
length the longer host, then `block` before `allow`.

Each URL is expanded into the host suffixes and path prefixes that rules of
the given shapes could name (a shape is a number of host labels and a path
length), the expansions meet the rules on the first hex digits of their
SHA-256, and the full digest confirms the match. Neither the rules nor the
URLs of one host are gathered in one place.

A URL that is null or has no `://` has an empty host and path and no rule; it
gets the default verdict, as does a URL that no rule fits. Equal URLs are
judged once and repeated rows all get the result. Empty tables of URLs or
rules are fine. Other columns are not read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.sources.tables import table

ALLOW, BLOCK = "allow", "block"

# Hex digits of the digest that the equi-join compares.
SHORT_PREFIX = 8

# Verdict, host and path of the rules applied to the `pages` table.
PAGE_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule list as a DataFrame with columns verdict, host and path."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
            for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: str | Column) -> Column:
    """The part after the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    """The part after the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expansions(shapes: list[tuple[int, int]]) -> Column:
    """The host-suffix and path-prefix expressions of a URL, one per shape that it can fill."""
    labels = F.size(F.split("host", r"\."))
    kinds = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(size).alias("size"))
                      for n, size in shapes])
    fitting = F.filter(kinds, lambda k: (k["labels"] <= labels)
                       & (k["size"] <= F.length("path")) & (F.col("host") != ""))
    return F.transform(fitting, lambda k: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -k["labels"]),
        F.call_function("left", F.col("path"), k["size"])))


def filter_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id",
                url_column: str = "url", default: str = ALLOW) -> DataFrame:
    """Per row of `urls`: its id, host, path, the winning rule's text and the verdict."""
    rules = rules.select("verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         F.concat("host", "path").alias("rule"))
    # At most one shape per label count and path length, however many rules there are.
    shapes = [tuple(r) for r in rules.select(F.size(F.split("rule_host", r"\.")),
                                             F.length("rule_path")).distinct().collect()]
    pages = urls.select(F.col(id_column).alias("page_id"), url_host(url_column).alias("host"),
                        url_path(url_column).alias("path"))
    if not shapes:
        return pages.select("*", F.lit(None).cast("string").alias("rule"),
                            F.lit(default).alias("verdict"))
    digest = F.sha2("rule", 256)
    hashed = rules.select("verdict", "rule", "rule_host", digest.alias("rule_digest"),
                          F.substring(digest, 1, SHORT_PREFIX).alias("short"))
    expanded = (pages.select("host", "path", F.explode(_expansions(shapes)).alias("expression"))
                .withColumn("digest", F.sha2("expression", 256))
                .withColumn("short", F.substring("digest", 1, SHORT_PREFIX)))
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == BLOCK)
    winners = (expanded.join(hashed, "short").where(F.col("digest") == F.col("rule_digest"))
               .groupBy("host", "path")
               .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("won"))
               # Keyed anew, so that Spark may split a URL that very many rows share.
               .select(F.sha2(F.concat("host", "path"), 256).alias("location"), "won"))
    return (pages.withColumn("location", F.sha2(F.concat("host", "path"), 256))
            .join(winners, "location", "left")
            .select("page_id", "host", "path", F.col("won.rule").alias("rule"),
                    F.coalesce("won.verdict", F.lit(default)).alias("verdict")))


def judged_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every URL of `pages`."""
    return filter_urls(table(spark, tables_dir, "pages"), rules_table(spark, PAGE_RULES))
