"""Allow and block lists over URLs, matched through hashed host and path expressions.

A rule names a host and the start of a path. It fits the host itself and all
its subdomains when the URL's path starts with the rule's. Every distinct URL
is expanded into expressions: each suffix of its host (at dots) joined with
each start of its path that ends in a slash. A rule has one such expression,
its host and its path up to the last slash. URLs and rules meet in an
equi-join on the first bytes of the expressions' digests; the whole digests
and the rest of the rule's path are compared after it. Work grows with the
depth of a URL, never with the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.staging import ascii_lower, read, staged

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Hexadecimal digits of the digests that URLs and rules are joined on.
PREFIX_DIGITS = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, url,
           coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
)
SELECT page_id, host, path,
       (SELECT max_by(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host))
          AND starts_with(path, rule_path)) AS rule,
       coalesce((SELECT max_by(verdict, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host))
          AND starts_with(path, rule_path)), 'allow') AS verdict
FROM parts
"""


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, lower-cased; empty without ://."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def matching_rules(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict of every distinct value of ``url`` that some rule fits.

    ``rules`` has host, path and verdict. The longest fitting rule wins, then
    the one with the longer host; of two rules with the same host and path,
    the verdict other than ``default`` wins. URLs that are null, lack :// or
    fit no rule have no row. Rules with a null part fit nothing.
    """
    rules = (rules.select("host", "path", "verdict").dropna()
             .select(F.concat("host", "path").alias("rule"), "verdict",
                     F.length("host").alias("host_length"), F.col("path").alias("rule_path"),
                     ascii_lower(F.col("host")).alias("rule_host")))
    # The deepest rule bounds how many expressions a URL needs.
    labels, slashes = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))),
        F.max(F.length(F.regexp_replace("rule_path", "[^/]", "")))).first()
    keyed = rules.withColumn("digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256))
    host, path = F.col("host_parts"), F.col("path_parts")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(host), F.lit(labels or 1))),
        lambda i: F.array_join(F.slice(host, -i, i), "."))
    starts = F.transform(
        F.sequence(F.lit(0), F.least(F.size(path) - 1, F.lit(slashes or 0))),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(path, 1, i), "/"), F.lit("/"))))
    expressions = (urls.select("url").filter(F.col("url").contains("://")).distinct()
                   .select("url", url_host(F.col("url")).alias("url_host"), url_path(F.col("url")).alias("url_path"))
                   .withColumn("host_parts", F.split("url_host", r"\."))
                   .withColumn("path_parts", F.split("url_path", "/"))
                   .select("url", "url_path", F.explode_outer(suffixes).alias("suffix"), starts.alias("starts"))
                   .select("url", "url_path", "suffix", F.explode_outer("starts").alias("start"))
                   .select("url", "url_path", F.sha2(F.concat("suffix", "start"), 256).alias("digest")))
    short = F.substring("digest", 1, PREFIX_DIGITS)
    met = (expressions.withColumn("short", short).alias("u")
           .join(keyed.withColumn("short", short).alias("r"), "short")
           .filter((F.col("u.digest") == F.col("r.digest")) & F.col("url_path").startswith(F.col("rule_path"))))
    best = F.max(F.struct(F.length("rule").alias("length"), "host_length",
                          (F.col("verdict") != default).alias("strict"), "rule", "verdict"))
    return met.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    A URL that fits no rule, is null or lacks :// has a null rule and the
    ``default`` verdict. Repeated rows are judged alike, and other columns of
    ``pages`` play no part.
    """
    # Stored before the join, whose shuffle can then be split at a very common URL.
    matched = staged(matching_rules(pages, rules, default), "matched-urls")
    pages, whole = pages.select("page_id", "url"), F.coalesce(F.col("url").contains("://"), F.lit(False))
    odd = pages.filter(~whole).select("page_id", "url", F.lit(None).cast("string").alias("rule"),
                                      F.lit(None).cast("string").alias("verdict"))
    return (pages.filter(whole).join(matched, "url", "left").select("page_id", "url", "rule", "verdict").unionByName(odd)
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, root, "pages"), rules)
