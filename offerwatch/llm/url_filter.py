"""Blocking and allowing pages by host and path rules, at the size of a crawl.

A URL is expanded into the host suffixes and path prefixes that a rule could name. These
expressions meet the rules in an equi-join on a short prefix of their SHA-256 digests; the full
digest and the rule's own path then confirm each meeting, and the longest rule that fits decides.
So the work is a few expressions per URL, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerwatch.llm.common import bind, lower_ascii, read

#: Verdict, host and path of each rule.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Hexadecimal digits of a digest that the join compares.
SHORT = 8


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as a table of verdict, host and path."""
    rows = [F.struct(*[F.lit(x).alias(n) for n, x in zip(("verdict", "host", "path"), r)]) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of `url`; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return lower_ascii(parts[0]), parts[1]


def _folder(path: Column) -> Column:
    """`path` up to its last slash; a rule is filed under this part of its path."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Each suffix of `host` of up to `labels` labels, with each path prefix of up to `depth` slashes."""
    suffixes = bind(
        F.split(host, r"\."),
        lambda parts: F.transform(
            F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
            lambda n: F.array_join(F.slice(parts, -n, n), "."),
        ),
    )
    prefixes = bind(
        F.split(path, "/"),
        lambda parts: F.transform(
            F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(depth))),
            lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
        ),
    )
    pairs = bind(
        prefixes, lambda ends: F.flatten(F.transform(suffixes, lambda s: F.transform(ends, lambda p: F.concat_ws("\n", s, p))))
    )
    return F.transform(pairs, lambda e: F.sha2(e, 256))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """`pages` as one column ``row``, with host, path, the rule that decides and its verdict.

    A rule fits its host and all subdomains where the URL's path starts with the rule's path. Of
    several that fit, the longest wins, then the one with the longer host, then ``block``. URLs
    that no rule fits, null ones included, get the verdict `otherwise` and a null rule. Each input
    row gives one output row. Rules with a null part never fit.
    """
    rules = rules.dropna().distinct().withColumn("host", lower_ascii(F.col("host")))
    size = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    labels, depth = (size[0] or 1, max((size[1] or 1) - 1, 0))
    digest = F.sha2(F.concat_ws("\n", "host", _folder(F.col("path"))), 256)
    rules = rules.select(
        F.substring(digest, 1, SHORT).alias("short"),
        digest.alias("full"),
        F.col("path").alias("rule_path"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.col("verdict").alias("verdict"),
            F.concat("host", "path").alias("rule"),
        ).alias("found"),
    )
    host, path = host_and_path(F.col(url))
    pages = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    # What a URL gets depends on host and path alone, so each pair is looked up once.
    asked = pages.select("host", "path").filter("host != ''").distinct()
    asked = asked.select(
        "host", "path", F.explode(_expressions(F.col("host"), F.col("path"), labels, depth)).alias("expression")
    ).withColumn("short", F.substring("expression", 1, SHORT))
    decided = (
        asked.join(rules, "short")
        .filter((F.col("expression") == F.col("full")) & F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
    )
    return pages.join(decided, ["host", "path"], "left").select(
        "row",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every row of ``pages``."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("row.page_id", "host", "path", "rule", "verdict")
