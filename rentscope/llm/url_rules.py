"""Judging URLs by rules for hosts and paths, with DataFrame functions only.

A rule names a host and the beginning of a path; it fits that host and its subdomains.  Each URL is written out as the
expressions that a rule could name: a suffix of its host, of as many labels as some rule has, and a prefix of its path,
as long as that rule's.  The expressions meet the rules on the first bits of their digests; the whole digests then
confirm each match, and the longest of the rules that fit decides.

A URL that is null or has no ``://`` has an empty host and path.  Only a rule with an empty host fits those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table

#: Rules in use: (host, beginning of the path, verdict).
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Verdict on URLs that no rule fits.
DEFAULT = "allow"

#: Hexadecimal digits of a digest by which expressions and rules are joined.
SHORT = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, without query and fragment."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.regexp_extract(F.substring(url, at + 3, F.length(url)), "(?s)^[^?#]*", 0))
    host = F.regexp_extract(rest, "(?s)^[^/]*", 0)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # No host holds a slash, so the two can't run into each other.
    return F.sha2(F.concat(host, F.lit("//"), path).cast("binary"), 256)


def _labels(host: Column) -> Column:
    return F.when(host == "", 0).otherwise(F.size(F.split(host, r"\.", -1)))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of each distinct ``host`` and ``path`` that a rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of rules of one length, that with the longer host decides; of
    verdicts on one host and path, the smallest.
    """
    host, path = F.col("host"), F.col("path")
    listed = rules.select(_digest(host, path).alias("digest"), F.concat(host, path).alias("rule"), "verdict",
                          F.length(host).alias("host_length"), _labels(host).alias("labels"), F.length(path).alias("path_length"))
    # How many labels and characters rules have: as many pairs as fit into the longest rule, however many rules there are.
    shapes = [tuple(r) for r in listed.select("labels", "path_length").distinct().collect()]

    def expression(labels: int, length: int) -> Column:
        fits = (_labels(host) >= labels) & (F.length(path) >= length)
        suffix = F.substring_index(host, ".", -labels) if labels else F.lit("")
        return F.when(fits, _digest(suffix, F.substring(path, 1, length)))

    written = urls.select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_compact(F.array(*[expression(*s) for s in shapes]).cast("array<string>"))).alias("expression"))
    short = lambda digest: F.substring(digest, 1, SHORT)
    fitting = written.join(listed, (short(F.col("expression")) == short(F.col("digest"))) & (F.col("expression") == F.col("digest")))
    best = F.struct(-F.length("rule"), -F.col("host_length"), F.col("verdict"))
    return fitting.groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), best).alias("best")).select("host", "path", "best.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the deciding one, or null) and ``verdict`` for every row of ``pages``."""
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    return urls.join(matched_rules(urls, rules), ["host", "path"], "left") \
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, and the rule behind it."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
