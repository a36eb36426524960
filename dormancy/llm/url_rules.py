"""Allow and block rules for URLs, looked up by hashes of host suffixes and path prefixes.

A rule holds for a host with all its subdomains and for paths that start with
the rule's.  Each URL is expanded into every host suffix and path prefix that a
rule could name; these meet the rules on a short hash prefix, and full digests
confirm the match.  The longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.corpus import read_table

SHORT = 8
DEFAULT_VERDICT = "allow"
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to a ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct ``host, path``: adds ``rule`` and ``verdict``.

    ``rules`` has ``host, path, verdict``.  Of several fitting rules the longest
    text wins, then the longer host, then ``block``.  Pairs that no rule fits have
    NULL in both columns.  Only path prefixes of a length that some rule has are
    tried.
    """
    known = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").distinct()
    known = known.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
        _digest(F.col("host"), F.col("path")).alias("full"),
        F.substring(_digest(F.col("host"), F.col("path")), 1, SHORT).alias("short"),
    )
    lengths = sorted(r[0] for r in rules.where("path IS NOT NULL").select(F.length("path")).distinct().collect())
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    sizes = F.filter(F.expr(f"cast(array({', '.join(map(str, lengths))}) as array<int>)"), lambda n: n <= F.length("path"))
    pairs = urls.select("host", "path").distinct()
    tried = pairs.withColumn("suffix", F.explode(suffixes)).withColumn("size", F.explode(sizes))
    tried = tried.withColumn("digest", _digest(F.col("suffix"), F.substring(F.col("path"), F.lit(1), F.col("size"))))
    tried = tried.withColumn("short", F.substring("digest", 1, SHORT))
    order = F.struct(F.length("rule").alias("size"), "host_length", "verdict", "rule")
    fitting = tried.join(known, "short").where("digest = full").groupBy("host", "path").agg(F.max(order).alias("best"))
    judged = pairs.join(fitting, ["host", "path"], "left")
    return judged.select("host", "path", "best.rule", "best.verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages`` under the standard rules."""
    url = F.col("url")
    pages = read_table(spark, folder, "pages").select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = pages.join(judge_urls(pages, rules), ["host", "path"], "left")
    verdict = F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")
    return judged.select("page_id", "host", "path", "rule", verdict)
