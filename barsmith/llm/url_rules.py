"""Allow and block rules for web addresses, matched by hashed expressions.

A rule names a host and a path. It fits an address on that host or any of its
subdomains whose path starts with the rule's. Each address is expanded into
the host suffixes and path prefixes that could equal a rule; only shapes that
occur among the rules (number of host labels, length of path) are made, so a
very long address costs no more than a short one. Expressions meet rules in an
equi-join on the first bytes of their digest, and a match counts only if the
full digests agree.

The longest fitting rule decides; of equally long ones the one with the longer
host, then ``block`` before ``allow``. An address that no rule fits gets the
default verdict.

Defined results: an address that is null or lacks ``://`` has an empty host
and path and gets the default verdict; a null id is kept; repeated rows are
returned as often as they occur; other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.tables import read_table

RULE_COLUMNS = "action string, host string, path string"

# Site rules of the crawl: action, host, path.
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", broadcast_rules: int = 100_000) -> DataFrame:
    """The deciding rule and the verdict for every address.

    Reads ``page_id`` and ``url``; ``rules`` has action, host and path. Up to
    ``broadcast_rules`` rules are sent to every task; more are joined by
    shuffling, where adaptive execution splits an expression that many
    addresses share.
    """
    labels = F.size(F.split("host", r"\."))
    rules = rules.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("action", "host", "path"))).distinct()
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("chars")).distinct().collect()
    known = rules.select(
        F.substring(_digest(F.col("host"), F.col("path")), 1, 8).alias("short"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("action") == "block").alias("blocks"),
            "action",
            F.concat("host", "path").alias("rule"),
        ).alias("found"),
    )
    if rules.limit(broadcast_rules + 1).count() <= broadcast_rules:
        known = F.broadcast(known)

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    expressions = [
        F.when(
            (labels >= s.labels) & (F.length("path") >= s.chars),
            _digest(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)),
        )
        for s in shapes
    ]
    # The first element is no expression: it keeps addresses without any, and counts repeated rows.
    expanded = parts.select("*", F.posexplode(F.array(F.lit(None).cast("string"), *expressions)).alias("place", "digest"))
    expanded = expanded.filter((F.col("place") == 0) | F.col("digest").isNotNull())
    met = expanded.withColumn("short", F.substring("digest", 1, 8)).join(known, "short", "left")
    judged = met.groupBy("page_id", "host", "path").agg(
        F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))).alias("found"),
        F.count(F.when(F.col("place") == 0, 1)).alias("copies"),
    )
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.action", F.lit(default)).alias("verdict"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def crawl_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page with the site rule that decides whether it may be used."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(CRAWL_RULES, RULE_COLUMNS))
