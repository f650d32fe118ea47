"""Judge URLs by nested host and path rules, with a sort-merge range join.

The labels of a host, reversed (``com.example.www.``), make a key under which a host and all
its subdomains are one interval.  Intervals of rules are nested or apart.  URLs and the interval
ends of the rules are sorted together by key; sweeping over them, the latest interval end tells
which rules are active, as a stack from the outermost to the innermost host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The URLs of each top-level domain are dealt over so many sweeps; the rules are repeated in each.
SWEEPS = 128


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_edges(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes: ``top`` (first label of the key), ``key`` and ``stack``.

    ``.`` ends a key and ``/`` is the character after it, so the interval of a host ends where
    the ``.`` is replaced by ``/``.  There the stack is that of the next outer host with rules.
    """
    rules = rules.dropDuplicates(["host", "path"]).withColumn("key", host_key(F.col("host")))
    by_host = rules.groupBy("key").agg(F.collect_list(F.struct("host", "path", "verdict")).alias("rules"))
    labels = F.split(F.col("inner_key"), r"\.")
    outer = by_host.select(F.col("key").alias("inner_key")).select("inner_key", F.explode(
        F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("key"))
    stacks = outer.join(by_host, "key").groupBy("inner_key").agg(
        F.flatten(F.collect_list("rules")).alias("stack"),
        F.flatten(F.collect_list(F.when(F.col("key") != F.col("inner_key"), F.col("rules")))).alias("outer_stack"))
    opened = stacks.select(F.col("inner_key").alias("key"), "stack")
    closed = stacks.select(F.regexp_replace("inner_key", r"\.$", "/").alias("key"), F.col("outer_stack").alias("stack"))
    return opened.unionByName(closed).select(F.split("key", "[./]")[0].alias("top"), "key", "stack")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains when
    the URL's path starts with the rule's path.  The longest rule wins.  Where none fits, and for
    null URLs, ``rule`` is null and the verdict is ``otherwise``.  Other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host"))).select(
        F.split("key", r"\.")[0].alias("top"), F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(SWEEPS)).alias("sweep"),
        "key", F.struct("page_id", "host", "path").alias("page"))
    edges = rule_edges(rules).withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SWEEPS - 1).cast("long"))))
    events = urls.unionByName(edges, allowMissingColumns=True)
    order = Window.partitionBy("top", "sweep").orderBy("key", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("active", F.last("stack", ignorenulls=True).over(order)).where("page is not null")
    fitting = F.filter(F.coalesce("active", F.array().cast("array<struct<host:string,path:string,verdict:string>>")), lambda r: F.startswith(F.col("page.path"), r["path"]))
    ranked = F.transform(fitting, lambda r: F.struct((F.length(r["host"]) + F.length(r["path"])).alias("size"), r["host"].alias("host"), r["path"].alias("path"), r["verdict"].alias("verdict")))
    swept = swept.select("page", F.array_max(ranked).alias("rule"))
    return swept.select("page.*", F.concat("rule.host", "rule.path").alias("rule"), F.coalesce("rule.verdict", F.lit(otherwise)).alias("verdict"))
