"""Allowing and blocking URLs by rules for hosts and paths.

With its labels reversed, a host stands next to its subdomains in sorted
order, so a rule covers one interval of keys.  The intervals nest: sorting
rule borders and URLs together and sweeping over them keeps, at every point, a
stack of the rules whose interval is open there.  Among these the longest one
whose path fits decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

RULES_SCHEMA = "host string, path string, verdict string"
STACK_TYPE = "array<struct<host: string, path: string, verdict: string>>"


def reversed_host(host: Column) -> Column:
    """``www.example.net`` as ``net.example.www.``: a rule's key begins those of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _borders(rules: DataFrame) -> DataFrame:
    """Where intervals begin and end in key order, and the stack of open rules from there on.

    A host's stack holds its own rules and those of the hosts above it.  Where
    its interval ends, the stack of the nearest host above it holds again.
    """
    own = (rules.groupBy("host").agg(F.collect_set(F.struct("host", "path", "verdict")).alias("rules"))
           .withColumn("key", reversed_host(F.col("host"))))
    labels = F.split("host", r"\.", -1)
    above = own.select("key", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."))).alias("up", "host"))
    stacks = (above.join(own.select("host", "rules"), "host")
              .groupBy("key").agg(F.flatten(F.collect_list("rules")).alias("opened"),
                                  F.flatten(F.collect_list(F.when(F.col("up") > 0, F.col("rules")))).alias("closed")))
    # "/" follows "." in byte order, so it ends the keys that begin with this one.
    ends = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return (stacks.select("key", F.col("opened").alias("stack"))
            .union(stacks.select(ends, "closed")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, deciding ``rule`` and ``verdict`` for every page's URL.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has host, path and
    verdict.  A rule fits its host and all subdomains where the URL's path
    begins with the rule's.  The longest fitting rule wins; of equally long
    ones, ``block`` does.  URLs that no rule fits get ``otherwise`` and a null
    rule.  Repeated rows stay.

    The sorted keys are range-partitioned with the page id behind the key, so
    a host with many pages spreads over tasks; each task takes over the stack
    that is open where its keys begin.
    """
    work_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
            .select(reversed_host(F.col("host")).alias("key"), F.lit(True).alias("is_page"), "page_id",
                    "host", "path", F.lit(None).cast(STACK_TYPE).alias("stack")))
    borders = _borders(rules).select("key", F.lit(False).alias("is_page"),
                                     F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"),
                                     F.lit(None).cast("string").alias("host"),
                                     F.lit(None).cast("string").alias("path"), "stack")
    order = ["key", "is_page", "page_id"]
    # Stored, so that all reads below see the same partitions.
    events = (urls.union(borders).repartitionByRange(*order)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    # One row for each partition with a border: the stack it hands on.
    handed = (events.filter("not is_page").groupBy("part")
              .agg(F.max_by("stack", "key").alias("stack")))
    parts = events.select("part").distinct()
    inherited = (parts.join(handed, "part", "left")
                 .select("part", F.last("stack", ignorenulls=True).over(
                     Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("inherited")))
    sweep = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = (events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
             .filter("is_page").join(F.broadcast(inherited), "part")
             .withColumn("stack", F.coalesce("stack", "inherited")))
    # The greatest by length, with "block" ahead of "allow".
    best = F.array_max(F.transform(
        F.filter("stack", lambda rule: F.startswith(F.col("path"), rule["path"])),
        lambda rule: F.struct((F.length(rule["host"]) + F.length(rule["path"])).alias("length"),
                              (rule["verdict"] == "block").alias("blocks"),
                              F.concat(rule["host"], rule["path"]).alias("rule"),
                              rule["verdict"].alias("verdict"))))
    return (swept.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
