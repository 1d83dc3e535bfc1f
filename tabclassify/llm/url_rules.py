"""Judging web addresses by rules for hosts and paths.

A rule names a host and the start of a path, as in ``example.org/es/``. It
fits addresses at that host and all its subdomains whose path starts so. Of
the rules that fit an address the longest decides; of equally long ones a
blocking one.

Each address is expanded into all expressions that could be rules: every end
of its host that starts at a label, with every start of its path, of the
sizes that occur among the rules. They meet the rules in an equi-join on a
short part of their hashes; the whole digest then confirms the match. A short
list of rules is sent to all tasks. A longer one is shuffled, with the
addresses spread over several copies of each rule, since most addresses can
share one expression.

The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
with A-Z lower-cased; the path follows, up to ``?`` or ``#``. Null addresses
and those without ``://`` have neither. Without a fitting rule an address is
allowed if it has a host, else blocked. Rows repeated with one id and one
address give one row. An empty table gives none; without rules, no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclassify.llm.text import ascii_lower, let, whole_text
from tabclassify.sources.tables import read_table

PAGES = "pages"
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Rules of up to this many bytes in all are sent to every task.
BROADCAST_BYTES = 8_000_000
PREFIX_DIGITS = 8
COPIES = 32


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(host, path, verdict) of rules written in code."""
    rows = [F.struct(*[F.lit(v).alias(c) for c, v in zip(("host", "path", "verdict"), rule)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _labels(host: Column) -> Column:
    return F.split(host, r"\.")


def expressions(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """All rules that fit an address, as text, whose hosts and paths have the given sizes."""
    sizes = lambda wanted, most: F.filter(F.array(*map(F.lit, wanted)).cast("array<int>"), lambda n: n <= most)
    hosts = let(_labels(host), lambda parts: F.transform(
        sizes(labels, F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), ".")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        sizes(lengths, F.char_length(path)), lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) of every page, by rules of (host, path, verdict)."""
    rules = rules.select(F.concat("host", "path").alias("rule"), "verdict", F.size(_labels(F.col("host"))).alias("labels"),
                         F.char_length("path").alias("length")).where("rule is not null and verdict is not null")
    known = rules.agg(F.collect_set("labels").alias("labels"), F.collect_set("length").alias("lengths"),
                      F.coalesce(F.sum(F.octet_length("rule") + 100), F.lit(0)).alias("bytes")).first()
    digest = lambda c: F.sha2(c, 256)
    rules = rules.select("rule", "verdict", digest(F.col("rule")).alias("digest"))
    rules = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))

    at = r"://([^/?#]*)([^?#]*)"
    found = pages.select(F.col(id_col).alias("page"), F.col(url).alias("url"),
                         ascii_lower(F.regexp_extract(whole_text(url), at, 1)).alias("host"),
                         F.regexp_extract(whole_text(url), at, 2).alias("path"))
    own = expressions(F.col("host"), F.col("path"), sorted(known["labels"]), sorted(known["lengths"]))
    asked = found.select("page", "url", "host", "path", F.explode_outer(own).alias("expression"))
    asked = asked.withColumn("full", digest(F.col("expression"))).withColumn("prefix", F.substring("full", 1, PREFIX_DIGITS))
    keys = ["prefix"]
    if known["bytes"] <= BROADCAST_BYTES:
        rules = F.broadcast(rules)
    else:
        keys.append("copy")
        asked = asked.withColumn("copy", F.pmod(F.xxhash64("page", "url"), F.lit(COPIES)))
        rules = rules.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))))
    fits = F.when(F.col("full") == F.col("digest"), F.struct(F.char_length("rule").alias("length"), "verdict", "rule"))
    judged = asked.join(rules, keys, "left").groupBy("page", "url", "host", "path").agg(F.max(fits).alias("best"))
    return judged.select(F.col("page").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce(
        "best.verdict", F.when(F.col("host") == "", "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by their addresses."""
    return judge_urls(read_table(spark, root, PAGES), rule_table(spark, RULES))
