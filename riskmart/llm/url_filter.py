"""Judge page addresses by host and path rules and an exact block list of hosts.

The block list becomes a cascade of Bloom filters.  The first filter holds the
listed hosts; the second holds the hosts of the corpus that the first one
wrongly accepts; the third the listed hosts that the second one wrongly
accepts, and so on until no host is judged wrongly.  As the cascade knows every
host of the corpus, its answers there are exact, at a few bits a host, and the
pages are judged in one scan without a join.

A cascade never holds more than ``max_keys`` listed hosts.  Longer lists are
dealt by hash into shards with a cascade each; every shard scans only its pages.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

#: Rules as (verdict, host, path); a rule holds for its host and all subdomains.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Words in a host name that put the host on the block list.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else ''."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=URL_RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    result = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        result = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                       F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


def hosts_named(hosts: DataFrame, words=BLOCKED_HOST_WORDS) -> DataFrame:
    """Distinct hosts whose name has one of ``words`` between dots or hyphens."""
    return (hosts.where(F.col("host").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)"))
            .select("host").distinct())


def _bit_positions(key: Column, level: int, n_bits: int, n_hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(j)), F.lit(n_bits).cast("long"))
            for j in range(n_hashes)]


def _filter_table(keys: DataFrame, level: int, n_bits: int, n_hashes: int) -> DataFrame:
    """One row holding the filter's bits as an array of 64-bit words."""
    at = F.explode(F.array(*_bit_positions(F.col("host"), level, n_bits, n_hashes)))
    words = keys.select(at.alias("at")).select(
        F.floor(F.col("at") / 64).alias("word"),
        F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bits"))
    empty = keys.sparkSession.range(-(-n_bits // 64)).select(F.col("id").alias("word"),
                                                            F.lit(0).cast("long").alias("bits"))
    return (words.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
            .agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
            .select(F.col("words.bits").alias("words")))


def build_cascade(hosts: DataFrame) -> list[tuple[DataFrame, int, int]]:
    """Filters for ``hosts`` (distinct ``host``, boolean ``listed``): (bits, n_bits, n_hashes) each."""
    inside, outside = hosts.where("listed"), hosts.where("not listed")
    n_in, n_out = inside.count(), outside.count()
    levels = []
    while n_in:
        # the first filter may be strict; later ones halve what is left
        rate = 0.5 if levels else min(0.5, max(1e-6, n_in / max(n_out, 1)) * math.sqrt(0.5))
        n_bits = max(64, math.ceil(-n_in * math.log(rate) / math.log(2) ** 2))
        n_hashes = max(1, round(-math.log2(rate)))
        level = (checkpointed(_filter_table(inside, len(levels), n_bits, n_hashes)), n_bits, n_hashes)
        wrong = checkpointed(outside.where(_passes(F.col("host"), len(levels), level)))
        levels.append(level)
        inside, outside = wrong, inside
        n_in = inside.count()
    return levels


def _passes(key: Column, number: int, level: tuple[DataFrame, int, int]) -> Column:
    table, n_bits, n_hashes = level
    words = table.scalar()
    return reduce(Column.__and__, [
        F.get(words, F.floor(at / 64).cast("int")).bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int"))) != 0
        for at in _bit_positions(key, number, n_bits, n_hashes)])


def listed_in(key: Column, levels: list[tuple[DataFrame, int, int]]) -> Column:
    """Whether the cascade's corpus lists ``key``: the first filter that rejects it decides."""
    result = F.lit(len(levels) % 2 == 1)
    for number in reversed(range(len(levels))):
        result = F.when(~_passes(key, number, levels[number]), F.lit(number % 2 == 1)).otherwise(result)
    return result


def judge_urls(pages: DataFrame, blocklist: DataFrame, url_col: str = "url", rules=URL_RULES,
               max_keys: int = 4_000_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``blocklist`` has one column ``host``; null and repeated entries are
    harmless.  The longest rule that fits decides; without one, listed hosts
    are blocked and all others allowed.  A null url, or one without ``://``,
    has an empty host and path.  Columns of ``pages`` named like the four added
    ones are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*kept).alias("row"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    listed = blocklist.where("host is not null").select("host").distinct().withColumn(
        "listed", F.lit(True))
    hosts = checkpointed(rows.select("host").distinct().join(listed, "host", "left")
                         .select("host", F.coalesce("listed", F.lit(False)).alias("listed")))
    shards = max(1, math.ceil(hosts.where("listed").count() / max_keys))
    shard = F.pmod(F.xxhash64(F.lit("shard"), F.col("host")), F.lit(shards))
    judged = []
    for number in range(shards):
        levels = build_cascade(hosts.where(shard == number) if shards > 1 else hosts)
        part = rows.where(shard == number) if shards > 1 else rows
        fit = matching_rule(F.col("host"), F.col("path"), rules)
        method = F.when(listed_in(F.col("host"), levels), "block").otherwise("allow")
        judged.append(part.withColumn("fit", fit).select(
            *[F.col("row")[c].alias(c) for c in kept], "host", "path", F.col("fit.rule").alias("rule"),
            F.coalesce(F.col("fit.verdict"), method).alias("verdict")))
    return reduce(DataFrame.unionByName, judged)
