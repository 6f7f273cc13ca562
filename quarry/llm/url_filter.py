"""Block or allow URLs by host rules and a Bloom filter cascade of listed hosts.

A single Bloom filter answers "listed" for a few hosts that are not.  A cascade
removes those errors for every host of the corpus: the first level holds the
listed hosts, the second the unlisted hosts that the first wrongly accepts, the
third the listed hosts that the second wrongly accepts, and so on until a level
makes no error.  The answer is then exact for all hosts the cascade was built
over, and the page table is judged in one scan, without a join or a shuffle.
"""

from __future__ import annotations

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus, stored

HASHES = 7  # with 10 bits a key, about one unlisted host in a hundred passes a level
BITS_PER_KEY = 10

#: (verdict, host, path prefix): a rule covers the host and its subdomains.
HOST_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

#: Words that put a host on the blocklist when its name holds them between dots and hyphens.
LISTED_WORDS = ["ads", "adult", "bets", "casino", "loans", "pills", "poker", "porn", "spam", "warez", "xxx"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or text without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """The longest rule that fits, as struct(verdict, rule); NULL if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        found = F.when(fits, rule).otherwise(found)
    return found


@dataclass
class Level:
    """One Bloom filter: its 64-bit words, its number of bits, and the seed of its hashes."""

    words: list[int]
    bits: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.bits)) for i in range(HASHES)]

    def accepts(self, key: Column) -> Column:
        # The words reach the executors as one JSON literal, parsed once when the plan is optimised.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        hit = F.lit(True)
        for position in self.positions(key):
            word = F.get(words, F.shiftright(position, 6).cast("int"))
            hit = hit & (F.getbit(word, F.pmod(position, F.lit(64)).cast("int")) == 1)
        return hit


def build_level(keys: DataFrame, n_keys: int, seed: int) -> Level:
    """Set the bits of every key; only the finished words come to the driver."""
    level = Level([], 64 * math.ceil(n_keys * BITS_PER_KEY / 64), seed)
    position = keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("at"))
    words = (position.groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")))
    level.words = [0] * (level.bits // 64)
    for row in words.collect():
        level.words[row["word"]] = row["bits"]
    return level


def build_cascade(keys: DataFrame, max_listed: int = 50_000_000) -> list[Level]:
    """Levels that classify every row of ``keys`` (distinct ``key``, boolean ``listed``) without error.

    The levels take about 1.3 bytes per listed key, so ``max_listed`` bounds what is
    sent to each executor (65 MB); a longer list is an error, never cut short.
    """
    levels: list[Level] = []
    inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
    while (n_keys := inside.count()) > 0:
        if n_keys > max_listed:
            raise ValueError(f"{n_keys} listed keys; the filter is bounded at {max_listed}")
        level = build_level(inside, n_keys, len(levels))
        levels.append(level)
        inside, outside = outside.where(level.accepts(F.col("key"))), inside
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Exact membership for the keys that the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[depth].accepts(key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, listed: Column, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule and verdict.

    ``listed`` is a boolean expression over ``key``, the host, that defines the
    blocklist.  A fitting rule decides; without one, hosts on the blocklist are
    blocked and all others allowed.  NULL URLs have an empty host and are allowed
    unless the list holds the empty host.  Repeated pages are each judged.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    keys = stored(parts.select(F.col("host").alias("key")).distinct()
                  .withColumn("listed", F.coalesce(listed, F.lit(False))), "url-hosts")
    levels = build_cascade(keys)
    fitting = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path")))
    by_list = F.when(is_listed(F.col("host"), levels), "block").otherwise("allow")
    return fitting.select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_list).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL; hosts with a listed word in their name are on the blocklist."""
    return judge_urls(read_corpus(spark, data_dir, "pages"), F.col("key").rlike(rf"(^|[.-])({'|'.join(LISTED_WORDS)})([.-]|$)"))
