"""URL filters: lists of hosts and folders, tested through a Bloom filter.

A listed entry is a host, which stands for its subdomains too, and a path that
ends in "/" for a whole folder, is a page's full path, or is empty for the
whole host. A URL has one key for each entry that could fit it. A blocked Bloom
filter of the listed keys lets through the keys that may be listed; an exact
join with the list removes false positives. The filter is a table with a row for
each block: a small one is sent to every task, a large one is spread over them
and each key goes to its block.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key sets one bit in each of the eight 64-bit words of its block.
WORDS = 8
KEYS_PER_BLOCK = 48


def host_of(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, with A to Z
    in lower case; empty for a missing URL or one without "://"."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def keys_of(host: Column, path: Column, labels: int, folders: int, longest: int) -> Column:
    """All entries that would fit a URL: the host and its parents of at most
    `labels` labels, each with the empty path, the first `folders` folders on
    the path, and the path itself if it has at most `longest` characters."""
    hosts = F.array_distinct(F.array(host, *[F.substring_index(host, ".", -i) for i in range(1, labels + 1)]))
    hosts = F.filter(hosts, lambda h: F.length(h) - F.length(F.translate(h, ".", "")) < labels)

    def folder(i: int) -> Column:
        before = F.substring_index(path, "/", i)
        return F.when(F.length(before) < F.length(path), F.concat(before, F.lit("/")))

    whole = F.when(F.length(path) <= longest, path)
    paths = F.array_distinct(F.array_compact(F.array(F.lit(""), whole, *[folder(i) for i in range(1, folders + 1)])))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("key", F.lit("block")), F.lit(n_blocks)).alias("block")


def _bit(i: int) -> Column:
    """The bit that a key sets in a word of its block."""
    return F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(key), {6 * i}) & 63 as int))")


def bloom_filter(keys: DataFrame, n_blocks: int) -> DataFrame:
    """A row of eight words for each block that has one of the keys."""
    return keys.groupBy(_block(n_blocks)).agg(*[F.bit_or(_bit(i)).alias(f"w{i}") for i in range(WORDS)])


def may_be_listed(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of `keys` whose key may be among those of `listed`: all that
    are, and few others."""
    n_blocks = max(1, -(-listed.count() // KEYS_PER_BLOCK))
    passed = reduce(and_, [F.col(f"w{i}").bitwiseAND(_bit(i)) != 0 for i in range(WORDS)])
    placed = keys.select("*", _block(n_blocks))
    return placed.join(bloom_filter(listed, n_blocks), "block").where(passed).select(*keys.columns)


def judge_urls(
    pages: DataFrame, listed: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The id column, host, path, rule and verdict of every page.

    `listed` has host, path and verdict. The longest entry that fits decides; a
    page that none fits has no rule and the verdict `otherwise`. An entry
    listed twice counts once, with the smaller verdict. Distinct host and path
    pairs are looked up once, however many pages share them.
    """
    rules = listed.groupBy(F.concat("host", "path").alias("key")).agg(F.min("verdict").alias("verdict"))
    depth = listed.agg(
        F.max(F.size(F.split("host", "\\."))), F.max(F.size(F.split("path", "/")) - 1), F.max(F.length("path"))
    ).first()
    labels, folders, longest_path = (int(n or 0) for n in depth)

    sites = pages.select(id_col, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    fitting = keys_of(F.col("host"), F.col("path"), labels, folders, longest_path)
    keys = sites.select("host", "path").distinct().select("host", "path", F.explode(fitting).alias("key"))
    hits = may_be_listed(keys, rules.where("key is not null"))
    longest = F.max(F.struct(F.length("key").alias("length"), F.col("key").alias("rule"), "verdict")).alias("best")
    found = hits.join(rules, "key").groupBy("host", "path").agg(longest)
    return sites.join(found, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
