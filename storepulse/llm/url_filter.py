"""Judge URLs by a list of hosts and paths, through a blocked Bloom filter.

A listed entry covers its host with all subdomains, for paths that start with
the entry's path. So a URL has few entries that could cover it: one for each
combination of host labels and path length that the list has. These candidates
first meet a Bloom filter of the list, in which an entry sets all its bits in
one 64-bit block; what passes goes to an exact join with the list, which
removes the false positives. Lists of any length work: only the filter, whose
size is bounded, is broadcast. All steps are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
#: A broadcast filter has at most so many 64-bit blocks; a longer list makes it pass more candidates on.
MOST_BLOCKS = 2**20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _bits(host: str, path: str) -> Column:
    """Four bits of a block, each drawn by six bits of a hash."""
    drawn, one = F.xxhash64(F.lit("bits"), host, path), F.lit(1).cast("long")
    places = [F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(63).cast("int") for i in range(4)]
    bits = [F.call_function("shiftleft", one, place) for place in places]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def _block(host: str, path: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter's blocks that are not empty: ``block`` and its ``bits``."""
    marked = listed.select(_block("host", "path", blocks).alias("block"), _bits("host", "path").alias("bits"))
    return marked.groupBy("block").agg(F.bit_or("bits").alias("bits"))


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule``, ``verdict``.

    ``listed`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    The longest entry that covers a URL decides; an entry listed with both
    verdicts blocks. A URL that none covers, or that is null, has no rule and is
    allowed. Other columns of either table are ignored.
    """
    listed = listed.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).dropna(subset=["host", "path"])
    shapes = listed.select(F.size(F.split("host", "\\.")), F.char_length("path")).distinct().collect()
    host, path = url_parts(url_col)
    parts = pages.select(F.col(id_col).alias("id"), host.alias("url_host"), path.alias("url_path"))
    if not shapes:
        none = F.lit(None).cast("string")
        return parts.select(F.col("id").alias(id_col), F.col("url_host").alias("host"), F.col("url_path").alias("path"), none.alias("rule"), F.lit("allow").alias("verdict"))
    candidates = [
        F.when(
            (F.size(F.split("url_host", "\\.")) >= labels) & (F.char_length("url_path") >= length),
            F.struct(
                F.substring_index("url_host", ".", -labels).alias("host"),
                F.substring("url_path", 1, length).alias("path"),
            ),
        )
        for labels, length in shapes
    ]
    blocks = min(MOST_BLOCKS, listed.count() // KEYS_PER_BLOCK + 1)
    asked = parts.select("id", "url_host", "url_path", F.explode(F.array_compact(F.array(*candidates))).alias("c"))
    asked = asked.select("id", "url_host", "url_path", "c.*")
    asked = asked.withColumn("block", _block("host", "path", blocks)).withColumn("wanted", _bits("host", "path"))
    possible = asked.join(F.broadcast(bloom_filter(listed, blocks)), "block").filter("bits & wanted = wanted")
    covered = possible.join(listed, ["host", "path"])
    rule = F.concat("host", "path")
    best = covered.groupBy("id", "url_host", "url_path").agg(
        F.max(F.struct(F.char_length(rule).alias("length"), F.char_length("host"), rule.alias("rule"), "verdict")).alias("best")
    )
    a, b = parts.alias("a"), best.alias("b")
    same = F.expr("a.id <=> b.id AND a.url_host = b.url_host AND a.url_path = b.url_path")
    return a.join(b, same, "left").select(
        F.col("a.id").alias(id_col),
        F.col("a.url_host").alias("host"),
        F.col("a.url_path").alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
