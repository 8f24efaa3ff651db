"""Weighted rendezvous hashing of records to shards.

Every shard draws a score for a record's key from a hash of both, and the
highest score wins. A record's shard depends on nothing but its key and the
weights, and a new shard takes over only the records it wins itself: with equal
weights, one in n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sub-blocks in which the rows of one shard are numbered side by side.
BLOCKS = 512


def rendezvous_shard(key: str | Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; a null key is a key too.

    With u uniform in (0, 1), ``-weight / ln(u)`` is largest for a shard in
    proportion to its weight. A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    key = F.col(key) if isinstance(key, str) else key
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            drawn = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
            u = (drawn.cast("double") + 0.5) / F.lit(float(2**53))
            scores.append(F.struct((-F.lit(float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def number_within(df: DataFrame, group: str, order: list[str], name: str, blocks: int = BLOCKS) -> DataFrame:
    """Adds ``name``: a gapless number from 0 within each value of ``group``.

    Rows are dealt by a hash of ``order`` into blocks that are numbered apart;
    the counts of the blocks, few rows whatever the input, give each block its
    first number. So no group has to pass through one task.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    counts = dealt.groupBy(F.col(group).alias("_group"), "_block").agg(F.count("*").alias("_rows"))
    before = "sum(_rows) OVER (PARTITION BY _group ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    firsts = counts.select("_group", F.col("_block").alias("_b"), F.expr(f"coalesce({before}, 0)").alias("_first"))
    place = f"row_number() OVER (PARTITION BY {group}, _block ORDER BY {', '.join(order)}) - 1"
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_b"))
    return (
        dealt.withColumn("_place", F.expr(place))
        .join(F.broadcast(firsts), same)
        .select(*df.columns, (F.col("_first") + F.col("_place")).alias(name))
    )


def assign_shards(docs: DataFrame, weights: list[float], key: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``shard``, which replaces one of that name."""
    return docs.withColumn("shard", rendezvous_shard(key, weights))


def write_shards(docs: DataFrame, path: str, weights: list[float], key: str = "doc_id") -> None:
    """Write ``docs`` as one folder ``shard=<n>`` per shard, without a shuffle."""
    assign_shards(docs, weights, key).write.partitionBy("shard").parquet(path)


def shard_manifest(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each document goes: its shard, its place there, and its size.

    One row per row of ``docs``. ``size`` is the text's UTF-8 length plus one
    (null: one); ``slot`` counts from 0 within the shard; ``grown_shard`` is the
    shard if there were one more. Texts are read once and never shuffled.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    numbered = number_within(placed, "shard", ["doc_id", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
