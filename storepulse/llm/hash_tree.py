"""A Merkle manifest of a dataset: one hash per row, one tree per group, one root.

Whoever holds the root can tell whether a row is still what it was, from the row
and the hashes beside its path to the root (its proof), without any other row.

Up to ``FAN`` consecutive nodes have a parent, which hashes their digests. A
group's rows are numbered in order and dealt into blocks as wide as ``LEVELS``
levels of parents. Within a block every level is a set of window columns over the
same sorted rows: the first child of a family finds the others at fixed offsets
ahead, hashes them, and stands for their parent on the next level. The heads of the
blocks are the leaves of the next, much smaller table. So a group that holds
most of the rows is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.lineage import stored

FAN = 3
#: Levels of parents that one block of FAN ** LEVELS rows holds at most.
LEVELS = 7
NODE = ["group", "pos", "total", "node"]
PROOF = "array<struct<before:binary,after:binary>>"


def digest(*parts: str | Column) -> Column:
    """SHA-256 (binary) of the parts, one after the other, as lowercase hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*parts))).cast("binary"), 256))


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 (binary) of a row's fields.

    Each field stands as its length in bytes, a colon and its text, null as a
    dash, so no two different rows read alike.
    """
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*sized).cast("binary"), 256))


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``pos``, a gapless number from 0 within each ``group``, and the group's ``total``.

    Rows are sorted across all tasks by group and ``order``; what each task holds of
    a group, few rows whatever the input, gives its first number there.
    """
    spread = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    rows = stored(spread.withColumn("_at", F.monotonically_increasing_id()), "sorted-nodes")
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    parts = rows.groupBy("group", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = "sum(_rows) OVER (PARTITION BY group ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    parts = parts.withColumns(
        {"_before": F.coalesce(F.expr(before), F.lit(0)), "total": F.expr("sum(_rows) OVER (PARTITION BY group)")}
    )
    placed = rows.join(parts, ["group", "_part"])
    return placed.select(*nodes.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("pos"), "total")


def _hash_block_levels(nodes: DataFrame, levels: int) -> DataFrame:
    """Adds ``steps``, the proof within a row's block; a block's first row ends with its head as ``node``."""
    within = "OVER (PARTITION BY group, block ORDER BY pos"
    rows = nodes.withColumns({"block": F.expr(f"pos div {FAN**levels}"), "_node0": F.col("node")})
    for level in range(levels):
        step, name = FAN**level, f"_node{level}"
        # Only the first row below each node has a value here, so what lies past the end of a run is null.
        beside = {f"_{way}{i}": F.expr(f"{way}({name}, {i * step}) {within})") for way in ("lag", "lead") for i in range(1, FAN)}
        slot, none = F.expr(f"pos div {step} % {FAN}"), F.lit(b"")
        behind = [F.when(slot >= i, F.col(f"_lag{i}")).otherwise(none) for i in reversed(range(1, FAN))]
        ahead = [F.when(slot + i < FAN, F.coalesce(f"_lead{i}", none)).otherwise(none) for i in range(1, FAN)]
        climbs = F.col("total") > step
        sides = F.struct(F.concat(*behind).alias("before"), F.concat(*ahead).alias("after"))
        parent = F.when(slot == 0, digest(name, *ahead))
        rows = rows.withColumns(beside).withColumns(
            {
                f"_step{level}": F.when(climbs & F.col(name).isNotNull(), sides),
                f"_node{level + 1}": F.when(climbs, parent).otherwise(F.col(name)),
            }
        )
        rows = rows.drop(name, *beside)
    passed_down = [F.expr(f"last(_step{level}, true) {within} ROWS UNBOUNDED PRECEDING)") for level in range(levels)]
    others = [c for c in nodes.columns if c != "node"]
    steps = F.array_compact(F.array(*passed_down)).cast(PROOF).alias("steps")
    return rows.select(*others, "block", F.col(f"_node{levels}").alias("node"), steps)


def climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Build one tree per ``group`` over ``nodes`` (the columns ``NODE``; others are kept).

    Adds ``roots``, what each node's tree ends in, and ``steps``, the nodes beside
    its path to there, from the bottom up. ``above`` may carry on from the tops of
    the trees, one node per group; its roots and steps follow.
    """
    most = nodes.agg(F.max("total")).first()[0] or 0
    if most <= 1:
        if above:
            return above(nodes)
        return nodes.withColumns({"roots": F.array("node"), "steps": F.array().cast(PROOF)}).drop("total", "node")
    levels = next(level for level in range(1, LEVELS + 1) if FAN**level >= most or level == LEVELS)
    rows, width = stored(_hash_block_levels(nodes, levels), "hashed-blocks"), FAN**levels
    heads = rows.filter(F.col("pos") % width == 0)
    heads = heads.select("group", F.col("block").alias("pos"), F.expr(f"(total + {width - 1}) div {width}").alias("total"), "node")
    upper = climb(heads, above).select("group", F.col("pos").alias("block"), "roots", F.col("steps").alias("_upper"))
    return rows.join(upper, ["group", "block"]).select(
        *(c for c in nodes.columns if c not in ("total", "node")), "roots", F.concat("steps", "_upper").alias("steps")
    )


def _join_trees(tops: DataFrame) -> DataFrame:
    """One tree over the tops of all trees, in the order of their groups."""
    listed = tops.select(F.lit("").alias("group"), F.col("group").alias("_name"), "node")
    joined = climb(numbered(listed, ["_name"]))
    joined = joined.select(F.col("_name").alias("group"), F.col("roots").alias("_upper"), "steps")
    return tops.join(joined, "group").withColumn("roots", F.concat(F.array("node"), "_upper")).drop("total", "node", "_upper")


def merkle_manifest(
    docs: DataFrame, fields: list[str], key: str = "doc_id", group: str = "source", carry: dict[str, Column] | None = None
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``leaf``, ``subroot``, ``root``, ``steps``.

    ``leaf`` hashes the row's ``fields``, ``subroot`` ends the tree of its
    ``group``, ``root`` the tree over all of these (binary digests). ``steps`` is
    the proof: per level, the digests before and after the row's own.
    ``carry`` names more columns to compute on the way, while texts are read.

    Leaves are ordered by ``key``, rows that repeat one by their hash; groups by
    their name's bytes. Null is a group of its own and comes first, as does a null
    key. Texts are read once and never shuffled. An empty table has no rows.
    """
    name = F.col(group).cast("string")
    named = F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    leaves = docs.select(
        F.struct(F.col(key).alias("key"), *(column.alias(c) for c, column in (carry or {}).items())).alias("row"),
        named.alias("group"),
        record_digest(*fields).alias("node"),
    )
    leaves = stored(leaves, "leaves").withColumn("_same", F.monotonically_increasing_id())
    placed = numbered(leaves.withColumn("_key", F.col("row.key")), ["_key", "node", "_same"])
    placed = placed.select("row", F.col("node").alias("leaf"), *NODE)
    proved = climb(placed, _join_trees)
    return proved.select(
        F.col("row.key").alias(key),
        *(F.col(f"row.{c}").alias(c) for c in carry or {}),
        "leaf",
        F.element_at("roots", 1).alias("subroot"),
        F.element_at("roots", -1).alias("root"),
        "steps",
    )


def fold(leaf: str | Column, steps: str | Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_nodes(steps: str | Column) -> Column:
    """All digests of a proof, from the bottom up and from left to right, as one binary."""
    return F.aggregate(steps, F.lit(b""), lambda nodes, step: F.concat(nodes, step["before"], step["after"]))
