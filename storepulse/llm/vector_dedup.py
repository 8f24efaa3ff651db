"""Near-duplicate vectors by sorted projection passes.

Each pass draws random hyperplanes, writes down on which side of each a vector
lies, and sorts all vectors by these signs as one long word. Similar vectors
agree on most signs, so they come to lie close together, and each vector is
compared with the ``window`` vectors that follow it. A pair that one pass tears
apart meets in another. The sorted order is cut into blocks of fixed size with
a margin of one window, so no task gets more rows than another whatever the
vectors look like, and no list of pairs is ever written: a block returns counts
of links and a forest that connects what it linked.

The chance to find a pair at angle t among n vectors is about
``1 - (1 - (1 - t/pi) ** log2(n / window)) ** passes``; the number of passes
follows from it. Vectors with equal signs are shuffled anew in each pass. In groups
of more vectors than a window holds, all pairs are counted, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.components import connected_components
from storepulse.llm.lineage import stored

BLOCK_ROWS = 2048
SIGN_BITS = 63
LEAST_PASSES = 12


def passes_for(vectors: int, threshold: float, window: int, recall: float) -> int:
    """Passes that find a pair at ``threshold`` among so many vectors with the chance ``recall``."""
    alike = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    met = alike ** math.log2(max(vectors / window, 2))
    return LEAST_PASSES if met >= 1 else max(LEAST_PASSES, math.ceil(math.log(1 - recall) / math.log1p(-met)))


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sign_words(vector: str, passes: int, seed: int) -> Column:
    """One integer per pass: the vector's signs against that pass's hyperplanes."""

    @F.pandas_udf("array<long>")
    def words(vectors: pd.Series) -> pd.Series:
        out, sizes = [None] * len(vectors), vectors.map(len).to_numpy()
        places = 1 << np.arange(SIGN_BITS - 1, -1, -1, dtype=np.int64)
        for size in np.unique(sizes):
            planes = np.random.default_rng([seed, int(size)]).standard_normal((size, passes * SIGN_BITS))
            at = np.flatnonzero(sizes == size)
            signs = unit_rows(vectors.iloc[at]) @ planes > 0
            found = signs.reshape(len(at), passes, SIGN_BITS) @ places
            for i, row in zip(at, found):
                out[i] = row
        return pd.Series(out)

    return words(vector)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sorted_places(words: DataFrame) -> DataFrame:
    """Adds ``place``, the position in the order of ``pass`` and ``word``; ties fall by a hash of both ``pass`` and ``id``.

    The sort runs over ranges side by side; the rows of each range are counted
    and the counts, one per range, shift the places within.
    """
    order = ["pass", "word", "tie", "id"]
    ordered = words.withColumn("tie", F.xxhash64("pass", "id")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.select("id", "pass", F.monotonically_increasing_id().alias("at")), "order")
    ordered = ordered.withColumn("range", F.shiftright("at", 33))
    counts = ordered.groupBy("range").agg(F.count("*").alias("rows"))
    before = "sum(rows) OVER (ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    firsts = counts.select("range", F.expr(f"coalesce({before}, 0)").alias("first"))
    place = F.col("first") + F.col("at").bitwiseAND(F.lit(2**33 - 1))
    return ordered.join(F.broadcast(firsts), "range").select("id", "pass", place.alias("place"))


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows, the smallest row that links (a, b) reach."""
    low = np.arange(size)
    while True:
        reached = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, reached)
        np.minimum.at(new, b, reached)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _compare_block(threshold: float, window: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Links of a block's own rows with the ``window`` rows after each."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        turn, last_own = key[0], (key[1] + 1) * BLOCK_ROWS
        links, roots = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        rows = rows.sort_values("place", ignore_index=True)
        ids, copies, place = (rows[c].to_numpy() for c in ("id", "copies", "place"))
        places, sizes = np.stack(rows["places"].to_numpy()), rows["vector"].map(len).to_numpy()
        found_a, found_b = [], []
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            unit = unit_rows(rows["vector"].iloc[at])
            for start in range(0, len(at), 256):
                own = slice(start, start + 256)
                rest = at[start : start + 256 + window]
                a, b = np.nonzero(unit[own] @ unit[start : start + 256 + window].T >= threshold)
                a, b = at[own][a], rest[b]
                near = (b > a) & (place[b] - place[a] <= window) & (place[a] < last_own)
                a, b = a[near], b[near]
                earlier = (np.abs(places[a, :turn] - places[b, :turn]) <= window).any(axis=1)
                found_a.append(a[~earlier])
                found_b.append(b[~earlier])
        if found_a:
            a, b = np.concatenate(found_a), np.concatenate(found_b)
            links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
            roots = _forest(a, b, len(rows))
        some = links > 0
        return pd.DataFrame({"id": ids[some], "root": ids[roots[some]], "links": links[some].astype(np.int64)})

    return compare


def _count_blocks(threshold: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Links between the vectors of two blocks of a group, or within one."""

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        a, b = rows[rows["block"] == low], rows[rows["block"] == high]
        if not len(a) or not len(b):
            return pd.DataFrame({"id": [], "links": []}).astype("int64")
        left, right = unit_rows(a["vector"]), unit_rows(b["vector"])
        copies_a, copies_b = a["copies"].to_numpy(np.float64), b["copies"].to_numpy(np.float64)
        to_a, to_b = np.zeros(len(a)), np.zeros(len(b))
        for start in range(0, len(a), 256):
            own = slice(start, start + 256)
            near = left[own] @ right.T >= threshold
            if low == high:
                near[np.arange(len(near)), start + np.arange(len(near))] = False
            to_a[own] = near @ copies_b
            to_b += copies_a[own] @ near
        found = [(a, to_a)] if low == high else [(a, to_a), (b, to_b)]
        return pd.concat([pd.DataFrame({"id": r["id"], "links": n.astype(np.int64)}) for r, n in found])

    return count


def all_links(classes: DataFrame, components: DataFrame, threshold: float, window: int) -> DataFrame:
    """The exact number of ``links`` of each vector in a component of more than ``window`` vectors."""
    sizes = components.groupBy("component").agg(F.count("*").alias("size")).filter(F.col("size") > window)
    members = components.join(sizes, "component").withColumnRenamed("node", "id").join(classes, "id")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    members = members.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("id"), blocks)})
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    dealt = dealt.select("component", *pair, "block", "id", "copies", "vector")
    found = dealt.groupBy("component", "low", "high").applyInPandas(_count_blocks(threshold), "id long, links long")
    return found.groupBy("id").agg(F.sum("links").alias("all_links"))


def vector_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.99,
    window: int = 512,
    seed: int = 0,
) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id``, ``kept``.

    Vectors link when their cosine is at least ``threshold``. ``n_links`` counts
    the other rows a row is linked with, ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the rows with that id. Equal vectors are
    compared as one, so copies cost nothing. A pair at the threshold is found with
    the chance ``recall``. Vectors that are null or zero or
    hold components that are null or not finite link with nothing, as do vectors
    of different lengths and rows without an id. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    linkable = usable("vector") & F.col("id").isNotNull()
    same = [F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")]
    marked = rows.select("id", "vector", *(F.when(linkable, h).alias(f"same_{i}") for i, h in enumerate(same)))
    classes = marked.dropna(subset=["same_0"]).groupBy("same_0", "same_1")
    classes = stored(
        classes.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
        "vectors",
    )
    passes = passes_for(classes.count(), threshold, window, recall)
    words = classes.select("id", F.posexplode(sign_words("vector", passes, seed)).alias("pass", "word"))
    places = sorted_places(words).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pass", "place"))).alias("p"))
    placed = classes.join(places.select("id", F.col("p.place").alias("places")), "id")
    turns = placed.select("id", "copies", "vector", "places", F.posexplode("places").alias("turn", "place"))
    block = F.floor(F.col("place") / BLOCK_ROWS)
    margin = F.when(F.col("place") % BLOCK_ROWS < window, block - 1)
    dealt = turns.withColumn("block", F.explode(F.array_compact(F.array(block, margin))))
    found = dealt.groupBy("turn", "block").applyInPandas(
        _compare_block(threshold, window), "id long, root long, links long"
    )
    found = stored(found, "vector-links")
    components = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = (
        classes.select("same_0", "same_1", "id", "copies")
        .join(links, "id", "left")
        .join(all_links(classes, components, threshold, window), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "same_0",
            "same_1",
            (F.coalesce("all_links", "links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        marked.drop("vector")
        .join(judged, ["same_0", "same_1"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
