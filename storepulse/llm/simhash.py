"""Near-duplicate texts by SimHash fingerprints under a covering family of masks.

A fingerprint has one bit per position of a 64-bit hash, set where more than
half of the text's word shingles have it set. To find all fingerprints at most
``distance`` bits apart, each bit position gets a non-zero vector of
``distance + 1`` bits, and each non-zero vector of that length makes a mask: the
positions whose vectors have an odd number of ones in common with it. Any
``distance`` positions leave some mask untouched, so two fingerprints that
differ in no more bits agree on all of at least one mask. Comparing
fingerprints that agree on a mask therefore misses no pair, whatever the
corpus; for three bits there are 15 masks of about 34 positions each, which few
unrelated fingerprints share.

Equal fingerprints are joined into one before the search, so a group of exact
copies costs as much as one document.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.components import connected_components
from storepulse.functions.sizing import bounded_broadcast
from storepulse.llm.lineage import stored

HASH_SEED = 42
BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as an unsigned integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer than ``shingle_words`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    starts = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = list(map(b" ".join, zip(*starts)))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8", count=len(shingles)
    )
    bytes_seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=8 * 256)
    ones = (bytes_seen.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(shingles)).view(">u8")[0])


def fingerprint_column(text, shingle_words: int):
    """Column of fingerprints as signed 64-bit integers."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = [text_fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def covering_masks(distance: int) -> list[int]:
    """Masks such that any ``distance`` bit positions are outside one of them."""
    vectors = range(1, 2 ** (distance + 1))
    of_position = [vectors[i % len(vectors)] for i in range(BITS)]
    return [
        sum(1 << i for i, vector in enumerate(of_position) if (vector & mask).bit_count() % 2)
        for mask in vectors
    ]


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of the distinct ``fingerprint`` values that are close."""
    tables = F.array(
        *(
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for i, m in enumerate(covering_masks(distance))
        )
    )
    keyed = fingerprints.select("fingerprint", F.inline(tables))
    a = keyed.withColumnRenamed("fingerprint", "a")
    b = keyed.withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return a.join(b, ["mask", "key"]).filter(close).select("a", "b").distinct()


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` and ``component_id``.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links reach, the document's own
    included. Texts that are null, empty or without words have fingerprint 0
    and link like any other. A row without an id belongs to its component but
    never names it. Other columns are ignored.
    """
    marked = stored(
        docs.select(
            F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    found = connected_components(fingerprint_links(classes.select("fingerprint"), distance))
    joined = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of its smallest ``doc_id``.

    Of rows that repeat such an id, any one stays; rows without an id all stay.
    """
    groups = simhash_groups(docs, "doc_id", "text", shingle_words, distance)
    ids = stored(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("first")), "groups")
    others = bounded_broadcast(ids.filter("doc_id <> first").select("doc_id"))
    repeated = bounded_broadcast(ids.filter("rows > 1").select("doc_id"))
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
