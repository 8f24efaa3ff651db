"""The dataset manifest against a tree built in plain Python."""

from hashlib import sha256
from zlib import crc32

import pytest

from storepulse.llm import hash_tree, queries


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def levels(nodes):
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([sha("".join(rows[-1][i : i + 3])) for i in range(0, len(rows[-1]), 3)])
    return rows


def proof(tree, at):
    steps = []
    for row in tree[:-1]:
        first = at - at % 3
        steps.append(("".join(row[first:at]), "".join(row[at + 1 : first + 3])))
        at //= 3
    return steps


def test_repeated_rows_each_have_a_place(spark):
    """Equal rows beyond one task's share; all of them prove the same root."""
    docs = spark.range(50).selectExpr("1L doc_id", "'same' text", "'s' source")
    rows = hash_tree.merkle_manifest(docs, ["doc_id", "text"]).withColumn("end", hash_tree.fold("leaf", "steps")).collect()
    assert len(rows) == 50 and {bytes(r.end) for r in rows} == {bytes(rows[0].root)}
    assert rows[0].root.hex() == levels([leaf(1, "same")] * 50)[-1][0]


def test_groups_of_one_row_are_leaves_of_the_upper_tree(spark):
    docs = spark.range(4).selectExpr("id doc_id", "'same' text", "string(id) source")
    rows = hash_tree.merkle_manifest(docs, ["doc_id", "text"]).collect()
    assert all(r.leaf == r.subroot for r in rows)
    assert {r.root.hex() for r in rows} == {levels([leaf(i, "same") for i in range(4)])[-1][0]}
