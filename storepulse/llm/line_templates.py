"""Drop lines that earlier documents have, word for word or but for a few words.

Lines are parsed the way log messages are. What follows the first digit of a word
is a wildcard, as are words without letters, so dates and counters never tell lines
apart. The number of words and the leading ones lead to a leaf of the template tree.
There, lines that agree on most constant words form a template: the words that all
of them have, and wildcards where they differ. Wildcards never count as agreement.
Lines that are mostly wildcards, such as rows of numbers, only recur when their texts
are equal.

Lines of one template differ in few words. Dealt into one more piece than that, they
have a piece in common, so only lines that share a piece are compared, and no pair is
lost however many lines open with the same words. A line recurs if any template that
it helps to form was in an earlier document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.sizing import bounded_broadcast
from storepulse.llm.lineage import stored
from storepulse.llm.memo import Memo

WILDCARD, NOTHING = "*", frozenset()
#: Fewer documents never make a short line common.
LEAST_DOCS = 10
#: Lines handed on at a time.
BATCH_LINES = 50_000
#: Leading words that alike lines share.
DEPTH = 3
#: Characters of scripts without blanks between words; each is parsed as a word and measured as half of one.
UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")
_DIGIT = re.compile("[0-9]")
LINES = "pos int, line string, leaf long, key long, short boolean"


def _mask(word: str) -> str:
    """A word with a wildcard for what may vary; one of an unspaced script becomes several."""
    digit = _DIGIT.search(word)
    if digit:
        word = word[: digit.start()] + WILDCARD
    if not word.isascii() and UNSPACED.search(word):
        return " ".join(map(_mask, UNSPACED.sub(r" \g<0> ", word).split())) if len(word) > 1 else word
    return word if any(map(str.isalpha, word)) else WILDCARD


_MASKED = Memo(_mask)


def _hash(text: str) -> int:
    """64 bits of a text, signed."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def parse_lines(text: str | None, least_words: int) -> Iterator[tuple[int, str | None, int | None, int, bool]]:
    """Each line's place, masked words, leaf and key, and whether it is short.

    Equal lines have one key. Lines that are only compared as a whole have neither words nor leaf.
    Lines without words, and short ones without letters, are left out.
    """
    for pos, whole in enumerate((text or "").split("\n")):
        line = " ".join(map(_MASKED.__getitem__, whole.split()))
        words = line.split(" ")
        constant, size = len(words) - words.count(WILDCARD), len(words)
        if not line.isascii():
            size -= len(UNSPACED.findall(line)) / 2
        short = size < least_words
        if not line or (short and not constant):
            continue
        if not short and constant * 2 >= len(words):
            yield pos, line, _hash(f"{len(words)} {' '.join(words[:DEPTH])}"), _hash(line), short
        else:
            yield pos, None, None, _hash(f" {whole.strip()}"), short


def masked_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """One row per line of each document (``doc``), as ``parse_lines`` gives it."""
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").alias("doc"), "text")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines = [], []
            for row, text in enumerate(batch.column(1)):
                found = list(parse_lines(text.as_py(), least_words))
                rows += [row] * len(found)
                lines += found
                if len(lines) >= BATCH_LINES:
                    yield listed(batch, rows, lines)
                    rows, lines = [], []
            if lines:
                yield listed(batch, rows, lines)

    def listed(batch: pa.RecordBatch, rows: list[int], lines: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*lines), kinds)]
        return pa.record_batch([batch.column(0).take(pa.array(rows)), *columns], names=names)

    schema = T.StructType([texts.schema["doc"], *T._parse_datatype_string(LINES)])
    names, kinds = schema.names, [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    return texts.mapInArrow(parse, schema)


def line_pieces(line: str, similarity: float) -> list[int]:
    """Hashes of a line's pieces, one more than the words in which an alike line may differ."""
    words = line.split(" ")
    pieces = len(words) - math.ceil(len(words) * similarity) + 1
    if pieces == 1:
        return []
    lead = f"{len(words)} {' '.join(words[:DEPTH])}"
    return [_hash(f"{i} {lead} {' '.join(words[DEPTH + i :: pieces])}") for i in range(pieces)]


def form_templates(lines: Sequence[str], firsts: Sequence, similarity: float) -> tuple[list, list[str | None]]:
    """For lines of one length, sorted by ``firsts``: the first of each line's template, and the template.

    Each line that no template has taken forms one with all later lines alike to it.
    A line without others has no template.
    """
    words = [line.split(" ") for line in lines]
    wild = [{at for at, word in enumerate(w) if word == WILDCARD} if WILDCARD in w else NOTHING for w in words]
    found, templates, left = list(firsts), [None] * len(words), list(range(len(words)))
    while len(left) > 1:
        at, alike, others = left[0], [left[0]], []
        for other in left[1:]:
            both_wild = len(wild[at] & wild[other])
            agreed = sum(map(eq, words[at], words[other])) - both_wild
            (alike if agreed >= similarity * (len(words[at]) - both_wild) else others).append(other)
        if len(alike) > 1:
            columns = zip(*(words[i] for i in alike))
            template = " ".join(column[0] if column.count(column[0]) == len(column) else WILDCARD for column in columns)
            for member in alike:
                found[member], templates[member] = firsts[at], template
        left = others
    return found, templates


def compare_pieces(parts: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Applies ``form_templates`` to the lines of each piece; the rows of a piece must follow each other."""

    def compared(rows: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
        lines, firsts, alike, templates = rows["line"].tolist(), rows["first"].tolist(), [], []
        for start, end in zip([0, *ends[:-1]], ends):
            found = form_templates(lines[start:end], firsts[start:end], similarity)
            alike += found[0]
            templates += found[1]
        formed = pd.DataFrame({"key": rows["key"], "first": alike, "template": templates})
        return formed[formed["template"].notna()]

    held = []
    for part in parts:
        if held and part["piece"].iloc[-1] == held[0]["piece"].iloc[-1]:
            held.append(part)
            continue
        rows = pd.concat([*held, part], ignore_index=True)
        ends = np.flatnonzero(np.diff(rows["piece"].to_numpy())) + 1
        if len(ends):
            yield compared(rows.iloc[: ends[-1]], ends)
        held = [rows.iloc[ends[-1] if len(ends) else 0 :]]
    if held:
        rows = pd.concat(held, ignore_index=True)
        yield compared(rows, np.array([len(rows)]))


def template_members(listed: DataFrame, similarity: float) -> DataFrame:
    """The templates that different lines form: one row per line (``key``) and ``template`` of it.

    ``first`` is the first document with a line of the template.
    """
    parsed = listed.filter("leaf IS NOT NULL")
    sizes = parsed.select("leaf", "key").distinct().groupBy("leaf").count()
    shared = stored(sizes.filter("count > 1").select("leaf"), "shared-leaves")
    lines = parsed.join(bounded_broadcast(shared), "leaf")
    lines = stored(lines.groupBy("key").agg(F.min("line").alias("line"), F.min("doc").alias("first")), "parsed-lines")

    @F.pandas_udf("array<long>")
    def pieces(texts: pd.Series) -> pd.Series:
        return texts.map(lambda line: line_pieces(line, similarity))

    dealt = stored(lines.select("key", F.explode(pieces("line")).alias("piece")), "line-pieces")
    met = dealt.join(dealt.groupBy("piece").count().filter("count > 1"), "piece", "left_semi").join(lines, "key")
    doc_type = T.StructField("first", lines.schema["first"].dataType)
    schema = T.StructType([T.StructField("key", T.LongType()), doc_type, T.StructField("template", T.StringType())])
    return met.repartition("piece").sortWithinPartitions("piece", "first", "key").mapInPandas(
        lambda parts: compare_pieces(parts, similarity), schema
    )


def line_templates(docs: DataFrame, least_words: int = 4, similarity: float = 0.8) -> DataFrame:
    """The templates of lines that recur with other words: ``template``, ``documents``, ``first``.

    ``documents`` counts the documents with such a line and ``first`` is the first of them.
    """
    listed = stored(masked_lines(docs, least_words), "lines")
    members = stored(template_members(listed, similarity), "template-members")
    placed = listed.select("key", "doc").distinct().join(members.select("key", "template").distinct(), "key")
    return placed.groupBy("template").agg(F.count_distinct("doc").alias("documents"), F.min("doc").alias("first"))


def recurring_lines(docs: DataFrame, least_words: int, similarity: float, least_share: float) -> DataFrame:
    """Per document (``doc``), the places (``lines``) of lines that an earlier document has."""
    listed = stored(masked_lines(docs, least_words), "lines")
    members = template_members(listed, similarity).groupBy("key").agg(F.min("first").alias("alike"))
    ends = [F.min("doc").alias("first"), F.max("doc").alias("last")]
    spread = listed.filter("NOT short").groupBy("key").agg(*ends).join(stored(members, "alike-lines"), "key", "left")
    spread = spread.select("key", F.least("first", "alike").alias("first"), "last")
    least_docs = max(LEAST_DOCS, least_share * docs.count())
    common = listed.filter("short").select("key", "doc").distinct().groupBy("key").agg(*ends, F.count("*").alias("docs"))
    spread = spread.union(common.filter(F.col("docs") >= least_docs).drop("docs"))
    again = stored(spread.filter("first < last").drop("last"), "recurring-lines")
    again = listed.select("doc", "pos", "key").join(bounded_broadcast(again), "key").filter("doc > first")
    return again.groupBy("doc").agg(F.collect_set("pos").alias("lines"))


def without_lines(text: str | None, places: np.ndarray | None) -> str | None:
    """A text without the lines at some places; None where no places are given."""
    if text is None or places is None:
        return None
    places = set(places)
    return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in places)


def drop_recurring_lines(
    docs: DataFrame, least_words: int = 4, similarity: float = 0.8, least_share: float = 0.001
) -> DataFrame:
    """``docs`` without lines that a document with a smaller ``doc_id`` has, too.

    Adds ``lines_dropped``, or replaces a column of that name. Lines are the same
    when they have as many words and agree on the leading ones and on a share of
    ``similarity`` of the constant ones. Lines of fewer than ``least_words`` words
    recur by chance as well, and the more so the more documents there are: they go
    only when a share of ``least_share`` of all documents has them, letter for letter
    (``LEAST_DOCS`` documents at least), and stay if they have no letters. Repeats
    within one document stay.
    A document that loses all its words leaves; one that had none stays, null or
    empty as it was. Rows that repeat an id count as one document; rows without
    an id lose nothing. Other columns are kept, whatever their names.
    """

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series(map(without_lines, texts, places), dtype=object)

    # Spark would else shorten each text once for the filter and again for every column that reads it.
    shortened = shortened.asNondeterministic()

    found = recurring_lines(docs.select("doc_id", "text"), least_words, similarity, least_share)
    rows = docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id") == F.col("doc"), "left")
    touched = F.col("lines").isNotNull()
    # Only texts that lose lines are handed to Python.
    rows = rows.withColumn("shorter", shortened(F.when(touched, F.col("row.text")), "lines"))
    rows = rows.filter(~touched | F.col("shorter").rlike(r"\S"))
    changed = {
        "text": F.when(touched, F.col("shorter")).otherwise(F.col("row.text")),
        "lines_dropped": F.when(touched, F.size("lines")).otherwise(0),
    }
    names = [*(c for c in docs.columns if c != "lines_dropped"), "lines_dropped"]
    return rows.select(*((changed[c] if c in changed else F.col("row").getField(c)).alias(c) for c in names))
