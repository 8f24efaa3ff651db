"""Pack tokenized texts into sequences that never cross a document.

A document's token count is a sum of powers of two. Cut along that sum, it
falls into pieces that are whole training sequences by themselves: no padding,
and no attention from one document to another. Sequences of equal length form a
bucket, from which a trainer draws its batches.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = "<|endoftext|>"
#: Ids handed on at a time.
BATCH_IDS = 2_000_000


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, the largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


@lru_cache(maxsize=1)
def text_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a list of pieces (base64) and ranks."""
    pairs = map(bytes.split, ranks.splitlines())
    pieces = {base64.b64decode(piece): int(rank) for piece, rank in pairs}
    special = {SPECIAL: len(pieces)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens=special)


@lru_cache(maxsize=1)
def patient_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def token_ids(text: str, ranks: bytes, definition: str) -> bytes:
    """A text's ids as little-endian unsigned 32-bit integers.

    The fast tokenizer gives up on runs of about a million blanks; the other one,
    which gives the same ids, takes over there.
    """
    try:
        return text_encoding(ranks).encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    except ValueError:
        return np.array(patient_tokenizer(definition).encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def pack_documents(
    docs: DataFrame, tokenizer_file: str | Path, id_col: str = "doc_id", text_col: str = "text", longest: int = 1024
) -> DataFrame:
    """One row per sequence: id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``.

    A document is the ids of its text and a closing 0; a null text is empty.
    ``start`` counts the ids before the piece, ``length`` is a power of two up to
    ``longest``, and ``ids`` holds the ids as little-endian unsigned 32-bit
    integers. ``tokenizer_file`` (``.json``) defines the tokenizer; a file of the same
    name with the suffix ``.tiktoken`` lists its pieces (base64) and their ids. Both are
    read on the driver. ``sequence_id`` is unique. Whole texts are packed, and a very
    long one is handed on by itself.
    Rows that repeat an id are packed each for itself; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ranks, definition = Path(tokenizer_file).with_suffix(".tiktoken").read_bytes(), Path(tokenizer_file).read_text()
    end = bytes(4)

    def packed(batch: pa.RecordBatch, rows: list[int], pieces: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
        starts, lengths, ids, totals = zip(*pieces)
        columns = [batch.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
        return pa.record_batch([*columns, pa.array(ids, pa.binary()), pa.array(totals, pa.int64())], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, held = [], [], 0
            for row, text in enumerate(batch.column(1)):
                ids = token_ids(text.as_py() or "", ranks, definition) + end
                total, start = len(ids) // 4, 0
                for length in binary_lengths(total, longest):
                    rows.append(row)
                    pieces.append((start, length, ids[4 * start : 4 * (start + length)], total))
                    start += length
                held += total
                if held >= BATCH_IDS:
                    yield packed(batch, rows, pieces)
                    rows, pieces, held = [], [], 0
            if rows:
                yield packed(batch, rows, pieces)

    read = docs.select(F.col(id_col), F.col(text_col))
    kinds = {"start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType(), "doc_tokens": T.LongType()}
    names = [id_col, *kinds]
    schema = T.StructType([read.schema[0], *(T.StructField(k, v) for k, v in kinds.items())])
    return read.mapInArrow(pack, schema).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences as one folder ``length=<n>`` per bucket, without a shuffle."""
    sequences.write.partitionBy("length").parquet(path)
