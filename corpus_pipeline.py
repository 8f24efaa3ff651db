"""From raw documents to training sequences, in five stages.

Each stage reads all that the one before it kept and writes Parquet, so a stopped
run loses one stage at most and no stage repeats another's work.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.sizing import bounded_broadcast
from storepulse.llm.decontamination import benchmark_matches, contaminated
from storepulse.llm.line_templates import drop_recurring_lines
from storepulse.llm.lineage import shared_folder
from storepulse.llm.packing import pack_documents, write_buckets
from storepulse.llm.quality import quality_score
from storepulse.llm.queries import LEAST_QUALITY, TOKENIZER_DIR, quality_model, table
from storepulse.llm.simhash import keep_one_per_group


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality_model(docs, table(spark, sf_dir, "labels"))
    return docs.filter(quality_score("text", model) >= LEAST_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier documents have; ``n_chars`` follows the text."""
    left = drop_recurring_lines(docs)
    size = F.when(F.col("lines_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", size.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages do not make up a twentieth."""
    found = benchmark_matches(docs, table(spark, sf_dir, "benchmark")).filter(contaminated())
    return docs.join(bounded_broadcast(found.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences of all documents that are left, with their token ids."""
    return pack_documents(docs, f"{os.environ[TOKENIZER_DIR]}/byte_bpe_50k.json")


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored in the shared folder.

    The training sequences are stored in one bucket per length.
    """
    docs = table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        left = stage(spark, docs, sf_dir)
        if stage is pack:
            write_buckets(left, f"{folder}/{name}")
        else:
            left.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(left.schema).parquet(f"{folder}/{name}").select(left.columns)
    return docs
