"""The corpus operators applied to whole tables, with production parameters.

Each function takes a session and the folder of the tables ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels`` and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.centroid_clusters import cluster_vectors
from storepulse.llm.decontamination import benchmark_matches, contaminated
from storepulse.llm.hash_tree import digest, fold, merkle_manifest, proof_nodes, record_digest
from storepulse.llm.language_id import identify_languages, language_samples
from storepulse.llm.line_templates import drop_recurring_lines
from storepulse.llm.packing import pack_documents
from storepulse.llm.quality import QualityModel, quality_score, train_quality_model
from storepulse.llm.secret_scan import secret_spans
from storepulse.llm.sharding import shard_manifest
from storepulse.llm.simhash import simhash_groups
from storepulse.llm.token_count import count_tokens, ranked_pieces
from storepulse.llm.url_filter import judge_urls
from storepulse.llm.vector_dedup import vector_groups

TOKENIZER_DIR = "TOKENIZER_DIR"
#: Sites whose pages are kept out of or let into the corpus.
LISTED_SITES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS listed (host, path, verdict)
"""
#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Splits documents into training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def token_counts(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens per document, for budgets and sampling weights."""
    pieces = ranked_pieces(f"{tokenizers or os.environ[TOKENIZER_DIR]}/piece_bpe_32k.model")
    return count_tokens(table(spark, path, "documents"), pieces)


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Whether each crawled page's site is allowed or blocked, and by which entry."""
    return judge_urls(table(spark, path, "pages"), spark.sql(LISTED_SITES))


def embedding_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, one of each marked to be kept."""
    return vector_groups(table(spark, path, "embeddings"))


def recurring_lines_dropped(spark: SparkSession, path: str) -> DataFrame:
    """Documents without lines that earlier documents have."""
    return drop_recurring_lines(table(spark, path, "documents").select("doc_id", "text"))


def near_duplicate_texts(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash_groups(table(spark, path, "documents"))
    hex_digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard of each document among eight, its place there, and its shard among nine."""
    return shard_manifest(table(spark, path, "documents"), shards=8)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of each document; a quarter of them is never learned from."""
    docs, held_out = table(spark, path, "documents"), _remainder(4) == 2
    found = identify_languages(docs, language_samples(docs.filter(~held_out)))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("lang_pred") != "und").alias("reliable"),
    )


def packed_sequences(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """The training sequences of all documents, each described by its place and checksum."""
    tokenizer = f"{tokenizers or os.environ[TOKENIZER_DIR]}/byte_bpe_50k.json"
    return describe_sequences(pack_documents(table(spark, path, "documents"), tokenizer))


def describe_sequences(sequences: DataFrame) -> DataFrame:
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """What each document repeats of the benchmark, and whether that is too much."""
    found = benchmark_matches(table(spark, path, "documents"), table(spark, path, "benchmark"))
    counts = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
    return found.select(*counts, contaminated().alias("contaminated"), "n_near")


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality``, learned from four fifths of the documents."""
    known = labels.filter(_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return train_quality_model(docs, known)


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """The quality score of each document; a fifth of them is never learned from."""
    docs = table(spark, path, "documents")
    score = quality_score("text", quality_model(docs, table(spark, path, "labels")))
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def _hex(digest_column: str | Column) -> Column:
    return F.lower(F.hex(digest_column))


def document_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the hash tree, and whether a copy without line breaks is told apart.

    The copy is made for half of the documents; ``verified`` is false where it differs.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    joined = F.when(_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copies = {"copy": record_digest(*fields, joined)}
    manifest = merkle_manifest(table(spark, path, "documents"), [*fields, "text"], carry=copies)
    return manifest.withColumn("folded", fold("copy", "steps")).select(
        "doc_id",
        _hex("leaf").alias("leaf"),
        _hex("subroot").alias("subroot"),
        _hex("root").alias("root"),
        _hex(digest(proof_nodes("steps"))).alias("proof_sha256"),
        _hex("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def embedding_clusters(spark: SparkSession, path: str) -> DataFrame:
    """The cluster of each embedding among sixteen, and how tight the clusters are."""
    vectors = table(spark, path, "embeddings")
    assigned, centroids = cluster_vectors(vectors, clusters=16, rounds=3, dims=64, scale=64)
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    described = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.expr("sum(inertia) OVER ()").alias("inertia"),
        F.sha2(text.cast("binary"), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document holds something like a password or key, by form and by name."""
    found = table(spark, path, "documents").select("doc_id", secret_spans("text").alias("spans"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(_listed(by_form).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        number("literal"),
    )
