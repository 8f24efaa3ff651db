"""Idempotent micro-batch sinks over versioned tables.

Each micro-batch writes one new version named after its batch id. A batch
that is replayed after a restart finds its version already committed and
changes nothing; a batch interrupted before its commit is simply redone.
Together with the stream's checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.tables import committed_versions, read_version, write_version
from storepulse.sources.tables import new_version_name

BATCH_PATTERN = "b*"


def _batch_prefix(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _batch_id(version: str) -> int:
    return int(version.rstrip("/").rsplit("/", 1)[1][1:].split("-")[0])


def batch_versions(spark: SparkSession, target: str) -> list[str]:
    return committed_versions(spark, target, BATCH_PATTERN)


def latest_batch_table(spark: SparkSession, target: str) -> DataFrame | None:
    versions = batch_versions(spark, target)
    return read_version(spark, versions[-1]) if versions else None


def _already_applied(spark: SparkSession, target: str, batch_id: int) -> tuple[bool, str | None]:
    prefix = _batch_prefix(batch_id)
    versions = batch_versions(spark, target)
    if any(v.rstrip("/").rsplit("/", 1)[1].startswith(prefix) for v in versions):
        return True, None
    earlier = [v for v in versions if v.rstrip("/").rsplit("/", 1)[1] < prefix]
    return False, (earlier[-1] if earlier else None)


def append_sums(target: str, keys: list[str], values: list[str]):
    """foreachBatch function storing the batch's values, summed per key, beside those of earlier batches."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        applied, _ = _already_applied(batch.sparkSession, target, batch_id)
        if applied:
            return
        sums = batch.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
        write_version(sums, target, version=new_version_name(_batch_prefix(batch_id) + "-"))

    return apply


def all_batches(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of every batch stored by ``append_sums``; a key has a row for each batch that holds it."""
    versions = batch_versions(spark, target)
    return spark.read.parquet(*versions) if versions else None


def refresh_groups(spark: SparkSession, source: str, target: str, group: str, summarise) -> None:
    """Bring the table at ``target`` up to date with the batches stored at ``source``.

    ``summarise`` turns rows of ``source`` into one row per value of ``group``, a
    column of few values such as a day. Only values that came with batches since the
    last refresh are summarised again, over all their rows; the others keep their row.
    """
    batches = batch_versions(spark, source)
    if not batches:
        return
    newest = _batch_id(batches[-1])
    applied, previous = _already_applied(spark, target, newest)
    if applied:
        return
    rows = spark.read.parquet(*batches)
    if previous is None:
        table = summarise(rows)
    else:
        fresh = spark.read.parquet(*[b for b in batches if _batch_id(b) > _batch_id(previous)])
        changed = F.broadcast(fresh.select(group).distinct())
        kept = read_version(spark, previous).join(changed, group, "left_anti")
        table = kept.unionByName(summarise(rows.join(changed, group, "left_semi")))
    write_version(table, target, version=new_version_name(_batch_prefix(newest) + "-"))


def upsert_into(target: str, keys: list[str], prepare=None):
    """foreachBatch function replacing the rows of the batch's keys in a keyed table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        applied, previous = _already_applied(spark, target, batch_id)
        if applied:
            return
        # Read twice below; the stateful aggregate behind it must run once.
        fresh = (prepare(batch) if prepare else batch).persist()
        rows = fresh
        if previous is not None:
            kept = read_version(spark, previous).join(fresh.select(*keys), keys, "left_anti")
            rows = kept.unionByName(fresh)
        write_version(rows, target, version=new_version_name(_batch_prefix(batch_id) + "-"))
        fresh.unpersist()

    return apply
