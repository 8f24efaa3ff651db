"""Result tables stored as immutable versions.

A job never empties or overwrites a table in place. Each write goes to a new
folder ``<target>/v<UTC time>-<random>``; Spark's commit protocol puts a
``_SUCCESS`` marker there only when every task has committed. Readers take the
newest committed version, so:

* replacing a table is atomic for readers: an interrupted write leaves a
  folder without a marker, which is ignored, and the previous version stays
  readable;
* "overwrite" leaves no earlier rows visible, yet no file of an earlier run is
  ever removed (retention of old versions is the storage team's policy).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
OUTPUT_DIR_KEY = "spark.storepulse.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder under which the packaged jobs store their tables.

    ``spark.storepulse.output.dir`` when set, else the session's warehouse
    folder, which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def new_version_name(prefix: str = "v") -> str:
    """A folder name that sorts after every earlier one of the same target."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jvm


def committed_versions(spark: SparkSession, target: str, pattern: str = "v*") -> list[str]:
    """Committed version folders of ``target``, oldest first."""
    target = target.rstrip("/")
    fs, jvm = _filesystem(spark, target)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{target}/{pattern}/{SUCCESS_MARKER}"))
    if statuses is None:
        return []
    folders = sorted(str(s.getPath().getParent().toString()) for s in statuses)
    return folders


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _filesystem(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def write_version(
    df: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new committed version of ``target``; return its folder."""
    path = f"{target.rstrip('/')}/{version or new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)


def latest_version(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The newest committed version of ``target``."""
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return read_version(spark, path, schema)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Cut the lineage of ``df`` so later jobs reuse it instead of recomputing.

    Written as Parquet, which is far smaller than the rows in memory, in the
    cluster's checkpoint folder when one is configured, else under the output
    root. Both live on shared storage and survive the loss of an executor.
    """
    spark = df.sparkSession
    path = write_version(df, f"{checkpoint_root(spark) or output_root(spark)}/_work/{name}", partition_by)
    return read_version(spark, path, df.schema)
