"""Intermediate tables in the cluster's shared checkpoint folder.

Costly columns are computed once, stored, and read back by every later step,
so that a lost executor costs a read and not a new pass over the texts. The
files stay for as long as lazily built results may need them; the folder's own
retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources.tables import checkpoint_root, output_root


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; where it is unset, one under the output root."""
    root = checkpoint_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(f"{output_root(spark)}/_checkpoints")
        root = checkpoint_root(spark)
    return root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
