"""Cut a DataFrame's lineage by storing it as a table in the shared checkpoint folder.

An eager ``checkpoint()`` evaluates its plan twice (once for the action, once to
write the checkpoint files) and its scan carries no size statistics. Writing the
rows once as Parquet under the session's checkpoint folder and reading them back
costs one evaluation, survives lost executors like a checkpoint, and lets the
optimizer see the real size (so a small table can be broadcast).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which executors and the driver share."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        raise RuntimeError("set a checkpoint folder (spark.checkpoint.dir) to store intermediate tables")
    return root


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store ``df`` under the session's checkpoint folder and return the stored table."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
