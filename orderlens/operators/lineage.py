"""Cutting lineage in the cluster's shared checkpoint folder.

Iterative jobs (refinement loops, repeated unions) grow their logical plans
with every step; checkpointing a small intermediate table writes it to the
folder named by ``spark.checkpoint.dir`` and starts the next step from that
copy, so plans stay flat and a lost executor never forces a replay of the
whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the context if needed.

    Uses ``spark.checkpoint.dir`` when set; otherwise a folder under the SQL
    warehouse directory, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_orderlens_checkpoints"
    sc.setCheckpointDir(base)
    return base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` (reliably, in the shared folder) and return the copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` as Parquet in the shared folder; return the copy and a function that removes it.

    For large tables that are read several times, a few columns at a time: unlike
    persisted rows they take no memory from the steps that follow.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/orderlens-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)

    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove
