"""Session-level helpers: where a job may write intermediate and output data.

All jobs write only below the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be set by the operator (a shared file system or
object store); a machine-local temporary folder is only created for local-mode
sessions that have none, such as unit tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="frameops-checkpoints-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job, below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "frameops-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint root and read back.

    Its lineage ends there, what made it runs once however often it is used,
    and joins to it are planned by its true size and can split skewed keys.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, column: str, name: str) -> dict[int, DataFrame]:
    """``df`` written once and read back as one table per value of ``column``, an integer of few values.

    Reading a table reads no rows of the others, and joins to it are planned by its own size.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.partitionBy(column).parquet(path)
    values = spark.read.schema(df.schema).parquet(path).select(column).distinct().collect()
    rest = df.drop(column).schema
    return {value: spark.read.schema(rest).parquet(os.path.join(path, f"{column}={value}")) for (value,) in values}


def default_parallelism(spark: SparkSession) -> int:
    """Number of partitions to aim for when a job sizes its own range partitioning."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(configured))
    except ValueError:
        return max(1, spark.sparkContext.defaultParallelism)
