"""Where jobs keep the files they write: under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/flightmart/{name}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder of table ``name`` made from the tables of ``base_dir``: the same for every run."""
    return f"{shared_dir(spark)}/flightmart/tables/{name}/{sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the written table.

    Whatever reads it twice then reads files instead of recomputing.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at ``spark.checkpoint.dir`` when the context has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
