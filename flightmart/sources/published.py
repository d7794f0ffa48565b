"""Publishing a table so that readers see the old or the new version, never a mix.

Each write goes to a fresh version folder under ``{root}/versions``.  The
version becomes visible only when an empty marker file named after it is
created under ``{root}/_published``; readers take the newest marker.
Creating one file is atomic on every Hadoop file system, so a job stopped
half-way leaves an unpublished folder and the previous table in place, and a
rerun publishes its own complete version once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/"), *[p.strip("/") for p in parts[1:]]])


class PublishedTable:
    """A table folder with versioned contents and an atomic published pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def version_path(self, version: str) -> str:
        return _join(self.root, "versions", version)

    def published_versions(self) -> list[str]:
        """Names of all versions ever published, the oldest first."""
        fs, markers = _fs(self.spark, _join(self.root, "_published"))
        return sorted(s.getPath().getName() for s in fs.listStatus(markers)) if fs.exists(markers) else []

    def current_version(self) -> str | None:
        return max(self.published_versions(), default=None)

    def read(self, schema=None) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.version_path(version))

    def stage(self, df: DataFrame, writer=None) -> str:
        """Write ``df`` as a new, not yet visible version and return its name.

        ``writer`` may shape the write (partitioning, sort, options); it takes
        a ``DataFrame`` and the target path.
        """
        version = self.new_version()
        path = self.version_path(version)
        if writer is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            writer(df, path)
        return version

    def publish(self, version: str) -> None:
        """Make a staged version the one readers see."""
        fs, marker = _fs(self.spark, _join(self.root, "_published", version))
        fs.create(marker, False).close()
