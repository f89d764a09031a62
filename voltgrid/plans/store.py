"""Job output folders with commit markers.

A job writes its data tables under an attempt folder of its own, then appends
one marker row naming that attempt. Readers see only attempts with a marker,
so a failed run leaves nothing visible and a re-run of a committed batch is a
no-op. Paths go through Hadoop's FileSystem, so the same code runs on local
disk, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.session import output_root


class Workspace:
    """Folder of one job's tables: ``<root>/<table>/...`` plus ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Workspace":
        """A new, empty workspace for one run of ``job`` under the session's output folder."""
        return cls(spark, f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def attempt_path(self, table: str, attempt: str) -> str:
        return f"{self.root}/{table}/attempt={attempt}"

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def remove_own(self, path: str) -> None:
        """Delete a folder this run created (a failed attempt)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            fs.delete(hpath, True)

    def commits(self) -> DataFrame | None:
        path = self.path("_commits")
        if not self.exists(path):
            return None
        return self.spark.read.parquet(path)

    def committed_attempt(self, key: str) -> str | None:
        """The attempt that was committed last under ``key``, if any."""
        commits = self.commits()
        if commits is None:
            return None
        rows = commits.where(F.col("key") == key).orderBy(F.col("committed_at").desc()).select("attempt").limit(1).collect()
        return rows[0]["attempt"] if rows else None

    def read_all_committed(self, table: str, key: str) -> DataFrame | None:
        """The rows that all committed attempts under ``key`` added to ``table``; None before the first."""
        commits = self.commits()
        attempts = [] if commits is None else commits.where(F.col("key") == key).select("attempt").collect()
        return self.spark.read.parquet(*[self.attempt_path(table, row.attempt) for row in attempts]) if attempts else None

    def commit(self, key: str, attempt: str, extra: dict | None = None) -> None:
        """Append the marker row last, after every data table is written."""
        payload = {"key": key, "attempt": attempt}
        payload.update({k: str(v) for k, v in (extra or {}).items()})
        marker = self.spark.createDataFrame([payload]).select(
            F.col("key"), F.col("attempt"), *[F.col(k) for k in payload if k not in ("key", "attempt")],
            F.current_timestamp().alias("committed_at"))
        marker.coalesce(1).write.mode("append").parquet(self.path("_commits"))

    def new_attempt(self) -> str:
        return uuid.uuid4().hex[:16]

    def read_committed(self, table: str, key: str) -> DataFrame:
        attempt = self.committed_attempt(key)
        if attempt is None:
            raise LookupError(f"no committed run for {key!r} in {self.root}")
        return self.spark.read.parquet(self.attempt_path(table, attempt))
