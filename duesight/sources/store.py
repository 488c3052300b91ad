"""Where jobs keep the tables they write, and how they replace them safely.

All written tables (landing, bronze, silver, gold, state) live under one
shared folder: the cluster's ``spark.checkpoint.dir``. Jobs read that setting
from the session and never fall back to a machine-local folder.

Plain Parquet has no transactions, so every write goes to a new version
folder, and the version is published afterwards by creating an empty commit
marker named after it. Readers take the greatest committed version, so they
never see a half-written table, a job never overwrites a path it is reading,
and a job that dies mid-write leaves only an unpublished folder behind.
Versions are never deleted here; pruning old ones is left to the operators of
the shared folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_NAME = "duesight"
COMMITTED = "_committed"
# Optional runtime setting: a sub-folder that keeps environments sharing one
# checkpoint folder apart (for example staging and production, or test cases).
NAMESPACE_CONF = "spark.duesight.namespace"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for the tables they write"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared workspace, e.g. ``workspace(spark, 'silver', 'loans')``."""
    namespace = spark.conf.get(NAMESPACE_CONF, None)
    base = [checkpoint_root(spark), WORKSPACE_NAME] + ([namespace] if namespace else [])
    return "/".join([*base, *parts])


def source_tag(tables_dir: str) -> str:
    """A short stable name for a source tables folder, so states of different sources never mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def spread_by(df: DataFrame, *cols: str) -> DataFrame:
    """Distribute rows by ``cols`` over an explicit number of tasks before a partitioned write.

    Rows of one partition value land in one task (one file per value), and
    the task count is fixed at four per core so that adaptive execution does
    not coalesce a write of many small partitions into a few tasks that
    create thousands of files one after another.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *cols)


def new_version_name() -> str:
    """A version name that sorts after every earlier one."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, length and change time (epoch ms) of every data file that ``pattern`` names or holds, in name order.

    Names starting with '_' or '.' are not data.
    """
    fs, p = _fs(spark, pattern)
    found, waiting = [], list(fs.globStatus(p) or [])
    while waiting:
        status = waiting.pop()
        if status.getPath().getName()[0] in "_.":
            continue
        if status.isDirectory():
            waiting += fs.listStatus(status.getPath())
        else:
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file ('' if it is empty)."""
    fs, p = _fs(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


class VersionedTable:
    """A Parquet table whose every write is a new, atomically published version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> str | None:
        names = list_names(self.spark, f"{self.path}/{COMMITTED}")
        return names[-1] if names else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def current_path(self) -> str:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return f"{self.path}/{version}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path())

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and publish it; returns the version name."""
        version = new_version_name()
        if partition_by:
            df = spread_by(df, *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{version}")
        touch(self.spark, f"{self.path}/{COMMITTED}/{version}")
        return version

    def write_keeping_other(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Publish ``df`` plus the current version's rows of ``partition_col`` values ``df`` lacks.

        The new rows are written first and computed once; the values they
        cover are read back from the written files, and only older rows of
        other values are appended before the version is published.
        """
        previous = self.current_version()
        version = new_version_name()
        path = f"{self.path}/{version}"
        spread_by(df, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)
        written = self.spark.read.parquet(path)
        if previous is not None:
            old = self.spark.read.parquet(f"{self.path}/{previous}")
            covered = written.select(partition_col).distinct()
            kept = old.join(covered, partition_col, "left_anti").select(*written.columns)
            spread_by(kept, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
        touch(self.spark, f"{self.path}/{COMMITTED}/{version}")
        return self.spark.read.parquet(path)

    def write_and_read(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` and return the published table; the read cuts the lineage."""
        version = self.write(df, partition_by)
        return self.spark.read.parquet(f"{self.path}/{version}")


def table(spark: SparkSession, *parts: str) -> VersionedTable:
    """The versioned table at ``workspace(spark, *parts)``."""
    return VersionedTable(spark, workspace(spark, *parts))
