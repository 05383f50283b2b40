"""Landed input tables, the shared work folder, and warehouse tables.

Landed tables are Parquet, one per name, under a caller-given folder. Jobs
that must write (the translation memo, staged tables, the warehouse) write
under the work folder that the cluster names in `spark.checkpoint.dir`, a
shared file system path every executor can reach; nothing is written to a
machine-local folder.
"""

from __future__ import annotations

import functools
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("sitemaps", "product_pages", "review_pages", "translation_cache", "feature_rules", "code_labels")

WORK_DIR_CONF = "spark.checkpoint.dir"


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table, `<base>/<name>.parquet`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: `spark.checkpoint.dir` from the session or the SparkContext."""
    path = spark.conf.get(WORK_DIR_CONF, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise ValueError(f"set {WORK_DIR_CONF} to a folder that all executors share")
    return path.rstrip("/")


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """A digest of this package's source, so tables derived by other code are never reused."""
    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for f in sorted(root.rglob("*")):
        if f.suffix in (".py", ".sql") and "__pycache__" not in f.parts:
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, base: str) -> str:
    """A short digest of the code, a landed folder's path and its tables' sizes and times.

    It names the folder of derived tables. Sizes and times come from the
    Hadoop file system of the path, so the same code works for local folders
    and cluster storage alike.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(conf)
    h = hashlib.sha1(code_digest().encode())
    h.update(str(fs.makeQualified(root).toString()).encode())
    for name in LANDED_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet")
        if fs.exists(p):
            size = fs.getContentSummary(p).getLength()
            mtime = fs.getFileStatus(p).getModificationTime()
            h.update(f"{name}:{size}:{mtime}".encode())
        else:
            h.update(f"{name}:absent".encode())
    return h.hexdigest()[:16]


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is absent."""
    p, fs = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file or folder was last changed, in milliseconds."""
    p, fs = _file_system(spark, path)
    return fs.getFileStatus(p).getModificationTime()


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller wrote in this run."""
    p, fs = _file_system(spark, path)
    fs.delete(p, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Parquet table (with its `_SUCCESS` marker) is at `path`."""
    return path_exists(spark, f"{path}/_SUCCESS")


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a warehouse table; a rerun on the same input writes the same table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
