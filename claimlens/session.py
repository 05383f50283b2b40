"""Session settings that grow with the data, and making the package importable on executors.

The few steps that run Python on executors (the translator and the p-value
UDF) need `claimlens` on the workers. When it is not installed there, the
package is zipped once into the session's work folder and added with
`addPyFile`, the usual way to ship driver-side code to a cluster.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()

#: Pieces that a shuffle is cut into before adaptive execution joins small ones. Up to 200, Spark writes them without sorting rows in memory.
SHUFFLE_PIECES = 200
#: What a task takes of a shuffle once small pieces are joined; landed reviews take over ten times as much in memory.
TASK_SHARE = "16m"
#: Rows that a Parquet reader decodes at a time; a landed page may take tens of KB.
READ_ROWS = 512


def size_tasks(spark: SparkSession) -> None:
    """Let the number of a shuffle's tasks follow its size, and bound what a task reads at a time.

    With a fixed number of shuffle partitions, each task's share grows with the input until it no longer fits
    into memory. Settings that the session has changed from Spark's defaults stay.
    """
    pieces, rows = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.parquet.columnarReaderBatchSize"
    if spark.conf.get(pieces, None) is None:
        spark.conf.set(pieces, SHUFFLE_PIECES)
    share = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(share, None) is None:
        spark.conf.set(share, TASK_SHARE)
    if spark.conf.get(rows) == "4096":
        spark.conf.set(rows, READ_ROWS)


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path once per SparkContext."""
    from claimlens.sources.tables import work_dir

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/claimlens-{key}.zip")
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path)
    out.write(content.getvalue())
    out.close()
    sc.addPyFile(fs.makeQualified(path).toString())
    _shipped.add(key)
