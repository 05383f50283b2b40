"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.tables import work_dir


class Scratch:
    """Tables of one operator run, in a new folder of their own.

    Writing a table and reading it back cuts lineage: a lost executor repeats
    only the step it was running. `drop` removes a table that this object
    wrote once nothing reads it any more; what a returned DataFrame still
    reads stays until the folder's owner removes it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
        self._n = 0
        self._written: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self._n}"
        self._n += 1
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(out)] = path
        return out

    def drop(self, df: DataFrame) -> None:
        path = self._written.pop(id(df), None)
        if path:
            jvm = self.spark.sparkContext._jvm
            at = jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)
