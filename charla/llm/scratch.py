"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from charla.session import run_folder


class Scratch:
    """Tables that one run writes to cut lineage and to read results twice.

    They lie under the shared folder of ``charla.session.run_folder``, so a
    lost executor costs a reread, not a recomputation.  ``drop`` removes a
    table of this run that no later step reads; what the returned DataFrame
    still needs stays.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._names: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        if name in self._names:
            raise ValueError(f"{name} is already written")
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._names[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote under ``name``."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._names.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
