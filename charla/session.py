"""Session settings the jobs rely on."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: all dates and texts are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write their own work into.

    It is the cluster's ``spark.checkpoint.dir`` when set, else the session's
    warehouse folder.  The warehouse defaults to a folder of the machine at
    hand, which other machines can't read, so on a cluster a local one is
    refused.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir")
        one_machine = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if root is None or not (one_machine or _in_shared_store(spark, root)):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def _in_shared_store(spark: SparkSession, folder: str) -> bool:
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()).getUri().getScheme() != "file"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/charla-runs/{job}-{uuid.uuid4().hex[:12]}"
