"""Parquet tables at a location: create, overwrite, append, upsert, compact.

A table is a folder of Parquet files, optionally partitioned by columns.
The first rows of an empty table are written straight to it; if that is cut off,
the run has to be repeated.
Every replacement of stored rows is written whole beside the table first, in
``<table>.staged/<run>``, and then copied over the rows it replaces.  A run that
fails before the staged copy is complete leaves the table as it was.  One that
stops later leaves a complete copy: ``read_table`` already shows its rows, and
the next write of any kind finishes the replacement before it starts.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path``."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def table_size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes stored under a table folder."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files under a table folder."""
    return len(spark.read.parquet(path).inputFiles())


def create_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> bool:
    """Create an empty table with the declared schema if none exists; True if created."""
    recover_table(spark, path)
    if table_exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table; with ``schema``, columns come back in its order and types.

    Rows of a replacement that was cut off are read from its complete copy.
    """
    pending = _pending(spark, path)
    if pending is None:
        # An empty partitioned table has no files to infer from: read by schema.
        df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    else:
        df = pending.table_rows(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def enforce_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the write when a NOT NULL column holds NULL (checked as rows stream)."""
    checked = []
    for name in df.columns:
        col = F.col(name)
        if name in columns:
            col = F.when(
                col.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {name}"))
            ).otherwise(col).alias(name)
        checked.append(col)
    return df.select(*checked)


class _Replacement:
    """Rows written beside a table, to replace all of it or some of its partitions.

    ``partitions`` lists the replaced partitions; those without new rows end
    empty.  Without it the whole table is replaced.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def stage(self, df: DataFrame, partition_by: Sequence[str], partitions: DataFrame | None = None) -> None:
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{self.folder}/rows")
        if partitions is not None:
            partitions.write.parquet(f"{self.folder}/partitions")
        about = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by), "whole": partitions is None}
        fs, path = _fs_path(self.spark, f"{self.folder}/about.json")
        out = fs.create(path)
        out.write(bytearray(json.dumps(about).encode()))
        out.close()
        self._mark("_COMPLETE")

    def _mark(self, name: str) -> None:
        fs, path = _fs_path(self.spark, f"{self.folder}/{name}")
        fs.create(path).close()

    @property
    def is_pending(self) -> bool:
        return table_exists(self.spark, f"{self.folder}/_COMPLETE") and not table_exists(self.spark, f"{self.folder}/_DONE")

    def _load(self) -> None:
        text = self.spark.read.text(f"{self.folder}/about.json", wholetext=True).first()[0]
        about = json.loads(text)
        self.schema, self.partition_by, self.whole = T.StructType.fromJson(about["schema"]), about["partition_by"], about["whole"]
        self.rows = self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows")
        if not self.whole:
            self.partitions = self.spark.read.parquet(f"{self.folder}/partitions")

    def table_rows(self, path: str) -> DataFrame:
        """The table's rows as they are once the replacement is done."""
        self._load()
        if self.whole:
            return self.rows
        stored = self.spark.read.schema(self.schema).parquet(path)
        return stored.where(~F.coalesce(_partition_filter(self.partition_by, self.partitions.collect()), F.lit(False))).unionByName(self.rows)

    def apply(self, path: str) -> None:
        self._load()
        writer = self.rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if self.whole else "dynamic")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        if not self.whole:
            # A dynamic overwrite leaves partitions without new rows alone.
            filled = self.rows.select(*self.partition_by).distinct().collect()
            empty = T.StructType([f for f in self.schema.fields if f.name not in self.partition_by])
            for values in {tuple(r) for r in self.partitions.collect()} - {tuple(r) for r in filled}:
                _clear_partition(self.spark, path, self.partition_by, dict(zip(self.partition_by, values)), empty)
        self._mark("_DONE")


def _pending(spark: SparkSession, path: str) -> _Replacement | None:
    """The complete copy that a cut-off replacement of the table left, if any."""
    fs, folder = _fs_path(spark, f"{path.rstrip('/')}.staged")
    if not fs.exists(folder):
        return None
    found = [_Replacement(spark, str(run.getPath().toString())) for run in fs.listStatus(folder)]
    return next((r for r in found if r.is_pending), None)


class TemporaryTables:
    """Tables that a run writes to read them more than once or to cut a long lineage.

    A lost executor then costs a read, not a computation.  They lie in
    ``folder``, which must be new and shared by all executors.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.paths = spark, folder, {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows and return them as read back.

        They may be computed from the table saved under this name before, which is removed.
        """
        path, old = f"{self.folder}/{name}-{uuid.uuid4().hex}", self.paths.get(name)
        df.write.parquet(path)
        self.paths[name] = path
        if old is not None:
            fs, hpath = _fs_path(self.spark, old)
            fs.delete(hpath, True)
        return self.spark.read.schema(df.schema).parquet(path)


def recover_table(spark: SparkSession, path: str) -> None:
    """Finish a replacement that was cut off after its copy was complete.

    Every write calls this first.  The copy is marked as done and stays, since
    another run made it and a reader may still need it.
    """
    pending = _pending(spark, path)
    if pending is not None:
        pending.apply(path)


def _fill(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write the first rows of a table: there are no stored ones to keep safe, so no copy is made."""
    fs, folder = _fs_path(df.sparkSession, path)
    is_new = not fs.exists(folder)
    try:
        (df.write.partitionBy(*partition_by) if partition_by else df.write).mode("append").parquet(path)
    except BaseException:
        if is_new:
            fs.delete(folder, True)
        raise


def _replace(df: DataFrame, path: str, partition_by: Sequence[str], partitions: DataFrame | None = None) -> None:
    spark = df.sparkSession
    if not table_exists(spark, path) or table_size_bytes(spark, path) == 0:
        _fill(df, path, partition_by)
        return
    run = _Replacement(spark, f"{path.rstrip('/')}.staged/{uuid.uuid4().hex}")
    fs, folder = _fs_path(spark, run.folder)
    try:
        run.stage(df, partition_by, partitions)
    except BaseException:
        fs.delete(folder, True)
        raise
    run.apply(path)
    fs.delete(folder, True)


def partition_columns(stored: DataFrame) -> list[str]:
    """The columns that a stored table's folders are named by."""
    files = stored.inputFiles()
    names = [part.split("=", 1)[0] for part in files[0].split("/") if "=" in part] if files else []
    return [c for c in names if c in stored.columns]


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table content (partitions absent from ``df`` go too).

    ``df`` may read the table itself.
    """
    recover_table(df.sparkSession, path)
    _replace(df, path, partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], partitions: DataFrame) -> None:
    """Replace the rows of the listed ``partitions`` by ``df``, which has rows of no other.

    ``df`` may read the table itself.  Listed partitions without a row in
    ``df`` end empty.
    """
    recover_table(df.sparkSession, path)
    _replace(df, path, partition_by, partitions)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows with no key check."""
    recover_table(df.sparkSession, path)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def delete_outdated(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], newest: str, partition_by: Sequence[str]) -> None:
    """Delete each row for which the table has one with equal ``keys`` and a greater ``newest``.

    A NULL in any of these columns equals nothing, so such rows stay.
    ``partition_by`` must be among the keys; only partitions that hold outdated
    rows are read whole and rewritten.
    """
    recover_table(spark, path)
    stored = spark.read.schema(schema).parquet(path)
    stale = stored.dropna(subset=list(keys)).groupBy(*keys).agg(F.min(newest).alias("old"), F.max(newest).alias("new")).where("old < new")
    touched = stale.select(*partition_by).distinct()
    values = touched.collect()  # at most one a partition
    if not values:
        return
    rows = stored.where(_partition_filter(partition_by, values))
    last = F.when(F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda c: c), F.col(newest)).otherwise(F.max(newest).over(W.partitionBy(*keys)))
    kept = rows.withColumn("_last", last).where(F.coalesce(F.col(newest) >= F.col("_last"), F.lit(True))).drop("_last")
    _replace(kept, path, partition_by, spark.createDataFrame(values, touched.schema))


def delete_matching(spark: SparkSession, path: str, schema: T.StructType, unwanted: DataFrame, partition_by: Sequence[str]) -> None:
    """Delete the rows that equal a row of ``unwanted`` in all of its columns.

    No file of the table holds such a row afterwards, nor does a copy that an earlier
    run left beside it when it was cut off.  Only partitions with such rows
    are rewritten.
    """
    recover_table(spark, path)
    keys = unwanted.columns
    stored = spark.read.schema(schema).parquet(path)
    touched = stored.join(unwanted, keys, "left_semi").select(*partition_by).distinct()
    values = touched.collect()  # at most one a partition
    if values:
        kept = stored.where(_partition_filter(partition_by, values)).join(unwanted, keys, "left_anti")
        _replace(kept.select(*schema.names), path, partition_by, spark.createDataFrame(values, touched.schema))
    for copy in _left_copies(spark, path):
        rows = spark.read.schema(schema).parquet(copy)
        overwrite_table(rows.join(unwanted, keys, "left_anti").select(*schema.names), copy)


def _left_copies(spark: SparkSession, path: str) -> list[str]:
    """Folders with rows of the table that runs which were cut off left beside it."""
    fs, folder = _fs_path(spark, f"{path.rstrip('/')}.staged")
    runs = [str(run.getPath().toString()) for run in fs.listStatus(folder)] if fs.exists(folder) else []
    return [f for f in (run if run.endswith("-source") else f"{run}/rows" for run in runs) if table_exists(spark, f)]


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when two rows share a key; rows with a NULL in it match nothing and may repeat."""
    dup = df.dropna(subset=list(keys)).groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if dup.count() > 0:
        raise ValueError(f"source rows repeat a key on {list(keys)}")


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def upsert_table(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    not_null: Sequence[str] = (),
    match_on: Sequence[str] | None = None,
    check_unique: bool = True,
) -> None:
    """Merge ``source`` into the table at ``path``: matched rows are replaced,
    the others inserted, nothing else is deleted.

    A target row matches when it equals a source row on ``match_on`` (default
    ``keys``) by ``=``, so NULL keys never match.  A source that repeats a key
    is rejected.  With ``match_on`` coarser than the key (for instance the
    session id alone) every stored row of a matched group is replaced by the
    group's new rows.  A missing table is created with the source's schema.
    """
    spark = source.sparkSession
    match_on = tuple(match_on or keys)
    recover_table(spark, path)
    # The source feeds the key check, the match keys and the union: compute
    # it once (it is often a whole dashboard plan) and read it three times.
    fs, saved = _fs_path(spark, f"{path.rstrip('/')}.staged/{uuid.uuid4().hex}-source")
    source.write.parquet(str(saved.toString()))
    source = spark.read.schema(source.schema).parquet(str(saved.toString()))
    try:
        if check_unique:
            assert_unique_keys(source, keys)
        create_table(spark, path, source.schema, partition_by)
        _merge(enforce_not_null(source, not_null), path, match_on, list(partition_by))
    finally:
        fs.delete(saved, True)


def _merge(source: DataFrame, path: str, match_on: Sequence[str], parts: list[str]) -> None:
    """Replace the stored rows that equal a row of ``source`` on ``match_on``, and add the others."""
    spark = source.sparkSession
    old = spark.read.schema(source.schema).parquet(path)
    src_keys = source.select(*match_on).distinct()
    touched = None
    if parts:
        touched = source.select(*parts).distinct()
        if not set(parts) <= set(match_on):
            stale = old.join(src_keys, list(match_on), "left_semi").select(*parts)
            touched = stale.unionByName(touched).distinct()
        # At most one value per partition (e.g. per day): filtering the
        # target with them as literals prunes its scan to those partitions.
        values = touched.collect()
        old = old.where(_partition_filter(parts, values))
        touched = spark.createDataFrame(values, touched.schema)
    kept = old.join(src_keys, _key_match(old, src_keys, match_on), "left_anti")
    _replace(kept.unionByName(source), path, parts, touched)


def _partition_filter(parts: Sequence[str], values) -> Column:
    """Rows whose partition columns equal one of ``values`` (NULL matches NULL)."""
    if not values:
        return F.lit(False)
    if len(parts) == 1:
        p = parts[0]
        present = [v[p] for v in values if v[p] is not None]
        cond = F.col(p).isin(present) if present else F.lit(False)
        if any(v[p] is None for v in values):
            cond = cond | F.col(p).isNull()
        return cond
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for p in parts:
            one = one & (F.col(p).isNull() if v[p] is None else F.col(p) == F.lit(v[p]))
        cond = cond | one
    return cond


def _clear_partition(spark: SparkSession, path: str, partition_by: Sequence[str], values, schema) -> None:
    """Overwrite one partition folder with no rows."""
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    parts = []
    for col in partition_by:
        value = values[col]
        text = "__HIVE_DEFAULT_PARTITION__" if value is None else escape(str(value))
        parts.append(f"{escape(col)}={text}")
    target = "/".join([path.rstrip("/"), *parts])
    if table_exists(spark, target):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(target)


def compact_table(
    spark: SparkSession,
    path: str,
    cluster_by: Sequence[str],
    target_file_bytes: int = 128 * 1024 * 1024,
) -> int:
    """Rewrite a table into fewer files, rows ordered by ``cluster_by``.

    Files are range-partitioned on the cluster columns plus a row hash, so a
    very large group can still span several files while each file holds a
    contiguous, sorted run of keys.  Returns the number of files asked for.
    """
    recover_table(spark, path)
    files = max(1, math.ceil(table_size_bytes(spark, path) / target_file_bytes))
    df = spark.read.parquet(path)
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_spread")
    ordered = (
        df.select("*", spread)
        .repartitionByRange(files, *[F.col(c) for c in cluster_by], F.col("_spread"))
        .sortWithinPartitions(*cluster_by, "_spread")
        .drop("_spread")
    )
    overwrite_table(ordered, path, partition_columns(df))
    return files


def load_stamp(df: DataFrame, load_time: _dt.datetime | str | None = None) -> DataFrame:
    """Add ``fecha_carga``: an injected load time, else the current time read once."""
    if load_time is None:
        stamp = F.current_timestamp()
    else:
        stamp = F.lit(load_time).cast("timestamp")
    return df.withColumn("fecha_carga", stamp)


def function_source(
    spark: SparkSession,
    build: Callable[[SparkSession, Any], Any],
    spec: Any,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A table from a user function ``build(spark, spec)``.

    It may return a Spark DataFrame (classic or Connect) or a pandas frame.
    ``None`` or an empty pandas frame raise ``ValueError``; any other type
    raises ``TypeError``.
    """
    result = build(spark, spec)
    if result is None:
        raise ValueError("the table function returned nothing")
    if isinstance(result, DataFrame):
        return result
    try:
        from pyspark.sql.connect.dataframe import DataFrame as ConnectDataFrame

        if isinstance(result, ConnectDataFrame):
            return result
    except ImportError:
        pass
    try:
        import pandas as pd
    except ImportError:
        pd = None
    if pd is not None and isinstance(result, pd.DataFrame):
        if result.empty:
            raise ValueError("the table function returned an empty frame")
        return spark.createDataFrame(result, schema=schema)
    raise TypeError(f"the table function returned {type(result).__name__}, not a DataFrame")
