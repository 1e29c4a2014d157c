"""Upsert, overwrite, append and compaction of Parquet tables."""

import os

import pytest

from charla.sources.tables import (
    append_table,
    compact_table,
    data_file_count,
    overwrite_table,
    upsert_table,
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_example_and_idempotence(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path)
    source = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    upsert_table(source, path, ["k"])
    assert _rows(spark.read.parquet(path)) == [(1, "a"), (2, "c"), (3, "d")]
    upsert_table(source, path, ["k"])
    assert _rows(spark.read.parquet(path)) == [(1, "a"), (2, "c"), (3, "d")]


def test_upsert_null_keys_never_match(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    overwrite_table(spark.createDataFrame([(None, "a")], "k int, v string"), path)
    upsert_table(spark.createDataFrame([(None, "b")], "k int, v string"), path, ["k"])
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_upsert_rejects_repeated_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    with pytest.raises(ValueError):
        upsert_table(spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string"), path, ["k"])


def test_partitioned_upsert_touches_only_its_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame([(1, "d1", "a"), (2, "d2", "b")], "k int, day string, v string")
    upsert_table(first, path, ["k", "day"], ["day"])
    upsert_table(spark.createDataFrame([(2, "d2", "c")], "k int, day string, v string"), path, ["k", "day"], ["day"])
    assert _rows(spark.read.parquet(path).select("k", "day", "v")) == [(1, "d1", "a"), (2, "d2", "c")]


def test_group_replacement_drops_vanished_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame([("s", "d1", 1), ("s", "d2", 2), ("o", "d1", 3)], "sid string, day string, v int")
    upsert_table(first, path, ["sid", "day"], ["day"], match_on=["sid"])
    upsert_table(spark.createDataFrame([("s", "d3", 9)], "sid string, day string, v int"), path, ["sid", "day"], ["day"], match_on=["sid"])
    assert _rows(spark.read.parquet(path).select("sid", "day", "v")) == [("o", "d1", 3), ("s", "d3", 9)]


def test_overwrite_replaces_all_partitions_and_append_keeps(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    overwrite_table(spark.createDataFrame([(1, "d1")], "k int, day string"), path, ["day"])
    overwrite_table(spark.createDataFrame([(2, "d2")], "k int, day string"), path, ["day"])
    assert _rows(spark.read.parquet(path).select("k", "day")) == [(2, "d2")]
    other = os.path.join(scratch_dir, "a")
    frame = spark.createDataFrame([(1, "x")], "k int, v string")
    for _ in range(3):
        append_table(frame, other)
    assert _rows(spark.read.parquet(other)) == [(1, "x")] * 3


def test_compaction_keeps_rows_and_reduces_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "c")
    df = spark.range(0, 2000).selectExpr("cast(id % 37 as string) as k", "id")
    df.repartition(40).write.parquet(path)
    before = data_file_count(spark, path)
    compact_table(spark, path, ["k"], target_file_bytes=1 << 30)
    after_df = spark.read.parquet(path)
    assert data_file_count(spark, path) < before
    assert _rows(after_df.select("k", "id")) == _rows(df)


def test_upsert_reads_only_touched_partitions(spark, scratch_dir):
    from pyspark.sql import functions as F

    from charla.sources.tables import _partition_filter

    path = os.path.join(scratch_dir, "p")
    df = spark.range(0, 200).select(F.col("id").alias("k"), (F.col("id") % 10).cast("string").alias("day"))
    overwrite_table(df, path, ["day"])
    pruned = spark.read.parquet(path).where(_partition_filter(["day"], [{"day": "3"}, {"day": None}]))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_first_rows_are_written_without_a_copy(spark, scratch_dir, monkeypatch):
    from charla.sources import tables

    def no_copy(*args):
        raise AssertionError("copied")

    monkeypatch.setattr(tables._Replacement, "stage", no_copy)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    overwrite_table(rows, os.path.join(scratch_dir, "t"), ["v"])
    tables.create_table(spark, os.path.join(scratch_dir, "u"), rows.schema, ["v"])
    upsert_table(rows, os.path.join(scratch_dir, "u"), ["k"], ["v"])
    for name in ("t", "u"):
        assert _rows(spark.read.parquet(os.path.join(scratch_dir, name))) == [(1, "a"), (2, "b")]
    with pytest.raises(AssertionError):
        overwrite_table(rows, os.path.join(scratch_dir, "t"), ["v"])
