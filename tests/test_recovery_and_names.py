"""Writes that are cut off lose no stored row; named tables keep their declared rules. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from charla.sources import catalog, tables

SCHEMA = "k int, day string, v string"


def rows(df):
    return sorted(tuple(r) for r in df.select("k", "day", "v").collect())


def stored(spark, path):
    old = [(1, "d1", "a"), (2, "d2", "b"), (3, "d3", "c")]
    tables.overwrite_table(spark.createDataFrame(old, SCHEMA), path, ["day"])
    return old


def cut_off(monkeypatch, write, halfway=None):
    """Run ``write`` and stop it once its rows are complete beside the table."""
    class Stopped(Exception):
        pass

    def stop(self, path):
        if halfway:
            halfway(path)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(tables._Replacement, "apply", stop)
        with pytest.raises(Stopped):
            write()


def lose(spark, folder):
    """Empty a folder, as a replacement does before it moves new files in."""
    fs, path = tables._fs_path(spark, folder)
    fs.delete(path, True)


def follow_up(spark, path, step):
    if step == "append":
        tables.append_table(spark.createDataFrame([(9, "d9", "z")], SCHEMA), path, ["day"])
        return [(9, "d9", "z")]
    if step == "upsert":
        tables.upsert_table(spark.createDataFrame([(9, "d9", "z")], SCHEMA), path, ["k", "day"], ["day"])
        return [(9, "d9", "z")]
    if step == "compact":
        tables.compact_table(spark, path, ["k"])
    return []


@pytest.mark.parametrize("step", ["append", "upsert", "compact", "read"])
def test_a_cut_off_overwrite_is_finished_by_any_next_step(spark, scratch_dir, monkeypatch, step):
    path = f"{scratch_dir}/t"
    stored(spark, path)
    new = [(4, "d4", "x"), (5, "d1", "y")]
    cut_off(monkeypatch, lambda: tables.overwrite_table(spark.createDataFrame(new, SCHEMA), path, ["day"]), lambda p: lose(spark, f"{p}/day=d1"))
    assert rows(tables.read_table(spark, path)) == sorted(new)
    more = follow_up(spark, path, step)
    assert rows(tables.read_table(spark, path)) == sorted(new + more)


@pytest.mark.parametrize("step", ["append", "upsert", "compact", "read"])
def test_a_cut_off_partitioned_upsert_is_finished_by_any_next_step(spark, scratch_dir, monkeypatch, step):
    path = f"{scratch_dir}/t"
    stored(spark, path)
    changed = spark.createDataFrame([(2, "d3", "moved")], SCHEMA)
    cut_off(monkeypatch, lambda: tables.upsert_table(changed, path, ["k"], ["day"]), lambda p: lose(spark, f"{p}/day=d3"))
    after = [(1, "d1", "a"), (2, "d3", "moved"), (3, "d3", "c")]
    assert rows(tables.read_table(spark, path)) == after
    more = follow_up(spark, path, step)
    assert rows(tables.read_table(spark, path)) == sorted(after + more)


def test_outdated_rows_go_and_rows_without_a_key_stay(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    data = spark.createDataFrame([(1, "d1", "a"), (1, "d1", "b"), (1, "d2", "a"), (None, "d1", "a"), (None, "d1", "b"), (2, "d1", None)], SCHEMA)
    tables.overwrite_table(data, path, ["day"])
    tables.delete_outdated(spark, path, data.schema, ["k", "day"], "v", ["day"])
    left = [(r["k"], r["day"], r["v"]) for r in tables.read_table(spark, path, data.schema).collect()]
    assert sorted(left, key=repr) == sorted([(1, "d1", "b"), (1, "d2", "a"), (None, "d1", "a"), (None, "d1", "b"), (2, "d1", None)], key=repr)


@pytest.mark.parametrize("layout", [[], ["day"]])
def test_a_named_table_keeps_its_declaration(spark, scratch_dir, layout):
    name = f"`named`.`{'parts' if layout else 'plain'}`"
    schema = spark.createDataFrame([], SCHEMA).schema
    assert catalog.create_by_name(spark, name, schema, f"{scratch_dir}/t", ["v"], layout)
    assert spark.table(name).count() == 0
    assert not catalog.create_by_name(spark, name, schema, f"{scratch_dir}/other", [], [])
    catalog.save_by_name(spark.createDataFrame([(1, "d1", "a")], SCHEMA), name, "append")
    for mode in ("append", "overwrite", "merge"):
        with pytest.raises(Exception, match="NULL in NOT NULL column v"):
            catalog.save_by_name(spark.createDataFrame([(2, "d2", None)], SCHEMA), name, mode, ["k"])
        assert rows(spark.table(name)) == [(1, "d1", "a")]
    catalog.save_by_name(spark.createDataFrame([(1, "d2", "b")], SCHEMA), name, "merge", ["k"])
    assert rows(spark.table(name)) == [(1, "d2", "b")]
