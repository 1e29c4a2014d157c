"""Customers across sessions, and the deletion of their rows; all sessions and identifiers are made up here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from charla.operators.customers import customer_links
from charla.plans.erasure import erase_sessions
from charla.sources import tables

MESSAGES = "session_id string, role string, content string"
STORED = "session_id string, message_date date, v int"


def links(spark, folder, rows):
    found = customer_links(spark.createDataFrame(rows, MESSAGES), tables.TemporaryTables(spark, f"{folder}/links"))
    return {r["session_id"]: (r["cliente"], r["sesiones"]) for r in found.collect()}


def test_identifiers_are_read_in_any_spelling(spark, scratch_dir):
    rows = [
        ("a", "user", "soy Ana.P@Example.org."), ("b", "user", "correo: ana.p%40example.ORG, gracias"),
        ("c", "user", "RUT 12.345.678-K"), ("d", "user", "(12345678-k)"), ("d", "assistant", "ana.p@example.org"),
        ("e", "user", "@example.org a@b@c.org a@b 123456-7 123.456.789-1"), ("f", "user", "@example.org a@b@c.org a@b 123456-7 123.456.789-1"),
        ("g", "user", None), ("h", None, "12345678-k"), ("i", "user", ""),
    ]
    alone = {s: (s, 1) for s in "efghi"}
    assert links(spark, scratch_dir, rows * 2) == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 2), "d": ("c", 2)} | alone


def test_customers_are_connected_through_chains_of_any_length(spark, scratch_dir):
    rng = random.Random(3)
    chain = list(range(60))
    rng.shuffle(chain)
    given = [(f"c{s:02d}", k) for k, pair in enumerate(zip(chain, chain[1:])) for s in pair]
    given += [(f"r{rng.randrange(80):02d}", 100 + rng.randrange(60)) for _ in range(90)]
    given += [(f"h{s:03d}", 999) for s in range(300)]  # one address that many sessions share
    root = {s: s for s, _ in given}
    changed = True
    while changed:
        changed = False
        for k in {k for _, k in given}:
            members = [s for s, i in given if i == k]
            least = min(root[s] for s in members)
            changed |= any(root[s] != least for s in members)
            root |= {s: least for s in members}
    sizes = list(root.values())
    assert links(spark, scratch_dir, [(s, "user", f"u{k}@example.org") for s, k in given]) == {s: (r, sizes.count(r)) for s, r in root.items()}


def stored_rows(spark, path):
    return sorted((tuple(r) for r in tables.read_table(spark, path, spark.createDataFrame([], STORED).schema).collect()), key=repr)


def test_erased_sessions_are_in_no_file_and_other_rows_stay(spark, scratch_dir, monkeypatch):
    first, second = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    rows = [("a", first, 1), ("a", second, 2), ("A", first, 3), ("a ", first, 4), ("b", second, 5), (None, first, 6)]
    frame = spark.createDataFrame(rows, STORED)
    base, labels = f"{scratch_dir}/base", f"{scratch_dir}/labels"
    stored = {"filas_base": (base, frame.schema), "filas_sentimiento": (labels, frame.schema)}
    tables.overwrite_table(frame, base, ["message_date"])
    tables.overwrite_table(frame.where("v = 1"), labels, ["message_date"])
    # An earlier replacement that was cut off leaves a copy beside the table.
    with monkeypatch.context() as patch:
        patch.setattr(tables._Replacement, "apply", lambda self, path: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.overwrite_table(frame, base, ["message_date"])
    requests = spark.createDataFrame([("a",), ("a",), ("nobody",), (None,)], "session_id string")

    # The run stops before its second table.
    delete = tables.delete_matching
    def stop(spark, path, *rest):
        return delete(spark, path, *rest) if path == base else 1 / 0
    with monkeypatch.context() as patch:
        patch.setattr("charla.plans.erasure.delete_matching", stop)
        with pytest.raises(ZeroDivisionError):
            erase_sessions(requests, stored, f"{scratch_dir}/report1")
    report = {r[0]: tuple(r)[1:] for r in spark.read.parquet(f"{scratch_dir}/report1").collect()}
    assert report == {"a": (2, 1), "nobody": (0, 0)}
    assert stored_rows(spark, base) == sorted(rows[2:], key=repr) and stored_rows(spark, labels) == rows[:1]

    again = {r[0]: tuple(r)[1:] for r in erase_sessions(requests, stored, f"{scratch_dir}/report2").collect()}
    assert again == {"a": (0, 1), "nobody": (0, 0)}
    assert stored_rows(spark, base) == sorted(rows[2:], key=repr) and stored_rows(spark, labels) == []
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").schema("session_id string").parquet(base, f"{base}.staged", labels)
    assert files.where(F.col("session_id") == "a").count() == 0
    none = {tuple(r)[1:] for r in erase_sessions(requests, stored, f"{scratch_dir}/report3").collect()}
    assert none == {(0, 0)}
