"""Readers, writers and function sources: round trips and error cases."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from charla.jobs import io
from charla.sources import readers, writers
from charla.sources.tables import function_source


def test_bound_parameters_are_not_spliced(spark, sf01):
    # A made-up hostile flag value: it must match nothing.
    assert io.sql_source(spark, sf01, flag="Si' OR '1'='1").count() == 0
    assert io.sql_source(spark, sf01).count() > 0


def test_sql_errors_raise(spark):
    with pytest.raises(Exception):
        readers.sql_source(spark, "SELECT * FROM no_such_view_here").collect()


def test_unknown_names_raise(spark, sf01):
    with pytest.raises(AnalysisException):
        readers.table_scan(spark, "no_such_table_here")
    with pytest.raises(AnalysisException):
        readers.read_dataset(spark, sf01, "no_such_dataset")


def test_csv_round_trip_with_awkward_values(spark, scratch_dir):
    # Made-up values with separators, quotes, escapes, line breaks and blanks.
    rows = [
        ("a;b", 'dice "hola"'),
        ("c\\d", "línea 1\nlínea 2"),
        ("  espacios  ", ""),
        ("nulo", None),
    ]
    df = spark.createDataFrame(rows, "a string, b string").toDF("Código envío", "texto")
    path = os.path.join(scratch_dir, "csv")
    writers.write_csv(df, path)
    back = writers.read_csv(spark, path)
    assert back.columns == ["Codigo_envio", "texto"]

    def key(r):
        return tuple("" if x is None else x for x in r)

    assert sorted((tuple(r) for r in back.collect()), key=key) == sorted(rows, key=key)


def test_json_round_trip_keeps_nulls_and_nesting(spark, scratch_dir):
    df = spark.createDataFrame(
        [("s1", None, dt.date(2026, 12, 1), ["a", "b"]), ("s2", 0.5, None, [])],
        "id string, confidence double, day date, keywords array<string>",
    )
    path = os.path.join(scratch_dir, "json")
    writers.write_json(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"confidence":null' in text and '"day":"2026-12-01"' in text
    back = writers.read_json(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_function_source_results(spark):
    good = spark.createDataFrame([("a", "Error", 0.5)], "session_id string, sentiment string, confidence double")
    assert function_source(spark, lambda s, spec: good, {}).count() == 1
    local = pd.DataFrame({"session_id": ["a"], "sentiment": ["Error"], "confidence": [0.5]})
    assert function_source(spark, lambda s, spec: local, {}).count() == 1
    with pytest.raises(ValueError):
        function_source(spark, lambda s, spec: None, {})
    with pytest.raises(ValueError):
        function_source(spark, lambda s, spec: local.iloc[0:0], {})
    with pytest.raises(TypeError):
        function_source(spark, lambda s, spec: [1, 2], {})


def test_refresh_spec_check(spark, sf01):
    got = {r["nombre"]: r for r in io.refresh_spec_check(spark, sf01).collect()}
    assert all(r["full_name"].endswith("." + n) for n, r in got.items())
    assert {r["problem"] for r in got.values()} >= {None}
    for r in got.values():
        assert r["accepted"] == (r["problem"] is None)
        assert r["modo"] == r["modo"].lower()


def test_report_with_supplied_or_no_satisfaction(spark, sf001, scratch_dir):
    from charla.jobs import rules
    from charla.jobs.common import surveys
    from charla.operators.surveys import isn_breakdown
    from charla.plans.report import report_dataset

    records = rules.dashboard_records(spark, sf001)
    answers = surveys(spark, sf001)
    own = report_dataset(records, answers, os.path.join(scratch_dir, "a")).first()
    daily = isn_breakdown(answers, "2026-10-01", "2026-12-31")
    supplied = report_dataset(records, None, os.path.join(scratch_dir, "b"), daily=daily).first()
    assert own["por_dia"] == supplied["por_dia"] and own["total"] == supplied["total"]
    off = report_dataset(records, answers, os.path.join(scratch_dir, "c"), include_isn=False).first()
    assert off["por_dia"] == [] and off["total"]["total_respuestas"] == 0 and off["disponible"] is False
    assert off["conversaciones"] == own["conversaciones"]


def test_a_csv_file_holds_a_bounded_number_of_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv_files")
    writers.write_csv(spark.range(25_000).coalesce(1), path)
    assert sum(f.endswith(".csv") for f in os.listdir(path)) == 3
    assert writers.read_csv(spark, path).distinct().count() == 25_000
