"""Histories given as JSON text, and inputs without a history."""

import datetime as dt

import pytest

from charla.operators.text import coerce_history
from charla.plans.dashboard import dashboard_records


def test_history_text_shapes(spark):
    # Made-up histories in every shape a text column may hold.
    rows = [
        ("ok", '[{"role": "user", "content": "hola", "timestamp": "2026-12-01T10:00:00Z"}]'),
        ("mixed", '[5, {"role": "assistant", "content": null}, "x", null]'),
        ("nulls", "null"),
        ("object", '{"role": "user"}'),
        ("broken", '[{"role": "user", "content": "ho'),
        ("none", None),
        ("empty", "[]"),
    ]
    df = spark.createDataFrame(
        [(sid, dt.date(2026, 12, 1), h) for sid, h in rows], "session_id string, message_date date, history string"
    )
    got = {r["session_id"]: [tuple(m) for m in r["conversation"]] for r in coerce_history(df).collect()}
    assert got["ok"] == [("user", "hola", "2026-12-01T10:00:00Z")]
    assert got["mixed"] == [("assistant", "", "")]
    for sid in ("nulls", "object", "broken", "none", "empty"):
        assert got[sid] == [], sid


def test_records_need_a_history(spark):
    df = spark.createDataFrame([("a", dt.date(2026, 12, 1))], "session_id string, message_date date")
    with pytest.raises(ValueError):
        dashboard_records(df)
