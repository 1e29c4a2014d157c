"""Incremental refreshes of the dashboard base and sentiment tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from charla.jobs.common import overrides, sessions, surveys
from charla.plans import refresh as rf
from charla.plans.dashboard import dashboard_base, sentiment_from_base
from charla.schemas import DASHBOARD_BASE, DASHBOARD_BASE_KEY, SENTIMENT
from charla.sources.tables import read_table

NO_LOAD = [c for c in DASHBOARD_BASE.names if c != "fecha_carga"]


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_two_runs_merge_by_key_and_rerun_only_restamps(spark, sf001, scratch_dir):
    raw, answers = sessions(spark, sf001), surveys(spark, sf001)
    path = os.path.join(scratch_dir, "base")
    t1, t2, t3 = dt.datetime(2027, 1, 1, 6), dt.datetime(2027, 1, 2, 6), dt.datetime(2027, 1, 3, 6)
    rf.refresh_dashboard_base(raw, answers, path, "2026-12-21", 10, load_time=t1)
    rf.refresh_dashboard_base(raw, answers, path, "2026-12-31", 10, load_time=t2)
    stored = read_table(spark, path, DASHBOARD_BASE)

    first = dashboard_base(raw, answers, "2026-12-21", 10, t1)
    second = dashboard_base(raw, answers, "2026-12-31", 10, t2)
    kept_first = first.join(second.select(*DASHBOARD_BASE_KEY), list(DASHBOARD_BASE_KEY), "left_anti")
    expected = second.unionByName(kept_first.select(*DASHBOARD_BASE.names))
    assert _bag(stored, DASHBOARD_BASE.names) == _bag(expected, DASHBOARD_BASE.names)
    before = _bag(stored, NO_LOAD)

    rf.refresh_dashboard_base(raw, answers, path, "2026-12-31", 10, load_time=t3)
    again = read_table(spark, path, DASHBOARD_BASE)
    assert _bag(again, NO_LOAD) == before
    restamped = again.where(F.col("message_date") >= "2026-12-21").select("fecha_carga").distinct().collect()
    assert [r[0] for r in restamped] == [t3]


def test_backfill_equals_all_history_base(spark, sf001, scratch_dir):
    raw, answers = sessions(spark, sf001), surveys(spark, sf001)
    path = os.path.join(scratch_dir, "full")
    rf.backfill_dashboard_base(raw, answers, path, "2026-12-31")
    got = read_table(spark, path, DASHBOARD_BASE)
    assert _bag(got, NO_LOAD) == _bag(dashboard_base(raw, answers, "2026-12-31", None), NO_LOAD)
    assert got.select("fecha_carga").distinct().count() == 1
    assert any(name.startswith("message_date=") for name in os.listdir(path))


def test_daily_refresh_writes_base_then_sentiment(spark, sf001, scratch_dir):
    raw, answers, labels = sessions(spark, sf001), surveys(spark, sf001), overrides(spark, sf001)
    base_path, path = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "sent")
    rf.daily_refresh(raw, answers, labels, base_path, path, "2026-12-31", 10, 3)
    base = read_table(spark, base_path, DASHBOARD_BASE)
    assert _bag(base, NO_LOAD) == _bag(dashboard_base(raw, answers, "2026-12-31", 10), NO_LOAD)
    sent = read_table(spark, path, SENTIMENT)
    cols = [c for c in SENTIMENT.names if c != "fecha_carga"]
    assert _bag(sent, cols) == _bag(sentiment_from_base(base, labels, "2026-12-31", 3), cols)
    assert sent.where(F.col("fecha_carga").isNull()).count() == 0


def test_spec_driven_refresh_sql_tables_match_operators(spark, sf001, scratch_dir):
    from charla.operators.messages import lookback_filter, unpack_messages
    from charla.operators.surveys import eligible_surveys, isn_daily
    from charla.sources.readers import read_sql_file

    raw, answers = sessions(spark, sf001), surveys(spark, sf001)
    unpack_messages(raw).createOrReplaceTempView("tmp_msgs_test")
    answers.createOrReplaceTempView("tmp_isn_test")

    def loader(p):
        return read_sql_file(os.path.basename(p))

    msgs_spec = {"origen": "sql", "modo": "APPEND", "view_temp": "tmp_msgs_test", "where": 3,
                 "query_sql_path": "queries/messages.sql", "primary_key": []}
    isn_spec = {"origen": "sql", "modo": "merge", "view_temp": "tmp_isn_test", "where": 30,
                "query_sql_path": "queries/isn_daily.sql", "primary_key": ["fecha"]}
    args = {"as_of": dt.date(2026, 12, 31)}
    got_msgs = rf.refresh_table(spark, msgs_spec, {}, os.path.join(scratch_dir, "m"), sql_loader=loader, sql_args=args)
    want_msgs = lookback_filter(unpack_messages(raw), "2026-12-31", 3)
    assert _bag(got_msgs, want_msgs.columns) == _bag(want_msgs, want_msgs.columns)
    got_isn = rf.refresh_table(spark, isn_spec, {}, os.path.join(scratch_dir, "i"), sql_loader=loader, sql_args=args)
    want_isn = isn_daily(eligible_surveys(answers, "2026-12-31", 30))
    assert _bag(got_isn, ["fecha", "isn"]) == _bag(want_isn, ["fecha", "isn"])
    bad = dict(isn_spec, modo="replace")
    try:
        rf.refresh_table(spark, bad, {}, os.path.join(scratch_dir, "x"), sql_loader=loader, sql_args=args)
    except ValueError:
        pass
    else:
        raise AssertionError("an unsupported mode must raise")


def test_refreshed_tables_are_read_by_name(spark, sf001):
    from charla.jobs import io
    from charla.operators.surveys import eligible_surveys, isn_daily

    done = {r["nombre"]: r for r in io.table_refresh(spark, sf001).collect()}
    assert {name: r["problem"] for name, r in done.items() if r["problem"]} == {"t_conv_legacy": "modo", "t_conv_externa": "origen"}
    raw, answers = sessions(spark, sf001), surveys(spark, sf001)
    base = dashboard_base(raw, answers, "2026-12-31", 10)
    labels = sentiment_from_base(base, overrides(spark, sf001), "2026-12-31", 3)
    wanted = {
        "t_conv_dashboard_base": base.select(*NO_LOAD),
        "t_conv_dashboard_full": dashboard_base(raw, answers, "2026-12-31", None).select(*NO_LOAD),
        "t_conv_sentimiento": labels.select(*[c for c in SENTIMENT.names if c != "fecha_carga"]),
        "t_conv_isn_diario": isn_daily(eligible_surveys(answers, "2026-12-31", 30)).select("fecha", "isn"),
    }
    for name, rows in wanted.items():
        stored = spark.table(f"chatbot.{name}")
        assert _bag(stored, rows.columns) == _bag(rows, rows.columns) and stored.count() == done[name]["filas"] > 0


def test_null_in_a_declared_column_fails_the_run(spark, scratch_dir):
    import pytest

    declared = {"ddl/t.sql": (spark.createDataFrame([], "id int, v string, fecha_carga timestamp").schema, ("v",))}
    spec = {"origen": "python", "python_path": "p", "python_function": "f", "modo": "append", "sql_create_path": "ddl/t.sql"}
    path = os.path.join(scratch_dir, "t")

    def run(value):
        build = {("p", "f"): lambda session, _: session.createDataFrame([(1, value)], "id int, v string")}
        return rf.refresh_table(spark, spec, build, path, declared=declared)

    assert run("x").columns == ["id", "v", "fecha_carga"]
    with pytest.raises(Exception, match="NULL in NOT NULL column v"):
        run(None)
    assert spark.read.parquet(path).count() == 1
