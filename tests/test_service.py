"""Service reports against plain Python, on sessions made up here."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from charla.jobs.common import overrides, sessions, surveys
from charla.operators import quarantine, service
from charla.operators.messages import documents_updated_before, lookback_filter, unpack_messages
from charla.plans import refresh as rf
from charla.plans.dashboard import dashboard_base, sentiment_from_base
from charla.plans.reconcile import reconcile_base
from charla.schemas import DASHBOARD_BASE, SENTIMENT
from charla.sources.tables import read_table
from tests.helpers import raw_session

RAW = "session_id string, documento_json_crudo string"


def test_percentiles_are_exact_with_ties_and_one_large_group(spark):
    rng = random.Random(5)
    groups = {"large": [rng.choice([0, 1, 2, 1000, rng.randrange(10**9)]) for _ in range(5000)], "one": [7], "two": [3, 9], "same": [4] * 50}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v long")
    got = {r["g"]: (r["p50"], r["p95"], r["p100"]) for r in service.nearest_ranks(rows, "g", "v", {"p50": 50, "p95": 95, "p100": 100}).collect()}
    assert got == {g: tuple(sorted(vs)[-(-len(vs) * p // 100) - 1] for p in (50, 95, 100)) for g, vs in groups.items()}


def test_returns_count_after_an_hour_and_within_a_week(spark):
    end = dt.datetime(2026, 12, 1, 23, 30)
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    cases = {"early": [hour], "late": [hour + tick], "week": [168 * hour], "over": [168 * hour + tick], "midnight": [hour, 25 * hour], "none": []}
    rows = [(s, end.date(), end, end) for s in cases] + [(s, (end + g).date(), end + g, end + g) for s, gaps in cases.items() for g in gaps]
    frame = spark.createDataFrame(rows, "session_id string, message_date date, fecha_inicio timestamp, fecha_fin timestamp")
    first = {s: service.recontact_daily(frame.where(F.col("session_id") == s)).orderBy("message_date").first()["con_retorno"] for s in cases}
    assert first == {"early": 0, "late": 1, "week": 1, "over": 0, "midnight": 1, "none": 0}


def test_a_case_counts_from_its_first_mention(spark):
    t = "2026-12-01T10:00:0"
    rows = [
        raw_session("a", [("user", "mi correo electronico", t + "1.9Z"), ("assistant", "CAS-1 y CAS-2", t + "4.1Z")]),
        raw_session("b", [("user", "sobre el CAS-1", t + "5Z"), ("assistant", "CAS-3", t + "6Z"), ("user", "reclamo", t + "7Z")]),
    ]
    messages = lookback_filter(unpack_messages(spark.createDataFrame(rows * 2, RAW)), days=None)
    got = {r["id_reclamo"]: (r["session_id"], r["segundos"]) for r in service.claim_case_latency(messages).collect()}
    assert got == {"CAS-1": ("a", 3), "CAS-2": ("a", 3), "CAS-3": ("b", None)}


def test_every_distinct_probe_is_counted_once(spark):
    monitor, error = "synthetic-monitor-1", "No logr%C3%A9 entender tu mensaje"
    t = "2026-12-01T10:00:00Z"
    rows = [
        raw_session(monitor, [("user", "hola", t), ("assistant", error, t)]),
        raw_session(monitor, [("assistant", error, t), ("user", "hola", t)]),
        raw_session(monitor, [("assistant", error, "junk")], expires=None),
        raw_session(monitor, []), (monitor, "{"), raw_session("someone", [("assistant", error, t)]),
    ]
    got = {r["message_date"]: (r["sondas"], r["con_error"]) for r in service.monitor_health_daily(spark.createDataFrame(rows * 2, RAW)).collect()}
    assert got == {dt.date(2026, 12, 1): (2, 1), None: (3, 1)}


def test_a_session_has_the_channel_of_its_newest_document(spark):
    docs = [("a", "web", "2026-12-01T10:00:00Z"), ("a", "app", "2026-12-02T10:00:00Z"), ("a", 5, "2026-12-03T10:00:00Z"), ("a", "zzz", None), ("b", None, None), ("c", "app", None), ("c", "web", None)]
    raw = spark.createDataFrame([(s, json.dumps({"channel": c, "updated_at": u})) for s, c, u in docs], RAW)
    channels = service.session_channels(raw)
    assert dict(tuple(r) for r in channels.collect()) == {"a": "app", "b": None, "c": "web"}
    base = [("a", "Abandono", "RECLAMO_CREADO", 7), ("a", "Conversacion", "SIN_RECLAMO", 4), ("c", "Conversacion", "SIN_RECLAMO", 9), ("d", "Abandono", "SIN_RECLAMO", 6)]
    card = service.channel_scorecard(spark.createDataFrame(base, "session_id string, tipo_sesion string, estado_reclamo string, eval_ia int"), channels)
    got = {r["canal"]: tuple(r)[1:-1] + (None if r["isn"] is None else float(r["isn"]),) for r in card.collect()}
    assert got == {"app": (1, 2, 1, 1, 2, 0.0), "web": (1, 1, 0, 0, 0, None), None: (1, 1, 1, 0, 1, 100.0)}


def test_every_document_is_rejected_once_or_reaches_the_base(spark):
    t = "2026-12-01T10:00:00Z"
    docs = {
        "{": "json_invalido", "5": "sin_historial", "{}": "sin_historial", '{"all_history":[]}': "sin_historial", '{"all_history":"null"}': "historial_invalido",
        '{"all_history":[1]}': "historial_invalido", raw_session("s", [("user", "a", t)], expires=None)[1]: "sin_expiracion",
        raw_session("s", [("user", "a", "junk")])[1]: "sin_fecha", raw_session("s", [("user", "a", t)])[1]: None,
    }
    raw = spark.createDataFrame([("s", d) for d in docs], RAW)
    assert {r["documento_json_crudo"]: r["motivo"] for r in quarantine.rejected_documents(raw).collect()} == {d: m for d, m in docs.items() if m}


def test_a_base_equals_itself_and_changes_show(spark, sf001):
    raw, answers = sessions(spark, sf001), surveys(spark, sf001)
    base = dashboard_base(raw, answers, "2026-12-31", None, "2027-01-01 06:00:00").cache()
    rows = reconcile_base(base, base).collect()
    assert rows and all((r["faltantes"], r["sobrantes"], r["distintas"]) == (0, 0, 0) for r in rows)
    day = rows[0]["message_date"]
    one = base.where(F.col("message_date") == day).select("session_id").first()[0]
    hit = (F.col("message_date") == day) & (F.col("session_id") == one)
    old = base.where(hit).withColumn("tipo_sesion", F.lit("otro")).withColumn("fecha_carga", F.lit("2026-01-01").cast("timestamp"))
    assert {r["distintas"] for r in reconcile_base(base.unionByName(old), base).collect()} == {0}
    changed = {r["message_date"]: tuple(r)[3:] for r in reconcile_base(base.where(~hit).unionByName(old), base).collect()}
    missing = {r["message_date"]: tuple(r)[3:] for r in reconcile_base(base.where(~hit), base).collect()}
    assert changed[day] == (0, 0, 1) and missing[day] == (1, 0, 0)


def test_changed_conversations_leave_no_second_row(spark, sf001, scratch_dir):
    raw, answers, labels = sessions(spark, sf001), surveys(spark, sf001), overrides(spark, sf001)
    paths = f"{scratch_dir}/base", f"{scratch_dir}/labels"
    early = documents_updated_before(raw, "2026-12-28")
    rf.refresh_and_clean(early, answers, labels, *paths, "2026-12-31", None, None)
    rf.refresh_and_clean(raw, answers, labels, *paths, "2026-12-31", 30, 30)
    key, values = ["session_id", "message_date"], ["session_id", "message_date", "primer_timestamp", "cantidad_mensajes"]
    new = dashboard_base(raw, answers, "2026-12-31", 30)
    old = dashboard_base(early, answers, "2026-12-31", None).join(new.select(*key), key, "left_anti")
    stored = read_table(spark, paths[0], DASHBOARD_BASE)
    assert sorted(map(tuple, stored.select(*values).collect())) == sorted(map(tuple, new.select(*values).unionAll(old.select(*values)).collect()))
    found = read_table(spark, paths[1], SENTIMENT).select(*key, "sentiment")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, sentiment_from_base(stored, labels, "2026-12-31", None).select(*key, "sentiment").collect()))
