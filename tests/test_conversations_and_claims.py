"""Session-day conversations and claim states on small built sessions."""

import datetime as dt
from decimal import Decimal

from charla.operators.claims import claim_status
from charla.operators.messages import unpack_messages
from charla.plans.dashboard import conversation_days
from tests.helpers import raw_session


# Sessions and messages in these tests are made up for the test.


def _raw(spark, rows):
    return spark.createDataFrame(rows, "session_id string, documento_json_crudo string")


def test_midnight_split_duration_and_ties(spark):
    rows = [
        raw_session("m", [("user", "hola", "2026-12-01T23:59:00Z"), ("user", "sigo", "2026-12-02T00:01:00Z")]),
        raw_session("d", [("user", "a", "2026-12-01T10:00:00.9Z"), ("assistant", "b", "2026-12-01T10:00:01.1Z")]),
        raw_session("t", [("user", "u", "2026-12-01T10:00:00Z"), ("assistant", "a", "2026-12-01T10:00:00Z")]),
    ]
    days = conversation_days(unpack_messages(_raw(spark, rows))).collect()
    by = {(r["session_id"], r["message_date"]): r for r in days}
    m1, m2 = by[("m", dt.date(2026, 12, 1))], by[("m", dt.date(2026, 12, 2))]
    assert m1["tipo_sesion"] == m2["tipo_sesion"] == "Abandono"
    d = by[("d", dt.date(2026, 12, 1))]
    assert d["duracion_segundos"] == 1 and d["duracion_minutos"] == Decimal("0.02")
    assert d["primer_timestamp"] == "2026-12-01 10:00:00.9"
    t = by[("t", dt.date(2026, 12, 1))]
    assert [h["role"] for h in t["history"]] == ["assistant", "user"]
    assert t["turnos_conversacion"] == Decimal("1.0")


def test_odd_documents(spark):
    rows = [
        ("x", '{"all_history": [{"role": "user", "content": "a", "timestamp": "2026-12-01T10:00:00Z"}, 5]}'),
        ("y", '{"all_history": "[{\\"role\\": \\"user\\", \\"content\\": \\"a\\", \\"timestamp\\": \\"2026-12-01 10:00:00\\"}]"}'),
        ("z", '{"all_history": [{"role": "user", "content": "a", "timestamp": "17000'),
        ("w", '{"all_history": [{"role": "user", "content": null, "timestamp": "1793435034909"}]}'),
        ("v", '{"all_history": {"role": "user", "content": "a", "timestamp": "2026-12-01T10:00:00Z"}}'),
    ]
    got = unpack_messages(_raw(spark, rows)).collect()
    assert [(r["session_id"], r["message_index"]) for r in got] == [("y", 0)]


def _claims(spark, contents):
    rows = [
        raw_session(
            f"s{i}",
            [("user", c, f"2026-12-01T10:00:{j:02d}Z") for j, c in enumerate(msgs)],
        )
        for i, msgs in enumerate(contents)
    ]
    out = claim_status(unpack_messages(_raw(spark, rows))).collect()
    return {r["session_id"]: r for r in out}


def test_claim_states(spark):
    got = _claims(
        spark,
        [["es una prueba"], ["mi telefono"], ["mi teléfono"], ["Responde sí"], ["CAS-9", "CAS-10"], ["cas-9"]],
    )
    assert got["s0"]["estado_reclamo"] == "RECLAMO_EN_PROCESO"
    assert got["s1"]["estado_reclamo"] == "RECLAMO_EN_PROCESO"
    assert got["s2"]["estado_reclamo"] == "SIN_RECLAMO" and got["s2"]["id_reclamo"] == ""
    assert got["s3"]["estado_reclamo"] == "RECLAMO_INCONCLUSO"
    assert got["s4"]["estado_reclamo"] == "RECLAMO_CREADO" and got["s4"]["id_reclamo"] == "CAS-9"
    assert got["s5"]["estado_reclamo"] == "SIN_RECLAMO"


def test_duplicates_count_in_claims_once_in_history(spark):
    row = raw_session("r", [("user", "reclamo", "2026-12-01T10:00:00Z"), ("user", "reclamo", "2026-12-01T10:00:00Z")])
    day = conversation_days(unpack_messages(_raw(spark, [row]))).first()
    assert day["cantidad_mensajes"] == 1 and day["pidio_datos"] == 2
