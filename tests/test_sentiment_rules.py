"""Sentiment labels of hand-worked conversations."""

import pytest

from charla.operators.sentiment import sentiment_label
from tests.helpers import conversations

U, A = "user", "assistant"

# The conversations below are made up for the test.

CASES = [
    ([], "Error", 0.18),
    ([(U, "no sirve"), (A, "No logré entender")], "Error", 0.18),
    ([(U, "no entiendo")], "Frustración", 0.35),
    ([(U, "como puedo pagar")], "Confusión", 0.28),
    ([(U, "cómo puedo pagar")], "Abandono", 0.22),
    ([(U, "tengo un reclamo")], "Urgencia", 0.30),
    ([(U, "gracias")], "Satisfacción", 0.30),
    ([(U, "hola"), (A, "tu orden de transporte")], "Resolución", 0.25),
    ([(U, "hola")], "Abandono", 0.24),
    ([(U, "productos")], "Resolución", 0.22),
    ([(U, "hola"), (A, "dime"), (U, "ok")], "Resolución", 0.20),
    ([(U, "hola"), (A, "dime"), (U, "no sirve")], "Frustración", 0.80),
    ([(U, "no sirve"), (A, "dime"), (U, "no sirve")], "Frustración", 0.95),
    ([(U, "mi paquete"), (A, "dime"), (U, "mi paquete")], "Frustración", 0.20),
    ([(U, "hola"), (A, "hay una demora"), (U, "gracias")], "Urgencia", 0.35),
    ([(U, "a? b? c?"), (A, "dime"), (U, "como puedo")], "Confusión", 0.65),
    ([(U, "hola"), (A, "Caso creado CAS-1"), (U, "gracias")], "Satisfacción", 0.70),
    ([(U, "estado de mi envío"), (A, "dime"), (U, "ok")], "Resolución", 0.55),
]


def test_golden_labels(spark):
    rows = [(f"s{i}", msgs) for i, (msgs, _, _) in enumerate(CASES)]
    got = {
        r["session_id"]: (r["sentiment"], r["confidence"])
        for r in sentiment_label(conversations(spark, rows), None, None).collect()
    }
    for i, (msgs, label, conf) in enumerate(CASES):
        assert got[f"s{i}"][0] == label, (msgs, got[f"s{i}"])
        assert got[f"s{i}"][1] == pytest.approx(conf), (msgs, got[f"s{i}"])


def test_override_beats_rules(spark):
    convs = conversations(spark, [("a", [(U, "hola")]), ("b", [(U, "hola")])])
    overrides = spark.createDataFrame(
        [("a", "Neutral", None), ("zz", "Error", 0.9)], "session_id string, sentiment string, confidence double"
    )
    got = {r["session_id"]: (r["sentiment"], r["confidence"]) for r in sentiment_label(convs, None, overrides).collect()}
    assert got["a"] == ("Neutral", 0.5)
    assert got["b"] == ("Abandono", 0.24)
    assert set(got) == {"a", "b"}


def test_each_score_is_computed_once(spark):
    rows = conversations(spark, [("s", [("user", "hola"), ("assistant", "¿en qué te ayudo?"), ("user", "no entiendo")])])  # made up
    plan = sentiment_label(rows, None, None)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("RLIKE") < 25
