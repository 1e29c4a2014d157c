"""Survey eligibility, ranking, FIFO matching and the satisfaction index."""

import datetime as dt
from decimal import Decimal

from charla.operators.surveys import (
    eligible_surveys,
    isn_breakdown,
    isn_daily,
    isn_total,
    survey_rank,
)

SCHEMA = (
    "IdRespuesta bigint, IdUsuario string, Fecha timestamp, EvalIA string, EvalAcceso string, "
    "EvalResolvReq string, AtencionIA string, OperadorAbre string, OperadorCierra string"
)


# Survey answers in these tests are made up for the test.


def _answers(spark, rows):
    full = [
        (i, uid, ts, ev, "5", "Si", "Si", "robot", "robot") for i, (uid, ts, ev) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMA)


def test_one_day_scores(spark):
    ts = dt.datetime(2026, 12, 3, 12, 0)
    answers = _answers(spark, [("u", ts, s) for s in ["7", "6", "5", "1", "9", "x", ""]])
    eligible = eligible_surveys(answers, "2026-12-31", None)
    assert eligible.count() == 6
    assert survey_rank(eligible).count() == 6
    assert isn_daily(eligible).first()["isn"] == Decimal("25.00")


def test_total_is_not_mean_of_days(spark):
    answers = _answers(
        spark,
        [("u", dt.datetime(2026, 12, 1, 9), "7")] + [("v", dt.datetime(2026, 12, 2, 9), "1")] * 3,
    )
    daily = isn_breakdown(answers, "2026-12-01", "2026-12-07")
    assert [r["isn_pct"] for r in daily.collect()] == [Decimal("100.00"), Decimal("-100.00")]
    total = isn_total(daily).first()
    assert total["isn_pct"] == Decimal("-50.00") and total["disponible"]


def test_empty_period_total(spark):
    answers = _answers(spark, [("u", dt.datetime(2026, 12, 1, 9), "7")])
    total = isn_total(isn_breakdown(answers, "2025-01-01", "2025-01-02")).first()
    assert total["total_respuestas"] == 0 and total["isn_pct"] is None and not total["disponible"]


def test_rank_spans_days_in_order(spark):
    rows = [("u", dt.datetime(2026, 12, d, h), "7") for d in (3, 1, 2) for h in (9, 8)]
    ranked = survey_rank(eligible_surveys(_answers(spark, rows), None, None)).orderBy("orden_enc").collect()
    assert [r["orden_enc"] for r in ranked] == list(range(1, 7))
    assert [r["Fecha"] for r in ranked] == sorted(r["Fecha"] for r in ranked)


def test_half_up_rounding(spark):
    # 1 of 3 satisfied: 33.333.. -> 33.33; 2 of 3: 66.67
    answers = _answers(spark, [("u", dt.datetime(2026, 12, 1, 9), s) for s in ["7", "5", "5"]]
                       + [("v", dt.datetime(2026, 12, 2, 9), s) for s in ["7", "7", "5"]])
    got = sorted((r["fecha"], r["isn"]) for r in isn_daily(eligible_surveys(answers, None, None)).collect())
    assert [g[1] for g in got] == [Decimal("33.33"), Decimal("66.67")]
