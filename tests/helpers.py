"""Builders of small, made-up conversations and sessions for rule tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from charla.schemas import HISTORY_DDL


def conversations(spark: SparkSession, rows: list[tuple[str, list[tuple[str, str]]]], tipo: dict | None = None) -> DataFrame:
    """Decoded conversations: (session_id, [(role, content), ...]) with one day each."""
    day = dt.date(2026, 12, 1)
    data = []
    for sid, msgs in rows:
        conv = [
            (role, content, f"2026-12-01 10:00:{i:02d}") for i, (role, content) in enumerate(msgs)
        ]
        user_count = sum(1 for r, _ in msgs if r == "user")
        t = (tipo or {}).get(sid, "Abandono" if user_count == 1 else "Conversacion")
        data.append((sid, day, t, conv))
    return spark.createDataFrame(
        data, f"session_id string, message_date date, tipo_sesion string, conversation {HISTORY_DDL}"
    )


def raw_session(session_id: str, messages: list[tuple[str, str, str]], expires="2027-01-31T00:00:00Z", updated="2026-12-01T10:00:00Z") -> tuple[str, str]:
    """A raw session row with the given (role, content, timestamp) messages."""
    import json

    doc = {
        "dialog_state": "open",
        "expires_at": {"$date": expires} if expires else None,
        "updated_at": updated,
        "all_history": [{"role": r, "content": c, "timestamp": t} for r, c, t in messages],
    }
    return (session_id, json.dumps(doc, ensure_ascii=False))
