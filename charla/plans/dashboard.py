"""The dashboard base dataset and the sentiment records built on it.

``dashboard_base`` is one lazy plan.  Copies of a message are counted before
any shuffle and meet by the whole message, so a very active session-day is
spread over many tasks; only its distinct messages come together in its
history.  The same aggregate sums the claim signals (each distinct message's
signal times its number of copies, so duplicates still count).  Survey matching
works on a narrow (session, day, last message) projection, and the daily ISN
table, at most one row per calendar day, is broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charla.functions.text import as_column as _c

from charla.functions import lexicon as lx
from charla.operators.claims import (
    claim_state_column,
    signal_aggregates,
    signal_columns,
)
from charla.operators.conversations import (
    DAY_KEY,
    conversation_metrics,
    conversation_rank,
    history_aggregates,
)
from charla.operators.messages import (
    DEDUPE_KEY,
    lookback_filter,
    lookback_start,
    unpack_messages,
    with_message_date,
)
from charla.operators.sentiment import apply_overrides, label_column, short_column, with_signals
from charla.operators.breakdowns import rule_inputs
from charla.operators.surveys import (
    eligible_surveys,
    isn_daily,
    join_daily_isn,
    join_survey_fifo,
    survey_rank,
)
from charla.operators.text import (
    coerce_history_column,
    decode_conversation,
    keywords_column,
    start_columns,
    summary_column,
)
from charla.schemas import DASHBOARD_BASE

BASE_COLUMNS = [f.name for f in DASHBOARD_BASE.fields]


def load_time_column(load_time: _dt.datetime | str | None) -> Column:
    """``fecha_carga``: an injected load time, else the query's current time."""
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, str):
        return F.lit(load_time).cast("timestamp")
    return F.lit(load_time).cast("timestamp")


def conversation_days(messages: DataFrame) -> DataFrame:
    """Session-day rows with history, metrics and claim columns, from message rows.

    Messages without a session id or a time
    have no conversation key and are left out; stating that filter here also
    keeps this subplan identical wherever it is used (joins on the key infer
    the same filter), so Spark reuses its exchange instead of re-reading and
    re-parsing the documents.
    """
    keyed = with_message_date(messages).where("session_id is not null and message_date is not null")
    deduped = keyed.groupBy(*DEDUPE_KEY, "message_date").agg(
        F.count(F.lit(1)).alias("copies")
    )
    # Always true; it keeps the count where only the history is read, so that
    # the exchange is the same there.
    deduped = deduped.where("copies > 0")
    days = deduped.select(
        *DAY_KEY,
        "role",
        "content",
        "message_timestamp",
        "conversation_expires_at",
        "conversation_updated_at",
        "copies",
        *signal_columns(),
    ).groupBy(*DAY_KEY).agg(*history_aggregates(), *signal_aggregates(F.col("copies")))
    days = days.select(
        *DAY_KEY,
        F.col("session_id").alias("id"),
        "expires_at",
        "updated_at",
        "history",
        "id_reclamo",
        "pidio_datos",
        "solicitud_creacion_reclamo",
        "genero_caso",
        "error_reclamos",
        claim_state_column(),
    )
    return conversation_metrics(days)


def dashboard_base(
    raw_sessions: DataFrame,
    surveys: DataFrame,
    as_of: str | _dt.date | None = None,
    days: int | None = 10,
    load_time: _dt.datetime | str | None = None,
) -> DataFrame:
    """One row per session and UTC day: history, engagement, survey, claims, ISN.

    ``days`` bounds both messages and surveys (``None``: all history, so
    conversation and survey ranks count from each session's first day).
    """
    messages = lookback_filter(unpack_messages(raw_sessions), as_of, days)
    return dashboard_from_messages(messages, surveys, as_of, days, load_time)


def survey_matches(conversations: DataFrame, eligible: DataFrame) -> DataFrame:
    """Each session-day with its rank and the survey answer paired with it, if any."""
    ranks = conversation_rank(conversations.select(*DAY_KEY, "fecha_fin"))
    return join_survey_fifo(ranks, survey_rank(eligible))


def dashboard_from_messages(
    messages: DataFrame,
    surveys: DataFrame,
    as_of: str | _dt.date | None = None,
    days: int | None = 10,
    load_time: _dt.datetime | str | None = None,
) -> DataFrame:
    """``dashboard_base`` from message rows already inside the lookback."""
    conv = conversation_days(messages)
    eligible = eligible_surveys(surveys, as_of, days)
    joined = conv.join(survey_matches(conv, eligible), list(DAY_KEY), "left")
    with_isn = join_daily_isn(joined, isn_daily(eligible))
    return with_isn.select(
        *[c for c in BASE_COLUMNS if c != "fecha_carga"],
        load_time_column(load_time).alias("fecha_carga"),
    )


def conversations_with_isn(
    raw_sessions: DataFrame,
    surveys: DataFrame,
    as_of: str | _dt.date | None = None,
    days: int | None = 10,
) -> DataFrame:
    """Session-day rows with the ISN of their day.

    These are the base rows without their survey answers, whose matching ranks
    all conversations: what needs no answers starts here.
    """
    messages = lookback_filter(unpack_messages(raw_sessions), as_of, days)
    return join_daily_isn(conversation_days(messages), isn_daily(eligible_surveys(surveys, as_of, days)))


SENTIMENT_INPUT_COLUMNS = [
    "session_id",
    "id",
    "message_date",
    "history",
    "fecha_inicio",
    "fecha_fin",
    "cantidad_mensajes",
    "mensajes_usuario",
    "mensajes_bot",
    "tipo_sesion",
    "duracion_minutos",
    "isn",
]


def sentiment_input(
    base: DataFrame, as_of: str | _dt.date | None = None, days: int | None = 3
) -> DataFrame:
    """The twelve base columns of the conversations inside the sentiment lookback."""
    cond = F.col("expires_at").isNotNull()
    start = lookback_start(as_of, days)
    if start is not None:
        cond = cond & (F.col("message_date") >= F.lit(start))
    return base.where(cond).select(*SENTIMENT_INPUT_COLUMNS)


def _first_non_empty(*cols: Column) -> Column:
    out = F.lit("")
    for c in reversed(cols):
        out = F.when(c.isNotNull() & (c != ""), c).otherwise(out)
    return out


def dashboard_records(
    rows: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """The nine-field dashboard record per conversation.

    ``rows`` are ``sentiment_input`` rows.  Labels use the override of the
    record's id when there is one.  Everything but the override join is a
    projection: no shuffle.
    """
    if "history" not in rows.columns:
        raise ValueError("the input has no 'history' column")
    dtype = rows.schema["history"].dataType
    prepared = rows.select(
        _first_non_empty(F.col("session_id"), F.col("id")).alias("id"),
        "cantidad_mensajes",
        "fecha_inicio",
        "tipo_sesion",
        decode_conversation(coerce_history_column(F.col("history"), dtype)).alias("conversation"),
    )
    inputs = with_signals(rule_inputs(prepared))
    labelled = inputs.select(
        "id",
        label_column(short_column(), F.col("_loop"), F.col("_frustrated")).alias("_r"),
        F.when(
            F.col("cantidad_mensajes").isNull() | (F.col("cantidad_mensajes") == 0),
            F.size("conversation"),
        )
        .otherwise(F.col("cantidad_mensajes"))
        .cast("bigint")
        .alias("messages"),
        summary_column().alias("summary"),
        *start_columns(F.col("conversation"), F.col("fecha_inicio")),
        keywords_column().alias("keywords"),
        "conversation",
    ).select(
        "id",
        F.col("_r.sentiment").alias("sentiment"),
        F.col("_r.confidence").alias("confidence"),
        "messages",
        "summary",
        "date",
        "time",
        "keywords",
        "conversation",
    )
    return apply_overrides(labelled, overrides, key="id").select(
        "id", "sentiment", "confidence", "messages", "summary", "date", "time", "keywords", "conversation"
    )


def record_date(date: Column | str = "date") -> Column:
    """A record's date as DATE; NULL for the undated marker."""
    date = _c(date)
    return F.when(date != F.lit(lx.UNDATED), F.to_date(date))


def sentiment_table(records: DataFrame) -> DataFrame:
    """Sentiment table rows: label, confidence and message count per session and day."""
    return records.select(
        F.col("id").alias("session_id"),
        record_date().alias("message_date"),
        "sentiment",
        "confidence",
        "messages",
    )


def sentiment_from_base(
    base: DataFrame,
    overrides: DataFrame | None,
    as_of: str | _dt.date | None = None,
    days: int | None = 3,
) -> DataFrame:
    """Sentiment table rows for the base rows inside the sentiment lookback."""
    rows = sentiment_input(base, as_of, days)
    return sentiment_table(dashboard_records(rows, overrides))


def report_period(records: DataFrame) -> DataFrame:
    """Record count and the first and last known date (undated records set no bound)."""
    day = record_date()
    return records.agg(
        F.count(F.lit(1)).alias("conversaciones"),
        F.min(day).alias("fecha_desde"),
        F.max(day).alias("fecha_hasta"),
    )



def _sentiment_input_sql() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE
    from charla.operators.surveys import ISN_DAILY_SQL

    return "WITH " + SESSION_DAYS_CTE + ",\nisn AS (" + ISN_DAILY_SQL + """)
SELECT m.session_id, m.id, m.message_date, m.history, m.fecha_inicio, m.fecha_fin,
       m.cantidad_mensajes, m.mensajes_usuario, m.mensajes_bot, m.tipo_sesion,
       CAST(CAST((m.duracion_segundos * 200 + 60) // 120 AS DOUBLE) / 100 AS DECIMAL(24,2)) AS duracion_minutos,
       isn.isn
FROM metrics m LEFT JOIN isn ON m.message_date = isn.fecha
WHERE m.message_date >= DATE '2026-12-28' AND m.expires_at IS NOT NULL
"""


# DuckDB statements for as_of 2026-12-31 with the 10-day base and 3-day
# sentiment lookbacks: every day they keep lies inside both, so the
# all-day session days give the same rows.
SENTIMENT_INPUT_SQL = _sentiment_input_sql()


def _report_period_sql() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE

    return "WITH " + SESSION_DAYS_CTE + """
SELECT count(*) AS conversaciones, min(message_date) AS fecha_desde, max(message_date) AS fecha_hasta
FROM metrics WHERE message_date >= DATE '2026-12-28' AND expires_at IS NOT NULL
"""


REPORT_PERIOD_SQL = _report_period_sql()
