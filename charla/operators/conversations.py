"""Session-day conversations: history, bounds, counts, type, duration, rank.

A conversation is one session on one UTC calendar day; a chat that crosses
midnight gives two conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charla.functions.text import as_column as _c

from charla.functions import lexicon as lx
from charla.functions.numbers import ratio_half_up
from charla.functions.timestamps import parse_instant, utc_text

DAY_KEY = ("session_id", "message_date")


def history_aggregates() -> list[Column]:
    """Aggregates of deduplicated message rows into one session-day history.

    The history is sorted by (timestamp, role, content) with NULLs first, so
    on equal timestamps 'assistant' precedes 'user'.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct("message_timestamp", "role", "content"))
    )
    history = F.transform(
        ordered,
        lambda m: F.struct(
            m["role"].alias("role"),
            m["content"].alias("content"),
            utc_text(m["message_timestamp"]).alias("timestamp"),
        ),
    )
    return [
        F.max("conversation_expires_at").alias("expires_at"),
        F.max("conversation_updated_at").alias("updated_at"),
        history.alias("history"),
    ]


def session_day_history(deduped: DataFrame) -> DataFrame:
    """One row per session and UTC day with its ordered, deduplicated history.

    Input: ``dedupe_messages`` rows; copies count once.
    """
    return (
        deduped.groupBy(*DAY_KEY)
        .agg(*history_aggregates())
        .select(
            "session_id",
            "message_date",
            F.col("session_id").alias("id"),
            "expires_at",
            "updated_at",
            "history",
        )
    )


def _role_count(history: Column, role: str) -> Column:
    return F.size(F.filter(history, lambda m: m["role"] == F.lit(role)))


def bound_columns(history: Column | str = "history") -> list[Column]:
    """First and last message time, as text and as instants."""
    history = _c(history)
    first = F.get(history, 0)["timestamp"]
    last = F.try_element_at(history, F.lit(-1))["timestamp"]
    return [
        first.alias("primer_timestamp"),
        last.alias("ultimo_timestamp"),
        parse_instant(first).alias("fecha_inicio"),
        parse_instant(last).alias("fecha_fin"),
    ]


def count_columns(history: Column | str = "history") -> list[Column]:
    """Message counts by role (exact role names) and turns."""
    history = _c(history)
    total = F.size(history)
    return [
        total.alias("cantidad_mensajes"),
        _role_count(history, "user").alias("mensajes_usuario"),
        _role_count(history, "assistant").alias("mensajes_bot"),
        ratio_half_up(total, F.lit(2), 1, "decimal(13,1)").alias("turnos_conversacion"),
    ]


def session_type_column(history: Column | str = "history") -> Column:
    """'Abandono' when exactly one message is from the user, else 'Conversacion'."""
    history = _c(history)
    return (
        F.when(_role_count(history, "user") == 1, F.lit(lx.SESSION_ABANDONED))
        .otherwise(F.lit(lx.SESSION_CONVERSATION))
        .alias("tipo_sesion")
    )


def duration_columns(start: Column, end: Column) -> list[Column]:
    """Whole-second duration (each end cut to its second) and minutes."""
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    return [
        ratio_half_up(seconds, F.lit(60), 2, "decimal(24,2)").alias("duracion_minutos"),
        seconds.cast("bigint").alias("duracion_segundos"),
    ]


def conversation_bounds(history_rows: DataFrame) -> DataFrame:
    """First and last message time of each conversation."""
    return history_rows.select(*DAY_KEY, *bound_columns())


def conversation_counts(history_rows: DataFrame) -> DataFrame:
    """Message counts by role and turns of each conversation."""
    return history_rows.select(*DAY_KEY, *count_columns())


def session_type(history_rows: DataFrame) -> DataFrame:
    """Abandoned (exactly one user message) or not, per conversation."""
    return history_rows.select(*DAY_KEY, session_type_column())


def conversation_duration(bounds: DataFrame) -> DataFrame:
    """Duration in whole seconds and in minutes, from ``conversation_bounds`` rows."""
    return bounds.select(
        *DAY_KEY,
        *reversed(duration_columns(F.col("fecha_inicio"), F.col("fecha_fin"))),
    )


def conversation_rank(bounds: DataFrame) -> DataFrame:
    """1-based rank of each session's days by last message.

    A session has at most one row per calendar day, so each window partition
    is bounded by the number of days in the input, however active the
    session.  Ties on the last message are broken by the day.
    """
    order = Window.partitionBy("session_id").orderBy("fecha_fin", "message_date")
    return bounds.select(
        *DAY_KEY, F.row_number().over(order).cast("int").alias("orden_conv")
    )


def conversation_metrics(history_rows: DataFrame) -> DataFrame:
    """Bounds, counts, type and duration columns beside each history row."""
    with_bounds = history_rows.select("*", *bound_columns())
    return with_bounds.select(
        "*",
        *count_columns(),
        session_type_column(),
        *duration_columns(F.col("fecha_inicio"), F.col("fecha_fin")),
    )


# DuckDB statements of the conversation operators (all days).
from charla.operators.messages import DEDUPED_MESSAGES_CTE as _DEDUP

_TS_TEXT = (
    "strftime(timezone('UTC', message_timestamp), '%Y-%m-%d %H:%M:%S') || "
    "CASE WHEN epoch_us(message_timestamp) % 1000000 = 0 THEN '' ELSE '.' || "
    "rtrim(lpad(CAST(epoch_us(message_timestamp) % 1000000 AS VARCHAR), 6, '0'), '0') END"
)

SESSION_DAYS_CTE = _DEDUP + f""",
days AS (
  SELECT session_id, message_date, session_id AS id,
         max(conversation_expires_at) AS expires_at,
         max(conversation_updated_at) AS updated_at,
         list({{'role': role, 'content': content, 'timestamp': {_TS_TEXT}}}
              ORDER BY message_timestamp, role NULLS FIRST, content NULLS FIRST) AS history,
         min(message_timestamp) AS fecha_inicio,
         max(message_timestamp) AS fecha_fin
  FROM dedup GROUP BY session_id, message_date
),
metrics AS (
  SELECT *,
         history[1].timestamp AS primer_timestamp,
         history[len(history)].timestamp AS ultimo_timestamp,
         CAST(len(history) AS INTEGER) AS cantidad_mensajes,
         CAST(len(list_filter(history, lambda x: x.role = 'user')) AS INTEGER) AS mensajes_usuario,
         CAST(len(list_filter(history, lambda x: x.role = 'assistant')) AS INTEGER) AS mensajes_bot,
         CAST(CAST(len(history) AS DECIMAL(18,1)) / 2 AS DECIMAL(13,1)) AS turnos_conversacion,
         CASE WHEN len(list_filter(history, lambda x: x.role = 'user')) = 1
              THEN 'Abandono' ELSE 'Conversacion' END AS tipo_sesion,
         CAST(floor(epoch_us(fecha_fin) / 1000000) - floor(epoch_us(fecha_inicio) / 1000000) AS BIGINT)
             AS duracion_segundos
  FROM days
)
"""

SESSION_DAY_HISTORY_SQL = "WITH " + SESSION_DAYS_CTE + """
SELECT session_id, message_date, id, expires_at, updated_at, history FROM days
"""

CONVERSATION_BOUNDS_SQL = "WITH " + SESSION_DAYS_CTE + """
SELECT session_id, message_date, primer_timestamp, ultimo_timestamp, fecha_inicio, fecha_fin FROM metrics
"""

CONVERSATION_COUNTS_SQL = "WITH " + SESSION_DAYS_CTE + """
SELECT session_id, message_date, cantidad_mensajes, mensajes_usuario, mensajes_bot, turnos_conversacion
FROM metrics
"""

SESSION_TYPE_SQL = "WITH " + SESSION_DAYS_CTE + """
SELECT session_id, message_date, tipo_sesion FROM metrics
"""

CONVERSATION_DURATION_SQL = "WITH " + SESSION_DAYS_CTE + """
SELECT session_id, message_date, duracion_segundos,
       CAST(CAST((duracion_segundos * 200 + 60) // 120 AS DOUBLE) / 100 AS DECIMAL(24,2)) AS duracion_minutos
FROM metrics
"""

CONVERSATION_RANK_SQL = "WITH " + SESSION_DAYS_CTE + """
SELECT session_id, message_date,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY fecha_fin, message_date) AS INTEGER) AS orden_conv
FROM metrics
"""
