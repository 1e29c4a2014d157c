"""Chats split by silence, which may run past midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charla.functions import lexicon as lx
from charla.operators.messages import DEDUPED_MESSAGES_CTE


def chat_episodes(messages: DataFrame) -> DataFrame:
    """One row per chat: messages of a session with at most 60 minutes between neighbours.

    Messages equal in session, role, content and time count once.  Messages of
    one clock hour are never more than 60 minutes apart, so they are counted
    together first; what is then put in order is at most one row an hour of a
    session, however many messages it has.
    """
    distinct = messages.select("session_id", "role", "content", "message_timestamp").distinct()
    hours = distinct.groupBy("session_id", F.date_trunc("hour", "message_timestamp").alias("hour")).agg(
        F.min("message_timestamp").alias("first"),
        F.max("message_timestamp").alias("last"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("role") == "user").alias("by_user"),
    )
    order = Window.partitionBy("session_id").orderBy("hour")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    is_start = F.coalesce(silence > 3600 * 1_000_000, F.lit(True))
    new_day = is_start | (F.to_date("first") != F.to_date(F.lag("last").over(order)))
    hours = hours.select("*", is_start.cast("long").alias("is_start"), new_day.cast("long").alias("new_day"))
    chats = hours.withColumn("chat", F.sum("is_start").over(order)).groupBy("session_id", "chat").agg(
        F.min("first").alias("inicio"),
        F.max("last").alias("fin"),
        F.sum("messages").alias("mensajes"),
        F.sum("by_user").alias("mensajes_usuario"),
        F.sum("new_day").alias("dias"),
    )
    kind = F.when(F.col("mensajes_usuario") == 1, lx.SESSION_ABANDONED).otherwise(lx.SESSION_CONVERSATION)
    return chats.select("session_id", "inicio", "fin", "mensajes", "mensajes_usuario", kind.alias("tipo_sesion"), "dias")


# DuckDB statement of the chats (all days).
CHAT_EPISODES_SQL = "WITH " + DEDUPED_MESSAGES_CTE + f""",
said AS (SELECT DISTINCT session_id, role, content, message_timestamp AS t FROM kept),
gaps AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY session_id ORDER BY t) + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS is_start FROM said
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY session_id ORDER BY t, is_start DESC ROWS UNBOUNDED PRECEDING) AS chat FROM gaps
)
SELECT session_id, min(t) AS inicio, max(t) AS fin, count(*) AS mensajes, count(*) FILTER (role = 'user') AS mensajes_usuario,
       CASE WHEN count(*) FILTER (role = 'user') = 1 THEN '{lx.SESSION_ABANDONED}' ELSE '{lx.SESSION_CONVERSATION}' END AS tipo_sesion,
       count(DISTINCT CAST(timezone('UTC', t) AS DATE)) AS dias
FROM numbered GROUP BY session_id, chat
"""
