"""How well customers are served: answer times, returns, probes, channels and claim cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charla.functions import lexicon as lx
from charla.functions.numbers import percent_half_up
from charla.functions.text import matches, normalize, percent_decode
from charla.functions.timestamps import parse_instant
from charla.operators.conversations import SESSION_DAYS_CTE
from charla.operators.claims import CLAIMS_CTE
from charla.operators.messages import document_fields
from charla.operators.sentiment import BOT_ERROR
from charla.operators.text import DECODED_CTE, normalized_sql

MONITOR_PREFIX = "synthetic-monitor-"
SECOND = 1_000_000
# A whole run of characters other than spaces with a digit in it.
WORD_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def nearest_ranks(values: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact percentiles of a group of any size: one row a group, one column a percentile.

    A percentile is the smallest value that at least so many percent of the
    rows don't exceed.  ``value`` is a non-negative whole number.  Equal values are
    counted before they are shuffled; the counts of at most a few thousand
    value ranges a group tell which range holds a percentile, and only that
    range is put in order.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.log2(F.col(value) + 1) * 64).cast("int"))
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_in"))
    order = Window.partitionBy(group).orderBy("_range")
    ranges = ranges.select(group, "_range", "_in", F.sum("_in").over(order).alias("_upto"), F.sum("_in").over(Window.partitionBy(group)).alias("_all"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()]))
    ranges = ranges.withColumn("_p", wanted).withColumn("_rank", F.ceil(F.col("_all") * F.col("_p.percent") / F.lit(100).cast("decimal(3,0)")))
    found = ranges.where("_rank <= _upto and _rank > _upto - _in").select(group, "_range", F.col("_p.name").alias("_name"), (F.col("_rank") - F.col("_upto") + F.col("_in")).alias("_place"))
    inside = Window.partitionBy(group, "_range", "_name").orderBy(value)
    placed = counts.join(found, [group, "_range"]).withColumn("_seen", F.sum("_n").over(inside))
    hits = placed.where("_seen >= _place and _seen - _n < _place")
    return hits.groupBy(group).agg(*[F.max(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in percents])


def bot_response_time_daily(history_rows: DataFrame) -> DataFrame:
    """Per day, how long customers waited for the bot: mean, median, 95th percentile, longest.

    A wait runs from a user message to the assistant message right after it, so
    only the last of several user messages starts one.  Probes of the
    monitoring session overlap and are left out.
    """
    def micros(m: Column) -> Column:
        return F.unix_micros(parse_instant(m["timestamp"]))

    history = F.col("history")
    pairs = F.zip_with(history, F.slice(history, F.lit(2), F.greatest(F.size(history) - 1, F.lit(0))), lambda a, b: F.when((a["role"] == "user") & (b["role"] == "assistant"), micros(b) - micros(a)))
    rows = history_rows.where(~F.col("session_id").startswith(MONITOR_PREFIX)).select("message_date", F.explode_outer(pairs).alias("wait"))
    rows = rows.where("wait is not null")
    days = rows.groupBy("message_date").agg(
        F.count(F.lit(1)).alias("respuestas"), (F.sum("wait") / F.count(F.lit(1)) / SECOND).alias("media_segundos"), (F.max("wait") / SECOND).alias("max_segundos")
    )
    ranks = nearest_ranks(rows, "message_date", "wait", {"p50": 50, "p95": 95})
    return days.join(ranks, "message_date").select(
        "message_date", "respuestas", "media_segundos", (F.col("p50") / SECOND).alias("p50_segundos"), (F.col("p95") / SECOND).alias("p95_segundos"), "max_segundos"
    )


def answer_dropoff(decoded: DataFrame) -> DataFrame:
    """For each answer of the bot: conversations that have it, and those the customer left after it.

    Answers that differ only in case, spacing or words with a digit are one.  A
    customer left after an answer if it stands behind their last message; a
    conversation without a message of theirs has no such answer.
    """
    items = F.col("conversation")
    said = F.transform(items, lambda m: F.coalesce(m["role"] == "user", F.lit(False)))
    from_end = F.array_position(F.reverse(said), F.lit(True))
    plain = F.transform(items, lambda m, i: F.struct(
        F.regexp_replace(normalize(m["content"]), WORD_WITH_DIGIT, "#").alias("respuesta"),
        (m["role"] == "assistant").alias("is_bot"),
        ((from_end > 0) & (i > F.size(items) - from_end)).alias("is_last"),
    ))
    rows = decoded.where(~F.col("session_id").startswith(MONITOR_PREFIX)).select(plain.alias("items"))

    def answers(keep) -> Column:
        return F.array_distinct(F.transform(F.filter("items", lambda m: m["is_bot"] & (m["respuesta"] != "") & keep(m)), lambda m: m["respuesta"]))

    rows = rows.select(answers(lambda m: F.lit(True)).alias("all"), answers(lambda m: m["is_last"]).alias("last"))
    marked = F.concat(*[F.transform(a, lambda r: F.struct(r.alias("respuesta"), F.lit(left).alias("left"))) for a, left in ((F.col("last"), True), (F.array_except("all", "last"), False))])
    rows = rows.select(F.explode_outer(marked).alias("m")).where("m is not null")
    return rows.groupBy("m.respuesta").agg(F.count(F.lit(1)).alias("conversaciones"), F.count_if("m.left").alias("salidas"))


def recontact_daily(conversations: DataFrame) -> DataFrame:
    """Per day: conversations, and those whose customer came back within a week.

    A return starts more than 1 hour and at most 168 hours after the end.  A
    session has one conversation a day, so if the next one starts too early,
    which is just after midnight, the one after it is at least a day away: no
    other needs a look.
    """
    order = Window.partitionBy("session_id").orderBy("message_date")
    gap = [F.unix_micros(F.lead("fecha_inicio", k).over(order)) - F.unix_micros("fecha_fin") for k in (1, 2)]
    back = [(g > 3600 * SECOND) & (g <= 168 * 3600 * SECOND) for g in gap]
    rows = conversations.select("message_date", (F.coalesce(back[0], F.lit(False)) | F.coalesce(back[1], F.lit(False))).alias("back"))
    return rows.groupBy("message_date").agg(F.count(F.lit(1)).alias("conversaciones"), F.count_if("back").alias("con_retorno"))


def claim_case_latency(messages: DataFrame) -> DataFrame:
    """Per claim case: its first mention, and the time since the session's first data request."""
    case = F.explode(F.array_distinct(F.regexp_extract_all("content", F.lit(f"({lx.CASE_ID_PATTERN})"), F.lit(1))))
    mentions = messages.select(case.alias("id_reclamo"), F.struct("message_timestamp", "session_id").alias("at"))
    cases = mentions.groupBy("id_reclamo").agg(F.min("at").alias("at")).select("id_reclamo", F.col("at.session_id").alias("session_id"), F.col("at.message_timestamp").alias("creacion"))
    asked = messages.where(matches(F.lower("content"), lx.CLAIM_DATA_REQUEST)).groupBy("session_id").agg(F.min("message_timestamp").alias("first"))
    request = F.when(F.col("first") <= F.col("creacion"), F.col("first"))
    rows = cases.join(asked, "session_id", "left").withColumn("primera_solicitud", request)
    seconds = F.unix_seconds("creacion") - F.unix_seconds("primera_solicitud")
    return rows.select("id_reclamo", "session_id", "primera_solicitud", "creacion", seconds.alias("segundos"))


def monitor_health_daily(raw: DataFrame) -> DataFrame:
    """Per day: distinct probe documents of the monitoring session, and those that end in a bot error."""
    probes = document_fields(raw.where(F.col("session_id").startswith(MONITOR_PREFIX)))
    last = F.try_element_at("all_history", F.lit(-1))
    failed = (last["role"] == "assistant") & matches(normalize(percent_decode(last["content"])), BOT_ERROR)
    start = F.array_min(F.transform("all_history", lambda m: parse_instant(m["timestamp"])))
    probes = probes.select("session_id", F.sha2("documento_json_crudo", 256).alias("id"), F.to_date(start).alias("message_date"), F.coalesce(failed, F.lit(False)).alias("failed"))
    return probes.distinct().groupBy("message_date").agg(F.count(F.lit(1)).alias("sondas"), F.count_if("failed").alias("con_error"))


def session_channels(raw: DataFrame) -> DataFrame:
    """The channel of each session's newest document that names one."""
    known = document_fields(raw).select("session_id", F.struct("updated_at", "channel").alias("c"))
    newest = known.groupBy("session_id").agg(F.max(F.when(F.col("c.channel").isNotNull(), F.col("c"))).alias("c"))
    return newest.select("session_id", F.col("c.channel").alias("canal"))


def channel_scorecard(base: DataFrame, channels: DataFrame) -> DataFrame:
    """Per contact channel: sessions, conversations, abandonment, created claims and net satisfaction."""
    score = F.col("eval_ia")
    sessions = base.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("conversaciones"),
        F.count_if(F.col("tipo_sesion") == lx.SESSION_ABANDONED).alias("abandonos"),
        F.count_if(F.col("estado_reclamo") == lx.CLAIM_CREATED).alias("reclamos_creados"),
        F.count_if(score.between(1, 7)).alias("respuestas"),
        (F.count_if(score.between(6, 7)) - F.count_if(score.between(1, 4))).alias("balance"),
    )
    sums = [F.sum(c).alias(c) for c in ("conversaciones", "abandonos", "reclamos_creados", "respuestas", "balance")]
    rows = sessions.join(channels, "session_id", "left").groupBy("canal").agg(F.count(F.lit(1)).alias("sesiones"), *sums)
    return rows.withColumn("isn", percent_half_up(F.col("balance"), F.col("respuestas"))).drop("balance")


# DuckDB statements of some of these summaries (all days).
BOT_RESPONSE_TIME_DAILY_SQL = "WITH " + SESSION_DAYS_CTE + f""",
places AS (
  SELECT message_date, history, unnest(range(1, len(history))) AS i FROM days
  WHERE NOT starts_with(session_id, '{MONITOR_PREFIX}')
),
waits AS (
  SELECT message_date, epoch_us(CAST(history[i + 1].timestamp AS TIMESTAMP)) - epoch_us(CAST(history[i].timestamp AS TIMESTAMP)) AS w
  FROM places WHERE history[i].role = 'user' AND history[i + 1].role = 'assistant'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY message_date ORDER BY w) AS r, count(*) OVER (PARTITION BY message_date) AS n FROM waits
)
SELECT message_date, count(*) AS respuestas, sum(w) / count(*) / 1e6 AS media_segundos,
       min(w) FILTER (r * 100 >= n * 50) / 1e6 AS p50_segundos, min(w) FILTER (r * 100 >= n * 95) / 1e6 AS p95_segundos,
       max(w) / 1e6 AS max_segundos
FROM ranked GROUP BY message_date
"""

ANSWER_DROPOFF_SQL = "WITH " + DECODED_CTE + f""",
places AS (
  SELECT session_id, message_date, unnest(range(1, len(conversation) + 1)) AS i, conversation,
         list_max(list_filter(range(1, len(conversation) + 1), lambda k: conversation[k].role = 'user')) AS last_user
  FROM decoded WHERE NOT starts_with(session_id, '{MONITOR_PREFIX}')
),
answers AS (
  SELECT session_id, message_date, regexp_replace({normalized_sql("conversation[i].content")}, '[^ ]*[0-9][^ ]*', '#', 'g') AS respuesta,
         coalesce(i > last_user, false) AS is_last
  FROM places WHERE conversation[i].role = 'assistant'
)
SELECT respuesta, count(DISTINCT (session_id, message_date)) AS conversaciones,
       count(DISTINCT (session_id, message_date)) FILTER (is_last) AS salidas
FROM answers WHERE respuesta <> '' GROUP BY respuesta
"""

RECONTACT_DAILY_SQL = "WITH " + SESSION_DAYS_CTE + """
SELECT message_date, count(*) AS conversaciones, count(*) FILTER (EXISTS (
         SELECT 1 FROM days b WHERE b.session_id = a.session_id
           AND b.fecha_inicio > a.fecha_fin + INTERVAL 1 HOUR AND b.fecha_inicio <= a.fecha_fin + INTERVAL 168 HOUR)) AS con_retorno
FROM days a GROUP BY message_date
"""

CLAIM_CASE_LATENCY_SQL = "WITH " + CLAIMS_CTE + f""",
mentions AS (
  SELECT unnest(regexp_extract_all(content, '{lx.CASE_ID_PATTERN}')) AS id_reclamo, message_timestamp, session_id FROM kept
),
created AS (
  SELECT id_reclamo, min(row(message_timestamp, session_id)) AS c FROM mentions GROUP BY id_reclamo
),
asked AS (
  SELECT session_id, min(message_timestamp) AS t FROM kept
  WHERE regexp_matches(lower(content), '{lx.CLAIM_DATA_REQUEST.replace(chr(10), chr(92) + 'n')}') GROUP BY session_id
),
rows AS (
  SELECT id_reclamo, c[2] AS session_id, c[1] AS creacion, CASE WHEN t <= c[1] THEN t END AS primera_solicitud
  FROM created LEFT JOIN asked ON asked.session_id = c[2]
)
SELECT id_reclamo, session_id, primera_solicitud, creacion,
       CAST(floor(epoch_us(creacion) / 1000000) - floor(epoch_us(primera_solicitud) / 1000000) AS BIGINT) AS segundos
FROM rows
"""
