"""Satisfaction surveys: eligibility, FIFO matching and the net satisfaction index.

The index (ISN) of a set of bot scores 1..7 is
``(count of 6-7 - count of 1-4) * 100 / count``, rounded half up to 2
decimals; a 5 counts only in the denominator.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charla.functions.numbers import percent_half_up
from charla.operators.messages import as_date, lookback_start

# A score is an optional sign and digits, surrounding white space aside.
_SCORE = r"^(?U)\s*([+-]?[0-9]+)\s*$"


def score_as_int(text: Column) -> Column:
    """The integer a score text holds, else NULL ('6.5', 'x' and '' give NULL)."""
    return F.when(text.rlike(_SCORE), F.regexp_extract(text, _SCORE, 1).try_cast("int"))


def _bot_only(surveys: DataFrame) -> Column:
    """Answers about the bot alone, with a non-blank bot score."""
    return (
        (F.col("AtencionIA") == "Si")
        & (F.col("OperadorAbre") == "robot")
        & (F.col("OperadorCierra") == "robot")
        & F.col("EvalIA").isNotNull()
        & (F.trim(F.col("EvalIA")) != "")
    )


def eligible_surveys(
    surveys: DataFrame, as_of: str | _dt.date | None = None, days: int | None = 10
) -> DataFrame:
    """Bot-only answers with a bot score, from 00:00 UTC of ``as_of - days``.

    Invalid scores do not remove a row; they read as NULL.  ``days=None``
    keeps every date.
    """
    cond = _bot_only(surveys)
    start = lookback_start(as_of, days)
    if start is not None:
        cond = cond & (F.col("Fecha") >= F.lit(start).cast("timestamp"))
    return surveys.where(cond).select(
        "IdRespuesta",
        F.col("IdUsuario").cast("string").alias("id"),
        F.col("Fecha").cast("timestamp").alias("Fecha"),
        score_as_int(F.col("EvalIA")).alias("eval_ia"),
        score_as_int(F.col("EvalAcceso")).alias("eval_acceso"),
        F.col("EvalResolvReq").alias("resolucion"),
    )


def _rank_order() -> tuple[Column, ...]:
    return (
        F.col("Fecha").asc(),
        F.col("eval_ia").asc_nulls_last(),
        F.col("eval_acceso").asc_nulls_last(),
        F.col("resolucion").asc_nulls_last(),
        F.col("IdRespuesta").asc_nulls_last(),
    )


def survey_rank(eligible: DataFrame) -> DataFrame:
    """``orden_enc``: 1-based order of each user's answers by time.

    A single user may hold a large share of all answers, so the rank is
    computed in two bounded steps instead of one window over the user: a
    row number within each (user, hour), plus the number of the user's
    answers in earlier hours (a running sum over per-hour counts, one row
    per user and hour).  Answers are ordered by time first, so the result
    equals one row number over the whole user.
    """
    dated = eligible.withColumn("_day", F.date_trunc("hour", "Fecha"))
    within_day = dated.withColumn(
        "_n", F.row_number().over(Window.partitionBy("id", "_day").orderBy(*_rank_order()))
    )
    per_day = dated.groupBy("id", "_day").agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_day.select(
        F.col("id").alias("_oid"),
        F.col("_day").alias("_oday"),
        (
            F.sum("_c").over(
                Window.partitionBy("id")
                .orderBy("_day")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_before"),
    )
    # Null-safe: answers without a user id still form one group and keep their rank.
    ranked = within_day.join(
        offsets,
        within_day["id"].eqNullSafe(offsets["_oid"]) & within_day["_day"].eqNullSafe(offsets["_oday"]),
        "inner",
    )
    return ranked.select(
        "id",
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_n")).cast("int").alias("orden_enc"),
        "Fecha",
        "eval_ia",
        "eval_acceso",
        "resolucion",
    )


def join_survey_fifo(ranked_days: DataFrame, ranked_surveys: DataFrame) -> DataFrame:
    """Pair each session's k-th conversation day with its k-th survey answer.

    Dates are never compared; unmatched conversations get NULL survey
    columns and surplus answers are dropped.
    """
    surveys = ranked_surveys.select(
        F.col("id").alias("_sid"),
        F.col("orden_enc"),
        F.col("Fecha").alias("fecha_encuesta"),
        "eval_ia",
        "eval_acceso",
        "resolucion",
    )
    joined = ranked_days.join(
        surveys,
        (ranked_days["session_id"] == surveys["_sid"])
        & (ranked_days["orden_conv"] == surveys["orden_enc"]),
        "left",
    )
    return joined.select(
        "session_id",
        "message_date",
        "orden_conv",
        "orden_enc",
        "fecha_encuesta",
        "eval_ia",
        "eval_acceso",
        "resolucion",
    )


def survey_time_match(ranked_surveys: DataFrame, conversations: DataFrame, ranked_days: DataFrame) -> DataFrame:
    """Each survey answer with the conversation it followed in time and the one it is paired with by rank.

    ``dia_tiempo`` is the day of the user's latest conversation that began at or before
    the answer; ``dia_fifo`` is the day that ``join_survey_fifo`` gives it.  A user has at
    most one conversation a day, so an answer needs only its own day and the last one
    with a conversation before it: these are found once per user and day, not per answer.
    """
    answers = ranked_surveys.select("id", "orden_enc", "Fecha", "eval_ia", F.to_date("Fecha").alias("_day"))
    starts = conversations.select(F.col("session_id").alias("id"), F.col("message_date").alias("_day"), "fecha_inicio")
    asked = answers.select("id", "_day", F.lit(None).cast("timestamp").alias("fecha_inicio"))
    days = starts.unionByName(asked).where("id is not null").groupBy("id", "_day").agg(F.min("fecha_inicio").alias("_start"))
    earlier = Window.partitionBy("id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_earlier", F.last(F.when(F.col("_start").isNotNull(), F.col("_day")), ignorenulls=True).over(earlier))
    by_rank = ranked_days.select(F.col("session_id").alias("id"), F.col("orden_conv").alias("orden_enc"), F.col("message_date").alias("dia_fifo"))
    rows = answers.join(days, ["id", "_day"], "left").join(by_rank, ["id", "orden_enc"], "left")
    in_time = F.when(F.col("_start") <= F.col("Fecha"), F.col("_day")).otherwise(F.col("_earlier"))
    return rows.select("id", "orden_enc", "Fecha", "eval_ia", in_time.alias("dia_tiempo"), "dia_fifo").withColumn(
        "coincide", F.col("dia_tiempo").eqNullSafe(F.col("dia_fifo"))
    )


def _band_counts(score: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_respuestas"),
        F.count_if(score >= 6).alias("satisfecho_6_7"),
        F.count_if(score <= 4).alias("insatisfecho_1_4"),
        F.count_if(score == 5).alias("neutro_5"),
    ]


def _valid_scores(eligible: DataFrame) -> DataFrame:
    return eligible.where(F.col("eval_ia").between(1, 7))


def isn_daily(eligible: DataFrame) -> DataFrame:
    """ISN per UTC date of the answer, over valid bot scores (1..7)."""
    return (
        _valid_scores(eligible)
        .groupBy(F.to_date("Fecha").alias("fecha"))
        .agg(*_band_counts(F.col("eval_ia")))
        .select(
            "fecha",
            percent_half_up(
                F.col("satisfecho_6_7") - F.col("insatisfecho_1_4"),
                F.col("total_respuestas"),
            ).alias("isn"),
        )
    )


def join_daily_isn(conversations: DataFrame, daily: DataFrame) -> DataFrame:
    """Give each conversation the ISN of its day (NULL when none).

    The daily table has at most one row per calendar day, so its size is
    bounded by the date span and it is broadcast.
    """
    isn = F.broadcast(daily.select(F.col("fecha").alias("message_date"), "isn"))
    return conversations.join(isn, "message_date", "left")


def isn_breakdown(
    surveys: DataFrame, fecha_desde: str | _dt.date, fecha_hasta: str | _dt.date
) -> DataFrame:
    """Per day in an inclusive date range: answers by band and the ISN."""
    start, end = as_date(fecha_desde), as_date(fecha_hasta)
    eligible = eligible_surveys(surveys, days=None)
    in_range = eligible.where(
        (F.col("Fecha") >= F.lit(start).cast("timestamp"))
        & (F.col("Fecha") < F.lit(end + _dt.timedelta(days=1)).cast("timestamp"))
    )
    return daily_bands(in_range).orderBy("fecha")


def daily_bands(eligible: DataFrame) -> DataFrame:
    """Per UTC day: answer counts by satisfaction band and ``isn_pct``."""
    return (
        _valid_scores(eligible)
        .groupBy(F.to_date("Fecha").alias("fecha"))
        .agg(*_band_counts(F.col("eval_ia")))
        .select(
            "fecha",
            "total_respuestas",
            "satisfecho_6_7",
            "insatisfecho_1_4",
            "neutro_5",
            percent_half_up(
                F.col("satisfecho_6_7") - F.col("insatisfecho_1_4"),
                F.col("total_respuestas"),
            ).alias("isn_pct"),
        )
    )


def isn_total(daily: DataFrame) -> DataFrame:
    """Period totals from ``isn_breakdown`` rows; the ISN is recomputed from sums.

    Always one row: an empty period gives zeros, NULL ``isn_pct`` and
    ``disponible = false``.
    """
    sums = daily.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("total_respuestas", "satisfecho_6_7", "neutro_5", "insatisfecho_1_4")
        ]
    )
    return sums.select(
        "total_respuestas",
        "satisfecho_6_7",
        "neutro_5",
        "insatisfecho_1_4",
        percent_half_up(
            F.col("satisfecho_6_7") - F.col("insatisfecho_1_4"), F.col("total_respuestas")
        ).alias("isn_pct"),
        (F.col("total_respuestas") > 0).alias("disponible"),
    )


# DuckDB statement of the eligible answers over all days (tables as views).
ELIGIBLE_SURVEYS_SQL = r"""
SELECT IdRespuesta,
       IdUsuario AS id,
       Fecha,
       CASE WHEN regexp_matches(EvalIA, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(trim(EvalIA) AS INTEGER) END AS eval_ia,
       CASE WHEN regexp_matches(EvalAcceso, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(trim(EvalAcceso) AS INTEGER) END AS eval_acceso,
       EvalResolvReq AS resolucion
FROM survey_responses
WHERE AtencionIA = 'Si' AND OperadorAbre = 'robot' AND OperadorCierra = 'robot'
  AND EvalIA IS NOT NULL AND trim(EvalIA) <> ''
"""

# DuckDB statement of the daily ISN over all eligible answers.
ISN_DAILY_SQL = r"""
WITH e AS (""" + ELIGIBLE_SURVEYS_SQL + r"""),
v AS (
  SELECT CAST(timezone('UTC', Fecha) AS DATE) AS fecha, eval_ia FROM e WHERE eval_ia BETWEEN 1 AND 7
),
c AS (
  SELECT fecha, count(*) AS n,
         count(*) FILTER (WHERE eval_ia >= 6) - count(*) FILTER (WHERE eval_ia <= 4) AS d
  FROM v GROUP BY fecha
)
SELECT fecha,
       CAST(CAST(sign(d) * ((abs(d) * 20000 + n) // (2 * n)) AS DOUBLE) / 100 AS DECIMAL(27,2)) AS isn
FROM c
"""

# DuckDB statement of the daily breakdown for 2026-10-01 .. 2026-12-31.
ISN_BREAKDOWN_SQL = r"""
WITH e AS (""" + ELIGIBLE_SURVEYS_SQL + r"""),
v AS (
  SELECT CAST(timezone('UTC', Fecha) AS DATE) AS fecha, eval_ia FROM e
  WHERE eval_ia BETWEEN 1 AND 7
    AND CAST(timezone('UTC', Fecha) AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
),
c AS (
  SELECT fecha, count(*) AS total_respuestas,
         count(*) FILTER (WHERE eval_ia >= 6) AS satisfecho_6_7,
         count(*) FILTER (WHERE eval_ia <= 4) AS insatisfecho_1_4,
         count(*) FILTER (WHERE eval_ia = 5) AS neutro_5
  FROM v GROUP BY fecha
)
SELECT fecha, total_respuestas, satisfecho_6_7, insatisfecho_1_4, neutro_5,
       CAST(CAST(sign(satisfecho_6_7 - insatisfecho_1_4)
            * ((abs(satisfecho_6_7 - insatisfecho_1_4) * 20000 + total_respuestas) // (2 * total_respuestas))
            AS DOUBLE) / 100 AS DECIMAL(27,2)) AS isn_pct
FROM c ORDER BY fecha
"""

# DuckDB statement of the period totals for 2026-10-01 .. 2026-12-31.
ISN_TOTAL_SQL = r"""
WITH b AS (""" + ISN_BREAKDOWN_SQL + r"""),
s AS (
  SELECT CAST(coalesce(sum(total_respuestas), 0) AS BIGINT) AS total_respuestas,
         CAST(coalesce(sum(satisfecho_6_7), 0) AS BIGINT) AS satisfecho_6_7,
         CAST(coalesce(sum(neutro_5), 0) AS BIGINT) AS neutro_5,
         CAST(coalesce(sum(insatisfecho_1_4), 0) AS BIGINT) AS insatisfecho_1_4
  FROM b
)
SELECT total_respuestas, satisfecho_6_7, neutro_5, insatisfecho_1_4,
       CASE WHEN total_respuestas > 0 THEN
         CAST(CAST(sign(satisfecho_6_7 - insatisfecho_1_4)
              * ((abs(satisfecho_6_7 - insatisfecho_1_4) * 20000 + total_respuestas) // (2 * total_respuestas))
              AS DOUBLE) / 100 AS DECIMAL(27,2)) END AS isn_pct,
       total_respuestas > 0 AS disponible
FROM s
"""

# DuckDB statements of the ranking and matching operators (all days).
RANKED_SURVEYS_CTE = "e AS (" + ELIGIBLE_SURVEYS_SQL + r"""),
ranked AS (
  SELECT id,
         CAST(row_number() OVER (PARTITION BY id ORDER BY Fecha, eval_ia NULLS LAST,
              eval_acceso NULLS LAST, resolucion NULLS LAST, IdRespuesta NULLS LAST) AS INTEGER) AS orden_enc,
         Fecha, eval_ia, eval_acceso, resolucion
  FROM e
)
"""

SURVEY_RANK_SQL = "WITH " + RANKED_SURVEYS_CTE + "SELECT * FROM ranked"


def _fifo_sql() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE

    return (
        "WITH "
        + SESSION_DAYS_CTE
        + ",\n"
        + RANKED_SURVEYS_CTE
        + """,
conv_ranks AS (
  SELECT session_id, message_date,
         CAST(row_number() OVER (PARTITION BY session_id ORDER BY fecha_fin, message_date) AS INTEGER) AS orden_conv
  FROM metrics
)
SELECT c.session_id, c.message_date, c.orden_conv, r.orden_enc, r.Fecha AS fecha_encuesta,
       r.eval_ia, r.eval_acceso, r.resolucion
FROM conv_ranks c LEFT JOIN ranked r ON c.session_id = r.id AND c.orden_conv = r.orden_enc
"""
    )


def _time_match_sql() -> str:
    return JOIN_SURVEY_FIFO_SQL[: JOIN_SURVEY_FIFO_SQL.rindex("SELECT c.session_id")] + """, matched AS (
  SELECT r.id, r.orden_enc, r.Fecha, r.eval_ia,
         (SELECT max(m.message_date) FROM metrics m WHERE m.session_id = r.id AND m.fecha_inicio <= r.Fecha) AS dia_tiempo,
         c.message_date AS dia_fifo
  FROM ranked r LEFT JOIN conv_ranks c ON c.session_id = r.id AND c.orden_conv = r.orden_enc
)
SELECT *, dia_tiempo IS NOT DISTINCT FROM dia_fifo AS coincide FROM matched
"""


def _daily_isn_join_sql() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE

    return (
        "WITH "
        + SESSION_DAYS_CTE
        + ",\nisn AS ("
        + ISN_DAILY_SQL
        + """)
SELECT d.session_id, d.message_date, isn.isn
FROM days d LEFT JOIN isn ON d.message_date = isn.fecha
"""
    )


JOIN_SURVEY_FIFO_SQL = _fifo_sql()
JOIN_DAILY_ISN_SQL = _daily_isn_join_sql()
SURVEY_TIME_MATCH_SQL = _time_match_sql()
