"""Daily and per-label summaries for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charla.functions import lexicon as lx
from charla.functions.lexicon import CASE_ID_PATTERN
from charla.functions.numbers import percent_half_up
from charla.operators.messages import with_message_date


def daily_engagement(base: DataFrame) -> DataFrame:
    """Per day: conversations, abandoned ones, messages, mean and longest duration."""
    return base.groupBy("message_date").agg(
        F.count(F.lit(1)).alias("conversaciones"),
        F.count_if(F.col("tipo_sesion") == lx.SESSION_ABANDONED).alias("abandonos"),
        F.sum("cantidad_mensajes").cast("bigint").alias("mensajes"),
        # Mean of exact hundredths: one integer sum divided once, so the
        # result is the double nearest to the true mean.
        (
            F.sum((F.col("duracion_minutos") * 100).cast("bigint"))
            / (F.count("duracion_minutos") * 100)
        ).alias("duracion_media_minutos"),
        F.max("duracion_segundos").alias("duracion_max_segundos"),
    )


def claim_funnel_daily(claims: DataFrame) -> DataFrame:
    """Per day and funnel state: conversations, and those with a creation error."""
    return claims.groupBy("message_date", "estado_reclamo").agg(
        F.count(F.lit(1)).alias("conversaciones"),
        F.count_if(F.col("error_reclamos") > 0).alias("con_error"),
    )


def sentiment_daily_mix(sentiments: DataFrame) -> DataFrame:
    """Per day and label (compared exactly): conversations and mean confidence."""
    return sentiments.groupBy("message_date", "sentiment").agg(
        F.count(F.lit(1)).alias("conversaciones"),
        F.avg("confidence").alias("confianza_media"),
    )


def _daily_item_counts(rows: DataFrame, array_col: str, item: str) -> DataFrame:
    # explode_outer: a plain explode gets an inferred "non-empty" filter that
    # the optimizer pushes down by recomputing the array (and any UDF in it).
    exploded = rows.select(
        "message_date", F.explode_outer(F.array_distinct(F.col(array_col))).alias(item)
    ).where(F.col(item).isNotNull())
    return exploded.groupBy("message_date", item).agg(
        F.count(F.lit(1)).alias("conversaciones")
    )


def breakdown_daily_counts(tagged: DataFrame) -> DataFrame:
    """Per day and breakdown tag: conversations showing it."""
    return _daily_item_counts(tagged, "tags", "tag")


def keyword_daily_counts(keyworded: DataFrame) -> DataFrame:
    """Per day and claim keyword: conversations mentioning it."""
    return _daily_item_counts(keyworded, "keywords", "keyword")


def survey_match_coverage(base: DataFrame) -> DataFrame:
    """Per day: conversations, those matched to a survey, and those with a valid score."""
    matched = F.col("orden_enc").isNotNull()
    valid = matched & F.col("eval_ia").between(1, 7)
    return base.groupBy("message_date").agg(
        F.count(F.lit(1)).alias("conversaciones"),
        F.count_if(matched).alias("con_encuesta"),
        F.count_if(valid).alias("con_nota_valida"),
        F.avg(F.when(valid, F.col("eval_ia").cast("double"))).alias("nota_media"),
    )


def isn_by_sentiment(base: DataFrame, sentiments: DataFrame | None = None) -> DataFrame:
    """ISN of the matched survey scores, per sentiment label.

    ``sentiments`` are sentiment table rows joined on (session_id,
    message_date); without them, ``base`` must already carry ``sentiment``
    (see ``charla.plans.flagship.with_sentiment``), which avoids computing
    the base twice.
    """
    if sentiments is None:
        joined = base.where(F.col("eval_ia").between(1, 7)).select("sentiment", "eval_ia")
    else:
        labels = sentiments.select("session_id", "message_date", "sentiment")
        scored = base.where(F.col("eval_ia").between(1, 7)).select(
            "session_id", "message_date", "eval_ia"
        )
        joined = scored.join(labels, ["session_id", "message_date"], "inner")
    counts = joined.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("respuestas"),
        F.count_if(F.col("eval_ia") >= 6).alias("_hi"),
        F.count_if(F.col("eval_ia") <= 4).alias("_lo"),
    )
    return counts.select(
        "sentiment",
        "respuestas",
        percent_half_up(F.col("_hi") - F.col("_lo"), F.col("respuestas")).alias("isn"),
    )


def hourly_load(base: DataFrame) -> DataFrame:
    """Per UTC start hour: conversations, abandoned ones and distinct days."""
    return (
        base.where(F.col("fecha_inicio").isNotNull())
        .groupBy(F.hour("fecha_inicio").cast("int").alias("hora"))
        .agg(
            F.count(F.lit(1)).alias("conversaciones"),
            F.count_if(F.col("tipo_sesion") == lx.SESSION_ABANDONED).alias("abandonos"),
            F.countDistinct("message_date").alias("dias"),
        )
    )


# DuckDB statements of the daily reports that need no text rules (all days).
def _report_sql(body: str, with_claims: bool = False, with_surveys: bool = False) -> str:
    from charla.operators.claims import CLAIMS_CTE
    from charla.operators.conversations import SESSION_DAYS_CTE
    from charla.operators.messages import DEDUPED_MESSAGES_CTE
    from charla.operators.surveys import RANKED_SURVEYS_CTE

    sql = "WITH " + SESSION_DAYS_CTE
    if with_claims:
        sql += CLAIMS_CTE[len(DEDUPED_MESSAGES_CTE):]
    if with_surveys:
        sql += ",\n" + RANKED_SURVEYS_CTE + """,
matched AS (
  SELECT m.*, r.orden_enc, r.eval_ia
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY fecha_fin, message_date) AS orden_conv
        FROM metrics) m
  LEFT JOIN ranked r ON m.session_id = r.id AND m.orden_conv = r.orden_enc
)
"""
    return sql + body


DAILY_ENGAGEMENT_SQL = _report_sql("""
SELECT message_date, count(*) AS conversaciones,
       count(*) FILTER (WHERE tipo_sesion = 'Abandono') AS abandonos,
       CAST(sum(cantidad_mensajes) AS BIGINT) AS mensajes,
       avg(CAST(CAST((duracion_segundos * 200 + 60) // 120 AS DOUBLE) / 100 AS DECIMAL(24,2))) AS duracion_media_minutos,
       max(duracion_segundos) AS duracion_max_segundos
FROM metrics GROUP BY message_date
""")

CLAIM_FUNNEL_DAILY_SQL = _report_sql("""
SELECT message_date,
       CASE WHEN genero_caso = 1 THEN 'RECLAMO_CREADO'
            WHEN solicitud_creacion_reclamo > 0 THEN 'RECLAMO_INCONCLUSO'
            WHEN pidio_datos > 0 THEN 'RECLAMO_EN_PROCESO'
            ELSE 'SIN_RECLAMO' END AS estado_reclamo,
       count(*) AS conversaciones,
       count(*) FILTER (WHERE error_reclamos > 0) AS con_error
FROM claims GROUP BY ALL
""", with_claims=True)

SURVEY_MATCH_COVERAGE_SQL = _report_sql("""
SELECT message_date, count(*) AS conversaciones,
       count(orden_enc) AS con_encuesta,
       count(*) FILTER (WHERE orden_enc IS NOT NULL AND eval_ia BETWEEN 1 AND 7) AS con_nota_valida,
       avg(CASE WHEN orden_enc IS NOT NULL AND eval_ia BETWEEN 1 AND 7 THEN CAST(eval_ia AS DOUBLE) END) AS nota_media
FROM matched GROUP BY message_date
""", with_surveys=True)

HOURLY_LOAD_SQL = _report_sql("""
SELECT CAST(hour(timezone('UTC', fecha_inicio)) AS INTEGER) AS hora, count(*) AS conversaciones,
       count(*) FILTER (WHERE tipo_sesion = 'Abandono') AS abandonos,
       count(DISTINCT message_date) AS dias
FROM metrics WHERE fecha_inicio IS NOT NULL GROUP BY 1
""")


def breakdown_sentiment_matrix(labelled_tags: DataFrame) -> DataFrame:
    """Per breakdown tag and sentiment label: conversations showing both.

    Input rows carry ``tags`` and ``sentiment``; conversations without a tag
    are counted under the tag 'ninguno'.
    """
    tags = F.when(F.size("tags") == 0, F.array(F.lit("ninguno"))).otherwise(F.array_distinct("tags"))
    exploded = labelled_tags.select(F.explode_outer(tags).alias("tag"), "sentiment")
    return exploded.groupBy("tag", "sentiment").agg(F.count(F.lit(1)).alias("conversaciones"))


def claim_cases(messages: DataFrame) -> DataFrame:
    """Per claim case id: first and last day it appears, conversations and sessions.

    Every id of every message counts, also several in one message or one day.
    """
    ids = F.regexp_extract_all("content", F.lit(f"({CASE_ID_PATTERN})"), F.lit(1))
    mentions = with_message_date(messages).select("session_id", "message_date", F.explode(ids).alias("id_reclamo"))
    return mentions.distinct().groupBy("id_reclamo").agg(
        F.min("message_date").alias("primer_dia"),
        F.max("message_date").alias("ultimo_dia"),
        F.count(F.lit(1)).alias("conversaciones"),
        F.countDistinct("session_id").alias("sesiones"),
    )


# DuckDB statement of the claim case summary (all days).
def _claim_cases_sql() -> str:
    from charla.operators.messages import DEDUPED_MESSAGES_CTE

    return "WITH " + DEDUPED_MESSAGES_CTE + rf""",
mentions AS (
  SELECT DISTINCT session_id, CAST(timezone('UTC', message_timestamp) AS DATE) AS message_date,
         unnest(regexp_extract_all(content, '{CASE_ID_PATTERN}')) AS id_reclamo
  FROM kept
)
SELECT id_reclamo, min(message_date) AS primer_dia, max(message_date) AS ultimo_dia,
       count(*) AS conversaciones, count(DISTINCT session_id) AS sesiones
FROM mentions GROUP BY id_reclamo
"""


CLAIM_CASES_SQL = _claim_cases_sql()
