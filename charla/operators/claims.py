"""Claim ("reclamo") signals and funnel state per session-day conversation.

Signals are tested on the raw (undecoded) text of messages of every role.
Repeated rows and snapshot copies each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charla.functions.text import as_column as _c

from charla.functions import lexicon as lx
from charla.functions.text import any_regex, matches
from charla.operators.conversations import DAY_KEY
from charla.operators.messages import with_message_date


def _flag(col: Column, pattern: str) -> Column:
    return matches(col, pattern).cast("int")


def signal_columns(content: Column | str = "content") -> list[Column]:
    """Per-message claim signals: 0/1 flags and the first case id.

    ``_case_id`` is '' when the text has no case number and NULL when the
    text is NULL.
    """
    content = _c(content)
    low = F.lower(content)
    return [
        _flag(low, any_regex([lx.CLAIM_DATA_REQUEST])).alias("_pidio"),
        _flag(low, any_regex([lx.CLAIM_CREATION_REQUEST])).alias("_ss"),
        _flag(low, any_regex([lx.CLAIM_CREATION_ERROR])).alias("_error"),
        _flag(content, lx.CASE_ID_PATTERN).alias("_caso"),
        F.regexp_extract(content, f"({lx.CASE_ID_PATTERN})", 1).alias("_case_id"),
    ]


def signal_aggregates(weight: Column | None = None) -> list[Column]:
    """Aggregates of per-message signals; ``weight`` is the number of copies."""
    weight = F.lit(1) if weight is None else weight
    return [
        F.sum(F.col("_pidio") * weight).cast("bigint").alias("pidio_datos"),
        F.sum(F.col("_ss") * weight).cast("bigint").alias("solicitud_creacion_reclamo"),
        F.sum(F.col("_error") * weight).cast("bigint").alias("error_reclamos"),
        F.max("_caso").cast("int").alias("genero_caso"),
        F.max("_case_id").alias("id_reclamo"),
    ]


def claim_state_column() -> Column:
    """The funnel state: created, then requested, then in progress, else none."""
    return (
        F.when(F.col("genero_caso") == 1, F.lit(lx.CLAIM_CREATED))
        .when(F.col("solicitud_creacion_reclamo") > 0, F.lit(lx.CLAIM_INCONCLUSIVE))
        .when(F.col("pidio_datos") > 0, F.lit(lx.CLAIM_IN_PROGRESS))
        .otherwise(F.lit(lx.CLAIM_NONE))
        .alias("estado_reclamo")
    )


CLAIM_COLUMNS = (
    "id_reclamo",
    "pidio_datos",
    "solicitud_creacion_reclamo",
    "genero_caso",
    "error_reclamos",
    "estado_reclamo",
)


def _aggregate(messages: DataFrame) -> DataFrame:
    return (
        with_message_date(messages)
        .select(*DAY_KEY, *signal_columns())
        .groupBy(*DAY_KEY)
        .agg(*signal_aggregates())
    )


def claim_signals(messages: DataFrame) -> DataFrame:
    """Per session-day sums of the three claim counters (from lookback rows)."""
    return _aggregate(messages).select(
        *DAY_KEY, "pidio_datos", "solicitud_creacion_reclamo", "error_reclamos"
    )


def case_id(messages: DataFrame) -> DataFrame:
    """Per session-day: whether a case number appeared and the greatest one."""
    return _aggregate(messages).select(*DAY_KEY, "genero_caso", "id_reclamo")


def claim_status(messages: DataFrame) -> DataFrame:
    """Per session-day funnel state with its signal sums and case number."""
    return _aggregate(messages).select(
        *DAY_KEY,
        "id_reclamo",
        "pidio_datos",
        "solicitud_creacion_reclamo",
        "genero_caso",
        "error_reclamos",
        claim_state_column(),
    )


def join_claims(history_rows: DataFrame, claims: DataFrame) -> DataFrame:
    """Attach the six claim columns to each conversation (left join)."""
    return history_rows.select(*DAY_KEY, "history").join(
        claims.select(*DAY_KEY, *CLAIM_COLUMNS), list(DAY_KEY), "left"
    )


# DuckDB statements of the claim operators (all days).
from charla.operators.messages import DEDUPED_MESSAGES_CTE as _MSGS

CLAIMS_CTE = _MSGS + rf""",
claim_rows AS (
  SELECT session_id, CAST(timezone('UTC', message_timestamp) AS DATE) AS message_date,
         CASE WHEN regexp_matches(lower(content), '{lx.CLAIM_DATA_REQUEST.replace(chr(10), chr(92) + 'n')}') THEN 1 ELSE 0 END AS p,
         CASE WHEN regexp_matches(lower(content), '{lx.CLAIM_CREATION_REQUEST.replace(chr(10), chr(92) + 'n')}') THEN 1 ELSE 0 END AS s,
         CASE WHEN regexp_matches(lower(content), '{lx.CLAIM_CREATION_ERROR}') THEN 1 ELSE 0 END AS e,
         CASE WHEN regexp_matches(content, '{lx.CASE_ID_PATTERN}') THEN 1 ELSE 0 END AS c,
         regexp_extract(content, '({lx.CASE_ID_PATTERN})', 1) AS case_id
  FROM kept
),
claims AS (
  SELECT session_id, message_date,
         max(case_id) AS id_reclamo,
         CAST(sum(p) AS BIGINT) AS pidio_datos,
         CAST(sum(s) AS BIGINT) AS solicitud_creacion_reclamo,
         CAST(max(c) AS INTEGER) AS genero_caso,
         CAST(sum(e) AS BIGINT) AS error_reclamos
  FROM claim_rows GROUP BY session_id, message_date
)
"""

CLAIM_SIGNALS_SQL = "WITH " + CLAIMS_CTE + """
SELECT session_id, message_date, pidio_datos, solicitud_creacion_reclamo, error_reclamos FROM claims
"""

CASE_ID_SQL = "WITH " + CLAIMS_CTE + """
SELECT session_id, message_date, genero_caso, id_reclamo FROM claims
"""

CLAIM_STATUS_SQL = "WITH " + CLAIMS_CTE + """
SELECT session_id, message_date, id_reclamo, pidio_datos, solicitud_creacion_reclamo, genero_caso,
       error_reclamos,
       CASE WHEN genero_caso = 1 THEN 'RECLAMO_CREADO'
            WHEN solicitud_creacion_reclamo > 0 THEN 'RECLAMO_INCONCLUSO'
            WHEN pidio_datos > 0 THEN 'RECLAMO_EN_PROCESO'
            ELSE 'SIN_RECLAMO' END AS estado_reclamo
FROM claims
"""


def _join_claims_sql() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE

    tail = CLAIMS_CTE[len(_MSGS):]
    return "WITH " + SESSION_DAYS_CTE + tail + """
SELECT d.session_id, d.message_date, d.history, c.id_reclamo, c.pidio_datos,
       c.solicitud_creacion_reclamo, c.genero_caso, c.error_reclamos,
       CASE WHEN c.genero_caso = 1 THEN 'RECLAMO_CREADO'
            WHEN c.solicitud_creacion_reclamo > 0 THEN 'RECLAMO_INCONCLUSO'
            WHEN c.pidio_datos > 0 THEN 'RECLAMO_EN_PROCESO'
            ELSE 'SIN_RECLAMO' END AS estado_reclamo
FROM days d LEFT JOIN claims c ON d.session_id = c.session_id AND d.message_date = c.message_date
"""


JOIN_CLAIMS_SQL = _join_claims_sql()
