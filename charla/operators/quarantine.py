"""Session documents that never become a conversation, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charla.functions.timestamps import parse_instant
from charla.operators.messages import SESSION_DOCUMENTS_CTE, _ISO_SQL, document_fields, is_json


def rejected_documents(raw: DataFrame) -> DataFrame:
    """The raw rows that give no dated message with a known expiry, each with its first reason.

    ``motivo`` is json_invalido, sin_historial (absent, null or empty),
    historial_invalido (no array of objects), sin_expiracion or sin_fecha (no
    message with a readable time).
    """
    text = F.col("documento_json_crudo")
    dated = F.exists("all_history", lambda m: parse_instant(m["timestamp"]).isNotNull())
    reason = (
        F.when(~F.col("valid") & ~is_json(text), F.lit("json_invalido"))
        .when(F.col("history_text").isNull() | (F.size("all_history") == 0), F.lit("sin_historial"))
        .when(F.col("all_history").isNull(), F.lit("historial_invalido"))
        .when(F.col("expires_at").isNull(), F.lit("sin_expiracion"))
        .when(~dated, F.lit("sin_fecha"))
    )
    # The generator keeps the filter above the parse, which it would copy.
    rows = document_fields(raw).select("session_id", "documento_json_crudo", F.explode_outer(F.array(reason)).alias("motivo"))
    return rows.where("motivo is not null")


# DuckDB statement of the rejected documents.
REJECTED_DOCUMENTS_SQL = "WITH " + SESSION_DOCUMENTS_CTE + f""",
reasons AS (
  SELECT session_id, d AS documento_json_crudo,
    CASE WHEN NOT json_valid(d) THEN 'json_invalido'
         WHEN coalesce(json_type(d, '$.all_history'), 'NULL') = 'NULL' OR json_array_length(history_json) = 0 THEN 'sin_historial'
         WHEN history_json IS NULL THEN 'historial_invalido'
         WHEN expires_at IS NULL THEN 'sin_expiracion'
         WHEN len(list_filter(json_extract_string(history_json, '$[*].timestamp'),
                              lambda t: regexp_matches(t, {_ISO_SQL}) AND TRY_CAST(t AS TIMESTAMPTZ) IS NOT NULL)) = 0 THEN 'sin_fecha' END AS motivo
  FROM typed
)
SELECT * FROM reasons WHERE motivo IS NOT NULL
"""
