"""Declared schemas of the inputs, intermediate tables and targets."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_STRUCT = T.StructType(
    [
        T.StructField("role", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
HISTORY = T.ArrayType(MESSAGE_STRUCT)
HISTORY_DDL = "array<struct<role:string,content:string,timestamp:string>>"

RAW_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("documento_json_crudo", T.StringType()),
    ]
)

# Top-level document fields the jobs read.  The channel is a variant, which
# tells text from other values.  Histories are taken as JSON text
# (an array, or a string holding one) and parsed in a second step, and so are
# the two time fields, which may be strings or {"$date": ...}.
DOCUMENT_FIELDS = (
    "dialog_state: string, last_message_time: string, expires_at: string, "
    "updated_at: string, channel: variant, all_history: string"
)

MESSAGES = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("dialog_state", T.StringType()),
        T.StructField("last_message_time", T.StringType()),
        T.StructField("conversation_expires_at", T.TimestampType()),
        T.StructField("conversation_updated_at", T.TimestampType()),
        T.StructField("message_index", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("message_timestamp", T.TimestampType()),
    ]
)

SURVEYS = T.StructType(
    [
        T.StructField("IdRespuesta", T.LongType()),
        T.StructField("IdUsuario", T.StringType()),
        T.StructField("Fecha", T.TimestampType()),
        T.StructField("EvalIA", T.StringType()),
        T.StructField("EvalAcceso", T.StringType()),
        T.StructField("EvalResolvReq", T.StringType()),
        T.StructField("AtencionIA", T.StringType()),
        T.StructField("OperadorAbre", T.StringType()),
        T.StructField("OperadorCierra", T.StringType()),
    ]
)

# The dashboard base target, in column order; NOT NULL columns listed apart.
DASHBOARD_BASE = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("message_date", T.DateType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("history", HISTORY),
        T.StructField("primer_timestamp", T.StringType()),
        T.StructField("ultimo_timestamp", T.StringType()),
        T.StructField("fecha_inicio", T.TimestampType()),
        T.StructField("fecha_fin", T.TimestampType()),
        T.StructField("cantidad_mensajes", T.IntegerType()),
        T.StructField("mensajes_usuario", T.IntegerType()),
        T.StructField("mensajes_bot", T.IntegerType()),
        T.StructField("turnos_conversacion", T.DecimalType(13, 1)),
        T.StructField("tipo_sesion", T.StringType()),
        T.StructField("duracion_minutos", T.DecimalType(24, 2)),
        T.StructField("duracion_segundos", T.LongType()),
        T.StructField("orden_conv", T.IntegerType()),
        T.StructField("orden_enc", T.IntegerType()),
        T.StructField("fecha_encuesta", T.TimestampType()),
        T.StructField("eval_ia", T.IntegerType()),
        T.StructField("eval_acceso", T.IntegerType()),
        T.StructField("resolucion", T.StringType()),
        T.StructField("id_reclamo", T.StringType()),
        T.StructField("pidio_datos", T.LongType()),
        T.StructField("solicitud_creacion_reclamo", T.LongType()),
        T.StructField("genero_caso", T.IntegerType()),
        T.StructField("error_reclamos", T.LongType()),
        T.StructField("estado_reclamo", T.StringType()),
        T.StructField("isn", T.DecimalType(27, 2)),
        T.StructField("fecha_carga", T.TimestampType()),
    ]
)
DASHBOARD_BASE_NOT_NULL = (
    "history",
    "cantidad_mensajes",
    "mensajes_usuario",
    "mensajes_bot",
    "tipo_sesion",
    "orden_conv",
)
DASHBOARD_BASE_KEY = ("session_id", "message_date", "primer_timestamp")

SENTIMENT = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("message_date", T.DateType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("messages", T.LongType()),
        T.StructField("fecha_carga", T.TimestampType()),
    ]
)
SENTIMENT_NOT_NULL = ("fecha_carga",)
SENTIMENT_KEY = ("session_id", "message_date", "sentiment")

ISN_DAY = T.StructType(
    [
        T.StructField("fecha", T.DateType()),
        T.StructField("total_respuestas", T.LongType()),
        T.StructField("satisfecho_6_7", T.LongType()),
        T.StructField("insatisfecho_1_4", T.LongType()),
        T.StructField("neutro_5", T.LongType()),
        T.StructField("isn_pct", T.DecimalType(27, 2)),
    ]
)
