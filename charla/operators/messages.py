"""From raw session documents to message rows.

A raw session row is ``(session_id, documento_json_crudo)``.  One document is
parsed once with ``from_json`` and an explicit schema; unknown fields are
ignored.  Invalid documents give NULL fields and no messages.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charla.functions.timestamps import parse_instant
from charla.schemas import DOCUMENT_FIELDS

# Only what the JSON standard allows, and texts of any length.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def strict_json(text: Column, fields: str) -> Column:
    """Parse a JSON document of any size; ``document`` reads the result.

    A parser left to itself stops after the first value and accepts whatever
    follows.  So the text is read as the first of two array elements: anything
    beside one whole document breaks the array or moves the second element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_end":1}]'))
    return F.from_json(wrapped, f"array<struct<{fields}, _end int>>", STRICT_JSON)


def document(parsed: Column) -> Column:
    """The parsed document, NULL when the text is not exactly one JSON object."""
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["_end"] == 1), F.get(parsed, F.lit(0)))


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value of any kind."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',"_end"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == "_end"), F.lit(False))


def strict_history(text: Column, element: str) -> Column:
    """Parse the JSON text of an array of ``element``; ``whole_history`` reads the result."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(',[{"role":"_end"}]]')), f"array<array<{element}>>", STRICT_JSON)


def whole_history(parsed: Column, role: Callable[[Column], Column] = lambda m: m["role"]) -> Column:
    """The parsed array, NULL when the text is anything else; ``role`` reads an element's role."""
    end = F.get(F.get(parsed, F.lit(1)), F.lit(0))
    return F.when((F.size(parsed) == 2) & (role(end) == "_end"), F.get(parsed, F.lit(0)))


def _instant(field: str) -> Column:
    """A time field given as ISO text or as ``{"$date": ISO text}``.

    Both come as text.  A string that holds the text of a wrapper is none; only
    documents in which some string starts with a brace need that second look.
    """
    value = F.col(f"_{field}")
    date = F.when(F.col("_braced"), F.get_json_object("_text", f"$.{field}['$date']"))
    date = date.otherwise(F.get_json_object(value, "$['$date']"))
    return F.coalesce(parse_instant(value), parse_instant(F.when(value.startswith("{"), date)))


def document_fields(raw: DataFrame) -> DataFrame:
    """Every document field the jobs read, each JSON text parsed once.

    Beside the fields: ``valid`` (the document is a JSON object) and
    ``history_text`` (all_history as text, NULL when absent or null).  The parse
    steps are separate projections that each reference the parsed value more
    than once, so the optimizer keeps them apart instead of copying a JSON
    parse into every consumer.
    """
    text = F.col("documento_json_crudo")
    parsed = raw.select("session_id", text.alias("_text"), strict_json(text, DOCUMENT_FIELDS).alias("_parsed"))
    doc = document(F.col("_parsed"))
    texts = parsed.select(
        "session_id",
        "_text",
        (F.col("_text").contains('"{') | F.col("_text").contains('"\\u007')).alias("_braced"),
        doc.isNotNull().alias("valid"),
        doc["dialog_state"].alias("dialog_state"),
        doc["last_message_time"].alias("last_message_time"),
        doc["expires_at"].alias("_expires_at"),
        doc["updated_at"].alias("_updated_at"),
        F.when(F.schema_of_variant(doc["channel"]) == "STRING", F.try_variant_get(doc["channel"], "$", "string")).alias("channel"),
        # all_history read as text is the array's JSON text, or the text of
        # a string that holds the array; both parse the same way.
        doc["all_history"].alias("history_text"),
    )
    elements = "struct<role:string,content:string,timestamp:string>"
    fields = texts.select(
        "session_id",
        F.col("_text").alias("documento_json_crudo"),
        "valid",
        "dialog_state",
        "last_message_time",
        "channel",
        _instant("expires_at").alias("expires_at"),
        _instant("updated_at").alias("updated_at"),
        "history_text",
        strict_history(F.col("history_text"), elements).alias("_history"),
    )
    history = whole_history(F.col("_history"))
    return fields.withColumn("all_history", F.when(~F.exists(history, lambda m: m.isNull()), history)).drop("_history")


def session_fields(raw: DataFrame) -> DataFrame:
    """Dialog state, last message time and typed history of each document."""
    return document_fields(raw).select("session_id", "dialog_state", "last_message_time", "all_history")


def session_timestamps(raw: DataFrame) -> DataFrame:
    """Expiry and update instants, from plain text or a ``{"$date": ...}`` wrapper."""
    return document_fields(raw).select("session_id", "expires_at", "updated_at")


def documents_updated_before(raw: DataFrame, instant: str) -> DataFrame:
    """The raw rows whose document was last updated before ``instant`` (UTC)."""
    return document_fields(raw).where(F.col("updated_at") < F.lit(instant).cast("timestamp")).select("session_id", "documento_json_crudo")


def unpack_messages(raw: DataFrame) -> DataFrame:
    """One row per history element with a parseable timestamp.

    ``message_index`` is the element's position before rows are dropped.
    Every raw row (repeats and snapshots included) gives its own rows.
    """
    fields = document_fields(raw)
    # Session attributes travel inside each exploded element.  A filter on
    # them (such as the known-expiry test of the lookback) then applies after
    # the explode; were they plain columns beside the generator, the
    # optimizer would push the filter below it by copying the whole JSON
    # parse into the filter.  Filters on session_id still reach the scan.
    elements = F.transform(
        "all_history",
        lambda m: F.struct(
            F.col("dialog_state").alias("dialog_state"),
            F.col("last_message_time").alias("last_message_time"),
            F.col("expires_at").alias("expires_at"),
            F.col("updated_at").alias("updated_at"),
            m["role"].alias("role"),
            m["content"].alias("content"),
            m["timestamp"].alias("timestamp"),
        ),
    )
    exploded = fields.select(
        "session_id",
        # The outer form gets no inferred "non-empty array" filter (which
        # would copy the parse the same way).  Empty histories give one NULL
        # row that the timestamp filter below drops.
        F.posexplode_outer(elements).alias("message_index", "m"),
    )
    return exploded.select(
        "session_id",
        F.col("m.dialog_state").alias("dialog_state"),
        F.col("m.last_message_time").alias("last_message_time"),
        F.col("m.expires_at").alias("conversation_expires_at"),
        F.col("m.updated_at").alias("conversation_updated_at"),
        F.col("message_index").cast("int").alias("message_index"),
        F.col("m.role").alias("role"),
        F.col("m.content").alias("content"),
        parse_instant(F.col("m.timestamp")).alias("message_timestamp"),
    ).where(F.col("message_timestamp").isNotNull())


def as_date(value: str | _dt.date | None) -> _dt.date:
    """An as-of date from a date or ISO text; today when None."""
    if value is None:
        return _dt.date.today()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def lookback_start(as_of: str | _dt.date | None, days: int | None) -> _dt.date | None:
    """First day kept by a lookback of ``days`` before ``as_of``; None for no bound."""
    if days is None:
        return None
    return as_date(as_of) - _dt.timedelta(days=int(days))


def lookback_filter(
    messages: DataFrame, as_of: str | _dt.date | None = None, days: int | None = 10
) -> DataFrame:
    """Messages on or after ``as_of - days`` (UTC date) with a known expiry.

    There is no upper bound, and the expiry is never compared with the clock.
    ``days=None`` keeps every day.
    """
    cond = F.col("conversation_expires_at").isNotNull()
    start = lookback_start(as_of, days)
    if start is not None:
        # On the timestamp itself, so the bound prunes without a date cast.
        cond = cond & (F.col("message_timestamp") >= F.lit(start).cast("timestamp"))
    return messages.where(cond)


DEDUPE_KEY = (
    "session_id",
    "role",
    "content",
    "message_timestamp",
    "conversation_expires_at",
    "conversation_updated_at",
)


def with_message_date(messages: DataFrame) -> DataFrame:
    """Add the UTC calendar date of each message."""
    return messages.withColumn("message_date", F.to_date("message_timestamp"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Collapse rows equal on session, role, content, time, expiry and update time.

    ``copies`` counts the collapsed rows.  Snapshots with a different update
    time do not collapse.
    """
    return (
        with_message_date(messages)
        .groupBy(*DEDUPE_KEY, "message_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            "session_id",
            "role",
            "content",
            "message_timestamp",
            "message_date",
            "conversation_expires_at",
            "conversation_updated_at",
            "copies",
        )
    )


# DuckDB statements of the message operators (tables registered as views,
# session time zone UTC).  Each document is parsed with DuckDB's own JSON
# functions, so they check the Spark parse independently.
_ISO_SQL = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$'"


def _instant_sql(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_ISO_SQL}) THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def _wrapped_sql(path: str) -> str:
    return (
        f"CASE json_type(d, '{path}') WHEN 'VARCHAR' THEN json_extract_string(d, '{path}') "
        f"WHEN 'OBJECT' THEN CASE WHEN json_type(d, '{path}.\"$date\"') = 'VARCHAR' "
        f"THEN json_extract_string(d, '{path}.\"$date\"') END END"
    )


SESSION_DOCUMENTS_CTE = rf"""
docs AS (
  SELECT session_id, documento_json_crudo AS d, json_valid(documento_json_crudo) AS ok
  FROM chat_sessions
),
fields AS (
  SELECT session_id, d,
         CASE WHEN ok THEN json_extract_string(d, '$.dialog_state') END AS dialog_state,
         CASE WHEN ok THEN json_extract_string(d, '$.last_message_time') END AS last_message_time,
         CASE WHEN ok THEN {_instant_sql(_wrapped_sql('$.expires_at'))} END AS expires_at,
         CASE WHEN ok THEN {_instant_sql(_wrapped_sql('$.updated_at'))} END AS updated_at,
         CASE WHEN ok THEN CASE json_type(d, '$.all_history')
              WHEN 'ARRAY' THEN json_extract(d, '$.all_history')
              WHEN 'VARCHAR' THEN CASE
                   WHEN json_valid(json_extract_string(d, '$.all_history'))
                    AND json_type(json_extract_string(d, '$.all_history')) = 'ARRAY'
                   THEN CAST(json_extract_string(d, '$.all_history') AS JSON) END
              END END AS raw_history
  FROM docs
),
typed AS (
  SELECT *,
         CASE WHEN raw_history IS NOT NULL
               AND coalesce(list_bool_and(list_transform(json_extract(raw_history, '$[*]'),
                                                         lambda x: json_type(x) = 'OBJECT')), true)
              THEN raw_history END AS history_json
  FROM fields
),
elements AS (
  SELECT session_id, dialog_state, last_message_time, expires_at, updated_at, history_json,
         unnest(range(CAST(json_array_length(history_json) AS BIGINT))) AS i
  FROM typed WHERE json_array_length(history_json) > 0
),
msgs AS (
  SELECT session_id, dialog_state, last_message_time,
         expires_at AS conversation_expires_at, updated_at AS conversation_updated_at,
         CAST(i AS INTEGER) AS message_index,
         json_extract_string(history_json, '$[' || i || '].role') AS role,
         json_extract_string(history_json, '$[' || i || '].content') AS content,
         {_instant_sql("json_extract_string(history_json, '$[' || i || '].timestamp')")} AS message_timestamp
  FROM elements
)
"""

SESSION_FIELDS_SQL = "WITH " + SESSION_DOCUMENTS_CTE + r"""
SELECT session_id, dialog_state, last_message_time,
       list_transform(json_extract(history_json, '$[*]'), lambda x: {
           'role': json_extract_string(x, '$.role'),
           'content': json_extract_string(x, '$.content'),
           'timestamp': json_extract_string(x, '$.timestamp')}) AS all_history
FROM typed
"""

SESSION_TIMESTAMPS_SQL = "WITH " + SESSION_DOCUMENTS_CTE + """
SELECT session_id, expires_at, updated_at FROM typed
"""

UNPACKED_MESSAGES_SQL = "WITH " + SESSION_DOCUMENTS_CTE + """
SELECT * FROM msgs WHERE message_timestamp IS NOT NULL
"""

# Lookback of 10 days before 2026-12-31.
LOOKBACK_MESSAGES_SQL = "WITH " + SESSION_DOCUMENTS_CTE + """
SELECT * FROM msgs
WHERE message_timestamp IS NOT NULL AND conversation_expires_at IS NOT NULL
  AND message_timestamp >= TIMESTAMPTZ '2026-12-21 00:00:00+00:00'
"""

# All days: every message with a known expiry, collapsed with its copies.
DEDUPED_MESSAGES_CTE = SESSION_DOCUMENTS_CTE + """,
kept AS (
  SELECT * FROM msgs WHERE message_timestamp IS NOT NULL AND conversation_expires_at IS NOT NULL
),
dedup AS (
  SELECT session_id, role, content, message_timestamp,
         CAST(timezone('UTC', message_timestamp) AS DATE) AS message_date,
         conversation_expires_at, conversation_updated_at, count(*) AS copies
  FROM kept GROUP BY ALL
)
"""

DEDUPED_MESSAGES_SQL = "WITH " + DEDUPED_MESSAGES_CTE + "SELECT * FROM dedup"
