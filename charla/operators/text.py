"""Conversation text preparation for the rules: coerce, decode, normalise.

Input conversations are ``(session_id, message_date, history)`` rows; the
output column ``conversation`` holds ``(role, content, timestamp)`` elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charla.functions.text import as_column as _c
from pyspark.sql import types as T

from charla.functions import lexicon as lx
from charla.functions.similarity import similar_pairs
from charla.functions.text import normalize, percent_decode, strip_ws
from charla.operators.conversations import DAY_KEY
from charla.operators.messages import strict_history, whole_history


def _clean_element(m: Column) -> Column:
    return F.struct(
        m["role"].alias("role"),
        F.coalesce(m["content"], F.lit("")).alias("content"),
        F.coalesce(m["timestamp"], F.lit("")).alias("timestamp"),
    )


def coerce_history_column(history: Column, data_type: T.DataType) -> Column:
    """One clean list shape from a typed history or its JSON text.

    NULL content and timestamp become ''.  For text: NULL, invalid JSON, JSON
    null or a non-array give [], and elements that are not objects are skipped.
    """
    if isinstance(data_type, T.StringType):
        # A typed parse takes arrays of objects only; mixed ones are sorted out element by element.
        def read(v: Column, key: str) -> Column:
            return F.try_variant_get(v, f"$.{key}", "string")

        typed = whole_history(strict_history(history, "struct<role:string,content:string,timestamp:string>"))
        values = whole_history(strict_history(history, "variant"), lambda v: read(v, "role"))
        objects = F.filter(values, lambda v: F.startswith(F.schema_of_variant(v), F.lit("OBJECT")))
        mixed = F.transform(objects, lambda v: F.struct(*[read(v, k).alias(k) for k in ("role", "content", "timestamp")]))
        items = F.filter(F.coalesce(typed, mixed), lambda m: m.isNotNull())
        return F.when(items.isNotNull(), F.transform(items, _clean_element)).otherwise(
            F.array().cast("array<struct<role:string,content:string,timestamp:string>>")
        )
    return F.transform(
        F.coalesce(history, F.array().cast(data_type)), _clean_element
    )


def coerce_history(conversations: DataFrame, column: str = "history") -> DataFrame:
    """Rows with ``conversation``: the history in one clean shape."""
    dtype = conversations.schema[column].dataType
    return conversations.select(
        *DAY_KEY, coerce_history_column(F.col(column), dtype).alias("conversation")
    )


def decode_conversation(conversation: Column) -> Column:
    """Percent-decode every content (at most three strict rounds)."""
    return F.transform(
        conversation,
        lambda m: F.struct(
            m["role"].alias("role"),
            percent_decode(m["content"]).alias("content"),
            m["timestamp"].alias("timestamp"),
        ),
    )


def decode_messages(coerced: DataFrame) -> DataFrame:
    """Conversations with percent-encoded contents repaired."""
    return coerced.select(*DAY_KEY, decode_conversation(F.col("conversation")).alias("conversation"))


def role_texts(conversation: Column, role: str) -> Column:
    """Normalised contents of the elements with exactly this role, in order."""
    return F.transform(
        F.filter(conversation, lambda m: m["role"] == F.lit(role)),
        lambda m: normalize(m["content"]),
    )


def transcript_columns(conversation: Column | str = "conversation") -> list[Column]:
    """``user_text`` and ``asst_text``: each role's normalised messages joined by spaces."""
    conversation = _c(conversation)
    return [
        F.array_join(role_texts(conversation, "user"), " ").alias("user_text"),
        F.array_join(role_texts(conversation, "assistant"), " ").alias("asst_text"),
    ]


def role_transcripts(decoded: DataFrame) -> DataFrame:
    """Normalised user and assistant transcripts of each conversation."""
    return decoded.select(*DAY_KEY, *transcript_columns())


def similar_messages(decoded: DataFrame, threshold: float = 0.82) -> DataFrame:
    """For each message, the first later same-role message that is near-identical.

    Positions are 0-based in the conversation.
    """
    conv = F.col("conversation")
    roles = F.transform(conv, lambda m: m["role"])
    texts = F.transform(conv, lambda m: normalize(m["content"]))
    pairs = decoded.select(
        *DAY_KEY, roles.alias("_roles"), similar_pairs(roles, texts, threshold).alias("_pairs")
    )
    # The outer form gets no inferred "non-empty array" filter, which the
    # optimizer would push down by evaluating the UDF a second time.
    exploded = pairs.select(*DAY_KEY, "_roles", F.inline_outer("_pairs"))
    return exploded.where(F.col("position").isNotNull()).select(
        *DAY_KEY,
        F.get(F.col("_roles"), F.col("position")).alias("role"),
        "position",
        "similar_position",
        "ratio",
    )


def keywords_column(conversation: Column | str = "conversation") -> Column:
    """Claim keywords found in the lower-cased text of all messages, in lexicon order.

    'cas-' counts anywhere; the other words only where a word starts.
    """
    conversation = _c(conversation)
    blob = F.lower(F.array_join(F.transform(conversation, lambda m: m["content"]), " "))
    found = []
    for word in lx.KEYWORDS:
        pattern = word if word == "cas-" else "(?<![\\p{L}\\p{N}_])" + word
        found.append(F.when(blob.rlike(pattern), F.lit(word)))
    return F.array_compact(F.array(*found))


def keywords(decoded: DataFrame) -> DataFrame:
    """Which claim keywords each conversation mentions."""
    return decoded.select(*DAY_KEY, keywords_column().alias("keywords"))


def summary_column(conversation: Column | str = "conversation") -> Column:
    """The last assistant message (stripped), else the first message; one line, 60 chars."""
    conversation = _c(conversation)
    last_bot = F.try_element_at(
        F.filter(conversation, lambda m: m["role"] == F.lit("assistant")), F.lit(-1)
    )["content"]
    picked = strip_ws(last_bot)
    first = F.coalesce(F.get(conversation, 0)["content"], F.lit(""))
    text = F.when(picked.isNull() | (picked == ""), first).otherwise(picked)
    one_line = strip_ws(F.replace(text, F.lit("\n"), F.lit(" ")))
    return F.when(
        F.char_length(one_line) > 60, F.concat(F.substring(one_line, 1, 57), F.lit("..."))
    ).otherwise(one_line)


def conversation_summary(decoded: DataFrame) -> DataFrame:
    """A one-line summary of each conversation."""
    return decoded.select(*DAY_KEY, summary_column().alias("summary"))


# The written clock time of an ISO date-time text.
_CLOCK = r"^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2})"


def start_columns(conversation: Column, fecha_inicio: Column) -> list[Column]:
    """``date`` (UTC day of the start, or the undated marker) and ``time`` (HH:MM)."""
    def full_datetime(ts: Column) -> Column:
        head = F.substring(ts, 1, 19)
        return ts.rlike(
            r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:?\d{2})?$"
        ) & F.regexp_replace(head, "T", " ").try_cast("timestamp_ntz").isNotNull()

    first_ok = F.get(
        F.filter(conversation, lambda m: full_datetime(m["timestamp"])), 0
    )["timestamp"]
    clock = F.coalesce(
        F.nullif(F.regexp_extract(first_ok, _CLOCK, 1), F.lit("")),
        F.date_format(fecha_inicio, "HH:mm"),
        F.lit(""),
    )
    day = F.coalesce(F.date_format(fecha_inicio, "yyyy-MM-dd"), F.lit(lx.UNDATED))
    return [day.alias("date"), clock.alias("time")]


def conversation_start(decoded: DataFrame, bounds: DataFrame) -> DataFrame:
    """Start date and clock time of each conversation, as the dashboard shows them."""
    joined = decoded.join(bounds.select(*DAY_KEY, "fecha_inicio"), list(DAY_KEY), "left")
    return joined.select(*DAY_KEY, *start_columns(F.col("conversation"), F.col("fecha_inicio")))


def _coerced_history_sql() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE

    return "WITH " + SESSION_DAYS_CTE + """
SELECT session_id, message_date,
       list_transform(history, lambda x: {'role': x.role, 'content': coalesce(x.content, ''),
                                          'timestamp': coalesce(x.timestamp, '')}) AS conversation
FROM days
"""


# DuckDB statement of the coerced histories (all days).
COERCED_HISTORY_SQL = _coerced_history_sql()


def _decode_sql(text: str, rounds: int = 3) -> str:
    out = text
    for _ in range(rounds):
        out = f"coalesce(TRY(url_decode({out})), {out})"
    return out


# Python's str.split() white space, as an RE2 class.
_WS_SQL = r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def normalized_sql(text: str) -> str:
    return f"trim(regexp_replace(lower({text}), '{_WS_SQL}', ' ', 'g'))"


def _decoded_cte() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE

    return SESSION_DAYS_CTE + f""",
decoded AS (
  SELECT session_id, message_date,
         list_transform(history, lambda x: {{'role': x.role,
             'content': {_decode_sql("coalesce(x.content, '')")},
             'timestamp': coalesce(x.timestamp, '')}}) AS conversation
  FROM days
),
transcripts AS (
  SELECT session_id, message_date, conversation,
         array_to_string(list_transform(list_filter(conversation, lambda x: x.role = 'user'),
                                        lambda x: {normalized_sql('x.content')}), ' ') AS user_text,
         array_to_string(list_transform(list_filter(conversation, lambda x: x.role = 'assistant'),
                                        lambda x: {normalized_sql('x.content')}), ' ') AS asst_text,
         lower(array_to_string(list_transform(conversation, lambda x: x.content), ' ')) AS blob
  FROM decoded
),
keyworded AS (
  SELECT session_id, message_date,
         list_filter({lx.KEYWORDS!r}, lambda k: CASE WHEN k = 'cas-' THEN contains(blob, k)
                     ELSE regexp_matches(blob, '(^|[^\\p{{L}}\\p{{N}}_])' || k) END) AS keywords
  FROM transcripts
)
"""


DECODED_CTE = _decoded_cte()

# DuckDB statements of the decoded text operators (all days).
DECODED_MESSAGES_SQL = "WITH " + _decoded_cte() + "SELECT session_id, message_date, conversation FROM decoded"
ROLE_TRANSCRIPTS_SQL = "WITH " + _decoded_cte() + "SELECT session_id, message_date, user_text, asst_text FROM transcripts"
KEYWORDS_SQL = "WITH " + _decoded_cte() + "SELECT session_id, message_date, keywords FROM keyworded"
KEYWORD_DAILY_COUNTS_SQL = "WITH " + _decoded_cte() + """
SELECT message_date, keyword, count(*) AS conversaciones
FROM (SELECT message_date, unnest(keywords) AS keyword FROM keyworded)
GROUP BY message_date, keyword
"""


def _strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WS_SQL}|{_WS_SQL}$', '', 'g')"


def _summary_sql() -> str:
    last_bot = "list_filter(conversation, lambda x: x.role = 'assistant')[-1].content"
    picked = _strip_sql(last_bot)
    first = "coalesce(conversation[1].content, '')"
    text = f"CASE WHEN {picked} IS NULL OR {picked} = '' THEN {first} ELSE {picked} END"
    line = _strip_sql(f"replace({text}, chr(10), ' ')")
    return "WITH " + _decoded_cte() + f"""
SELECT session_id, message_date,
       CASE WHEN length({line}) > 60 THEN substr({line}, 1, 57) || '...' ELSE {line} END AS summary
FROM decoded
"""


def _start_sql() -> str:
    full = (
        r"regexp_matches(x.timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:?\d{2})?$')"
        r" AND TRY_CAST(replace(substr(x.timestamp, 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL"
    )
    return "WITH " + _decoded_cte() + f"""
SELECT d.session_id, d.message_date,
       coalesce(strftime(timezone('UTC', m.fecha_inicio), '%Y-%m-%d'), '{lx.UNDATED}') AS date,
       coalesce(substr(list_filter(d.conversation, lambda x: {full})[1].timestamp, 12, 5),
                strftime(timezone('UTC', m.fecha_inicio), '%H:%M'), '') AS time
FROM decoded d JOIN metrics m ON d.session_id = m.session_id AND d.message_date = m.message_date
"""


CONVERSATION_SUMMARY_SQL = _summary_sql()
CONVERSATION_START_SQL = _start_sql()
