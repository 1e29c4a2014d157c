"""Conversation breakdown ("quiebre") detectors.

All read decoded conversations; user and assistant messages are the
normalised contents of elements whose role is exactly 'user' / 'assistant'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charla.functions.text import as_column as _c

from charla.functions import lexicon as lx
from charla.functions.similarity import next_repeat, repeat_loop
from charla.functions.text import any_regex, any_substring, expand_words, matches
from charla.operators.conversations import DAY_KEY
from charla.operators.text import role_texts, transcript_columns

TRACKING = any_regex(lx.TRACKING_PATTERNS)
BOT_ASKS_LOOP = any_substring(lx.BOT_ASKS_TRACKING_LOOP)
FRUSTRATION = any_regex(lx.FRUSTRATION_PATTERNS)
SELLER = any_substring(lx.SELLER_PHRASES)
SELLER_YES = expand_words(lx.SELLER_YES_PATTERN)
SELLER_COMPLAINT = any_substring(lx.SELLER_COMPLAINT_PHRASES)


def rule_inputs(decoded: DataFrame) -> DataFrame:
    """Per conversation: role message arrays, transcripts and element count."""
    conv = F.col("conversation")
    return decoded.select(
        "*",
        role_texts(conv, "user").alias("_user"),
        role_texts(conv, "assistant").alias("_asst"),
        *transcript_columns(conv),
        F.size(conv).alias("_n"),
    )


def _count_matching(messages: Column, pattern: str) -> Column:
    return F.size(F.filter(messages, lambda m: m.rlike(pattern)))


def user_repeat_loop_column(user: Column | str = "_user") -> Column:
    """A user message of 8+ characters is near-identical (0.82) to a later one."""
    user = _c(user)
    return repeat_loop(user, 8, 0.82)


def tracking_loop_column(user: Column | str = "_user") -> Column:
    """Two or more user messages ask about shipment tracking."""
    user = _c(user)
    return _count_matching(user, TRACKING) >= 2


def bot_asks_tracking_loop_column(asst: Column | str = "_asst") -> Column:
    """Two or more assistant messages ask for the tracking number."""
    asst = _c(asst)
    return _count_matching(asst, BOT_ASKS_LOOP) >= 2


def frustration_signal_column(user_text: Column | str = "user_text") -> Column:
    """The joined user text holds a frustration phrase."""
    user_text = _c(user_text)
    return matches(user_text, FRUSTRATION)


def seller_deflection_column(
    asst_text: Column | str = "asst_text", user: Column | str = "_user"
) -> Column:
    """The bot points to the seller while the user says yes and complains."""
    asst_text = _c(asst_text)
    user = _c(user)
    return (
        matches(asst_text, SELLER)
        & F.exists(user, lambda m: m.rlike(SELLER_YES))
        & F.exists(user, lambda m: m.rlike(SELLER_COMPLAINT))
    )


def long_conversation_column(n: Column | str = "_n") -> Column:
    """14 or more elements of any role."""
    n = _c(n)
    return n >= 14


def low_variety_loop_column(user: Column | str = "_user") -> Column:
    """6 or more user messages with at most 3 distinct texts."""
    user = _c(user)
    return (F.size(user) >= 6) & (F.size(F.array_distinct(user)) <= 3)


def bot_repeat_loop_column(asst: Column | str = "_asst") -> Column:
    """An assistant message over 40 characters is near-identical (0.75) to the next."""
    asst = _c(asst)
    return next_repeat(asst, 40, 0.75)


DETECTORS = {
    "user_repeat_loop": user_repeat_loop_column,
    "tracking_loop": tracking_loop_column,
    "bot_asks_tracking_loop": bot_asks_tracking_loop_column,
    "frustration_signal": frustration_signal_column,
    "seller_deflection": seller_deflection_column,
    "long_conversation": long_conversation_column,
    "low_variety_loop": low_variety_loop_column,
    "bot_repeat_loop": bot_repeat_loop_column,
}


def detect(decoded: DataFrame, name: str) -> DataFrame:
    """One detector's flag per conversation."""
    return rule_inputs(decoded).select(*DAY_KEY, DETECTORS[name]().alias(name))


def user_repeat_loop(decoded: DataFrame) -> DataFrame:
    """Flag: a user message recurs nearly verbatim later."""
    return detect(decoded, "user_repeat_loop")


def tracking_loop(decoded: DataFrame) -> DataFrame:
    """Flag: the user asks about tracking two or more times."""
    return detect(decoded, "tracking_loop")


def bot_asks_tracking_loop(decoded: DataFrame) -> DataFrame:
    """Flag: the bot asks for the tracking number two or more times."""
    return detect(decoded, "bot_asks_tracking_loop")


def frustration_signal(decoded: DataFrame) -> DataFrame:
    """Flag: the user transcript holds a frustration phrase."""
    return detect(decoded, "frustration_signal")


def seller_deflection(decoded: DataFrame) -> DataFrame:
    """Flag: the bot sends the user to the seller during a complaint."""
    return detect(decoded, "seller_deflection")


def long_conversation(decoded: DataFrame) -> DataFrame:
    """Flag: 14 or more messages."""
    return detect(decoded, "long_conversation")


def low_variety_loop(decoded: DataFrame) -> DataFrame:
    """Flag: many user messages, few distinct."""
    return detect(decoded, "low_variety_loop")


def bot_repeat_loop(decoded: DataFrame) -> DataFrame:
    """Flag: a long bot answer recurs in the next one."""
    return detect(decoded, "bot_repeat_loop")


def breakdown_tags(decoded: DataFrame) -> DataFrame:
    """The tags of the detectors that fire, once each, in report order."""
    inputs = rule_inputs(decoded)
    flags = [fn() for fn in DETECTORS.values()]
    tags = F.array_compact(
        F.array(*[F.when(flag, F.lit(tag)) for flag, tag in zip(flags, lx.BREAKDOWN_TAGS)])
    )
    return inputs.select(*DAY_KEY, tags.alias("tags"))


def _long_conversation_sql() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE

    return "WITH " + SESSION_DAYS_CTE + """
SELECT session_id, message_date, len(history) >= 14 AS long_conversation FROM days
"""


# DuckDB statement of the long-conversation flag (all days).
LONG_CONVERSATION_SQL = _long_conversation_sql()


def _re2(patterns) -> str:
    """A lexicon alternation in RE2 syntax (no lookarounds), quoted for SQL."""
    word, end = r"(^|[^\p{L}\p{N}_])", r"([^\p{L}\p{N}_]|$)"
    alt = "|".join(f"(?:{p.replace('{WORD}', word).replace('{END}', end)})" for p in patterns)
    return "'" + alt.replace("'", "''") + "'"


def _rule_inputs_cte() -> str:
    from charla.operators.text import _decoded_cte, normalized_sql

    return _decoded_cte() + f""",
rule_inputs AS (
  SELECT t.session_id, t.message_date, t.user_text, t.asst_text, m.tipo_sesion,
         len(t.conversation) AS n,
         list_transform(list_filter(t.conversation, lambda x: x.role = 'user'),
                        lambda x: {normalized_sql('x.content')}) AS users,
         list_transform(list_filter(t.conversation, lambda x: x.role = 'assistant'),
                        lambda x: {normalized_sql('x.content')}) AS assts
  FROM transcripts t JOIN metrics m ON t.session_id = m.session_id AND t.message_date = m.message_date
)
"""


def _flag_sql(name: str, expr: str) -> str:
    return "WITH " + _rule_inputs_cte() + f"SELECT session_id, message_date, {expr} AS {name} FROM rule_inputs"


# DuckDB statements of the regex breakdown detectors (all days).
TRACKING_LOOP_SQL = _flag_sql(
    "tracking_loop",
    f"len(list_filter(users, lambda u: regexp_matches(u, {_re2(lx.TRACKING_PATTERNS)}))) >= 2",
)
BOT_ASKS_TRACKING_LOOP_SQL = _flag_sql(
    "bot_asks_tracking_loop",
    f"len(list_filter(assts, lambda a: regexp_matches(a, {_re2(lx.BOT_ASKS_TRACKING_LOOP)}))) >= 2",
)
FRUSTRATION_SIGNAL_SQL = _flag_sql(
    "frustration_signal", f"regexp_matches(user_text, {_re2(lx.FRUSTRATION_PATTERNS)})"
)
SELLER_DEFLECTION_SQL = _flag_sql(
    "seller_deflection",
    f"regexp_matches(asst_text, {_re2(lx.SELLER_PHRASES)})"
    f" AND coalesce(list_bool_or(list_transform(users, lambda u: regexp_matches(u, {_re2([lx.SELLER_YES_PATTERN])}))), false)"
    f" AND coalesce(list_bool_or(list_transform(users, lambda u: regexp_matches(u, {_re2(lx.SELLER_COMPLAINT_PHRASES)}))), false)",
)
LOW_VARIETY_LOOP_SQL = _flag_sql(
    "low_variety_loop", "len(users) >= 6 AND len(list_distinct(users)) <= 3"
)
