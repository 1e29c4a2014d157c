"""Rule-based sentiment labels of conversations.

Short conversations get the first matching intent rule; the others get five
additive scores (kept in integer hundredths, so ties are exact) and the top
one wins.  A hand-set override beats both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charla.functions.text import as_column as _c

from charla.functions import lexicon as lx
from charla.functions.text import any_regex, any_substring, matches, strip_ws
from charla.operators.breakdowns import (
    frustration_signal_column,
    rule_inputs,
    tracking_loop_column,
    user_repeat_loop_column,
)
from charla.operators.conversations import DAY_KEY

CONFUSION = any_regex(lx.CONFUSION_PATTERNS)
URGENCY = any_regex(lx.URGENCY_PATTERNS)
URGENCY_SHORT = any_regex([*lx.URGENCY_PATTERNS, "reclamo"])
SATISFACTION = any_regex(lx.SATISFACTION_PATTERNS)
BOT_ASKS = any_substring(lx.BOT_ASKS_TRACKING)
BOT_ERROR = any_regex(lx.BOT_ERROR_PATTERNS)
ABANDON_CUES = any_regex(lx.SHORT_ABANDON_PATTERNS)
INFO_CUES = any_regex(lx.SHORT_INFO_PATTERNS)
SHIPMENT_STATUS = "estado de mi env"

_U, _A = "user_text", "asst_text"


def short_column(tipo_sesion: Column | str = "tipo_sesion") -> Column:
    """Abandoned, at most two elements, or at most one user element."""
    tipo_sesion = _c(tipo_sesion)
    abandoned = F.coalesce(F.lower(strip_ws(tipo_sesion)) == "abandono", F.lit(False))
    return abandoned | (F.col("_n") <= 2) | (F.size("_user") <= 1)


def technical_error_column(user_text: Column | str = _U, asst_text: Column | str = _A) -> Column:
    """Nothing said by either side, or an assistant failure message."""
    user_text, asst_text = _c(user_text), _c(asst_text)
    silent = (strip_ws(user_text) == "") & (strip_ws(asst_text) == "")
    return silent | matches(asst_text, BOT_ERROR)


def _label(name: str, confidence: float) -> Column:
    return F.struct(F.lit(confidence).alias("confidence"), F.lit(0).alias("order"), F.lit(name).alias("sentiment"))


def short_rules_column(frustrated: Column | None = None) -> Column:
    """First-match intent rules for short conversations: (sentiment, confidence)."""
    u, a = F.col(_U), F.col(_A)
    frustrated = frustration_signal_column() if frustrated is None else frustrated
    return (
        F.when(technical_error_column(), _label(lx.LABEL_ERROR, 0.18))
        .when(frustrated, _label("Frustración", 0.35))
        .when(matches(u, CONFUSION), _label("Confusión", 0.28))
        .when(matches(u, URGENCY_SHORT), _label("Urgencia", 0.30))
        .when(matches(u, SATISFACTION), _label("Satisfacción", 0.30))
        .when(u.contains(SHIPMENT_STATUS) | matches(a, BOT_ASKS), _label("Resolución", 0.25))
        .when(matches(u, ABANDON_CUES), _label(lx.LABEL_ABANDON, 0.24))
        .when(matches(u, INFO_CUES), _label("Resolución", 0.22))
        .otherwise(_label(lx.LABEL_ABANDON, 0.22))
    )


def _add(cond: Column, hundredths: int) -> Column:
    return F.when(cond, F.lit(hundredths)).otherwise(F.lit(0))


def score_columns(loop: Column, frustrated: Column | None = None) -> dict[str, Column]:
    """The five scores in hundredths; ``loop`` is the user-repeat or tracking loop."""
    u, a = F.col(_U), F.col(_A)
    frustrated = frustration_signal_column() if frustrated is None else frustrated
    both = F.concat(u, F.lit(" "), a)
    n = F.col("_n")
    frustration = _add(frustrated, 45 + 35) + _add(loop, 20)
    confusion = _add(matches(u, CONFUSION), 40) + _add(F.regexp_count(u, F.lit(r"\?")) >= 3, 25)
    urgency = (
        _add(loop, 15)
        + _add(matches(both, URGENCY), 35)
        + _add(both.contains("reclamo") & u.contains(SHIPMENT_STATUS), 20)
    )
    satisfaction = (
        _add(matches(u, SATISFACTION), 35)
        + _add(a.contains("caso creado") | a.contains("cas-"), 35)
        + _add(both.contains("cas-") & (n >= 10), 15)
    )
    resolution = F.lit(20) + _add(
        (n <= 8) & u.contains(SHIPMENT_STATUS) & (frustration < 30), 35
    )
    return {
        "frustracion": frustration,
        "confusion": confusion,
        "urgencia": urgency,
        "satisfaccion": satisfaction,
        "resolucion": resolution,
    }


def _loop_for_scoring(short: Column) -> Column:
    # Short conversations never read the loops; masking the input to an
    # empty list skips the work for them.
    user = F.when(short, F.array().cast("array<string>")).otherwise(F.col("_user"))
    return user_repeat_loop_column(user) | tracking_loop_column(user)


def with_signals(inputs: DataFrame) -> DataFrame:
    """``rule_inputs`` rows with the signals that several label rules read, each computed once."""
    return inputs.select(
        "*",
        _loop_for_scoring(short_column()).alias("_loop"),
        frustration_signal_column().alias("_frustrated"),
    )


def _with_types(decoded: DataFrame, types: DataFrame | None) -> DataFrame:
    if types is None:
        return decoded
    return decoded.join(types.select(*DAY_KEY, "tipo_sesion"), list(DAY_KEY), "left")


def short_conversation(decoded: DataFrame, types: DataFrame) -> DataFrame:
    """Conversations too short for scoring."""
    inputs = rule_inputs(_with_types(decoded, types))
    return inputs.select(*DAY_KEY, short_column().alias("short"))


def technical_error(decoded: DataFrame) -> DataFrame:
    """Conversations that look like a bot failure."""
    return rule_inputs(decoded).select(*DAY_KEY, technical_error_column().alias("technical_error"))


def sentiment_short(decoded: DataFrame, types: DataFrame) -> DataFrame:
    """Label and confidence of each short conversation."""
    inputs = rule_inputs(_with_types(decoded, types)).where(short_column())
    return inputs.select(*DAY_KEY, short_rules_column().alias("_r")).select(
        *DAY_KEY, "_r.sentiment", "_r.confidence"
    )


def sentiment_scores(decoded: DataFrame, types: DataFrame) -> DataFrame:
    """The five scores of each conversation that is not short."""
    inputs = rule_inputs(_with_types(decoded, types)).where(~short_column())
    loop = user_repeat_loop_column() | tracking_loop_column()
    scores = score_columns(loop)
    return inputs.select(
        *DAY_KEY, *[(col / 100.0).alias(name) for name, col in scores.items()]
    )


def sentiment_override(conversations: DataFrame, overrides: DataFrame) -> DataFrame:
    """Hand-set labels for every day of the overridden sessions.

    Matched on the exact session id; a NULL confidence reads as 0.5.
    """
    chosen = overrides.select(
        "session_id",
        F.col("sentiment"),
        F.coalesce(F.col("confidence"), F.lit(0.5)).cast("double").alias("confidence"),
    )
    return conversations.select(*DAY_KEY).join(chosen, "session_id", "inner").select(
        *DAY_KEY, "sentiment", "confidence"
    )


def label_column(short: Column, loop: Column | None = None, frustrated: Column | None = None) -> Column:
    """(sentiment, confidence) from the short rules or the top score.

    ``loop`` is the user-repeat-or-tracking flag and ``frustrated`` the
    frustration signal when the caller already has them (they are computed
    here otherwise, skipping the similarity work for short conversations).
    """
    scores = score_columns(_loop_for_scoring(short) if loop is None else loop, frustrated)
    # The greatest (confidence, order, label) wins, so each score is computed once.
    # The bounds change no winner: one score is always 20 or more, and only the first can pass 95.
    ranked = [
        F.struct(
            (F.least(F.greatest(score, F.lit(8)), F.lit(95)) / 100.0).alias("confidence"),
            F.lit(-i).alias("order"),
            F.lit(label).alias("sentiment"),
        )
        for i, (score, label) in enumerate(zip(scores.values(), lx.SCORED_LABELS))
    ]
    scored = F.greatest(*ranked)
    return F.when(short, short_rules_column(frustrated)).otherwise(scored)


def apply_overrides(labelled: DataFrame, overrides: DataFrame | None, key: str = "session_id") -> DataFrame:
    """Replace ``sentiment``/``confidence`` where an override exists for ``key``."""
    if overrides is None:
        return labelled
    chosen = overrides.select(
        F.col("session_id").alias("_ov_id"),
        F.col("sentiment").alias("_ov_sentiment"),
        F.coalesce(F.col("confidence"), F.lit(0.5)).cast("double").alias("_ov_confidence"),
        F.lit(True).alias("_ov_hit"),
    )
    joined = labelled.join(chosen, labelled[key] == chosen["_ov_id"], "left")
    hit = F.coalesce(F.col("_ov_hit"), F.lit(False))
    return joined.withColumn(
        "sentiment", F.when(hit, F.col("_ov_sentiment")).otherwise(F.col("sentiment"))
    ).withColumn(
        "confidence", F.when(hit, F.col("_ov_confidence")).otherwise(F.col("confidence"))
    ).drop("_ov_id", "_ov_sentiment", "_ov_confidence", "_ov_hit")


def sentiment_label(decoded: DataFrame, types: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Final label and confidence: override, short rules, or the top score."""
    inputs = with_signals(rule_inputs(_with_types(decoded, types)))
    label = label_column(short_column(), F.col("_loop"), F.col("_frustrated"))
    labelled = inputs.select(*DAY_KEY, label.alias("_r")).select(
        *DAY_KEY, "_r.sentiment", "_r.confidence"
    )
    return apply_overrides(labelled, overrides)


def _override_sql() -> str:
    from charla.operators.conversations import SESSION_DAYS_CTE

    return "WITH " + SESSION_DAYS_CTE + """
SELECT d.session_id, d.message_date, o.sentiment, coalesce(o.confidence, 0.5) AS confidence
FROM days d JOIN sentiment_overrides o ON d.session_id = o.session_id
"""


# DuckDB statement of the overridden conversations (all days).
SENTIMENT_OVERRIDE_SQL = _override_sql()


def _short_sql() -> tuple[str, str, str]:
    from charla.operators.breakdowns import _re2, _rule_inputs_cte

    technical = (
        f"((trim(user_text) = '' AND trim(asst_text) = '') OR regexp_matches(asst_text, {_re2(lx.BOT_ERROR_PATTERNS)}))"
    )
    short = "(coalesce(lower(trim(tipo_sesion)) = 'abandono', false) OR n <= 2 OR len(users) <= 1)"
    label = f"""CASE
      WHEN {technical} THEN struct_pack(sentiment := 'Error', confidence := 0.18::DOUBLE)
      WHEN regexp_matches(user_text, {_re2(lx.FRUSTRATION_PATTERNS)}) THEN struct_pack(sentiment := 'Frustración', confidence := 0.35::DOUBLE)
      WHEN regexp_matches(user_text, {_re2(lx.CONFUSION_PATTERNS)}) THEN struct_pack(sentiment := 'Confusión', confidence := 0.28::DOUBLE)
      WHEN regexp_matches(user_text, {_re2([*lx.URGENCY_PATTERNS, 'reclamo'])}) THEN struct_pack(sentiment := 'Urgencia', confidence := 0.30::DOUBLE)
      WHEN regexp_matches(user_text, {_re2(lx.SATISFACTION_PATTERNS)}) THEN struct_pack(sentiment := 'Satisfacción', confidence := 0.30::DOUBLE)
      WHEN contains(user_text, 'estado de mi env') OR regexp_matches(asst_text, {_re2(lx.BOT_ASKS_TRACKING)}) THEN struct_pack(sentiment := 'Resolución', confidence := 0.25::DOUBLE)
      WHEN regexp_matches(user_text, {_re2(lx.SHORT_ABANDON_PATTERNS)}) THEN struct_pack(sentiment := 'Abandono', confidence := 0.24::DOUBLE)
      WHEN regexp_matches(user_text, {_re2(lx.SHORT_INFO_PATTERNS)}) THEN struct_pack(sentiment := 'Resolución', confidence := 0.22::DOUBLE)
      ELSE struct_pack(sentiment := 'Abandono', confidence := 0.22::DOUBLE) END"""
    head = "WITH " + _rule_inputs_cte()
    return (
        head + f"SELECT session_id, message_date, {technical} AS technical_error FROM rule_inputs",
        head + f"SELECT session_id, message_date, {short} AS short FROM rule_inputs",
        head + f"SELECT session_id, message_date, r.sentiment, r.confidence FROM (SELECT *, {label} AS r FROM rule_inputs WHERE {short})",
    )


# DuckDB statements of the rules that need no similarity measure (all days).
TECHNICAL_ERROR_SQL, SHORT_CONVERSATION_SQL, SENTIMENT_SHORT_SQL = _short_sql()
