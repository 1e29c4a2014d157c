"""Jobs over messages, session-day conversations, claims and surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from charla.jobs.common import ALL_DAYS, DEFAULT_AS_OF, messages, sessions, surveys
from charla.operators import claims as cl
from charla.operators import conversations as cv
from charla.operators import messages as ms
from charla.operators import surveys as sv
from charla.plans import dashboard as db


def session_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialog state, last message time and typed history of every raw document."""
    return ms.session_fields(sessions(spark, data_dir))


def session_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry and update time of every raw document."""
    return ms.session_timestamps(sessions(spark, data_dir))


def unpack_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message of every raw document (no date bound)."""
    return ms.unpack_messages(sessions(spark, data_dir))


def lookback_filter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=10) -> DataFrame:
    """Messages of the last ``days`` days before ``as_of`` with a known expiry."""
    return messages(spark, data_dir, as_of, days)


def dedupe_messages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Distinct messages with their number of copies."""
    return ms.dedupe_messages(messages(spark, data_dir, as_of, days))


def session_day_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Ordered, deduplicated history per session and UTC day."""
    return cv.session_day_history(ms.dedupe_messages(messages(spark, data_dir, as_of, days)))


def conversation_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Session-day rows with history, metrics and claim columns (one exchange)."""
    return db.conversation_days(messages(spark, data_dir, as_of, days))


def conversation_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last message time of each conversation."""
    return conversation_days(spark, data_dir).select(
        *cv.DAY_KEY, "primer_timestamp", "ultimo_timestamp", "fecha_inicio", "fecha_fin"
    )


def conversation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts by role and turns of each conversation."""
    return conversation_days(spark, data_dir).select(
        *cv.DAY_KEY, "cantidad_mensajes", "mensajes_usuario", "mensajes_bot", "turnos_conversacion"
    )


def session_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned or not, per conversation."""
    return conversation_days(spark, data_dir).select(*cv.DAY_KEY, "tipo_sesion")


def conversation_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration of each conversation in whole seconds and minutes."""
    return conversation_days(spark, data_dir).select(
        *cv.DAY_KEY, "duracion_segundos", "duracion_minutos"
    )


def conversation_rank(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Rank of each session's days by last message."""
    days_df = conversation_days(spark, data_dir, as_of, days)
    return cv.conversation_rank(days_df.select(*cv.DAY_KEY, "fecha_fin"))


def claim_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session-day claim counter sums."""
    return cl.claim_signals(messages(spark, data_dir))


def case_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session-day case number flag and greatest case id."""
    return cl.case_id(messages(spark, data_dir))


def claim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session-day claim funnel state."""
    return cl.claim_status(messages(spark, data_dir))


def join_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations with their claim columns."""
    return conversation_days(spark, data_dir).select(
        *cv.DAY_KEY, "history", *cl.CLAIM_COLUMNS
    )


def eligible_surveys(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Bot-only survey answers with a bot score."""
    return sv.eligible_surveys(surveys(spark, data_dir), as_of, days)


def survey_rank(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Each user's eligible answers in time order."""
    return sv.survey_rank(eligible_surveys(spark, data_dir, as_of, days))


def join_survey_fifo(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Each conversation day paired with the same-rank survey answer."""
    ranks = conversation_rank(spark, data_dir, as_of, days)
    return sv.join_survey_fifo(ranks, survey_rank(spark, data_dir, as_of, days))


def isn_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Daily net satisfaction index."""
    return sv.isn_daily(eligible_surveys(spark, data_dir, as_of, days))


def join_daily_isn(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Each conversation with the ISN of its day."""
    conv = conversation_days(spark, data_dir, as_of, days).select(*cv.DAY_KEY)
    joined = sv.join_daily_isn(conv, isn_daily(spark, data_dir, as_of, days))
    return joined.select(*cv.DAY_KEY, "isn")


def dashboard_base(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=10, load_time=None) -> DataFrame:
    """The dashboard base dataset (default lookback 10 days)."""
    return db.dashboard_base(sessions(spark, data_dir), surveys(spark, data_dir), as_of, days, load_time)
