"""Jobs over conversation text: preparation, breakdowns, sentiment, records, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charla.jobs.common import ALL_DAYS, DEFAULT_AS_OF, messages, overrides, sessions, surveys
from charla.jobs.conversations import conversation_days
from charla.operators import breakdowns as bd
from charla.operators import reports as rp
from charla.operators import sentiment as st
from charla.operators import text as tx
from charla.functions import lexicon as lx
from charla.operators.conversations import DAY_KEY
from charla.operators.surveys import eligible_surveys
from charla.plans import dashboard as db


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_days(spark, data_dir, DEFAULT_AS_OF, ALL_DAYS)


def decoded_conversations(spark: SparkSession, data_dir: str, with_types: bool = False) -> DataFrame:
    """Decoded conversations of every session-day (no lookback)."""
    days = _days(spark, data_dir)
    cols = [*DAY_KEY, "tipo_sesion", "fecha_inicio"] if with_types else list(DAY_KEY)
    history = tx.coerce_history_column(F.col("history"), days.schema["history"].dataType)
    return days.select(*cols, tx.decode_conversation(history).alias("conversation"))


def coerce_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation history in one clean list shape."""
    return tx.coerce_history(_days(spark, data_dir).select(*DAY_KEY, "history"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations with percent-encoded contents repaired."""
    return tx.decode_messages(coerce_history(spark, data_dir))


def role_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised user and assistant transcripts of every conversation."""
    return tx.role_transcripts(decoded_conversations(spark, data_dir))


def similar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each message, the first later near-identical message of its role."""
    return tx.similar_messages(decoded_conversations(spark, data_dir))


def keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim keywords each conversation mentions."""
    return tx.keywords(decoded_conversations(spark, data_dir))


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-line summary of every conversation."""
    return tx.conversation_summary(decoded_conversations(spark, data_dir))


def conversation_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start date and clock time of every conversation."""
    conv = decoded_conversations(spark, data_dir, with_types=True)
    return conv.select(*DAY_KEY, *tx.start_columns(F.col("conversation"), F.col("fecha_inicio")))


def _detector(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return bd.detect(decoded_conversations(spark, data_dir), name)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} breakdown flag of every conversation."
    return job


user_repeat_loop = _detector("user_repeat_loop")
tracking_loop = _detector("tracking_loop")
bot_asks_tracking_loop = _detector("bot_asks_tracking_loop")
frustration_signal = _detector("frustration_signal")
seller_deflection = _detector("seller_deflection")
long_conversation = _detector("long_conversation")
low_variety_loop = _detector("low_variety_loop")
bot_repeat_loop = _detector("bot_repeat_loop")


def breakdown_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The breakdown tags of every conversation."""
    return bd.breakdown_tags(decoded_conversations(spark, data_dir))


def typed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_conversations(spark, data_dir, with_types=True)


def short_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each conversation is too short for scoring."""
    inputs = bd.rule_inputs(typed_conversations(spark, data_dir))
    return inputs.select(*DAY_KEY, st.short_column().alias("short"))


def technical_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each conversation looks like a bot failure."""
    return st.technical_error(decoded_conversations(spark, data_dir))


def sentiment_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent label and confidence of every short conversation."""
    return st.sentiment_short(typed_conversations(spark, data_dir), None)


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sentiment scores of every conversation that is not short."""
    return st.sentiment_scores(typed_conversations(spark, data_dir), None)


def sentiment_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-set labels for every day of the overridden sessions."""
    return st.sentiment_override(_days(spark, data_dir).select(*DAY_KEY), overrides(spark, data_dir))


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final sentiment label and confidence of every conversation."""
    return st.sentiment_label(typed_conversations(spark, data_dir), None, overrides(spark, data_dir))


def _base(spark, data_dir, base_days) -> DataFrame:
    return db.dashboard_base(sessions(spark, data_dir), surveys(spark, data_dir), DEFAULT_AS_OF, base_days)


def sentiment_input(spark: SparkSession, data_dir: str, base_days=10, days=3) -> DataFrame:
    """Base columns of the conversations inside the sentiment lookback."""
    rows = db.conversations_with_isn(sessions(spark, data_dir), surveys(spark, data_dir), DEFAULT_AS_OF, base_days)
    return db.sentiment_input(rows, DEFAULT_AS_OF, days)


def dashboard_records(spark: SparkSession, data_dir: str, base_days=10, days=3) -> DataFrame:
    """The nine-field dashboard record per conversation."""
    rows = sentiment_input(spark, data_dir, base_days, days)
    return db.dashboard_records(rows, overrides(spark, data_dir))


def sentiment_table(spark: SparkSession, data_dir: str, base_days=10, days=3) -> DataFrame:
    """Sentiment table rows per session and day."""
    return db.sentiment_table(dashboard_records(spark, data_dir, base_days, days))


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and first/last date of the dashboard records."""
    return db.report_period(dashboard_records(spark, data_dir))


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: conversations, abandonments, messages and durations."""
    return rp.daily_engagement(_days(spark, data_dir))


def claim_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and claim state: conversations and those with errors."""
    return rp.claim_funnel_daily(_days(spark, data_dir))


def sentiment_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and label: conversations and mean confidence (all days)."""
    return rp.sentiment_daily_mix(sentiment_table(spark, data_dir, ALL_DAYS, ALL_DAYS))


def breakdown_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and breakdown tag: conversations showing it."""
    return rp.breakdown_daily_counts(breakdown_tags(spark, data_dir))


def keyword_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and claim keyword: conversations mentioning it."""
    return rp.keyword_daily_counts(keywords(spark, data_dir))


def survey_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: conversations matched to a survey and with a valid score."""
    answers = eligible_surveys(surveys(spark, data_dir), DEFAULT_AS_OF, ALL_DAYS)
    return rp.survey_match_coverage(db.survey_matches(_days(spark, data_dir), answers))


def isn_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISN of matched survey scores per sentiment label (all days)."""
    from charla.plans.flagship import with_sentiment

    base = _base(spark, data_dir, ALL_DAYS).where(F.col("expires_at").isNotNull())
    return rp.isn_by_sentiment(with_sentiment(base, overrides(spark, data_dir)))


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC start hour: conversations, abandonments and distinct days."""
    return rp.hourly_load(_days(spark, data_dir))


def breakdown_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations per breakdown tag and sentiment label (all days), in one pass."""
    typed = typed_conversations(spark, data_dir)
    inputs = bd.rule_inputs(typed)
    flags = inputs.select(
        *DAY_KEY,
        "user_text",
        "asst_text",
        "_user",
        "_n",
        "tipo_sesion",
        *[fn().alias(name) for name, fn in bd.DETECTORS.items()],
    )
    tags = F.array_compact(
        F.array(*[F.when(F.col(name), F.lit(t)) for name, t in zip(bd.DETECTORS, lx.BREAKDOWN_TAGS)])
    )
    loop = F.col("user_repeat_loop") | F.col("tracking_loop")
    labelled = flags.select(
        *DAY_KEY, tags.alias("tags"), st.label_column(st.short_column(), loop, F.col("frustration_signal")).alias("_r")
    ).select(*DAY_KEY, "tags", "_r.sentiment", "_r.confidence")
    labelled = st.apply_overrides(labelled, overrides(spark, data_dir))
    return rp.breakdown_sentiment_matrix(labelled)


def claim_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim case id: first and last day, conversations and sessions (all days)."""
    return rp.claim_cases(messages(spark, data_dir))
