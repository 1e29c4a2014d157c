"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from charla.operators.messages import lookback_filter, unpack_messages
from charla.session import use_utc
from charla.sources.readers import read_dataset

# Last day of the reporting period of the shipped tables.
DEFAULT_AS_OF = _dt.date(2026, 12, 31)
ALL_DAYS = None


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw session documents (``chat_sessions``), with the session pinned to UTC."""
    use_utc(spark)
    return read_dataset(spark, data_dir, "chat_sessions")


def surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured survey answers (``survey_responses``)."""
    use_utc(spark)
    return read_dataset(spark, data_dir, "survey_responses")


def overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-set sentiment labels (``sentiment_overrides``)."""
    use_utc(spark)
    return read_dataset(spark, data_dir, "sentiment_overrides")


def refresh_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table refresh specs (``refresh_specs``)."""
    use_utc(spark)
    return read_dataset(spark, data_dir, "refresh_specs")


def messages(spark, data_dir, as_of=DEFAULT_AS_OF, days=ALL_DAYS) -> DataFrame:
    """Unpacked messages inside the lookback of ``days`` before ``as_of``."""
    return lookback_filter(unpack_messages(sessions(spark, data_dir)), as_of, days)
