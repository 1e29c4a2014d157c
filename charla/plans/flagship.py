"""The flagship dataset: each dashboard base row with its sentiment label.

The label is computed from the row's own history in the same projection
(no second pass over the base and no self-join); only the small overrides
table is joined.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charla.jobs.common import DEFAULT_AS_OF, overrides, sessions, surveys
from charla.operators.breakdowns import rule_inputs
from charla.operators.sentiment import apply_overrides, label_column, short_column, with_signals
from charla.operators.text import coerce_history_column, decode_conversation
from charla.plans.dashboard import BASE_COLUMNS, dashboard_base


def with_sentiment(base: DataFrame, overrides_df: DataFrame | None) -> DataFrame:
    """Base rows plus ``sentiment`` and ``confidence``."""
    dtype = base.schema["history"].dataType
    prepared = base.select(
        "*", decode_conversation(coerce_history_column(F.col("history"), dtype)).alias("conversation")
    )
    labelled = with_signals(rule_inputs(prepared)).select(
        *BASE_COLUMNS, label_column(short_column(), F.col("_loop"), F.col("_frustrated")).alias("_r")
    ).select(*BASE_COLUMNS, "_r.sentiment", "_r.confidence")
    return apply_overrides(labelled, overrides_df)


def dashboard_with_sentiment(
    spark: SparkSession, data_dir: str, as_of: str | _dt.date = DEFAULT_AS_OF, days: int | None = 10
) -> DataFrame:
    """The dashboard base for ``as_of`` and ``days`` with each row's sentiment."""
    base = dashboard_base(sessions(spark, data_dir), surveys(spark, data_dir), as_of, days)
    return with_sentiment(base, overrides(spark, data_dir))
