"""Streaming ingest and incremental refresh.

* ``start_session_ingest``: raw documents -> message table (append, file
  sink with exactly-once commit log).
* ``start_base_refresh``: per micro-batch, recompute the dashboard base rows
  of every session that received documents, over its full history, and
  replace that session's stored rows.
* ``start_survey_isn``: a running per-day count of answers by band (state is
  one row per day), merged into a table after every batch; late answers
  update their own day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from charla.functions.numbers import percent_half_up
from charla.operators.messages import lookback_filter, unpack_messages
from charla.operators.surveys import eligible_surveys
from charla.plans.dashboard import dashboard_from_messages
from charla.plans.refresh import now_utc
from charla.schemas import DASHBOARD_BASE_NOT_NULL, MESSAGES, RAW_SESSIONS, SURVEYS
from charla.sources.tables import upsert_table


def stream_dataset(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a dataset folder.

    A dataset stored as one file is streamed through its folder, restricted
    to that file's name.
    """
    from charla.sources.tables import _fs_path

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_session_ingest(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Unpack newly arriving raw session files into a message table."""
    messages = unpack_messages(stream_dataset(spark, source_path, RAW_SESSIONS, max_files_per_trigger))
    # Partitioned by the message's UTC day, so refreshes read only the days
    # of their lookback instead of re-parsing every document.
    writer = (
        messages.withColumn("message_date", F.to_date("message_timestamp"))
        .writeStream.format("parquet")
        .partitionBy("message_date")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return trigger(writer, available_now).start(target_path)


def session_bucket(session_id, buckets: int):
    """Bucket of a session id in the stream's message store."""
    return F.pmod(F.xxhash64(session_id), F.lit(buckets)).cast("int")


def session_messages(stored: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
    """All stored messages of the sessions that a batch touched.

    The batch's own messages need no look at their session.  For older ones the
    ids are hashed, not the messages sorted, and the union keeps no order by
    session: one with very many messages is never held in a single task.
    """
    older = stored.where(F.col("batch") != batch_id).join(touched.hint("shuffle_hash"), "session_id", "left_semi")
    return stored.where(F.col("batch") == batch_id).select(*MESSAGES.names).unionByName(older.select(*MESSAGES.names))


def start_base_refresh(
    spark: SparkSession,
    source_path: str,
    surveys: DataFrame,
    target_path: str,
    checkpoint: str,
    as_of: str | _dt.date | None = None,
    available_now: bool = True,
    buckets: int = 64,
    store_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the dashboard base current as raw session files arrive.

    Every batch unpacks its documents into a message store partitioned by a
    session-hash bucket (one folder per bucket and batch, overwritten when a
    batch is replayed, so a restart never doubles messages).  It then reads
    only the buckets of the sessions it touched, rebuilds those sessions
    over their full history (ranks cover all their days) and replaces
    everything stored for them, including days that no longer exist.
    """
    store = store_path or f"{target_path.rstrip('/')}_messages"
    stream = stream_dataset(spark, source_path, RAW_SESSIONS, max_files_per_trigger)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        messages = unpack_messages(batch).withColumn(
            "bucket", session_bucket(F.col("session_id"), buckets)
        ).withColumn("batch", F.lit(batch_id))
        (
            messages.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch")
            .parquet(store)
        )
        touched = batch.select("session_id").distinct()
        # At most `buckets` values: the store folders this batch must read.
        hit = [
            r["bucket"]
            for r in touched.select(session_bucket(F.col("session_id"), buckets).alias("bucket"))
            .distinct()
            .collect()
        ]
        stored = spark.read.schema(MESSAGES).parquet(store).where(F.col("bucket").isin(hit))
        kept = lookback_filter(session_messages(stored, touched, batch_id), as_of, None)
        fresh = dashboard_from_messages(kept, surveys, as_of, None, now_utc())
        upsert_table(
            fresh,
            target_path,
            keys=("session_id", "message_date"),
            partition_by=("message_date",),
            not_null=DASHBOARD_BASE_NOT_NULL,
            match_on=("session_id",),
        )

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def survey_band_counts(surveys: DataFrame) -> DataFrame:
    """Per UTC day: answer counts by band over valid bot scores (streamable)."""
    valid = eligible_surveys(surveys, days=None).where(F.col("eval_ia").between(1, 7))
    return valid.groupBy(F.to_date("Fecha").alias("fecha")).agg(
        F.count(F.lit(1)).alias("total_respuestas"),
        F.count_if(F.col("eval_ia") >= 6).alias("satisfecho_6_7"),
        F.count_if(F.col("eval_ia") <= 4).alias("insatisfecho_1_4"),
        F.count_if(F.col("eval_ia") == 5).alias("neutro_5"),
    )


def start_survey_isn(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the daily satisfaction breakdown while answers stream in."""
    counts = survey_band_counts(stream_dataset(spark, source_path, SURVEYS, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "fecha",
            "total_respuestas",
            "satisfecho_6_7",
            "insatisfecho_1_4",
            "neutro_5",
            percent_half_up(
                F.col("satisfecho_6_7") - F.col("insatisfecho_1_4"), F.col("total_respuestas")
            ).alias("isn_pct"),
        )
        upsert_table(rows, target_path, keys=("fecha",))

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    return trigger(writer, available_now).start()
