"""A live list of the customers whose latest messages the bot hasn't answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from charla.operators.messages import SESSION_DOCUMENTS_CTE, unpack_messages
from charla.schemas import RAW_SESSIONS
from charla.sources.tables import create_table, read_table, replace_partitions
from charla.streaming.jobs import session_bucket, stream_dataset, trigger

# What is kept of a session: its latest answer, and the customer's messages after it.
OPEN_MESSAGES = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("is_answer", T.BooleanType()),
        T.StructField("message_timestamp", T.TimestampType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def open_messages(messages: DataFrame) -> DataFrame:
    """Each session's latest answer and the distinct customer messages after it.

    An answer can only take messages away, whenever it arrives.  So the result for
    old and new messages together is that for the new ones and the old result.
    """
    answers = messages.where("is_answer").groupBy("session_id").agg(F.max("message_timestamp").alias("answered"))
    asked = messages.where("not is_answer").distinct().join(answers, "session_id", "left")
    asked = asked.where(F.col("answered").isNull() | (F.col("message_timestamp") > F.col("answered"))).drop("answered")
    latest = answers.select(
        "session_id",
        F.lit(True).alias("is_answer"),
        F.col("answered").alias("message_timestamp"),
        F.lit(None).cast("string").alias("content_hash"),
    )
    return latest.unionByName(asked)


def start_waiting_customers(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    checkpoint: str,
    available_now: bool = True,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the open messages of every session as raw session files arrive.

    The table is partitioned by a hash of the session; a batch rewrites only the
    partitions of its sessions.  A batch that runs again after a restart changes
    nothing.  ``waiting_customers`` reads the list at any time.
    """
    columns = [c for c in OPEN_MESSAGES.names if c != "bucket"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        is_answer = F.col("role") == "assistant"
        said = unpack_messages(batch).where(F.col("role").isin("user", "assistant"))
        content_hash = F.when(~is_answer, F.sha2("content", 256)).alias("content_hash")
        new = said.select("session_id", is_answer.alias("is_answer"), "message_timestamp", content_hash).distinct().persist()
        try:
            touched = new.select(session_bucket(F.col("session_id"), buckets).alias("bucket")).distinct()
            hit = touched.collect()  # at most `buckets` rows
            if hit:
                stored = read_table(batch.sparkSession, target_path, OPEN_MESSAGES).where(F.col("bucket").isin([r["bucket"] for r in hit]))
                rows = open_messages(stored.select(*columns).unionByName(new))
                rows = rows.withColumn("bucket", session_bucket(F.col("session_id"), buckets))
                replace_partitions(rows, target_path, ["bucket"], batch.sparkSession.createDataFrame(hit, touched.schema))
        finally:
            new.unpersist()

    create_table(spark, target_path, OPEN_MESSAGES, ["bucket"])
    stream = stream_dataset(spark, source_path, RAW_SESSIONS, max_files_per_trigger)
    return trigger(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now).start()


def waiting_customers(spark: SparkSession, path: str) -> DataFrame:
    """One row per session with unanswered messages: since when, the latest, and how many."""
    return read_table(spark, path, OPEN_MESSAGES).where("not is_answer").groupBy("session_id").agg(
        F.min("message_timestamp").alias("espera_desde"),
        F.max("message_timestamp").alias("ultimo_mensaje"),
        F.count(F.lit(1)).alias("sin_respuesta"),
    )


# DuckDB statement of the list once all documents are read.
WAITING_CUSTOMERS_SQL = "WITH " + SESSION_DOCUMENTS_CTE + """,
said AS (
  SELECT DISTINCT session_id, role, content, message_timestamp AS t FROM msgs
  WHERE message_timestamp IS NOT NULL AND role IN ('user', 'assistant')
)
SELECT session_id, min(t) AS espera_desde, max(t) AS ultimo_mensaje, count(*) AS sin_respuesta
FROM said u WHERE role = 'user' AND NOT EXISTS (
  SELECT 1 FROM said a WHERE a.session_id = u.session_id AND a.role = 'assistant' AND a.t >= u.t)
GROUP BY session_id
"""
